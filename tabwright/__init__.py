"""Feature engineering, model training and ensembling for large tables, on Spark."""

__version__ = "0.1.0"
