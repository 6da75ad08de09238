"""Gradient-boosted trees trained for multiple targets, folds and hyperparameter settings at once.

MLlib's ``GBTClassifier`` fits one binary target and scans the data once per tree level, so twelve
targets with 100 rounds at depth 6 take 7,200 scans. Here, one Spark aggregation per level sums the
gradient histograms for every target, fold and setting, so the same job takes 600 scans.
"""

__all__ = []
