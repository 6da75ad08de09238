"""Readers for tables and CSVs, and writers for predictions, reports, models and stacking runs."""
