"""Jobs for house sale price prediction."""

from tabwright.plans.houses.profiles import correlations, csv_profile, numeric_summary

__all__ = [
    "correlations",
    "csv_profile",
    "numeric_summary",
]
