"""Handwritten digit classification jobs."""

from tabwright.plans.digits.load import load_images
from tabwright.plans.digits.search import approximate_neighbors, nearest_neighbors

__all__ = [
    "approximate_neighbors",
    "load_images",
    "nearest_neighbors",
]
