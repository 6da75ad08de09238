"""Jobs for shelter animal outcome prediction."""

from tabwright.plans.shelter.load import load_animals

__all__ = [
    "load_animals",
]
