"""Jobs for predicting the biological response of molecules."""

from tabwright.plans.molecules.blends import blend_runs, blended_probabilities

__all__ = [
    "blend_runs",
    "blended_probabilities",
]
