"""Jobs for predicting the next term of integer sequences."""

from tabwright.plans.sequences.load import load_sequences
from tabwright.plans.sequences.next_term import (
    backtest,
    backtest_distributions,
    last_term_histogram,
    next_terms,
    next_terms_by_differences,
)

__all__ = [
    "backtest",
    "backtest_distributions",
    "last_term_histogram",
    "load_sequences",
    "next_terms",
    "next_terms_by_differences",
]
