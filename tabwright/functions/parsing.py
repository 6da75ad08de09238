"""Lenient parsers that convert dirty strings to numbers and return null for invalid input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKERS = ("", "NA")

# Accepted number formats, from strictest to most lenient.
INTEGER_PATTERN = r"[+-]?[0-9]+"
FIXED_POINT_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_missing(text: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*null_markers), text)


def parse_number(
    text: Column, pattern: str = DECIMAL_PATTERN, data_type: str = "double"
) -> Column:
    """Trim spaces and cast to ``data_type``, returning null unless the text matches ``pattern``."""
    trimmed = F.trim(text)
    return F.when(is_full_match(trimmed, pattern), trimmed.try_cast(data_type))
