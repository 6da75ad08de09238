"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(col_name: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def is_hash_sampled(key_col: str, fraction: float | Column) -> Column:
    """Return true for about ``fraction`` of keys, deterministically regardless of partitioning."""
    return F.xxhash64(key_col, F.lit("sample")) / 2.0**64 + 0.5 <= fraction
