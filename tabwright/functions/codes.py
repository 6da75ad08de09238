"""Rule-based encoding and bucketing that require no fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_values(
    value: Column, mapping: Mapping[object, object], default: object
) -> Column:
    """Look up ``value`` in ``mapping``, returning ``default`` for null and unmapped values."""
    cases = [F.when(value == key, code) for key, code in mapping.items()]
    return F.coalesce(*cases, F.lit(default))


def is_in_flag(value: Column, members: Sequence[object]) -> Column:
    """Return 1 if ``value`` is in ``members``, otherwise 0 (including for null)."""
    return F.when(value.isin(*members), 1).otherwise(0)


def not_in_flag(value: Column, members: Sequence[object]) -> Column:
    """Return 0 if ``value`` is in ``members``, otherwise 1 (including for null)."""
    return 1 - is_in_flag(value, members)


def bucketize(value: Column, edges: Sequence[float], missing: str = "NA") -> Column:
    """Return the label of the left-closed bucket that contains ``value``.

    For example, edges 18 and 25 produce the labels ``<18``, ``18-25`` and ``>25``.
    """
    bucket = F.when(value.isNull(), missing).when(value < edges[0], f"<{edges[0]}")
    for lower, upper in zip(edges, edges[1:]):
        bucket = bucket.when(value < upper, f"{lower}-{upper}")
    return bucket.otherwise(f">{edges[-1]}")
