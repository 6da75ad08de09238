"""Per-row top-k ranking and ranking metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_sort_key(value: Column, digits: int) -> Column:
    """Return an integer-valued sort key for non-negative values at ``digits`` significant digits.

    Ranking by this key prevents floating-point noise from affecting the order.
    """
    exponent = F.floor(F.log10(value))
    mantissa = F.rint(F.try_divide(value, F.pow(10.0, exponent)) * 10.0 ** (digits - 1))
    return F.coalesce(exponent * 9 * 10.0 ** (digits - 1) + mantissa, F.lit(-math.inf))


def top_items(scores: Column, items: Sequence[str], k: int) -> Column:
    """Return the top ``k`` item names by descending score, with later items first on ties.

    ``scores`` can hold any orderable type. If it is shorter than ``items``, only the leading
    items are ranked.
    """
    names = F.lit(list(items))
    entries = F.transform(
        scores, lambda score, i: F.struct(score.alias("s"), i.alias("i"))
    )
    top_k = F.slice(F.sort_array(entries, asc=False), 1, k)
    return F.transform(top_k, lambda entry: F.get(names, entry["i"]))


def average_precision(actual: Column, predicted: Column, k: int) -> Column:
    """Compute average precision at ``k``, or 0 if ``actual`` is empty.

    Only the first occurrence of a predicted item can count as a hit.
    """
    is_hit = F.transform(
        F.slice(predicted, 1, k),
        lambda item, i: F.array_contains(actual, item)
        & (F.array_position(predicted, item) == i + 1),
    )
    hit_ranks = F.array_compact(F.transform(is_hit, lambda hit, i: F.when(hit, i + 1)))
    precisions = F.transform(
        hit_ranks, lambda rank, prior_hits: (prior_hits + 1) / rank
    )
    total = F.aggregate(precisions, F.lit(0.0), lambda acc, precision: acc + precision)
    return F.when(
        F.size(actual) > 0, total / F.least(F.size(actual), F.lit(k))
    ).otherwise(0.0)
