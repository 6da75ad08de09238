"""Deterministic holdout splits, cross-validation folds and samples.

Rows are ordered by a seeded hash of a unique key rather than ``rand()``, so splits are independent
of partitioning and task retries. Pass ``strata`` to preserve the proportions within each class.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.ordering import (
    random_sort_key,
    running_total,
    assign_shuffled_positions,
)


def is_held_out(key: Column, fraction: Fraction, seed: int) -> Column:
    """Return true for approximately ``fraction`` of the keys, deciding each key independently."""
    if not 0 <= fraction < 1:
        raise ValueError(
            f"the held-out share must be at least 0 and below 1, not {fraction}"
        )
    return (
        F.substring(random_sort_key(key, seed), 1, 8) < f"{int(fraction * 16**8):08x}"
    )


def _quotient(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _block_index(position: Column, num_rows: Column, num_blocks: int) -> Column:
    """Return the index of the contiguous block containing ``position``.

    When the rows do not divide evenly, the first blocks each get one extra row.
    """
    base_size = _quotient(num_rows, num_blocks)
    remainder = num_rows % num_blocks
    in_large_block = position < remainder * (base_size + 1)
    small_block_index = _quotient(position - remainder, F.greatest(base_size, F.lit(1)))
    return (
        F.when(in_large_block, _quotient(position, base_size + 1))
        .otherwise(small_block_index)
        .cast("int")
    )


def assign_folds(
    df: DataFrame,
    key: str,
    num_folds: int,
    seed: int | None,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add a ``fold`` column. Fold sizes differ by at most one within each stratum.

    Rows are shuffled using ``seed``; if it is ``None``, folds are contiguous in ``key`` order.
    """
    if seed is None:
        ranked_df = running_total(df, [key], F.lit(1), strata)
    else:
        ranked_df = assign_shuffled_positions(df, key, seed, strata)
    fold = _block_index(F.col("before"), F.col("total"), num_folds)
    return ranked_df.withColumn("fold", fold).drop("before", "total")


def stratified_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    fraction: Fraction,
    num_folds: int,
    seed: int,
) -> DataFrame:
    """Flag exactly ``floor(fraction * n)`` rows per stratum as ``held_out``.

    The remaining rows are assigned a ``fold``.
    """
    ranked_df = assign_shuffled_positions(df, key, seed, strata)
    position, total = F.col("before"), F.col("total")
    holdout_size = _quotient(total * fraction.numerator, fraction.denominator)
    fold = F.when(
        position >= holdout_size,
        _block_index(position - holdout_size, total - holdout_size, num_folds),
    )
    return ranked_df.withColumns(
        {"held_out": position < holdout_size, "fold": fold}
    ).drop("before", "total")


def sample_ranks(
    df: DataFrame, key: str, size: Column, seed: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Add ``sample_rank``: 1 to ``size`` for a random sample of each stratum, otherwise null."""
    ranked_df = assign_shuffled_positions(df, key, seed, strata)
    rank = F.when(F.col("before") < size, F.col("before") + 1).cast("int")
    return ranked_df.withColumn("sample_rank", rank).drop("before", "total")
