"""Exact and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.ordering import running_total
from tabwright.runtime import materialize

MAX_VALUES_PER_TASK = 500_000


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return one column per named quantile, interpolated at ``q * (n - 1)`` and ignoring nulls.

    The input is scanned once to compute value counts. Spark's ``percentile`` holds all distinct
    values of a group in one task's memory, so it is used only when there are at most
    ``max_values`` distinct (group, value) pairs. Otherwise, quantile positions are looked up in a
    range-partitioned running count. With ``by``, groups that have only nulls are omitted.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    counts_df = materialize(
        non_null_df.groupBy(*by, value_col).agg(F.count("*").alias("_n"))
    )
    if not counts_df.offset(max_values).isEmpty():
        return _quantiles_by_rank(counts_df, value_col, levels, by)
    quantiles = F.percentile(value_col, list(levels.values()), F.col("_n"))
    return (
        counts_df.groupBy(*by)
        .agg(quantiles.alias("_q"))
        .select(*by, *_named_quantile_columns(levels))
    )


def _named_quantile_columns(levels: Mapping[str, float]) -> list[Column]:
    return [F.get("_q", i).alias(name) for i, name in enumerate(levels)]


def _quantiles_by_rank(
    counts_df: DataFrame, value_col: str, levels: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    ranked_df = running_total(counts_df, [value_col], F.col("_n"), by)

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(F.col("before") <= position, F.col(value_col).cast("double"))
        )

    def quantile(level: float) -> Column:
        position = (F.col("total") - 1) * float(level)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        fraction = F.max(position - F.floor(position))
        interpolated = lower * (1 - fraction) + upper * fraction
        return F.when(lower == upper, lower).otherwise(interpolated)

    return ranked_df.groupBy(*by).agg(
        *[quantile(q).alias(name) for name, q in levels.items()]
    )


def group_medians(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact interpolated ``median`` of each group that has non-null values."""
    return exact_quantiles(df, value_col, {"median": 0.5}, by)


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    levels: Mapping[str, float],
    by: Sequence[str],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles in one pass with a mergeable sketch; ``known`` is the non-null count."""
    quantiles = F.percentile_approx(
        value_col, list(levels.values()), round(1 / rank_error)
    )
    return (
        df.groupBy(*by)
        .agg(F.count(value_col).alias("known"), quantiles.alias("_q"))
        .select(*by, "known", *_named_quantile_columns(levels))
    )
