"""Impute nulls and sentinel values with column statistics, optionally per group.

Statistics are computed from ``training`` if given, otherwise from the input DataFrame. Groups with
no non-null values keep their nulls; follow with ``fillna`` to fall back to a constant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.joins import lookup_join
from tabwright.operators.quantiles import group_medians
from tabwright.operators.tables import melt


def fill_low_cardinality_with_median(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    sentinel_cols: Sequence[str] = (),
) -> DataFrame:
    """Like ``fill_with_median``, but in one aggregation, for low-cardinality columns such as age.

    In ``sentinel_cols``, a negative value means "very large". It is replaced with the group's
    maximum and treated as that maximum when computing the median.
    """
    aggs, imputed = {}, {}
    for name in columns:
        value, max_col = F.col(name).cast("double"), f"_max_{name}"
        is_sentinel = (value < 0) & (name in sentinel_cols)
        sort_key = (
            f"if(`{name}` < 0 AND {name in sentinel_cols}, double('inf'), `{name}`)"
        )
        median_sql = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {sort_key} {{}})"
        low, high = (
            F.least(F.expr(median_sql.format(order)), F.max(value))
            for order in ("ASC", "DESC")
        )
        aggs |= {max_col: F.max(value), f"_median_{name}": (low + high) / 2}
        imputed[name] = F.coalesce(
            F.when(is_sentinel, F.col(max_col)), value, f"_median_{name}"
        )
    group_stats = df.groupBy(*by).agg(
        *[column.alias(name) for name, column in aggs.items()]
    )
    return lookup_join(df, group_stats, by).withColumns(imputed).drop(*aggs)


def fill_with_median(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    training: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls with the group's exact median. All columns share one pass and become doubles."""
    values = melt(training or df, columns, "double", by)
    median_cols = {name: f"_median_{name}" for name in columns}
    if len(columns) == 1:
        group_stats = group_medians(values, "value", by).toDF(
            *by, *median_cols.values()
        )
    else:
        medians = group_medians(values, "value", [*by, "column_name"]).groupBy(*by)
        pivoted = medians.pivot("column_name", list(columns)).max("median")
        group_stats = pivoted.withColumnsRenamed(median_cols)
    imputed = {
        name: F.coalesce(name, median_col) for name, median_col in median_cols.items()
    }
    return (
        lookup_join(df, group_stats, by)
        .withColumns(imputed)
        .drop(*median_cols.values())
    )


def fill_with_mode(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    training: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls with the group's most frequent value, choosing the smallest on ties."""
    counts = (
        (training or df).filter(F.col(column).isNotNull()).groupBy(*by, column).count()
    )
    mode = F.min_by(column, F.struct(-F.col("count"), F.col(column))).alias("_mode")
    joined = lookup_join(df, counts.groupBy(*by).agg(mode), by)
    return joined.withColumn(column, F.coalesce(column, "_mode")).drop("_mode")


def column_means(
    df: DataFrame, columns: Sequence[str], default: float = 0.0
) -> dict[str, float]:
    """Return each column's mean, for use with ``fill_with_constants`` on any DataFrame."""
    means = df.selectExpr(*[f"avg(`{name}`)" for name in columns]).first()
    return {
        name: default if mean is None else mean for name, mean in zip(columns, means)
    }


def fill_with_constants(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Fill nulls with a constant per column. Unlike ``fillna``, this never truncates the value."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(float(v))) for name, v in values.items()}
    )
