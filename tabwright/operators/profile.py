"""Data profiling: value counts, summary statistics, histograms and crosstabs.

Columns are unpivoted to long format first, so a single aggregation covers any number of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.encode import collect_categories
from tabwright.operators.joins import lookup_join
from tabwright.operators.quantiles import exact_quantiles
from tabwright.operators.tables import melt
from tabwright.runtime import small_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type`` and ``non_null`` count, and the table's ``row_count``."""
    struct_exprs = ", ".join(
        f"struct('{name}', '{dtype}', count(*), count(`{name}`))"
        for name, dtype in df.dtypes
    )
    schema = "column_name string, data_type string, row_count bigint, non_null bigint"
    counts_df = df.selectExpr(
        f"CAST(array({struct_exprs}) AS array<struct<{schema}>>) AS columns"
    )
    return counts_df.select(F.inline("columns"))


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, ``column_name`` and ``value`` (cast to string), including nulls."""
    return melt(df, columns, "string", by).groupBy(*by, "column_name", "value").count()


def _fill_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], count_cols: list[str]
) -> DataFrame:
    """Ensure one row per column even for an empty table, filling ``count_cols`` with zero."""
    names_df = small_table(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(0, count_cols)


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row, non-null and distinct counts, and its mode with its frequency."""
    value, count = F.col("value"), F.col("count")
    non_null_count = F.when(value.isNotNull(), count).otherwise(0)
    stats_df = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(non_null_count).alias("non_null"),
            F.count(value).alias("distinct_values"),
            F.min_by(value, F.struct(-non_null_count, value)).alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )
    count_cols = ["row_count", "non_null", "distinct_values", "top_count"]
    return _fill_missing_column_stats(stats_df, columns, count_cols)


def approximate_distinct_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], precision_bits: int = 15
) -> DataFrame:
    """Compute ``distinct_estimate`` per group and column, shuffling only HyperLogLog sketches.

    The standard error is about ``2 ** (-precision_bits / 2)``.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    hash_exprs = [
        f"IF(`{name}` IS NULL, NULL, xxhash64(`{name}`)) AS `{name}`"
        for name in columns
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(name, precision_bits)).alias(name)
        for name in columns
    ]
    wide_df = df.selectExpr(*by, *hash_exprs).groupBy(*by).agg(*estimates)
    return wide_df.unpivot(list(by), list(columns), "column_name", "distinct_estimate")


def describe_numeric(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return summary statistics for each numeric column.

    Includes the non-null count, mean, sample standard deviation, minimum, maximum, exact
    quantiles and population skewness.
    """
    long_df = melt(df, columns, "double")
    moments_df = long_df.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("deviation"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.when(F.min("value") < F.max("value"), F.skewness("value")).alias("skew"),
    )
    quantiles_df = exact_quantiles(long_df, "value", levels, ["column_name"])
    stats_df = moments_df.join(quantiles_df, "column_name", "left")
    return _fill_missing_column_stats(stats_df, columns, ["non_null"]).select(
        "column_name",
        "non_null",
        "mean",
        "deviation",
        "minimum",
        *levels,
        "maximum",
        "skew",
    )


def histogram(
    df: DataFrame, column: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count values per group and equal-width bin, including empty bins.

    The last bin includes its upper edge. If all values in a group are equal, its range is
    extended by 0.5 on each side.
    """
    value = F.col(column)
    low = F.col("_low")
    high = F.col("_high")
    non_null_df = df.filter(value.isNotNull()).select(*by, column)
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds_df = non_null_df.groupBy(*by).agg(
        (F.min(value) - padding).alias("_low"), (F.max(value) + padding).alias("_high")
    )

    def bin_edge(index: Column) -> Column:
        return F.when(index == num_bins, high).otherwise(
            low + index * ((high - low) / num_bins)
        )

    # Floating-point division can put a value in an adjacent bin; correct it against the bin edges.
    estimate = F.floor((value - low) / (high - low) * num_bins)
    bin_index = (
        estimate
        - (value < bin_edge(estimate)).cast("int")
        + (value >= bin_edge(estimate + 1)).cast("int")
    )
    binned_df = lookup_join(non_null_df, bounds_df, by).withColumn(
        "_bin", F.least(bin_index, F.lit(num_bins - 1))
    )
    bin_counts = F.array(*[F.expr(f"count_if(_bin = {i})") for i in range(num_bins)])
    return (
        binned_df.groupBy(*by, "_low", "_high")
        .agg(bin_counts.alias("_counts"))
        .select(*by, "_low", "_high", F.posexplode("_counts").alias("_bin", "count"))
        .select(
            *by,
            (F.col("_bin") + 1).alias("bin_no"),
            bin_edge(F.col("_bin")).alias("lower_edge"),
            bin_edge(F.col("_bin") + 1).alias("upper_edge"),
            "count",
        )
    )


def crosstabs(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Count rows per ``column_name``, ``value`` and ``label`` class, including zero counts."""
    classes = F.lit(collect_categories(df, [label])[label]).cast("array<string>")
    labelled_df = df.filter(F.col(label).isNotNull()).withColumn(
        label, F.col(label).cast("string")
    )
    class_counts = F.map_from_entries(F.collect_list(F.struct(label, "count")))
    return (
        value_counts(labelled_df, columns, [label])
        .groupBy("column_name", "value")
        .agg(class_counts.alias("_counts"))
        .withColumn(label, F.explode(classes))
        .withColumn("count", F.coalesce(F.col("_counts")[F.col(label)], F.lit(0)))
        .drop("_counts")
    )
