"""Scalable ranking and running totals for arbitrarily large groups.

A plain window function processes each group in a single task. These operators range-partition
the rows by sort order, compute a running total within each range, and add the total of the
preceding ranges as an offset. Only the per-range totals of a group go to a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.runtime import materialize


def random_sort_key(key: Column, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key: the MD5 hex digest of ``<seed>:<key>``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def _sum_across_ranges(
    ranged_df: DataFrame,
    order: Sequence[Column | str],
    weight: Column,
    by: Sequence[str],
) -> DataFrame:
    """Add ``before`` and ``total`` columns. ``_range`` must be non-decreasing along ``order``."""
    # Struct equality treats null fields as equal, so the join is null-safe for the group keys.
    keyed_df = ranged_df.withColumn("_part", F.struct(*by, "_range")).drop("_range")
    group_window = Window.partitionBy(*[F.col("_part")[name] for name in by])
    offsets_df = (
        keyed_df.groupBy("_part")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_part",
            (
                F.sum("_weight").over(group_window.orderBy("_part._range"))
                - F.col("_weight")
            ).alias("_at"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    preceding_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.col("_at") + F.coalesce(
        F.sum(weight).over(preceding_window), F.lit(0)
    )
    return (
        keyed_df.join(offsets_df, "_part")
        .withColumn("before", prefix_sum)
        .drop("_part", "_at")
    )


def running_total(
    df: DataFrame, order: Sequence[Column | str], weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``before`` (exclusive running sum of ``weight``) and ``total`` (its sum) per group.

    ``order`` must be unique within each group.
    """
    ranged_df = df.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them identical on both join sides.
    return _sum_across_ranges(materialize(ranged_df), order, weight, by)


def assign_sequential_ids(
    df: DataFrame, order: Sequence[Column | str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive 1-based IDs within each group, sorted by a unique ``order``."""
    ranked_df = running_total(df, order, F.lit(1), by)
    return ranked_df.withColumn(name, F.col("before") + 1).drop("before", "total")


def assign_shuffled_positions(
    df: DataFrame, key: str, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 0-based position (``before``) and its group's size (``total``).

    Rows are ordered by ``random_sort_key(key, seed)``. The hash is uniformly distributed, so its
    prefix gives balanced ranges without sampling the data.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_length = math.ceil(math.log(8 * num_partitions, 16))
    hashed_df = df.withColumn("_draw", random_sort_key(F.col(key), seed))
    ranged_df = hashed_df.withColumn("_range", F.substring("_draw", 1, prefix_length))
    return _sum_across_ranges(ranged_df, ["_draw", key], F.lit(1), by).drop("_draw")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
