"""Join a large table to its aggregates, handling key skew and large lookup tables."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tabwright.runtime import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 2_000
# Inlined literals avoid a broadcast job, but lookups are linear scans, so keep this limit small.
MAX_INLINE_ROWS = 24
MAX_INLINE_BYTES = 16 << 10
_INLINE_TYPES = {"boolean", "int", "bigint", "double", "string", "date"}


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality on the join keys.

    ``lookup_df`` must have at most one row per key, and ``how`` must be ``left`` or ``inner``.
    The lookup is materialized once, and its size determines the join strategy: it is inlined as
    a literal up to ``MAX_INLINE_ROWS``, broadcast within ``max_broadcast_rows`` and
    ``MAX_BROADCAST_BYTES``, and otherwise joined with ``skewed_join``.
    """
    join_key = F.struct(F.lit(True).alias("_any"), *on)
    left = df.withColumn("_key", join_key)
    right = materialize(lookup_df.withColumn("_key", join_key).drop(*on))
    collected = right.limit(max_broadcast_rows + 1).toArrow()
    if (
        collected.num_rows > max_broadcast_rows
        or collected.nbytes > MAX_BROADCAST_BYTES
    ):
        joined = skewed_join(left, right, "_key", how)
    elif (
        _fits_inline_limit(collected)
        and {dtype for _, dtype in lookup_df.dtypes} <= _INLINE_TYPES
    ):
        rows = _rows_to_literal(collected, right.schema)
        match = F.try_element_at(F.map_from_arrays(rows["_key"], rows), join_key)
        joined = df.withColumns({name: match[name] for name in right.columns})
        joined = joined.filter(F.col("_key").isNotNull()) if how == "inner" else joined
    else:
        broadcast_df = df.sparkSession.createDataFrame(collected, right.schema)
        joined = left.join(F.broadcast(broadcast_df), "_key", how)
    return joined.drop("_key")


def _fits_inline_limit(table: pa.Table) -> bool:
    return 0 < table.num_rows <= MAX_INLINE_ROWS and table.nbytes <= MAX_INLINE_BYTES


def _rows_to_literal(table: pa.Table, schema: StructType) -> Column:
    """Convert rows to an array of structs, which the optimizer constant-folds into one literal."""
    rows_json = json.dumps(table.to_pylist(), default=str)
    return F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})


def skewed_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, without shuffling the rows of hot keys.

    Lookup rows for the ``MAX_HOT_KEYS`` most frequent keys are broadcast. The remaining keys use a
    regular join, where no key accounts for more than ``1 / MAX_HOT_KEYS`` of the input rows. If the
    hot lookup rows exceed ``MAX_BROADCAST_BYTES``, this falls back to a single regular join and
    relies on adaptive query execution to split skewed partitions.
    """
    top_key_counts = (
        df.groupBy(key).count().orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(materialize(top_key_counts.select(key)))
    hot_lookup = materialize(lookup_df.join(hot_keys, key, "semi"))
    if (
        hot_lookup.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) > MAX_BROADCAST_BYTES:
        return df.join(lookup_df, key, how)
    hot_joined = df.join(hot_keys, key, "semi").join(F.broadcast(hot_lookup), key, how)
    return hot_joined.unionByName(
        df.join(hot_keys, key, "anti").join(lookup_df, key, how)
    )
