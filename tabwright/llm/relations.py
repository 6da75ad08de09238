"""Deduplication, join and aggregation helpers for text operators, using only the DataFrame API."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabwright.llm.columns import indices, text_or_empty
from tabwright.runtime import materialize

MAX_BROADCAST_BYTES = 32 << 20
LANE_ROWS = 512
MAX_HOT_KEYS = 1 << 18
_ROW_BYTES = 48
_NUM_SALTS = 64


def deduplicate_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per ``id_col``, for operators whose results refer to documents by id.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    Duplicates are detected from the id column alone. If the duplicate ids fit in a broadcast, only
    their rows are shuffled; otherwise all rows are shuffled once.
    """
    non_null = docs.filter(F.col(id_col).isNotNull())
    duplicate_ids = (
        non_null.groupBy(F.col(id_col).alias("id")).count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return non_null
    id_hashes = materialize(duplicate_ids.select(F.xxhash64("id").alias("hash")))
    if not _fits_broadcast_limit(id_hashes):
        return _keep_max_row_per_id(non_null, id_col, text_col)
    join_args = (
        F.broadcast(id_hashes),
        F.xxhash64(non_null[id_col]) == id_hashes["hash"],
    )
    deduplicated = _keep_max_row_per_id(
        non_null.join(*join_args, "semi"), id_col, text_col
    )
    return non_null.join(*join_args, "anti").union(deduplicated)


def _keep_max_row_per_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Materialize one row per id. Spark also applies this rank filter map-side, so hot ids are safe."""
    rank_col = f"place_{uuid.uuid4().hex}"
    id_window = Window.partitionBy(id_col).orderBy(
        F.desc(text_col), F.to_json(F.struct("*"))
    )
    ranked = docs.withColumn(rank_col, F.row_number().over(id_window))
    return materialize(ranked.filter(f"{rank_col} = 1").drop(rank_col))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes empty."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )


def select_texts_with_unique_ids(
    docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Deduplicate by id, then select ``doc_id`` and ``text``."""
    return select_id_and_text(
        deduplicate_by_id(docs, id_col, text_col), id_col, text_col
    )


def _fits_broadcast_limit(materialized: DataFrame, *variable_width_cols: str) -> bool:
    byte_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_cols
    ]
    estimated_bytes = (
        materialized.agg(
            F.sum(sum(byte_lengths, F.lit(_ROW_BYTES).cast("long")))
        ).first()[0]
        or 0
    )
    return estimated_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, *variable_width_cols: str) -> DataFrame:
    """Materialize one side of a join and broadcast it if it fits in ``MAX_BROADCAST_BYTES``.

    Larger inputs get a sort-merge join hint. ``variable_width_cols`` lists the string and binary
    columns to include in the size estimate.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if _fits_broadcast_limit(materialized, *variable_width_cols)
        else materialized.hint("merge")
    )


def _join_ids(docs: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to a set of ids, without shuffling the texts if the set can be broadcast.

    To keep the set small, integer ids are packed into a sparse bitmap of 64 consecutive ids per row.
    """
    is_integral = isinstance(ids.schema["doc_id"].dataType, IntegralType)

    def to_bitmap_position(doc_id: Column) -> tuple[Column, Column]:
        if not is_integral:
            return doc_id.cast("string"), F.lit(0)
        return F.shiftright(doc_id.cast("long"), 6), doc_id.cast("long").bitwiseAND(
            63
        ).cast("int")

    positions = ids.select(*to_bitmap_position(F.col("doc_id"))).toDF("cell", "bit")
    bitmasks = positions.groupBy("cell").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits")
    )
    bitmap = (
        broadcast_if_small(bitmasks)
        if is_integral
        else broadcast_if_small(bitmasks, "cell")
    )
    join_key, bit_index = to_bitmap_position(docs[id_col])
    return docs.join(
        bitmap,
        (join_key == bitmap["cell"]) & (F.bit_get(bitmap["bits"], bit_index) == 1),
        how,
    )


def semi_join_documents(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is in ``ids.doc_id``, with all their columns."""
    return _join_ids(docs, id_col, ids, "semi")


def anti_join_documents(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is not in ``ids.doc_id``, with all their columns."""
    return _join_ids(docs, id_col, ids, "anti")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Compute ``aggregates`` per ``key`` and add them to every row of the group.

    This is a skew-resistant alternative to a window over ``key``, which would send a large group
    to one task. The aggregates are combined map-side and joined back with a salt derived from
    ``salt_by``. They are replicated only for the salts that occur in each group, and adaptive
    query execution can split the join further. Null keys and groups that fail the aggregate
    condition ``having`` are dropped. ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )
    groups = salted.groupBy(key).agg(
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        (F.lit(True) if having is None else having).alias("_wanted"),
    )
    replicated = (
        groups.filter("_wanted")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))))
        .filter(F.bit_get("_salts", "_salt") == 1)
    )
    return salted.join(
        replicated.select(key, "_salt", *aggregates), [key, "_salt"]
    ).drop("_salt")


def join_wide_rows(
    narrow: DataFrame, wide: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join materialized ``narrow`` rows many-to-one to ``wide`` on the integer ``key``.

    Adaptive query execution detects skew from join input sizes, so it misses a hot key whose rows
    only become large in the join output. Keys with more than ``LANE_ROWS`` rows are therefore
    salted by ``salt_by``, and the wide row is replicated for each salt. The threshold grows with
    the table so that at most ``MAX_HOT_KEYS`` keys are salted, which makes them safe to broadcast.
    """
    rows_per_salt = max(LANE_ROWS, narrow.count() / MAX_HOT_KEYS)
    num_salts = F.ceil(F.count("*") / rows_per_salt).alias("_lanes")
    hot_keys = materialize(narrow.groupBy(key).agg(num_salts).filter("_lanes > 1"))
    if not (total_salts := hot_keys.agg(F.sum("_lanes")).first()[0]):
        return narrow.join(wide.hint("merge"), key)

    broadcast_keys = F.broadcast(hot_keys)
    join_keys = [key, "_lanes", "_lane"]
    salted = narrow.join(broadcast_keys, key).withColumn(
        "_lane", F.pmod(F.xxhash64(salt_by), "_lanes")
    )
    replicated = wide.join(broadcast_keys, key).withColumn(
        "_lane", F.explode(indices(F.col("_lanes")))
    )
    # Set the partition count explicitly, or AQE would coalesce the small salted partitions.
    num_partitions = min(
        total_salts, int(narrow.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    salted, replicated = (
        side.repartition(num_partitions, *join_keys) for side in (salted, replicated)
    )
    hot_joined = salted.join(replicated.hint("merge"), join_keys).drop(
        "_lanes", "_lane"
    )
    return (
        narrow.join(broadcast_keys, key, "anti")
        .join(wide.hint("merge"), key)
        .unionByName(hot_joined)
    )
