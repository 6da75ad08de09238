"""Exact deduplication by content-defined chunking, using only DataFrame functions.

Each text is split at content-defined boundaries. Every distinct chunk gets an id that is verified
against its content, and each document is represented by its recipe: the ordered list of its chunk
ids. Equal recipes imply equal texts, even when hashes collide. Chunks are shuffled once, after
map-side deduplication; whole documents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.columns import ascii_lower, indices, bind_once
from tabwright.llm.relations import (
    broadcast_if_small,
    select_id_and_text,
    select_texts_with_unique_ids,
    deduplicate_by_id,
    with_group_aggregates,
    anti_join_documents,
)
from tabwright.runtime import materialize

# A segment is a sentence or a line, falling back to 256 characters if there is no delimiter.
_SEGMENT_PATTERN = r"[^.\n]{1,256}[.\n]{0,8}|[.\n]{1,8}"
MEAN_SEGMENTS = 16
MAX_SEGMENTS = 64


def content_defined_chunks(text: Column) -> Column:
    """Split text into chunks that concatenate back to the original. Empty text yields no chunks.

    A new chunk starts at each segment whose hash is a multiple of ``MEAN_SEGMENTS``, so an edit
    only affects nearby chunks. Each chunk has at most ``MAX_SEGMENTS`` segments.
    """

    def chunk_segments(segments: Column) -> Column:
        num_segments = F.size(segments)

        def is_boundary(i: Column) -> Column:
            return (
                (i == 0)
                | (i == num_segments)
                | (F.xxhash64(F.get(segments, i)) % MEAN_SEGMENTS == 0)
            )

        def split_range(start: Column, end: Column) -> Column:
            def build_chunk(chunk_start: Column) -> Column:
                segment_indices = F.sequence(
                    chunk_start, F.least(chunk_start + MAX_SEGMENTS, end) - 1
                )
                return F.concat_ws(
                    "", F.transform(segment_indices, lambda i: segments[i])
                )

            return F.transform(
                F.sequence(start, end - 1, F.lit(MAX_SEGMENTS)), build_chunk
            )

        def split_at_boundaries(bounds: Column) -> Column:
            range_indices = indices(F.size(bounds) - 1)
            return F.flatten(
                F.transform(
                    range_indices, lambda i: split_range(bounds[i], bounds[i + 1])
                )
            )

        return bind_once(
            F.filter(indices(num_segments + 1), is_boundary), split_at_boundaries
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 0), chunk_segments
    )


def build_chunk_recipes(corpus: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Compute each document's ``recipe`` and ``text_sha256`` from its ``doc_id`` and ``text``.

    A chunk id consists of the fingerprint and a ``variant``: the chunk's rank among the distinct
    chunks with that fingerprint. Only collisions (variant > 0) need a lookup; with 64 bits, 100 TB
    has a few hundred. Lowering ``fingerprint_bits`` causes more collisions but does not change
    which documents compare equal.
    """
    chunks = (
        corpus.withColumn("text_sha256", F.sha2("text", 256))
        .select(
            "doc_id",
            "text_sha256",
            F.posexplode_outer(content_defined_chunks(F.col("text"))).alias(
                "position", "chunk"
            ),
        )
        .withColumn(
            "fingerprint", F.shiftright(F.xxhash64("chunk"), 64 - fingerprint_bits)
        )
    )
    collisions = (
        chunks.groupBy("fingerprint")
        .agg(F.sort_array(F.collect_set("chunk")).alias("contents"))
        .select(F.posexplode("contents").alias("variant", "chunk"))
        .filter("variant > 0")
    )
    chunk_id = F.struct("fingerprint", F.coalesce("variant", F.lit(0)).alias("variant"))
    recipe_entry = F.when(
        F.col("chunk").isNotNull(), F.struct("position", chunk_id.alias("identifier"))
    )
    return (
        chunks.join(broadcast_if_small(collisions, "chunk"), "chunk", "left")
        .groupBy("doc_id", "text_sha256")
        .agg(F.sort_array(F.collect_list(recipe_entry))["identifier"].alias("recipe"))
    )


def _group_by_recipe(
    corpus: DataFrame, fold_case: bool, fingerprint_bits: int = 64
) -> DataFrame:
    if fold_case:
        corpus = corpus.withColumn("text", ascii_lower(F.col("text")))
    recipes = materialize(build_chunk_recipes(corpus, fingerprint_bits))
    aggregates = {"keep_id": F.max("doc_id"), "group_size": F.count("*")}
    return with_group_aggregates(recipes, "recipe", "doc_id", aggregates).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    fold_case: bool = True,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.
    With ``fold_case``, ASCII letters are lowercased before texts are compared and hashed.

    Null and empty texts form one group. Long texts are not truncated. Rows with a null id are
    dropped, and the rest are deduplicated by id (see ``deduplicate_by_id``). Other columns are
    ignored, and empty input gives an empty result.
    """
    return _group_by_recipe(
        select_texts_with_unique_ids(docs, id_col, text_col),
        fold_case,
        fingerprint_bits,
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    fold_case: bool = True,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    duplicate_groups = _group_by_recipe(
        select_id_and_text(docs, id_col, text_col), fold_case
    )
    return anti_join_documents(docs, id_col, duplicate_groups.filter(~F.col("kept")))
