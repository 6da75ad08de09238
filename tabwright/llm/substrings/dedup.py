"""Exact substring deduplication job.

1. ``anchors`` samples about one suffix in thirty, without missing any repeated window.
2. ``seeds`` filters out the suffixes whose seed is unique.
3. ``sorting`` sorts the rest into front-coded runs, which are shuffled to their buckets.
4. ``merging`` merges each bucket's runs, and duplicates are found from the LCP array.

Hashes are only used to sample and partition suffixes. Windows are compared on their actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.blocks import (
    BATCH_BYTES,
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    map_blocks,
    map_buckets,
    texts_to_buffer,
)
from tabwright.llm.relations import select_texts_with_unique_ids
from tabwright.llm.substrings.anchors import ByteWindows
from tabwright.llm.substrings.seeds import collect_hot_seeds, find_repeated_seeds
from tabwright.llm.substrings.sorting import (
    RUN_SCHEMA,
    SPAN_SCHEMA,
    BlockSorter,
    repeats_in_bucket,
)
from tabwright.runtime import core_count, materialize, spread

BUCKET_BYTES = 8 << 20
HOT_SEED_THRESHOLD = 2048
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
)


def _compute_num_buckets(corpus: DataFrame, bucket_bytes: int) -> int:
    """Return a bucket count that bounds the bucket size and divides evenly across tasks."""
    spark = corpus.sparkSession
    total_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_buckets = max(math.ceil(total_bytes / bucket_bytes), core_count(spark))
    num_tasks = min(min_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return math.ceil(min_buckets / num_tasks) * num_tasks


def _find_repeated_spans(
    corpus: DataFrame, windows: ByteWindows, num_buckets: int, hot_threshold: int
) -> DataFrame:
    candidates = materialize(
        find_repeated_seeds(
            spread(corpus, "doc_id"), windows, num_buckets, hot_threshold
        )
    )
    hot_seeds = corpus.sparkSession.sparkContext.broadcast(
        collect_hot_seeds(candidates)
    )
    doc_stretches = candidates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("stretch")).alias("stretches")
    )
    runs = map_blocks(
        corpus.join(doc_stretches.hint("merge"), "doc_id"),
        lambda block: BlockSorter(block, windows, num_buckets).runs(hot_seeds.value),
        RUN_SCHEMA,
        2 * BATCH_BYTES,
    )
    return map_buckets(
        runs, num_buckets, partial(repeats_in_bucket, windows=windows), SPAN_SCHEMA
    )


def _remove_spans(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Merge each document's ``spans`` (sorted, packed integers) and remove them from ``text``."""
    data, bounds = texts_to_buffer(block["text"])
    counts = block["spans"].value_lengths().fill_null(0).to_numpy()
    doc = np.repeat(np.arange(block.num_rows), counts)
    starts, ends = np.divmod(block["spans"].flatten().to_numpy(), 1 << 32) + bounds[doc]
    ends = np.maximum.accumulate(ends)
    is_new_span = np.diff(doc, prepend=-1) > 0
    is_new_span[1:] |= starts[1:] > ends[:-1]
    doc, starts, ends = (
        doc[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )

    segment_bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds))
    ]
    span_bounds = np.searchsorted(doc, np.arange(block.num_rows + 1))
    relative_offsets = [
        (offsets - bounds[doc]).astype(np.int32) for offsets in (starts, ends)
    ]
    yield pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(bounds),
            "spans": to_list_array(
                pa.StructArray.from_arrays(relative_offsets, ["start", "end"]),
                span_bounds,
            ),
            "kept": to_binary_array(
                retained_bytes, bounds - sizes_to_offsets(ends - starts)[span_bounds]
            ),
        }
    )


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    crowd: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Occurrences may overlap but never cross documents, and all are matched against the original
    input. Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans``,
    and the ``kept`` UTF-8 bytes, which are binary because a span can split a multi-byte character.

    The sort uses one bucket per ``bucket_bytes`` of text. ``crowd`` is the hot seed threshold: a
    seed that occurs more often is distributed across all buckets to avoid skew. Neither setting
    affects the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts
    are searched in full. Rows with a null id are dropped, and the rest are deduplicated by id (see
    ``deduplicate_by_id``). Other columns are ignored, and empty input produces an empty result.
    """
    windows = ByteWindows(min_bytes)
    corpus = select_texts_with_unique_ids(docs, id_col, text_col)
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans = (
        _find_repeated_spans(
            corpus, windows, _compute_num_buckets(corpus, bucket_bytes), crowd
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(packed_span)).alias("spans"))
    )
    # This join and the one that feeds the sort reuse the same shuffle of the texts.
    return map_blocks(
        corpus.join(spans.hint("merge"), "doc_id", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )
