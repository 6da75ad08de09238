"""Prefiltering of anchored suffixes down to the candidates that need sorting.

A suffix with a unique seed shares no window with any other suffix. As in communication-efficient
string sorting (Bingmann, Sanders and Schimek, 2020), fingerprints are exchanged first, so the bytes
of such suffixes are never shuffled. A hash collision only causes a suffix to be shuffled
unnecessarily.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.blocks import (
    BATCH_BYTES,
    map_blocks,
    map_buckets,
    mix64,
    texts_to_buffer,
)
from tabwright.llm.substrings.anchors import (
    STRETCH_DTYPE,
    ByteWindows,
    compute_fingerprints,
)
from tabwright.llm.substrings.exchange import (
    group_by_bucket,
    compress_entries,
    decompress_entries,
    flatten_list_column,
)

MAX_HOT_SEEDS = 1 << 20
_SEED_ENTRY_DTYPE = np.dtype(
    [("seed", "i8"), ("uses", "i4"), ("doc_id", "i8"), ("stretch", "i8")]
)


def _pack_stretches(stretches: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    relative_anchors = stretches["anchor"] - bounds[stretches["doc"]]
    return (
        relative_anchors << 32
        | stretches["lead"].astype(np.int64) << 16
        | stretches["reach"]
    )


def unpack_stretches(block: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Unpack a block's ``stretches`` from ``find_repeated_seeds`` as ``STRETCH_DTYPE`` records."""
    packed = flatten_list_column(block, "stretches")
    doc = np.repeat(
        np.arange(block.num_rows), block["stretches"].value_lengths().to_numpy()
    )
    fields = [doc, (packed >> 32) + bounds[doc], packed >> 16 & 0xFFFF, packed & 0xFFFF]
    return np.asarray(np.rec.fromarrays(fields, STRETCH_DTYPE))


def find_repeated_seeds(
    corpus: DataFrame, windows: ByteWindows, num_buckets: int, hot_threshold: int
) -> DataFrame:
    """Return ``doc_id`` and packed ``stretch`` for each stretch whose seed occurs more than once.

    For a seed that occurs more than ``hot_threshold`` times, one row also has its fingerprint in
    ``seed`` and its total count in ``uses``.
    """

    def emit_seed_entries(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, bounds = texts_to_buffer(block["text"])
        stretches = windows.stretches(data, bounds)
        seeds = compute_fingerprints(data, stretches["anchor"], windows.seed)
        doc_ids = block["doc_id"].to_numpy()[stretches["doc"]]
        packed = _pack_stretches(stretches, bounds)
        _, first_idx, counts = np.unique(seeds, return_index=True, return_counts=True)
        block_counts = np.zeros(len(seeds), np.int32)
        block_counts[first_idx] = counts
        # Pre-aggregate: a seed's first entry carries its count for the whole block. The others are
        # known repeats, so they are salted across buckets to keep any seed from being a hot key.
        salt = mix64(mix64(doc_ids.view(np.uint64)) ^ packed.view(np.uint64)).view(
            np.int64
        )
        order, bucket_ids, bucket_bounds = group_by_bucket(
            np.where(block_counts > 0, seeds, salt) % num_buckets
        )
        entries = np.asarray(
            np.rec.fromarrays([seeds, block_counts, doc_ids, packed], _SEED_ENTRY_DTYPE)
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "entries": compress_entries(entries.take(order), bucket_bounds),
            }
        )

    def filter_repeated_seeds(bucket: pa.Table) -> pa.Table:
        entries = np.concatenate(
            [*decompress_entries(bucket["entries"], _SEED_ENTRY_DTYPE)]
        )
        seeds = entries["seed"].copy()
        block_counts = entries["uses"]
        codes = pa.array(seeds).dictionary_encode().indices.to_numpy()
        total_counts = np.bincount(codes, block_counts).astype(np.int64)[codes]
        null_mask = (block_counts == 0) | (total_counts <= hot_threshold)
        columns = {
            "doc_id": entries["doc_id"].copy(),
            "stretch": entries["stretch"].copy(),
            "seed": pa.array(seeds, mask=null_mask),
            "uses": pa.array(total_counts, mask=null_mask),
        }
        return pa.table(columns).filter((block_counts == 0) | (total_counts > 1))

    seed_entries = map_blocks(
        corpus, emit_seed_entries, "bucket int, entries binary", BATCH_BYTES
    )
    return map_buckets(
        seed_entries,
        num_buckets,
        filter_repeated_seeds,
        "doc_id long, stretch long, seed long, uses long",
    )


def collect_hot_seeds(candidates: DataFrame) -> np.ndarray:
    """Collect the ``MAX_HOT_SEEDS`` most frequent hot seeds from ``find_repeated_seeds``, sorted.

    The list only affects load balancing. A seed beyond the limit accounts for less than a millionth
    of all stretches and is sorted like any other.
    """
    hot_seeds = candidates.filter("seed IS NOT NULL").select("seed", "uses")
    top_seeds = hot_seeds.orderBy(F.desc("uses"), "seed").limit(MAX_HOT_SEEDS)
    return np.sort(top_seeds.toArrow()["seed"].to_numpy())
