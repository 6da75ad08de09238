"""Map and reduce sides of the suffix merge sort: building sorted runs, and merging a bucket.

Only suffixes with the same seed need to be compared, so they are partitioned into buckets by seed
fingerprint. A suffix is sorted up to the end of its stretch, and carries the stretch's bytes before
the anchor as its left context. A hot seed would skew its bucket, so each of its windows is instead
sorted as a separate suffix and partitioned by the fingerprint of the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tabwright.llm.blocks import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    mix64,
    texts_to_buffer,
)
from tabwright.llm.substrings.anchors import ByteWindows, compute_fingerprints
from tabwright.llm.substrings.exchange import (
    group_by_bucket,
    compress_entries,
    decompress_entries,
    flatten_list_column,
)
from tabwright.llm.substrings.merging import (
    SortedRun,
    compute_lcp_array,
    merge_runs,
    prefix_mask,
    build_sort_keys,
)
from tabwright.llm.substrings.seeds import unpack_stretches

# Each row is one front-coded run for one bucket. A ``settled`` row carries no text: it lists
# stretches already known to be duplicates within their block, and just passes through the bucket.
RUN_SCHEMA = (
    "bucket int, settled boolean, doc_ids array<long>, anchors array<int>, leads array<short>, "
    "reaches array<short>, shared array<short>, tails binary, contexts binary"
)
SPAN_SCHEMA = "doc_id long, start int, end int"
# Maximum number of suffix bytes sorted at once.
_RUN_BYTES = 8 << 20
_BYTE_DTYPE = np.dtype(np.uint8)


def _parts(stretches: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        stretches[start : start + chunk_size]
        for start in range(0, len(stretches), chunk_size)
    )


class BlockSorter:
    """Converts a block of documents and their candidate ``stretches`` into ``RUN_SCHEMA`` rows."""

    def __init__(
        self, block: pa.RecordBatch, windows: ByteWindows, buckets: int
    ) -> None:
        self.block = block.sort_by("doc_id")
        self.windows = windows
        self.buckets = buckets
        self.doc_ids = self.block["doc_id"].to_numpy()
        self.data, self.bounds = texts_to_buffer(self.block["text"])
        self.margin = 2 * windows.length
        self.padded = np.pad(self.data, self.margin)

    def runs(self, hot_seeds: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield all run rows for the block. ``hot_seeds`` must hold sorted seed fingerprints."""
        windows = self.windows
        chunk_size = _RUN_BYTES // self.windows.length
        for chunk in _parts(unpack_stretches(self.block, self.bounds), chunk_size):
            distinct, duplicates = self._first_and_later(chunk)
            yield self._settled(duplicates)
            seeds = compute_fingerprints(self.data, distinct["anchor"], windows.seed)
            is_hot = hot_seeds.searchsorted(seeds, "right") > hot_seeds.searchsorted(
                seeds
            )
            yield self._front_coded(distinct[~is_hot], seeds[~is_hot])
            for hot_chunk in _parts(distinct[is_hot], chunk_size // windows.choices):
                distinct_windows, duplicates = self._first_and_later(
                    windows.singly(hot_chunk)
                )
                yield self._settled(duplicates)
                window_fingerprints = compute_fingerprints(
                    self.data, distinct_windows["anchor"], windows.length
                )
                yield self._front_coded(distinct_windows, window_fingerprints)

    def _rows(self, starts: np.ndarray, width: int) -> np.ndarray:
        return sliding_window_view(self.padded, width)[starts + self.margin]

    def _first_and_later(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split stretches map-side into first occurrences, which need sorting, and duplicates."""
        width = self.windows.length + self.windows.choices - 1
        sizes = stretches["lead"] + stretches["reach"]
        rows = self._rows(stretches["anchor"] - stretches["lead"], width)
        strings = to_binary_array(
            rows[prefix_mask(sizes, width)], sizes_to_offsets(sizes)
        )
        is_duplicate = pd.Index(
            strings.dictionary_encode().indices.to_numpy()
        ).duplicated()
        return stretches[~is_duplicate], stretches[is_duplicate]

    def _places(self, stretches: np.ndarray, cuts: np.ndarray) -> dict[str, pa.Array]:
        columns = {
            "doc_ids": self.doc_ids[stretches["doc"]],
            "anchors": (stretches["anchor"] - self.bounds[stretches["doc"]]).astype(
                np.int32
            ),
            "leads": stretches["lead"].copy(),
            "reaches": stretches["reach"].copy(),
        }
        return {name: to_list_array(values, cuts) for name, values in columns.items()}

    def _settled(self, stretches: np.ndarray) -> pa.RecordBatch:
        salt = mix64(stretches["anchor"].astype(np.uint64)).view(np.int64)
        order, bucket_ids, bucket_bounds = group_by_bucket(salt % self.buckets)
        return pa.record_batch(
            {
                "bucket": bucket_ids,
                "settled": np.ones(len(bucket_ids), bool),
                **self._places(stretches[order], bucket_bounds),
                "shared": pa.nulls(len(bucket_ids), pa.list_(pa.int16())),
                "tails": pa.nulls(len(bucket_ids), pa.binary()),
                "contexts": pa.nulls(len(bucket_ids), pa.binary()),
            }
        )

    def _front_coded(
        self, stretches: np.ndarray, partition_keys: np.ndarray
    ) -> pa.RecordBatch:
        length = self.windows.length
        context_width = self.windows.choices
        suffixes = self._rows(stretches["anchor"], length) * prefix_mask(
            stretches["reach"], length
        )
        suffix_order = np.argsort(
            build_sort_keys(suffixes, stretches["reach"]), kind="stable"
        )
        order, bucket_ids, bucket_bounds = group_by_bucket(
            partition_keys[suffix_order] % self.buckets
        )
        stretches = stretches[suffix_order[order]]
        suffixes = suffixes[suffix_order[order]]
        lead = stretches["lead"]
        reach = stretches["reach"]
        lcp = compute_lcp_array(suffixes, reach)
        lcp[bucket_bounds[:-1]] = 0
        tails = suffixes[prefix_mask(reach, length) & ~prefix_mask(lcp, length)]
        reversed_contexts = self._rows(
            stretches["anchor"] - context_width, context_width
        )[:, ::-1]
        contexts = reversed_contexts[prefix_mask(lead, context_width)]
        return pa.record_batch(
            {
                "bucket": bucket_ids,
                "settled": np.zeros(len(bucket_ids), bool),
                **self._places(stretches, bucket_bounds),
                "shared": to_list_array(lcp, bucket_bounds),
                "tails": compress_entries(
                    tails, sizes_to_offsets(reach - lcp)[bucket_bounds]
                ),
                "contexts": compress_entries(
                    contexts, sizes_to_offsets(lead)[bucket_bounds]
                ),
            }
        )


def _build_span_table(
    rows: pa.Table, bytes_before: np.ndarray, bytes_after: np.ndarray
) -> pa.Table:
    anchors = flatten_list_column(rows, "anchors")
    span_columns = {"start": anchors - bytes_before, "end": anchors + bytes_after}
    return pa.table(
        {"doc_id": flatten_list_column(rows, "doc_ids"), **span_columns}
    ).filter(bytes_after > 0)


def _merge_suffix_runs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs in ``rows`` and return each suffix's rank and the merged LCP array."""
    columns = zip(
        rows["shared"],
        rows["reaches"],
        map(bytes, decompress_entries(rows["tails"], _BYTE_DTYPE)),
    )
    runs = [
        SortedRun(lcp.values.to_numpy(), lengths.values.to_numpy(), tails)
        for lcp, lengths, tails in columns
    ]
    merged = np.fromiter(merge_runs(runs), [("run", "i4"), ("shared", "i2")])
    return np.argsort(merged["run"], kind="stable"), merged["shared"].copy()


def _sort_by_left_context(
    rows: pa.Table, lead: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the left contexts, read backwards from the anchor, and return ranks and LCP array."""
    contexts = np.zeros((len(lead), width), np.uint8)
    context_bytes = b"".join(decompress_entries(rows["contexts"], _BYTE_DTYPE))
    contexts[prefix_mask(lead, width)] = np.frombuffer(context_bytes, np.uint8)
    order = np.argsort(build_sort_keys(contexts, lead), kind="stable")
    return np.argsort(order), compute_lcp_array(contexts[order], lead[order])


def repeats_in_bucket(bucket: pa.Table, windows: ByteWindows) -> pa.Table:
    """Merge a bucket's runs and return the windows that also occur earlier, as ``SPAN_SCHEMA``.

    Two windows that start ``offset`` bytes before their anchors are equal if and only if their
    suffixes share an LCP interval of ``length - offset`` and their contexts one of ``offset``.
    """
    duplicate_rows = bucket.filter(bucket["settled"])
    run_rows = bucket.filter(pc.invert(bucket["settled"]))
    lead = flatten_list_column(run_rows, "leads")
    reach = flatten_list_column(run_rows, "reaches")
    suffix_rank, suffix_lcp = _merge_suffix_runs(run_rows)
    context_rank, context_lcp = _sort_by_left_context(run_rows, lead, windows.choices)
    corpus_order = np.lexsort(
        [
            flatten_list_column(run_rows, "anchors"),
            flatten_list_column(run_rows, "doc_ids"),
        ]
    )
    max_offset = lead[corpus_order]
    min_offset = windows.length - reach[corpus_order]
    # All windows of a stretch overlap, so its duplicate windows form a single span.
    bytes_before = np.zeros_like(lead)
    bytes_after = np.zeros_like(lead)
    for offset in range(windows.choices):
        candidates = corpus_order[(min_offset <= offset) & (offset <= max_offset)]
        suffix_group = np.cumsum(suffix_lcp < windows.length - offset)[
            suffix_rank[candidates]
        ]
        context_group = np.cumsum(context_lcp < offset)[context_rank[candidates]]
        dup_idx = candidates[
            pd.Index(suffix_group * (len(lead) + 1) + context_group).duplicated()
        ]
        bytes_before[dup_idx], bytes_after[dup_idx] = offset, np.maximum(
            bytes_after[dup_idx], windows.length - offset
        )
    known_spans = _build_span_table(
        duplicate_rows,
        flatten_list_column(duplicate_rows, "leads"),
        flatten_list_column(duplicate_rows, "reaches"),
    )
    return pa.concat_tables(
        [known_spans, _build_span_table(run_rows, bytes_before, bytes_after)]
    )
