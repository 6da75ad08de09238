"""Word shingling and MinHash signatures using one-permutation hashing.

A single hash assigns each shingle to a bin, and each bin keeps its minimum hash (Li et al., 2012).
Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the value of the
first non-empty bin in its own random probe sequence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tabwright.llm.blocks import (
    TokenizedTexts,
    sizes_to_offsets,
    hash_strings,
    to_list_array,
    map_blocks,
    matrix_to_list_array,
    mix64,
)

_MAX_BAND_ROWS = 8
_MAX_BINS = 640


def _generate_odd_constants(*shape: int) -> np.ndarray:
    return mix64(np.arange(1, math.prod(shape) + 1, dtype=np.uint64)).reshape(shape) | 1


@lru_cache(maxsize=4)
def _build_probe_tables(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe sequence of each bin and the inverse lookup table.

    ``probe_order[b, step]`` is the bin that bin ``b`` probes at ``step``, and the inverse maps
    ``[probed_bin, b]`` to that step. Probing a bin twice has no effect, so each sequence is a
    permutation, starting at ``b``.
    """
    sort_keys = _generate_odd_constants(bins, bins)
    np.fill_diagonal(sort_keys, 0)
    probe_order = sort_keys.argsort(axis=1)
    return probe_order, np.ascontiguousarray(probe_order.argsort(axis=1).T, np.uint16)


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate similarity settings and the LSH banding derived from them.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``threshold``. The number of bands is chosen so that a pair exactly at the threshold
    has a false negative rate of about ``miss_rate``; the rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0.05 <= self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"a setting is out of range: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def banding(self) -> tuple[int, int]:
        """The number of bands and rows per band, using the widest bands that fit the signature."""
        for rows_per_band in range(_MAX_BAND_ROWS, 0, -1):
            band_miss_prob = max(1 - self.threshold**rows_per_band, self.miss_rate)
            bands = math.ceil(math.log(self.miss_rate) / math.log(band_miss_prob))
            if bands * rows_per_band <= _MAX_BINS:
                break
        return bands, rows_per_band

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text.

        A text with fewer than ``shingle_words`` words yields a single shingle of all its words.
        A text with no words yields none.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        num_positions = len(words.codes) + len(texts) * padding
        padded = np.zeros(num_positions + padding, np.uint64)
        word_positions = np.arange(len(words.codes)) + words.owners() * padding
        padded[word_positions] = hash_strings(words.vocabulary)[words.codes]
        factors = _generate_odd_constants(self.shingle_words)
        shingles = mix64(
            sum(
                padded[i : i + num_positions] * factor
                for i, factor in enumerate(factors)
            )
        )
        n_words = np.diff(words.bounds)
        starts = words.bounds[:-1] + np.arange(len(texts)) * padding
        ends = starts + np.maximum(n_words - padding, np.minimum(n_words, 1))
        sorted_hashes = (
            np.sort(shingles[start:end]) for start, end in zip(starts, ends)
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_hashes
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one densified signature row per shingle set, all zeros for an empty set."""
        bins = math.prod(self.banding)
        (probe_order, probe_step), bin_ids = _build_probe_tables(bins), np.arange(bins)
        bin_edges = bin_ids.astype(np.uint64) * np.uint64((2**64 - 1) // bins)
        signatures = np.zeros((len(shingle_sets), bins), np.uint64)
        for signature, shingles in zip(signatures, shingle_sets):
            if len(shingles):
                bin_starts = shingles.searchsorted(bin_edges)
                is_filled = bin_starts < np.append(bin_starts[1:], len(shingles))
                signature[:] = shingles[
                    bin_starts[probe_order[bin_ids, probe_step[is_filled].min(axis=0)]]
                ]
        return signatures

    def sketches(self, corpus: DataFrame) -> DataFrame:
        """Return each document's ``n_shingles``, 128-bit ``set_digest`` and bucket per band."""
        bands, rows_per_band = self.banding

        def compute_sketches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            shingle_sets = self.shingle_sets(batch["text"])
            banded = self.signatures(shingle_sets).reshape(
                -1, bands, rows_per_band
            ) * _generate_odd_constants(bands, rows_per_band)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "set_digest": pa.array(
                        map(xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": matrix_to_list_array(banded.sum(axis=2).view(np.int64)),
                }
            )

        schema = "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
        return map_blocks(corpus, compute_sketches, schema)

    def full_sets(self, corpus: DataFrame) -> DataFrame:
        """Return each document's full set of ``shingles``."""

        def compute_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            shingle_sets = self.shingle_sets(batch["text"])
            values = np.concatenate(shingle_sets).view(np.int64)
            offsets = sizes_to_offsets([*map(len, shingle_sets)])
            yield pa.record_batch(
                [batch["doc_id"], to_list_array(values, offsets)], column_names
            )

        column_names = ["doc_id", "shingles"]
        return map_blocks(corpus, compute_shingles, "doc_id long, shingles array<long>")
