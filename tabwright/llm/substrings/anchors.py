"""Suffix sampling for a sparse suffix array that still detects every repeated window.

The anchor of a window is its minimizer: the offset in its leading part whose 8-byte n-gram has the
lowest hash. It depends only on the window's content, so equal windows have their anchors at the
same offset, and the suffixes starting there share at least a fixed-length prefix, the seed.
Adjacent windows usually share an anchor; such a group of windows is called a stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tabwright.llm.blocks import sizes_to_offsets, mix64

# A stretch's first window starts ``lead`` bytes before its anchor, and its last window ends
# ``reach`` bytes after it. ``doc`` is a row index in the block, and ``anchor`` is an offset into
# the block's bytes.
STRETCH_DTYPE = np.dtype(
    [("doc", "i4"), ("anchor", "i8"), ("lead", "i2"), ("reach", "i2")]
)

_POSITION_BITS = 16
_POSITIONS = np.arange(1 << _POSITION_BITS, dtype=np.uint32)
# 2**64 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian integer."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes that are checked for duplicates."""

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 4096:
            raise ValueError(f"windows have from 8 to 4096 bytes, not {self.length}")

    @property
    def seed(self) -> int:
        """The seed length: the minimum number of bytes from a window's anchor to its end."""
        return max(8, 2 * self.length // 5)

    @property
    def choices(self) -> int:
        """The number of candidate anchor offsets in a window."""
        return self.length - self.seed + 1

    def stretches(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return stretches, in text order, covering each window within a document exactly once."""
        ngrams = _sliding_uint64_view(data)
        chunks = [np.empty(0, STRETCH_DTYPE)]
        num_windows = len(data) - self.length + 1
        step = len(_POSITIONS) - self.choices
        for start in range(0, num_windows, step):
            count = min(step, num_windows - start)
            anchors = self._leftmost_minima(
                ngrams[start : start + count + self.choices - 1]
            )
            first = np.append(0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1)
            anchor = anchors[first].astype(np.int64) + start
            doc = np.searchsorted(bounds, anchor, "right") - 1
            last = np.append(first[1:], count) - 1 + start
            last = np.minimum(last, bounds[doc + 1] - self.length)
            first = np.maximum(first + start, bounds[doc])
            fields = [doc, anchor, anchor - first, last + self.length - anchor]
            chunks.append(
                np.rec.fromarrays(
                    [field[first <= last] for field in fields], STRETCH_DTYPE
                )
            )
        return np.concatenate(chunks)

    def _leftmost_minima(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = ((ngrams * _GOLDEN_RATIO_64) >> (32 + _POSITION_BITS)).astype(
            np.uint32
        )
        keys = hashes << _POSITION_BITS | _POSITIONS[: len(ngrams)]
        covered = 1
        while covered < self.choices:
            shift = min(covered, self.choices - covered)
            keys = np.minimum(keys[:-shift], keys[shift:])
            covered = covered + shift
        return keys.astype(np.uint16)

    def singly(self, stretches: np.ndarray) -> np.ndarray:
        """Explode ``stretches`` into one stretch per window, anchored at the window's start."""
        counts = stretches["lead"] + stretches["reach"] - (self.length - 1)
        exploded = np.repeat(stretches, counts)
        window_idx = np.arange(len(exploded)) - np.repeat(
            sizes_to_offsets(counts)[:-1], counts
        )
        exploded["anchor"] += window_idx - exploded["lead"]
        exploded["lead"], exploded["reach"] = 0, self.length
        return exploded


def compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes (at least eight) at each offset in ``starts``.

    Fingerprints have 48 bits, so even in 100 TB only one seed in a hundred has a hash collision.
    """
    ngrams = _sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix64(hashes ^ ngrams[starts + offset])
    return (hashes >> 16).view(np.int64)
