"""Helpers for shuffling many small entries to buckets, batched as one row per block and bucket."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def group_by_bucket(
    bucket_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by bucket, the non-empty bucket ids, and their bounds."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    return (
        order,
        bucket_ids[order[starts]].astype(np.int32),
        np.append(starts, len(order)),
    )


def flatten_list_column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()


def compress_entries(entries: np.ndarray, bounds: Iterable[int]) -> pa.Array:
    """Compress the entries between each pair of consecutive ``bounds`` into one binary value.

    Shuffle compression only exploits repeated sequences. Transposing the entries into byte planes
    and entropy-coding them saves about another third.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_planes = entries.view(np.uint8).reshape(len(entries), entries.itemsize).T
    return pa.array(
        [
            compress(byte_planes[:, start:end].tobytes())
            for start, end in pairwise(bounds)
        ],
        pa.binary(),
    )


def decompress_entries(
    column: pa.ChunkedArray, dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield the entries in each value of a column produced by ``compress_entries``."""
    for content in map(zstandard.ZstdDecompressor().decompress, column.to_pylist()):
        byte_planes = np.frombuffer(content, np.uint8).reshape(dtype.itemsize, -1)
        yield np.frombuffer(byte_planes.T.tobytes(), dtype)
