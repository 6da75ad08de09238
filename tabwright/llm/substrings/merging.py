"""Front-coded runs of sorted strings, and a loser tree for k-way merging them.

Both use longest common prefixes, or LCPs (Bingmann, Eberle and Sanders, 2017). A run omits the
prefix that each string shares with its predecessor, and the tree never compares that prefix again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_EXHAUSTED = (-1, b"")


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean matrix that selects the first ``lengths[i]`` cells of row ``i``."""
    return np.arange(width, dtype=np.int16) < lengths[:, None]


def build_sort_keys(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build sort keys for the strings in the zero-padded ``rows``, which may contain zero bytes."""
    length_bytes = lengths.astype(">u2").view(np.uint8).reshape(-1, 2)
    return np.hstack([rows, length_bytes]).view(f"S{rows.shape[1] + 2}").ravel()


def compute_lcp_array(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each string and its predecessor."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    min_lengths = np.minimum(lengths, np.roll(lengths, 1))
    return np.minimum(mismatches.argmax(axis=1), min_lengths).astype(np.int16)


class SortedRun(NamedTuple):
    """Front-coded sorted strings, with LCPs in ``shared`` and the remaining bytes in ``tails``."""

    shared: np.ndarray
    lengths: np.ndarray
    tails: bytes

    def strings(self) -> Iterator[tuple[int, bytes]]:
        """Decode the run, yielding ``(lcp, string)`` pairs in order."""
        string, offset = b"", 0
        for lcp, length in zip(self.shared.tolist(), self.lengths.tolist()):
            start, offset = offset, offset + length - lcp
            string = string[:lcp] + self.tails[start:offset]
            yield lcp, string


def compare_from(a: bytes, b: bytes, known: int) -> tuple[int, bool]:
    """Return the LCP of two strings whose first ``known`` bytes match, and whether ``b < a``."""
    end = min(len(a), len(b))
    left = int.from_bytes(a[known:end])
    right = int.from_bytes(b[known:end])
    if left == right:
        return end, len(b) < len(a)
    return end - ((left ^ right).bit_length() + 7) // 8, right < left


def merge_runs(runs: Sequence[SortedRun]) -> Iterator[tuple[int, int]]:
    """Merge ``runs``, yielding each string's run index and its LCP with the previous string.

    Each node of the loser tree stores the run that lost there and its LCP with the winning string.
    On the previous winner's path, all LCPs are relative to that winner, so the larger LCP wins
    without a string comparison. Only ties compare bytes, and only those after the common prefix.
    """
    num_runs = len(runs)
    iterators = [run.strings() for run in runs]
    heads = [b""] * num_runs
    losers = [-1] * num_runs
    loser_lcps = [0] * num_runs

    def advance(run: int) -> tuple[int, int]:
        lcp, heads[run] = next(iterators[run], _EXHAUSTED)
        node = num_runs + run
        while node := node >> 1:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run < 0:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node] = run, lcp
                run, lcp = other_run, other_lcp
            elif other_lcp == lcp >= 0:
                loser_lcps[node], other_is_smaller = compare_from(
                    heads[run], heads[other_run], lcp
                )
                if other_is_smaller:
                    losers[node], run = run, other_run
        return run, lcp

    winner, lcp = 0, -1
    for run in range(num_runs):
        winner, lcp = advance(run)
    while lcp >= 0:
        yield winner, lcp
        winner, lcp = advance(winner)
