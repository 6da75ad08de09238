from __future__ import annotations

from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm.substrings import merging
from tabwright.llm.substrings.anchors import ByteWindows

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


def brute_force(texts, window_size):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = True
            seen.add(window)
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (
                doc_id,
                len(data),
                [(span[0], span[-1] + 1) for span in spans],
                deduplicated,
            )
        )
    return results


def front_coded(strings):
    lcps = [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]
    suffixes = b"".join(string[lcp:] for string, lcp in zip(strings, lcps))
    return merging.SortedRun(np.array(lcps), np.array([*map(len, strings)]), suffixes)


@given(st.lists(st.lists(BYTE_STRINGS).map(sorted)))
def test_loser_tree_returns_sorted_order_and_lcp_array(runs):
    iterators = [iter(run) for run in runs]
    merged = [
        (next(iterators[run_index]), lcp)
        for run_index, lcp in merging.merge_runs([*map(front_coded, runs)])
    ]
    expected = sorted(string for run in runs for string in run)
    assert merged == list(zip(expected, front_coded(expected).shared))


def test_loser_tree_skips_known_common_prefixes(monkeypatch, random):
    strings = [
        b"a" * 90 + bytes(random.integers(0, 3, 10).tolist()) for _ in range(800)
    ]
    runs = [front_coded(sorted(strings[i::8])) for i in range(8)]
    match_lengths = []
    compare_from = merging.compare_from

    def spy_compare_from(a, b, known_lcp):
        lcp, smaller = compare_from(a, b, known_lcp)
        match_lengths.append(lcp - known_lcp)
        return lcp, smaller

    monkeypatch.setattr(merging, "compare_from", spy_compare_from)
    lcp_increase = sum(lcp for _, lcp in merging.merge_runs(runs)) - sum(
        run.shared.sum() for run in runs
    )
    assert sum(match_lengths) == lcp_increase


def test_spans_cover_each_window_once_and_are_sparse(random):
    data = random.integers(0, 256, 200_000, np.uint8)
    offsets = np.array([0, 99, 99, 199, 200_000])
    spans = ByteWindows(100).stretches(data, offsets)
    assert ByteWindows(100).singly(spans)["anchor"].tolist() == [
        99,
        *range(199, 199_901),
    ]
    assert len(spans) < len(data) / 25
