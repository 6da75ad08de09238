from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm.packing import VectorBestFit
from tabwright.llm.tokens import DEFAULT_TOKENIZER, WordwiseEncoder

FRAGMENTS = [
    *"aZ9.,!'s<|é€字😀 \n\t\r\0\x1c\x85\xa0 　",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def load(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return WordwiseEncoder(load(request.param))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def reference_best_fit(lengths, packer):
    capacity, weights, residuals = packer.capacity, np.array(packer.weights), []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        costs = {
            i: (
                weights @ ((residual - demand) / capacity) ** 2
                if packer.rule == "norm"
                else -weights @ (residual * demand / capacity**2)
            )
            for i, residual in enumerate(residuals)
            if (residual >= demand).all()
        }
        best_bin = min(costs, key=costs.get, default=len(residuals))
        residuals += [capacity.copy()] * (not costs)
        yield best_bin, capacity[0] - residuals[best_bin][0]
        residuals[best_bin] -= demand


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_matches_reference_best_fit_and_respects_capacities(random, rule):
    packer = VectorBestFit(
        100, 4, max_attention=4200, weights=(1.0, 0.31, 0.57), rule=rule
    )
    lengths = np.sort(random.integers(1, 65, 400))[::-1]
    sequence_ids, offsets = packer.place(lengths)
    assert list(zip(sequence_ids, offsets)) == list(reference_best_fit(lengths, packer))
    max_usage = [
        np.bincount(sequence_ids, demands).max()
        for demands in (lengths, None, lengths**2)
    ]
    assert (
        (max_usage <= packer.capacity).all()
        and max_usage[1] == 4
        and max_usage[2] > 4100
    )
    with pytest.raises(ValueError, match="exceeds 64"):
        packer.place(np.array([65]))
