"""Fixtures for building small corpora. All text in these tests is synthetic."""

from __future__ import annotations

import numpy as np
import pytest


@pytest.fixture
def random():
    return np.random.default_rng(0)


@pytest.fixture
def words(random):
    """Return a function that generates random words, unique with high probability."""
    return lambda count: [f"w{number}" for number in random.integers(0, 10**9, count)]
