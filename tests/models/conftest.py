"""Fixtures for model tests, whose training tables are built from NumPy arrays."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import to_sorted_pandas, to_matrix


@pytest.fixture
def predict():
    """Return a function that collects a model's predictions into a matrix ordered by ``id``."""
    return lambda model, df: to_matrix(
        to_sorted_pandas(model.predict(df), "id").prediction
    )


@pytest.fixture
def random():
    return np.random.default_rng(0)
