"""Quantile binning, which lets tree learners aggregate histograms instead of sorting rows."""

from __future__ import annotations

from functools import partial

import numpy as np

from tabwright.models.blocks import Blocks
from tabwright.operators.matrices import Batch

MAX_BINS = 255
_SKETCH_LEVELS = np.linspace(0, 1, 1024)

_QuantileSketch = tuple[int, np.ndarray]


def _build_sketch(block: Batch) -> _QuantileSketch:
    """Return the row count and each feature's evenly spaced quantiles, from minimum to maximum."""
    sorted_values = np.sort(block["features"].T, axis=1)
    num_rows = sorted_values.shape[1]
    return (
        num_rows,
        sorted_values[:, np.rint(_SKETCH_LEVELS * (num_rows - 1)).astype(int)],
    )


def _merge_sketches(left: _QuantileSketch, right: _QuantileSketch) -> _QuantileSketch:
    points = np.hstack([left[1], right[1]])
    order = np.argsort(points, axis=1, kind="stable")
    ranks = np.repeat([left[0], right[0]], len(_SKETCH_LEVELS))[order].cumsum(axis=1)
    indices = np.array(
        [np.searchsorted(rank, _SKETCH_LEVELS * rank[-1]) for rank in ranks]
    )
    return left[0] + right[0], np.take_along_axis(
        points, np.take_along_axis(order, indices, 1), 1
    )


def _cuts(quantiles: np.ndarray, num_bins: int) -> np.ndarray:
    values = np.unique(quantiles)
    lower_idx = np.arange(len(values) - 1)
    if len(values) > num_bins:
        boundaries = quantiles[np.arange(1, num_bins) * len(quantiles) // num_bins]
        lower_idx = np.unique(
            np.minimum(np.searchsorted(values, boundaries), len(values) - 2)
        )
    midpoints = values[lower_idx] / 2 + values[lower_idx + 1] / 2
    return np.where(midpoints < values[lower_idx + 1], midpoints, values[lower_idx])


def to_bins(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Map each value to its bin index: the number of its feature's cut points that it exceeds."""
    columns = features.T.astype(np.float32)
    return np.column_stack(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(cuts, columns)]
    )


def _bin_block(block: Batch, cuts: list[np.ndarray]) -> Batch:
    return {**block, "features": to_bins(block["features"], cuts)}


def bin_features(blocks: Blocks, num_bins: int) -> list[np.ndarray]:
    """Replace the features in ``blocks`` with uint8 bins and return each feature's cut points."""
    if not 2 <= num_bins <= MAX_BINS:
        raise ValueError(f"bins must be between 2 and {MAX_BINS}, not {num_bins}")
    _, quantiles = blocks.aggregate(_build_sketch, _merge_sketches)
    cuts = [_cuts(feature_quantiles, num_bins) for feature_quantiles in quantiles]
    blocks.update(partial(_bin_block, cuts=cuts))
    return cuts
