"""Pairwise Pearson correlations between columns with missing values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.impute import column_means
from tabwright.operators.matrices import Batch, aggregate
from tabwright.runtime import small_table

_TIE_DECIMALS = 12
_PairSums = tuple[np.ndarray, np.ndarray]


def _compute_pair_sums(batch: Batch, means: np.ndarray) -> _PairSums:
    """Compute sums and extrema; entry ``[i, j]`` covers column i where column j is also present."""
    values = batch["values"]
    is_valid = ~np.isnan(values)
    present = is_valid.astype(float)
    centred = np.where(is_valid, values - means, 0)
    sums = [
        present.T @ present,
        centred.T @ present,
        (centred**2).T @ present,
        centred.T @ centred,
    ]
    signed = np.stack([values, -values])
    extrema = [
        np.fmax.reduce(signed[:, mask], axis=1, initial=-np.inf) for mask in is_valid.T
    ]
    return np.stack(sums), np.stack(extrema, axis=2)


def _merge_pair_sums(left: _PairSums, right: _PairSums) -> _PairSums:
    return left[0] + right[0], np.maximum(left[1], right[1])


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each ordered column pair over rows where both are present.

    ``pairs`` counts those rows, and ``correlation`` is null if either column is constant over
    them. ``place`` ranks each ``target``'s features by descending absolute correlation.
    """
    means = np.array(list(column_means(df, columns).values()))
    values_sql = ", ".join(
        f"coalesce(double(`{name}`), double('NaN'))" for name in columns
    )
    vectors = df.selectExpr(f"array({values_sql}) AS values")
    totals = aggregate(
        vectors, partial(_compute_pair_sums, means=means), _merge_pair_sums
    )
    (counts, sums, squares, products), (maxima, negated_minima) = (
        totals or _compute_pair_sums({"values": np.empty((0, len(columns)))}, means)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        norms = np.sqrt(squares - sums**2 / counts)
        pearson = np.clip(
            (products - sums * sums.T / counts) / (norms * norms.T), -1, 1
        )
    has_variance = maxima > -negated_minima
    is_defined = has_variance & has_variance.T
    rows = [
        (
            columns[i],
            columns[j],
            int(counts[i, j]),
            pearson[i, j] if is_defined[i, j] else None,
        )
        for i, j in permutations(range(len(columns)), 2)
    ]
    corr_df = small_table(
        df.sparkSession,
        rows,
        "target string, feature string, pairs bigint, correlation double",
    )
    abs_corr_desc = F.round(F.abs("correlation"), _TIE_DECIMALS).desc_nulls_last()
    rank_window = Window.partitionBy("target").orderBy(abs_corr_desc, "feature")
    return corr_df.withColumn("place", F.row_number().over(rank_window))
