"""Forecast the next term of integer sequences using a cascade of simple rules.

Every sequence is fitted at the same x positions, so each ridge fit is a fixed linear combination
of its last terms. The weights are solved once, and forecasting is a projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions import integers
from tabwright.functions.arrays import (
    array_sum,
    array_literal,
    adjacent_differences,
    dot,
    take_last,
)

EMPTY_HISTORY_PREDICTION = "1"


@dataclass(frozen=True)
class ForecastConfig:
    """Settings for the cascade, which tries the mode, then a polynomial trend, then ``fallback``.

    The last ``window`` terms are fitted starting at x = ``first_x``. By default, differences are
    fitted newest first and forecasts are truncated toward zero; ``chronological`` and ``rounded``
    override this. With ``exact_repeats``, a constant window predicts its term exactly, at any size.
    """

    window: int
    first_x: int
    min_r2: float
    fallback: Literal["geometric", "difference"]
    degree: int = 2
    penalty: float = 1e-5
    mode_share: float = 0.1
    chronological: bool = False
    rounded: bool = False
    exact_repeats: bool = False


def ridge_smoother(
    first_x: int, num_points: int, degree: int, penalty: float
) -> np.ndarray:
    """Return the matrix that maps observations to fitted values, plus a final forecast row."""
    x = np.arange(first_x, first_x + num_points + 1, dtype=float)
    powers = x[:, None] ** np.arange(1, degree + 1)
    centred = powers - powers[:num_points].mean(axis=0)
    design = centred[:num_points]
    slopes = np.linalg.solve(design.T @ design + penalty * np.eye(degree), design.T)
    return centred @ slopes + 1 / num_points


def _r2(values: Column, smoother: np.ndarray) -> Column:
    num_points = smoother.shape[1]

    def sum_of_squares(matrix: np.ndarray) -> Column:
        return array_sum(
            F.transform(array_literal(matrix), lambda row: dot(values, row) ** 2)
        )

    residual_ss = sum_of_squares(np.eye(num_points) - smoother[:num_points])
    return 1 - F.try_divide(
        residual_ss, sum_of_squares(np.eye(num_points) - 1 / num_points)
    )


def _to_integer(value: Column, config: ForecastConfig) -> Column:
    return integers.truncate_to_long(F.rint(value) if config.rounded else value)


def _forecast_struct(
    method: str, prediction: Column, estimate: Column | None = None
) -> Column:
    return F.struct(
        F.lit(method).alias("method"),
        (F.lit(None) if estimate is None else estimate)
        .cast("double")
        .alias("estimate"),
        prediction.cast("string").alias("prediction"),
    )


def _geometric_forecast(window: Column, config: ForecastConfig) -> Column:
    """Extrapolate a log-linear fit. Return null unless all terms are nonzero with the same sign."""
    sign = integers.sign(F.get(window, 0))
    weights = ridge_smoother(config.first_x, config.window, 1, config.penalty)[-1]
    exponent = dot(F.transform(window, integers.log2_magnitude), array_literal(weights))
    estimate = sign * F.pow(2.0, exponent)
    same_sign = F.forall(window, lambda term: integers.sign(term) * sign == 1)
    return F.when(
        same_sign,
        _forecast_struct("geometric", _to_integer(estimate, config), estimate),
    )


def _difference_forecast(
    last_term: Column, offsets: Column, config: ForecastConfig
) -> Column:
    """Extrapolate a linear fit of the first differences and add the result to the last term."""
    diffs = (
        adjacent_differences(offsets)
        if config.chronological
        else F.reverse(adjacent_differences(offsets))
    )
    next_diff = dot(
        diffs,
        array_literal(ridge_smoother(0, config.window - 1, 1, config.penalty)[-1]),
    )
    prediction = integers.add_long(last_term, _to_integer(next_diff, config))
    return _forecast_struct(
        "difference", prediction, last_term.cast("double") + next_diff
    )


def with_mode(df: DataFrame, history_col: str) -> DataFrame:
    """Add ``mode_term``, the most frequent term (the smallest on ties), and ``mode_count``."""
    mode_df = df.withColumn("_mode", integers.mode(F.col(history_col)))
    columns = {"mode_term": F.col("_mode.value"), "mode_count": F.col("_mode.count")}
    return mode_df.withColumns(columns).drop("_mode")


def forecast_next(
    df: DataFrame, history_col: str, config: ForecastConfig, output_col: str
) -> DataFrame:
    """Add ``output_col``, a struct of ``method``, ``estimate``, ``prediction`` and ``r2``.

    ``history_col`` holds integers as strings, and ``df`` must have the columns from ``with_mode``.
    ``estimate`` is null if no fit is used, and ``prediction`` is null if a fitted value overflows
    64 bits. Terms are fitted as exact offsets from the last term, which preserves precision for
    large terms with small differences.
    """
    terms = F.col(history_col)
    window = F.col("_window")
    offsets = F.col("_offsets")
    last_term = F.get(window, config.window - 1)
    smoother = ridge_smoother(
        config.first_x, config.window, config.degree, config.penalty
    )
    is_repetitive = F.try_divide("mode_count", F.size(terms)) > config.mode_share
    is_constant = F.col("_span") == 0
    r2 = F.when(is_constant, 1.0).otherwise(
        F.nanvl(_r2(F.col("_unit"), smoother), F.lit(None))
    )
    prepared = (
        df.withColumn(
            "_window", F.when(~is_repetitive, take_last(terms, config.window))
        )
        .withColumn(
            "_offsets",
            F.transform(window, lambda term: integers.difference(term, last_term)),
        )
        .withColumn("_span", F.array_max(offsets) - F.array_min(offsets))
        .withColumn(
            "_unit", F.transform(offsets, lambda offset: F.try_divide(offset, "_span"))
        )
        .withColumn("_r2", r2)
    )

    trend = last_term.cast("double") + dot(offsets, array_literal(smoother[-1]))
    integer_trend = _to_integer(trend, config).cast("string")
    trend_prediction = F.when(is_constant & config.exact_repeats, last_term).otherwise(
        integer_trend
    )
    mode_forecast = _forecast_struct("mode", F.col("mode_term"))
    if config.fallback == "geometric":
        fallback = F.coalesce(_geometric_forecast(window, config), mode_forecast)
    else:
        fallback = _difference_forecast(last_term, offsets, config)
    forecast = (
        F.when(
            F.size(terms) == 0,
            _forecast_struct("empty", F.lit(EMPTY_HISTORY_PREDICTION)),
        )
        .when(F.size(terms) == 1, _forecast_struct("single", F.col("mode_term")))
        .when(window.isNull(), mode_forecast)
        .when(
            F.col("_r2") > config.min_r2,
            _forecast_struct("polynomial", trend_prediction, trend),
        )
        .otherwise(fallback)
    )
    return (
        prepared.withColumn(output_col, forecast)
        .withColumn(output_col, F.col(output_col).withField("r2", F.col("_r2")))
        .drop("_window", "_offsets", "_span", "_unit", "_r2")
    )
