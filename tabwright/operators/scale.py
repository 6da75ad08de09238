"""Feature scaling that is fitted on training data and can be applied to any dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabwright.functions.vectors import map_vectors
from tabwright.operators.tables import melt


def _summarize_vectors(train_df: DataFrame, column: str, *metrics: str) -> Row:
    summary = Summarizer.metrics(*metrics).summary(array_to_vector(F.col(column)))
    return train_df.select(summary).first()[0]


@dataclass(frozen=True)
class Scaler:
    """Scales each element of a vector to ``(value - center) / divisor``."""

    center: np.ndarray
    divisor: np.ndarray

    @classmethod
    def min_max(cls, train_df: DataFrame, column: str = "features") -> Scaler:
        """Fit a min-max scaler to [0, 1], without clipping. Constant features map to 0."""
        low, high = (
            vector.toArray()
            for vector in _summarize_vectors(train_df, column, "min", "max")
        )
        return cls(low, np.where(high > low, high - low, np.inf))

    @classmethod
    def standard(cls, train_df: DataFrame, column: str = "features") -> Scaler:
        """Fit a scaler to mean 0 and population variance 1. Constant features are only centred."""
        count, *vectors = _summarize_vectors(
            train_df, column, "count", "min", "max", "mean", "variance"
        )
        low, high, mean, variance = (vector.toArray() for vector in vectors)
        stddev = np.sqrt(variance * (count - 1) / count)
        return cls(np.where(high > low, mean, low), np.where(high > low, stddev, 1.0))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Scale the rows of a matrix. Adding 0.0 normalizes -0.0 to 0.0."""
        return (vectors - self.center) / self.divisor + 0.0

    def transform(self, column: Column | str = "features") -> Column:
        """Return a column of scaled vectors."""
        return map_vectors(self, column)


def find_right_skewed_columns(
    df: DataFrame, columns: Sequence[str], is_training: Column, threshold: float
) -> list[str]:
    """Return the columns whose population skewness on the training rows exceeds ``threshold``.

    These are candidates for ``log1p``, so columns with a value of -1 or less anywhere in ``df``
    are excluded: the transform is undefined there.
    """
    long_df = melt(
        df.withColumn("_training", is_training), columns, "double", ["_training"]
    )
    skewness = F.skewness(F.when(F.col("_training"), F.col("value")))
    eligibility_df = long_df.groupBy("column_name").agg(
        (skewness > threshold) & (F.min("value") > -1)
    )
    return list(filter(dict(eligibility_df.collect()).get, columns))


def log1p_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` with ``ln(1 + value)``."""
    return df.withColumns({name: F.log1p(name) for name in columns})
