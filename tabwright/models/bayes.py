"""Bernoulli naive Bayes, fitted for all targets and folds in a single grouped aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.models.base import (
    NO_FOLD,
    LinearModel,
    Target,
    included,
    training_columns,
)


@dataclass(frozen=True)
class BernoulliNaiveBayes:
    """Naive Bayes on features binarized as ``value > 0``. Absent features also affect the score.

    Priors are unsmoothed class frequencies, so a class with no rows has probability exactly 0.
    """

    target: Target
    smoothing: float = 1.0

    def fit(
        self, train: DataFrame, leave_out: Sequence[int] = (NO_FOLD,)
    ) -> LinearModel:
        """Fit all variants. The posterior log odds are linear in the binarized features."""
        counts = self._counts(training_columns(train), leave_out)
        class_counts = counts[:, :-1]
        total_counts = counts[:, -1:]
        weights, intercepts = self._log_likelihood(class_counts)
        if self.target.kind == "classes":
            return LinearModel(
                tuple(leave_out), weights, intercepts, "softmax", binarize=True
            )
        negative_weights, negative_intercepts = self._log_likelihood(
            total_counts - class_counts
        )
        weights = weights - negative_weights
        intercepts = intercepts - negative_intercepts
        return LinearModel(
            tuple(leave_out), weights, intercepts, "sigmoid", binarize=True
        )

    def _counts(self, df: DataFrame, leave_out: Sequence[int]) -> np.ndarray:
        """Return the row count, then each feature's positive count, per ``[variant, group]``.

        There is one group per class or positive label, plus a final group containing all rows.
        """
        if self.target.kind == "classes":
            groups = F.array(F.col("label").cast("int"))
        else:
            groups = F.array_compact(
                F.transform("label", lambda flag, i: F.when(flag == 1, i))
            )
        binarized = F.transform("features", lambda value: (value > 0).cast("double"))
        totals = (
            df.select(
                "fold",
                groups.alias("groups"),
                F.array_prepend(binarized, 1.0).alias("ones"),
            )
            .withColumn("group", F.explode(F.array_append("groups", self.target.size)))
            .groupBy("fold", "group")
            .agg(Summarizer.sum(array_to_vector(F.col("ones"))))
            .collect()
        )
        if not totals:
            raise ValueError("naive Bayes needs at least one training row")
        folds, group_ids, sums = zip(*totals)
        return np.einsum(
            "vr,rg,rf->vgf",
            included(np.array(folds), leave_out),
            np.eye(self.target.size + 1)[list(group_ids)],
            np.array([vector.toArray() for vector in sums]).round(),
        )

    def _log_likelihood(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_counts = counts[..., :1]
        feature_counts = counts[..., 1:]
        log_denominator = np.log(row_counts + 2 * self.smoothing)
        log_present = np.log(feature_counts + self.smoothing) - log_denominator
        log_absent = (
            np.log(row_counts - feature_counts + self.smoothing) - log_denominator
        )
        with np.errstate(divide="ignore"):
            return log_present - log_absent, np.log(
                row_counts[..., 0]
            ) + log_absent.sum(axis=-1)
