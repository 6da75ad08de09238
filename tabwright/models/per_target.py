"""Multilabel and one-vs-rest classification with one binary learner per label or class."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.arrays import normalize
from tabwright.models.base import NO_FOLD, Learner, Model, Target
from tabwright.runtime import in_parallel


@dataclass(frozen=True)
class PerTargetModel:
    """One binary model per label or class."""

    target: Target
    models: list[Model]

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add each model's positive-class probability, normalized to sum to 1 if multiclass."""
        score_cols = [f"_target{i}" for i in range(len(self.models))]
        for name, model in zip(score_cols, self.models):
            df = model.predict(df, name)
        scores = F.array(*[F.col(name)[1] for name in score_cols])
        scores = normalize(scores) if self.target.kind == "classes" else scores
        return df.withColumn(output, scores).drop(*score_cols)


@dataclass(frozen=True)
class PerTargetLearner:
    """Fits one binary learner per label (multilabel) or per class (one-vs-rest)."""

    target: Target
    binary: Learner

    def fit(
        self, train: DataFrame, leave_out: Sequence[int] = (NO_FOLD,)
    ) -> PerTargetModel:
        """Fit the targets as concurrent Spark jobs."""

        def fit_target(i: int) -> Model:
            label = (
                F.col("label") == i
                if self.target.kind == "classes"
                else F.col("label")[i]
            )
            return self.binary.fit(
                train.withColumn("label", label.cast("int")), leave_out
            )

        models = in_parallel(train.sparkSession, fit_target, range(self.target.size))
        return PerTargetModel(self.target, models)
