"""Build stacking features from the out-of-fold predictions of any classifier."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.models.base import Learner
from tabwright.models.validation import folds_and_full, out_of_fold
from tabwright.operators.metrics import classification_metrics
from tabwright.operators.tables import union_all
from tabwright.runtime import materialize


@dataclass(frozen=True)
class BlendResult:
    """Log loss and accuracy per evaluated fold, and the predictions (``None`` if stopped early)."""

    losses: list[float]
    accuracies: list[float]
    predictions: DataFrame | None

    @property
    def mean_loss(self) -> float:
        """The unweighted mean log loss across folds."""
        return fmean(self.losses)

    @property
    def mean_accuracy(self) -> float:
        """The unweighted mean accuracy across folds."""
        return fmean(self.accuracies)


def stacking_feature(prediction: Column) -> Column:
    """Return class probabilities as features, keeping only the positive class if there are two."""
    return F.when(F.size(prediction) == 2, F.slice(prediction, 2, 1)).otherwise(
        prediction
    )


def blend_probabilities(
    classifier: Learner,
    df: DataFrame,
    num_folds: int,
    max_loss: float | None = None,
    min_accuracy: float | None = None,
) -> BlendResult:
    """Predict out-of-fold probabilities for rows with a ``fold``.

    Rows without a fold are scored by one model refitted on all folds. If ``max_loss`` or
    ``min_accuracy`` is set, the first fold is evaluated on its own, and the run stops early if
    that fold fails either threshold.
    """
    train = df.filter(F.col("fold").isNotNull())
    scoring_df = out_of_fold(df)

    def fit_predict(variants: list[int]) -> DataFrame:
        variant_df = scoring_df.filter(F.col("left_out").isin(variants))
        scored = classifier.fit(train, variants).predict(variant_df)
        return materialize(scored.drop("features", "left_out"))

    def evaluate(scored: DataFrame) -> BlendResult:
        held_out = scored.filter(F.col("fold").isNotNull())
        metrics = sorted(classification_metrics(held_out, ["fold"]).collect())
        return BlendResult(
            [m.log_loss for m in metrics], [m.accuracy for m in metrics], scored
        )

    variants = folds_and_full(num_folds)
    if max_loss is None and min_accuracy is None:
        return evaluate(fit_predict(variants))
    first_fold = evaluate(fit_predict(variants[:1]))
    loss_too_high = max_loss is not None and first_fold.mean_loss > max_loss
    accuracy_too_low = (
        min_accuracy is not None and first_fold.mean_accuracy < min_accuracy
    )
    if loss_too_high or accuracy_too_low:
        return BlendResult(first_fold.losses, first_fold.accuracies, None)
    return evaluate(union_all([first_fold.predictions, fit_predict(variants[1:])]))
