"""Binary logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from tabwright.models.base import (
    NO_FOLD,
    NUMBER,
    LinearModel,
    included,
    sigmoid,
    training_columns,
)
from tabwright.models.mllib import SparkLearner
from tabwright.operators.matrices import Batch, add_each, aggregate

NEWTON_STEPS = 2
_MLLIB_PARAMS = {"standardization": False, "maxIter": 500, "tol": 1e-10}


def _gradients_and_hessians(
    coefficients: np.ndarray, leave_out: Sequence[int], batch: Batch
) -> tuple[np.ndarray, np.ndarray]:
    design = np.column_stack([batch["features"], np.ones(len(batch["label"]))])
    probs = sigmoid(coefficients @ design.T)
    train_mask = included(batch["fold"], leave_out)
    hessians = [
        design.T * curvature @ design for curvature in train_mask * probs * (1 - probs)
    ]
    return train_mask * (probs - batch["label"]) @ design, np.array(hessians)


@dataclass(frozen=True)
class LogisticLearner:
    """L2-regularized logistic regression on unstandardized features.

    Minimizes ``cost`` times the summed log loss plus half the squared L2 norm of the weights.
    """

    cost: float

    def fit(
        self, train: DataFrame, leave_out: Sequence[int] = (NO_FOLD,)
    ) -> LinearModel:
        """Fit with MLlib, then refine the coefficients with Newton steps.

        MLlib stops when the loss stops changing, at which point the sixth digit of a probability
        still depends on row order. A variant trained on a single class keeps an infinite intercept.
        """
        # Don't declare the classes: given two classes, MLlib treats all-zero labels as all ones.
        learner = SparkLearner(
            NUMBER, LogisticRegression, _MLLIB_PARAMS, penalty=1 / self.cost
        )
        models = learner.fit(train, leave_out).variants.values()
        coefficients = np.array(
            [[*model.coefficients, model.intercept] for model in models]
        )
        penalty = np.diag([1 / self.cost] * (coefficients.shape[1] - 1) + [0])
        is_finite = np.isfinite(coefficients[:, -1])
        for _ in range(NEWTON_STEPS if is_finite.any() else 0):
            current = coefficients[is_finite]
            derivative_fn = partial(
                _gradients_and_hessians, current, np.compress(is_finite, leave_out)
            )
            gradients, hessians = aggregate(
                training_columns(train), derivative_fn, add_each
            )
            steps = np.linalg.solve(
                hessians + penalty, (gradients + current @ penalty)[..., None]
            )
            coefficients[is_finite] -= steps[..., 0]
        weights = coefficients[:, None, :-1]
        intercepts = coefficients[:, -1:]
        return LinearModel(tuple(leave_out), weights, intercepts, "binary")
