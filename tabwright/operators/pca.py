"""Principal component analysis (PCA) for dense vectors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from tabwright.functions.vectors import map_vectors
from tabwright.operators.matrices import Moments, aggregate

NEGLIGIBLE_VARIANCE_RATIO = 1e-12


def principal_axes(
    scatter_matrix: np.ndarray, tolerance: float = NEGLIGIBLE_VARIANCE_RATIO
) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order and its eigenvectors as columns.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    Eigenvalues below ``tolerance`` times the largest are treated as rounding error and set to
    zero, along with their eigenvectors.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix)
    eigenvalues = eigenvalues[::-1]
    eigenvectors = eigenvectors[:, ::-1]
    max_abs_indices = np.abs(eigenvectors).round(12).argmax(axis=0)
    signs = np.sign(eigenvectors[max_abs_indices, np.arange(len(eigenvalues))])
    is_significant = (eigenvalues >= tolerance * eigenvalues[0]) & (eigenvalues > 0)
    return np.where(is_significant, eigenvalues, 0.0), np.where(
        is_significant, eigenvectors * signs, 0.0
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: the training mean, all axes as columns, and the sum of squares per axis.

    Unlike MLlib's ``PCA``, the projection is centred and the axes have a deterministic sign.
    """

    mean: np.ndarray
    axes: np.ndarray
    scatter: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        column: str = "features",
        scale: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> PrincipalComponents:
        """Fit the axes in one pass, collecting only a d x d matrix for vectors of length d.

        ``scale`` is applied to each batch first. Scaling in a separate column expression would
        require an additional Python worker.
        """
        moments = aggregate(
            train_df.select(column), lambda batch: Moments.of(scale(batch[column]))
        )
        if moments is None:
            raise ValueError("principal components need at least one training row")
        scatter, axes = principal_axes(moments.scatter)
        return cls(moments.mean, axes, scatter)

    def retained_variance(self, num_components: int) -> float | None:
        """Return the explained variance ratio of the top components, or None if variance is 0."""
        cumulative = np.cumsum(self.scatter)
        return (
            float(cumulative[:num_components][-1] / cumulative[-1])
            if cumulative[-1] > 0
            else None
        )

    def transform(
        self, num_components: int, column: Column | str = "features"
    ) -> Column:
        """Project the vectors onto the top ``num_components`` principal axes."""
        mean = self.mean
        axes = np.ascontiguousarray(self.axes[:, :num_components])
        return map_vectors(lambda vectors: (vectors - mean) @ axes + 0.0, column)
