"""Evaluation metrics for predictions, computed per group.

A prediction is an array of class probabilities indexed by an integer ``label``, or of one number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.arrays import argmax
from tabwright.operators.ordering import running_total
from tabwright.runtime import materialize

PROBABILITY_FLOOR = 1e-15
TIE_DECIMALS = 9
SCORE_DECIMALS = 13


def predicted_class(scores: Column | str = "prediction") -> Column:
    """Return the highest-scoring class. Ties at nine decimals resolve to the lowest class index."""
    return argmax(F.transform(scores, lambda score: F.round(score, TIE_DECIMALS)))


def _accuracy_aggregates(is_correct: Column) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.count_if(is_correct).alias("correct"),
        F.try_divide(F.count_if(is_correct), F.count("*")).alias("accuracy"),
    ]


def accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows``, ``correct`` and ``accuracy`` from arbitrary class scores."""
    row_metrics = df.select(*by, (predicted_class() == F.col("label")).alias("hit"))
    return row_metrics.groupBy(*by).agg(*_accuracy_aggregates(F.col("hit")))


def classification_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows``, ``correct``, ``accuracy`` and ``log_loss`` from class probabilities."""
    label_prob = F.greatest(
        F.get("prediction", F.col("label").cast("int")), F.lit(PROBABILITY_FLOOR)
    )
    row_metrics = df.select(
        *by,
        (predicted_class() == F.col("label")).alias("hit"),
        (-F.log(label_prob)).alias("loss"),
    )
    return row_metrics.groupBy(*by).agg(
        *_accuracy_aggregates(F.col("hit")), F.avg("loss").alias("log_loss")
    )


def regression_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows``, ``rmse`` and ``r2``. For ``log1p`` labels, the RMSE equals the RMSLE."""
    mse = F.avg(F.pow(F.get("prediction", 0) - F.col("label"), 2))
    return df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop("label"))).alias("r2"),
    )


def roc_auc(
    df: DataFrame, score_col: str, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc``, counting ties as one half.

    Rows are aggregated by score, and each positive contributes the number of negatives below it.
    """
    score_counts = df.groupBy(*by, score_col).agg(
        F.count_if(is_positive).alias("_positives"),
        F.count_if(~is_positive).alias("_negatives"),
    )
    cumulative = running_total(score_counts, [score_col], F.col("_negatives"), by)
    u_statistic = F.sum(
        F.col("_positives") * (F.col("before") + F.col("_negatives") / 2)
    )
    positives = F.sum("_positives")
    negatives = F.sum("_negatives")
    return cumulative.groupBy(*by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def mark_best(
    results: DataFrame,
    score_col: str,
    setting_col: str,
    decimals: int = SCORE_DECIMALS,
    lower_is_better: bool = False,
) -> DataFrame:
    """Add ``is_best``, marking the highest score, or the lowest if ``lower_is_better``.

    ``results`` must have one row per setting. Scores are rounded to remove floating-point noise.
    Scores equal to ``decimals`` places are tied, and ties resolve to the smallest setting.
    """
    results = materialize(
        results.withColumn(score_col, F.round(score_col, SCORE_DECIMALS))
    )
    sort_key = F.round(score_col, decimals) * (-1 if lower_is_better else 1)
    best = results.orderBy(sort_key.desc(), setting_col).limit(1).select(setting_col)
    return results.withColumn("is_best", F.col(setting_col) == best.scalar())
