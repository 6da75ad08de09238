"""Model selection experiments for the recommender: learner, targets, history, boosting rounds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.models.base import BINARY, sigmoid
from tabwright.models.boosting import BoostedTrees, best_round
from tabwright.models.mllib import shallow_forest
from tabwright.models.per_target import PerTargetLearner
from tabwright.operators.matrices import Batch, aggregate
from tabwright.operators.metrics import PROBABILITY_FLOOR, mark_best, roc_auc
from tabwright.operators.tables import melt
from tabwright.plans.bank.features import FULL_HISTORY_MONTHS
from tabwright.plans.bank.recommend import (
    NAIVE_BAYES,
    NEXT_PRODUCTS,
    Recommender,
    make_product_booster,
    make_product_target,
)
from tabwright.plans.bank.schema import (
    CORE_TARGETS,
    LATEST_MONTH,
    PANEL,
    SPRING_TRAINING_MONTHS,
    WIDE_TARGETS,
)
from tabwright.runtime import in_parallel, materialize, small_table
from tabwright.sources.model_store import save_model
from tabwright.sources.output import JobOutput

AUC_DECIMALS = 10
CANDIDATE_MONTHS = (*SPRING_TRAINING_MONTHS, date(2016, 4, 28))


def naive_bayes_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the predicted probability and actual label per held-out customer and product."""
    customers_df = NAIVE_BAYES.customers(spark, input_dir)
    layout = NAIVE_BAYES.layout(customers_df)
    model = NAIVE_BAYES.learner.fit(NAIVE_BAYES.training_rows(customers_df, layout))
    scored_df = model.predict(NAIVE_BAYES.validation_rows(customers_df, layout))
    product_scores = F.inline(
        F.arrays_zip(F.lit(list(NAIVE_BAYES.targets)), "prediction", "label")
    )
    return scored_df.select(
        "ncodpers", product_scores.alias("product", "probability", "added")
    )


def product_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-product ROC AUC for the naive Bayes probabilities and predicted labels."""
    rounded_probability = F.round("probability", AUC_DECIMALS)
    score_columns = {
        "auc": rounded_probability,
        "auc_of_labels": rounded_probability > 0.5,
    }
    scores_df = naive_bayes_scores(spark, input_dir).withColumns(score_columns)
    long_df = melt(scores_df, list(score_columns), "double", ["product", "added"])
    auc_df = roc_auc(long_df, "value", F.col("added") == 1, ["product", "column_name"])
    by_product = auc_df.groupBy("product", "positives", "negatives")
    return by_product.pivot("column_name", list(score_columns)).agg(F.first("auc"))


def target_count_sweep(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute MAP@7 with recommendations limited to the first n targets, for n from 1 to 22.

    The per-product models are independent, so each is trained and saved only once.
    """
    output = JobOutput(spark, output_dir)
    recommender = Recommender(WIDE_TARGETS, make_product_booster(WIDE_TARGETS, depth=5))
    customers_df = recommender.customers(spark, input_dir)
    layout = recommender.layout(customers_df)
    model = recommender.learner.fit(recommender.training_rows(customers_df, layout))
    save_model(spark, output.path("models"), model, WIDE_TARGETS, asdict(layout))
    results_df = (
        model.predict(recommender.validation_rows(customers_df, layout))
        .select("*", F.posexplode(F.lit(list(WIDE_TARGETS))).alias("i", "product"))
        .withColumn("target_count", F.col("i") + 1)
        .withColumn(
            "offers",
            recommender.offers(F.slice("prediction", 1, F.col("target_count"))),
        )
        .groupBy("target_count", "product")
        .agg(recommender.mean_precision())
    )
    results_df = mark_best(results_df, "map7", "target_count")
    output.report("best", results_df.filter("is_best"))
    return results_df


def recommender_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the holdout MAP@7 of naive Bayes, random forest and gradient boosting.

    Also evaluates boosting trained only on customers who added a product, at each history length.
    """
    target = make_product_target(CORE_TARGETS)
    boosting = Recommender(CORE_TARGETS, make_product_booster(CORE_TARGETS, depth=5))
    forest = shallow_forest(BINARY, trees=100, depth=5, features_per_split="sqrt")
    variants = [
        (
            "naive_bayes",
            replace(boosting, learner=replace(NAIVE_BAYES.learner, target=target)),
        ),
        ("forest", replace(boosting, learner=PerTargetLearner(target, forest))),
        ("boosting", boosting),
        *[
            (
                "boosting_adders",
                replace(boosting, adders_only=True, history_months=months),
            )
            for months in range(1, FULL_HISTORY_MONTHS + 1)
        ],
    ]
    customers_df = NEXT_PRODUCTS.customers(spark, input_dir)

    def evaluate(variant: tuple[str, Recommender]) -> tuple:
        name, recommender = variant
        layout = recommender.layout(customers_df)
        train_df = materialize(recommender.training_rows(customers_df, layout))
        model = recommender.learner.fit(train_df)
        scored_df = model.predict(recommender.validation_rows(customers_df, layout))
        offers_df = scored_df.withColumn(
            "offers", recommender.offers(F.col("prediction"))
        )
        (map7,) = offers_df.agg(recommender.mean_precision()).first()
        return name, recommender.history_months, train_df.count(), map7

    schema = "variant string, history_months int, train_rows bigint, map7 double"
    return small_table(spark, in_parallel(spark, evaluate, variants), schema)


def training_month_backtest(
    spark: SparkSession,
    input_dir: str,
    months: Sequence[date] = CANDIDATE_MONTHS,
    test_month: date = LATEST_MONTH,
) -> DataFrame:
    """Compute MAP@7 on ``test_month`` for each training month's model and popularity baseline."""
    if max(months) >= test_month:
        raise ValueError(f"every training month must lie before {test_month}")
    recommender = replace(NEXT_PRODUCTS, months=(*months, test_month), hold_out=False)
    customers_df = recommender.customers(spark, input_dir)
    month = F.col("fecha_dato")

    def evaluate(train_month: date) -> tuple:
        train_month_df = customers_df.filter(month == train_month)
        layout = recommender.layout(train_month_df)
        train_df = recommender.training_rows(train_month_df, layout)
        train_count, addition_counts = train_df.agg(
            F.count("*"), PANEL.item_counts("added", CORE_TARGETS)
        ).first()
        test_df = recommender.examples(customers_df.filter(month == test_month), layout)
        scored_df = recommender.learner.fit(train_df).predict(test_df)
        score_columns = F.col("prediction"), F.lit(
            [float(count or 0) for count in addition_counts]
        )
        offers_dfs = [
            scored_df.withColumn("offers", recommender.offers(scores))
            for scores in score_columns
        ]
        map7_scores = [
            offers_df.agg(recommender.mean_precision()).first()[0]
            for offers_df in offers_dfs
        ]
        return train_month, train_count, test_df.count(), *map7_scores

    schema = "train_month date, train_rows long, customers long, map7 double, popularity_map7 double"
    results_df = small_table(spark, in_parallel(spark, evaluate, months), schema)
    return mark_best(results_df, "map7", "train_month")


def _staged_log_loss_sums(model: BoostedTrees, batch: Batch) -> np.ndarray:
    signs = 2 * batch["label"] - 1
    likelihoods = (
        sigmoid(signs * margins) for margins in model.staged_margins(batch["features"])
    )
    return np.array(
        [
            -np.log(np.maximum(p, PROBABILITY_FLOOR)).sum(axis=0) + 0.0
            for p in likelihoods
        ]
    )


def _staged_log_losses(model: BoostedTrees, df: DataFrame) -> list[list[float | None]]:
    """Return each product's mean log loss after each boosting round, scoring ``df`` in one pass."""
    loss_sums = aggregate(
        df.select("features", "label"), partial(_staged_log_loss_sums, model)
    )
    if loss_sums is None:
        return np.full(model.leaves.shape[1:3], None).tolist()
    return (loss_sums.T / df.count()).tolist()


def boosting_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rounds: int = 110,
    patience: int = 20,
) -> DataFrame:
    """Return the training and validation loss per product and boosting round.

    ``is_kept`` flags the round selected by early stopping.
    """
    recommender = replace(
        NEXT_PRODUCTS, learner=replace(NEXT_PRODUCTS.learner, rounds=rounds)
    )
    customers_df = recommender.customers(spark, input_dir)
    layout = recommender.layout(customers_df)
    train_df = recommender.training_rows(customers_df, layout)
    validation_df = recommender.validation_rows(customers_df, layout)
    model = recommender.learner.fit(train_df)

    offers = recommender.offers(F.col("prediction"))
    offers_df = model.predict(validation_df).withColumn("offers", offers)
    JobOutput(spark, output_dir).report(
        "validation", offers_df.agg(recommender.mean_precision())
    )
    (positive_counts,) = train_df.agg(
        PANEL.item_counts("added", recommender.targets)
    ).first()
    loss_curves = zip(
        _staged_log_losses(model, train_df), _staged_log_losses(model, validation_df)
    )
    rows = []
    for product, count, (train_losses, validation_losses) in zip(
        recommender.targets, positive_counts, loss_curves
    ):
        best_index = (
            0 if None in validation_losses else best_round(validation_losses, patience)
        )
        for i, losses in enumerate(zip(train_losses, validation_losses)):
            rows.append((product, i + 1, count or 0, *losses, i == best_index))
    schema = (
        "product string, round_no int, positives bigint, "
        "train_loss double, validation_loss double, is_kept boolean"
    )
    return small_table(spark, rows, schema)
