"""Recommenders that train one classifier per product and return each customer's top seven."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.ranking import average_precision, rounded_sort_key, top_items
from tabwright.models.base import Learner, Model, Target
from tabwright.models.bayes import BernoulliNaiveBayes
from tabwright.models.boosting import GradientBoosting
from tabwright.operators.tables import filter_subsets, tagged_union
from tabwright.plans.bank.features import (
    FULL_HISTORY_MONTHS,
    KEY_COLUMNS,
    FeatureLayout,
    build_customer_months,
    is_held_out_customer,
)
from tabwright.plans.bank.schema import (
    CORE_TARGETS,
    NUM_RECOMMENDATIONS,
    PANEL,
    SCORING,
    SNAPSHOTS,
    SPRING_TRAINING_MONTHS,
    TRAINING_MONTH,
    WIDE_TARGETS,
)
from tabwright.runtime import materialize
from tabwright.sources.model_store import has_model, load_model, save_model
from tabwright.sources.output import JobOutput

RANKING_DIGITS = 9


def make_product_target(targets: Sequence[str]) -> Target:
    """Create a multi-label target with one binary flag per target product."""
    return Target("flags", len(targets))


def make_product_booster(
    targets: Sequence[str], depth: int, rounds: int = 100
) -> GradientBoosting:
    """Create a gradient boosting learner with the hyperparameters shared by the recommenders."""
    return GradientBoosting(
        make_product_target(targets),
        rounds,
        depth,
        rate=0.05,
        row_share=0.9,
        column_share=0.9,
    )


@dataclass(frozen=True)
class Recommender:
    """A recommendation pipeline defined by its targets, learner, training data and features.

    ``adders_only`` trains only on customers who added a target product: they are a small subset,
    and only the per-customer product ranking matters. ``exclude_held`` ranks products held in the
    previous month last. Validation uses the holdout customers in the latest of ``months``. If
    ``hold_out`` is false they are also used for training, so data leakage biases their score.
    """

    targets: tuple[str, ...]
    learner: Learner
    months: tuple[date, ...] = (TRAINING_MONTH,)
    history_months: int = 1
    adders_only: bool = False
    provinces: bool = False
    prospects: bool = True
    exclude_held: bool = False
    hold_out: bool = True

    def customers(
        self, spark: SparkSession, input_dir: str, scoring: bool = False
    ) -> DataFrame:
        """Read the input tables and run ``build_customer_months`` for this recommender."""
        scoring_df = SCORING.read(spark, input_dir) if scoring else None
        snapshots = SNAPSHOTS.read(spark, input_dir)
        return build_customer_months(
            snapshots, self.months, self.history_months, scoring_df
        )

    def layout(self, customers: DataFrame) -> FeatureLayout:
        """Fit the feature layout shared by training, validation and scoring."""
        return FeatureLayout.learn(
            customers, self.history_months, self.provinces, self.prospects
        )

    def examples(self, customers: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Build features and labels for all the given customers."""
        label = PANEL.flags("added", self.targets).alias("label")
        row_id = F.xxhash64(*KEY_COLUMNS).alias("id")
        return customers.select(
            "ncodpers", "lag1", "added", row_id, layout.vector(), label
        )

    def training_rows(self, customers: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Build the training set."""
        train_df = filter_subsets(customers, "train")
        if self.hold_out:
            train_df = train_df.filter(~is_held_out_customer())
        if self.adders_only:
            train_df = train_df.filter(PANEL.has_any("added", self.targets))
        return self.examples(train_df, layout)

    def validation_rows(self, customers: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Build the validation set from all holdout customers, even those with no additions."""
        latest_df = filter_subsets(customers, "train").filter(
            F.col("fecha_dato") == max(self.months)
        )
        return self.examples(latest_df.filter(is_held_out_customer()), layout)

    def offers(self, scores: Column) -> Column:
        """Return the top target names by descending score, breaking ties by descending index."""
        scores = F.transform(
            scores, lambda score: rounded_sort_key(score, RANKING_DIGITS)
        )
        if self.exclude_held:
            held_flags = PANEL.flags("lag1", self.targets)
            scores = F.transform(
                scores, lambda score, i: F.struct(-F.get(held_flags, i), score)
            )
        return top_items(scores, self.targets, NUM_RECOMMENDATIONS)

    def mean_precision(self) -> Column:
        """Return the MAP@7 aggregate (``map7``) of ``offers`` against the added targets."""
        actual = PANEL.names("added", self.targets)
        precision = average_precision(actual, F.col("offers"), NUM_RECOMMENDATIONS)
        return F.avg(F.when(F.col("added") != 0, precision).otherwise(0.0)).alias(
            "map7"
        )

    def deliver(
        self,
        model: Model,
        customers: DataFrame,
        layout: FeatureLayout,
        output: JobOutput,
    ) -> DataFrame:
        """Recommend for validation and test customers, report MAP@7 and write the test CSV."""
        eval_subset = "validation" if self.hold_out else "seen"
        subsets = {
            eval_subset: self.validation_rows(customers, layout),
            "test": self.examples(filter_subsets(customers, "test"), layout),
        }
        offers = self.offers(F.col("prediction")).alias("offers")
        ranked_df = materialize(
            model.predict(tagged_union(subsets)).select(
                "subset", "ncodpers", "added", offers
            )
        )
        extra_cols = [] if self.hold_out else [F.lit(False).alias("held_out")]
        output.report(
            eval_subset,
            filter_subsets(ranked_df, eval_subset).agg(
                self.mean_precision(), *extra_cols
            ),
        )
        products_col = F.array_join("offers", " ").alias("added_products")
        recommendations = ranked_df.select("subset", "ncodpers", products_col)
        csv_headers = {"ncodpers": "ncodpers", "added_products": "added_products"}
        output.predictions(filter_subsets(recommendations, "test"), csv_headers)
        return recommendations

    def run(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        overlap: bool = False,
    ) -> DataFrame:
        """Train, validate and recommend. ``overlap`` is passed to ``GradientBoosting``."""
        customers = self.customers(spark, input_dir, scoring=True)
        layout = self.layout(customers)
        train_df = self.training_rows(customers, layout)
        model = (replace(self.learner, overlap=True) if overlap else self.learner).fit(
            train_df
        )
        recommendations = self.deliver(
            model, customers, layout, JobOutput(spark, output_dir)
        )
        if self.hold_out:
            return recommendations
        train_count = F.lit(train_df.count()).cast("long").alias("train_rows")
        return recommendations.select(
            "subset", "ncodpers", train_count, "added_products"
        )


NEXT_PRODUCTS = Recommender(
    CORE_TARGETS,
    make_product_booster(CORE_TARGETS, depth=6),
    history_months=FULL_HISTORY_MONTHS,
    adders_only=True,
)
WITH_PROVINCES = Recommender(
    CORE_TARGETS, make_product_booster(CORE_TARGETS, depth=5), provinces=True
)
MULTI_MONTH = Recommender(
    WIDE_TARGETS,
    make_product_booster(WIDE_TARGETS, depth=5),
    months=SPRING_TRAINING_MONTHS,
    adders_only=True,
    prospects=False,
)
NAIVE_BAYES = Recommender(
    WIDE_TARGETS, BernoulliNaiveBayes(make_product_target(WIDE_TARGETS))
)


def recommend_next_products(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    exclude_held: bool = False,
    overlap: bool = False,
) -> DataFrame:
    """Recommend products using profile features and five months of lagged holdings.

    Trains only on customers who added a target product.
    """
    recommender = replace(NEXT_PRODUCTS, exclude_held=exclude_held)
    return recommender.run(spark, input_dir, output_dir, overlap)


def recommend_full_refit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    overlap: bool = False,
) -> DataFrame:
    """Refit the ``NEXT_PRODUCTS`` models without a holdout set for the final recommendations."""
    return replace(NEXT_PRODUCTS, hold_out=False).run(
        spark, input_dir, output_dir, overlap
    )


def recommend_with_provinces(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    overlap: bool = False,
) -> DataFrame:
    """Recommend with province as a feature, training on customers with or without additions."""
    return WITH_PROVINCES.run(spark, input_dir, output_dir, overlap)


def recommend_multi_month(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] = SPRING_TRAINING_MONTHS,
    overlap: bool = False,
) -> DataFrame:
    """Recommend from 22 products, training on customers who added one in any of ``months``."""
    return replace(MULTI_MONTH, months=tuple(months)).run(
        spark, input_dir, output_dir, overlap
    )


def recommend_naive_bayes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Save one naive Bayes model per product to ``models/``, then reload them to recommend.

    With ``resume``, training is skipped if a previous run finished saving the models.
    """
    output = JobOutput(spark, output_dir)
    model_dir = output.path("models")
    customers = NAIVE_BAYES.customers(spark, input_dir, scoring=True)
    if not (resume and has_model(spark, model_dir)):
        layout = NAIVE_BAYES.layout(customers)
        fitted_model = NAIVE_BAYES.learner.fit(
            NAIVE_BAYES.training_rows(customers, layout)
        )
        save_model(spark, model_dir, fitted_model, NAIVE_BAYES.targets, asdict(layout))
    model, saved_layout = load_model(spark, model_dir)
    return NAIVE_BAYES.deliver(model, customers, FeatureLayout(**saved_layout), output)
