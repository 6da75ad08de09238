"""Heuristic baseline recommenders for benchmarking trained models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.dates import month_index
from tabwright.functions.ranking import average_precision, top_items
from tabwright.operators.joins import lookup_join
from tabwright.plans.bank.schema import (
    LATEST_MONTH,
    NUM_RECOMMENDATIONS,
    PANEL,
    PRODUCTS,
    SNAPSHOTS,
)
from tabwright.runtime import materialize
from tabwright.sources.output import JobOutput


def repeat_offer_precision(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    month: date = LATEST_MONTH,
) -> DataFrame:
    """Compute AP@7 in ``month`` when recommending each customer's most recent prior additions."""
    snapshots_df = SNAPSHOTS.read(spark, input_dir).filter(F.col("fecha_dato") <= month)
    is_test_month = F.col("fecha_dato") == month
    prior_additions = F.when(
        ~is_test_month & (F.col("added") != 0), F.struct("fecha_dato", "names")
    )
    products_by_recency = F.flatten(
        F.sort_array(F.collect_list(prior_additions), asc=False)["names"]
    )
    precision = average_precision(
        F.col("actual"), F.col("predicted"), NUM_RECOMMENDATIONS
    )
    scored_df = materialize(
        PANEL.additions(snapshots_df)
        .withColumn("names", PANEL.names("added"))
        .groupBy("ncodpers")
        .agg(
            F.max(F.when(is_test_month, F.col("names"))).alias("actual"),
            F.slice(products_by_recency, 1, NUM_RECOMMENDATIONS).alias("predicted"),
        )
        .filter(F.col("actual").isNotNull())
        .withColumn("average_precision", precision)
    )
    metrics_df = scored_df.agg(F.avg("average_precision").alias("map7"))
    JobOutput(spark, output_dir).report("validation", metrics_df)
    return scored_df


def popularity_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly MAP@7 when recommending the previous month's most added products.

    ``map7_unheld`` excludes products the customer already held from the recommendations.
    """
    additions_df = PANEL.additions(SNAPSHOTS.read(spark, input_dir))
    # Pre-aggregate: customers with the same holdings and additions have the same score, and
    # customers with no additions score 0 regardless of their holdings.
    prior_holdings = (
        F.when(F.col("added") != 0, F.col("lag1")).otherwise(0).alias("held")
    )
    grouped_df = materialize(
        additions_df.groupBy("fecha_dato", "added", prior_holdings).count()
    )
    popularity_df = grouped_df.groupBy(
        (month_index(F.col("fecha_dato")) + 1).alias("month")
    ).agg(PANEL.item_counts("added", weight="count").alias("popularity"))
    test_df = grouped_df.filter(PANEL.after_first_month(grouped_df))
    test_df = test_df.withColumn("month", month_index(F.col("fecha_dato")))
    scores = F.coalesce("popularity", F.array_repeat(F.lit(0), len(PRODUCTS)))
    ranked_df = lookup_join(test_df, popularity_df, ["month"]).withColumns(
        {
            "ranking": top_items(scores, PRODUCTS, len(PRODUCTS)),
            "actual": PANEL.names("added"),
        }
    )
    ranked_df = ranked_df.withColumn(
        "unheld", F.array_except("ranking", PANEL.names("held"))
    )
    map7_exprs = [
        F.sum(
            F.col("count")
            * average_precision(
                F.col("actual"), F.col(ranking_col), NUM_RECOMMENDATIONS
            )
        )
        / F.sum("count")
        for ranking_col in ("ranking", "unheld")
    ]
    metrics_df = ranked_df.groupBy("fecha_dato").agg(F.sum("count"), *map7_exprs)
    return metrics_df.toDF("fecha_dato", "customers", "map7", "map7_unheld")
