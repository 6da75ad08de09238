"""Reports on monthly product holdings and additions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.dates import month_index
from tabwright.operators.ordering import top_k_per_group
from tabwright.plans.bank.features import (
    FULL_HISTORY_MONTHS,
    KEY_COLUMNS,
    province_code,
)
from tabwright.plans.bank.schema import (
    CORE_TARGETS,
    NUM_RECOMMENDATIONS,
    PANEL,
    SNAPSHOTS,
    TRAINING_MONTH,
)


def added_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the products each customer holds in a month but did not hold the previous month."""
    return PANEL.additions(SNAPSHOTS.read(spark, input_dir)).select(
        *KEY_COLUMNS,
        PANEL.names("added").alias("added"),
        F.bit_count("added").alias("added_count"),
    )


def lagged_holdings(
    spark: SparkSession, input_dir: str, months: int = FULL_HISTORY_MONTHS
) -> DataFrame:
    """Return the product flags at lags 1 to ``months`` for each customer and month."""
    lag_cols = [f"lag{k}" for k in range(1, months + 1)]
    holdings = PANEL.holdings(SNAPSHOTS.read(spark, input_dir), months)
    return holdings.select(
        *KEY_COLUMNS, *[PANEL.flags(lag).alias(lag) for lag in lag_cols]
    )


def additions_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count additions per month and product, with cumulative offsets for a stacked bar chart."""
    additions = PANEL.additions(SNAPSHOTS.read(spark, input_dir))
    counts = PANEL.count_additions(additions, ["fecha_dato"])
    running_total = F.sum("additions").over(
        Window.partitionBy("fecha_dato").orderBy("position")
    )
    return counts.select(
        "fecha_dato",
        F.col("item").alias("product"),
        "additions",
        (running_total - F.col("additions")).alias("stacked_below"),
    )


def retained_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the customers present in each month, in the previous month, and in both."""
    snapshots = SNAPSHOTS.read(spark, input_dir)
    # Each customer-month is counted in its own month and, as a previous customer, in the next.
    customer_months = snapshots.groupBy("ncodpers").agg(
        F.collect_set("fecha_dato").alias("months")
    )
    exploded_df = customer_months.select(
        F.transform("months", month_index).alias("present"),
        F.explode("months").alias("day"),
    ).withColumn("ahead", F.explode(F.lit([0, 1])))
    month_idx = month_index(F.col("day"))
    is_current = F.col("ahead") == 0
    counts = exploded_df.groupBy((month_idx + F.col("ahead")).alias("month")).agg(
        F.max(F.when(is_current, F.col("day"))).alias("fecha_dato"),
        F.count_if(is_current).alias("customers"),
        F.count_if(~is_current).alias("previous_customers"),
        F.count_if(is_current & F.array_contains("present", month_idx - 1)).alias(
            "retained"
        ),
    )
    return counts.filter(PANEL.after_first_month(snapshots)).drop("month")


def product_popularity(
    spark: SparkSession,
    input_dir: str,
    month: date = TRAINING_MONTH,
    targets: Sequence[str] = CORE_TARGETS,
) -> DataFrame:
    """Rank the targets by additions in ``month`` and report the prevalence of positive labels."""
    snapshots = SNAPSHOTS.read(spark, input_dir).filter(
        PANEL.in_months([month], lags=1)
    )
    totals = (
        PANEL.holdings(snapshots)
        .filter(F.col("fecha_dato") == month)
        .groupBy("fecha_dato")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(PANEL.has_any("added", targets)).alias("adders"),
            PANEL.item_counts("added", targets).alias("additions"),
        )
    )
    month_window = Window.partitionBy("fecha_dato")
    prevalence = F.col("additions") / F.col("customers")
    return PANEL.unpack_counts(totals, "additions", targets).select(
        F.col("item").alias("product"),
        "additions",
        F.row_number()
        .over(month_window.orderBy(F.desc("additions"), "position"))
        .alias("place"),
        prevalence.alias("prevalence"),
        F.try_divide("additions", "adders").alias("adder_share"),
        F.avg(prevalence).over(month_window).alias("overall_prevalence"),
    )


def top_products_by_province(
    spark: SparkSession, input_dir: str, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the most added products per province, breaking ties by descending product index."""
    snapshots = SNAPSHOTS.read(spark, input_dir).withColumn("province", province_code())
    counts = PANEL.count_additions(
        PANEL.additions(snapshots, ["province"]), ["province"]
    )
    order_by = [F.desc("additions"), F.desc("position")]
    top_df = top_k_per_group(
        counts.filter(F.col("additions") > 0), ["province"], order_by, top_k
    )
    return top_df.select(
        "province", "place", F.col("item").alias("product"), "additions"
    )
