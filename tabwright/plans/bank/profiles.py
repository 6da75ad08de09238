"""Descriptive statistics of the customer columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import profile
from tabwright.operators.impute import (
    fill_low_cardinality_with_median,
    fill_with_median,
)
from tabwright.operators.quantiles import approximate_quantiles, group_medians
from tabwright.operators.tables import melt
from tabwright.plans.bank.features import (
    INCOME_GROUP_COLUMNS,
    parse_profiles,
    with_age_band,
)
from tabwright.plans.bank.schema import CUSTOMER_COLUMNS, LATEST_MONTH, SNAPSHOTS
from tabwright.runtime import materialize

CATEGORICAL_COLUMNS = (
    "ind_empleado",
    "ind_nuevo",
    "indrel_1mes",
    "tiprel_1mes",
    "ind_actividad_cliente",
    "sexo",
    "segmento",
    "indfall",
    "cod_prov",
)
INCOME_QUANTILES = {"q01": 0.01, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def _read_month(spark: SparkSession, input_dir: str, month: date) -> DataFrame:
    return SNAPSHOTS.read(spark, input_dir).filter(F.col("fecha_dato") == month)


def _prepare_income_groups(df: DataFrame) -> DataFrame:
    parsed_df = materialize(parse_profiles(df, ["age", "segment", "income"]))
    return with_age_band(
        fill_low_cardinality_with_median(parsed_df, ["age"], ["fecha_dato"])
    )


def customer_profile(
    spark: SparkSession, input_dir: str, month: date = LATEST_MONTH
) -> DataFrame:
    """Profile each customer column in ``month``: non-null count, distinct count and mode."""
    customers = (
        _read_month(spark, input_dir, month).select(*CUSTOMER_COLUMNS).distinct()
    )
    return profile.describe_categorical(customers, list(CUSTOMER_COLUMNS))


def value_counts(
    spark: SparkSession, input_dir: str, month: date = LATEST_MONTH
) -> DataFrame:
    """Count customers in ``month`` per categorical value and per age band, before imputation."""
    customers = parse_profiles(
        _read_month(spark, input_dir, month), [*CATEGORICAL_COLUMNS, "age"]
    )
    counts = profile.value_counts(
        with_age_band(customers), [*CATEGORICAL_COLUMNS, "age_band"]
    )
    return counts.toDF("field_name", "field_value", "customers")


def numeric_summary(
    spark: SparkSession, input_dir: str, month: date = LATEST_MONTH
) -> DataFrame:
    """Summarize uncleaned age, seniority and income in ``month`` to expose sentinels and nulls."""
    columns = ["age", "seniority", "income"]
    customers = materialize(
        parse_profiles(_read_month(spark, input_dir, month), columns)
    )
    return profile.describe_numeric(customers, columns)


def approximate_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the approximate distinct count of each customer column per month."""
    columns = [name for name in CUSTOMER_COLUMNS if name != "fecha_dato"]
    snapshots = SNAPSHOTS.read(spark, input_dir)
    return profile.approximate_distinct_counts(snapshots, columns, ["fecha_dato"])


def income_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact median income per month, age band and segment, as used for imputation."""
    group_cols = ["fecha_dato", *INCOME_GROUP_COLUMNS]
    incomes = _prepare_income_groups(SNAPSHOTS.read(spark, input_dir))
    counts = incomes.groupBy(*group_cols).agg(
        F.count("*").alias("customers"), F.count("income").alias("known")
    )
    medians = group_medians(incomes, "income", group_cols).withColumnRenamed(
        "median", "median_income"
    )
    return counts.join(medians, group_cols, "left")


def income_histogram(
    spark: SparkSession,
    input_dir: str,
    month: date = LATEST_MONTH,
    bins: int = 20,
    upper_bound: float = 500_000,
) -> DataFrame:
    """Compute histograms of incomes in ``month`` below ``upper_bound``.

    Stage ``known`` is before imputation and ``filled`` is after.
    """
    incomes = _prepare_income_groups(_read_month(spark, input_dir, month))
    stages = incomes.withColumns({"known": F.col("income"), "filled": F.col("income")})
    stages = melt(
        fill_with_median(stages, ["filled"], INCOME_GROUP_COLUMNS),
        ["known", "filled"],
        "double",
    )
    counts = profile.histogram(
        stages.filter(F.col("value") < upper_bound), "value", bins, ["column_name"]
    )
    return counts.withColumnsRenamed({"column_name": "stage", "count": "customers"})


def approximate_income_quantiles(
    spark: SparkSession, input_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate income quantiles per province across all months, to within ``rank_error``."""
    incomes = parse_profiles(SNAPSHOTS.read(spark, input_dir), ["province", "income"])
    return approximate_quantiles(
        incomes, "income", INCOME_QUANTILES, ["province"], rank_error
    )
