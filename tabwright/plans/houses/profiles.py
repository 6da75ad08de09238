"""Data profiling jobs for the house sales dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import correlation
from tabwright.operators.profile import describe_numeric, describe_categorical
from tabwright.operators.tables import numeric_columns, tagged_union
from tabwright.plans.houses.schema import TEST, TRAIN
from tabwright.sources.csv import read_with_inferred_schema


def _profile_columns(houses: DataFrame) -> DataFrame:
    column_type = (
        F.when(F.col("non_null") == 0, "empty")
        .when(F.col("column_name").isin(numeric_columns(houses)), "number")
        .otherwise("text")
    )
    return describe_categorical(houses, houses.columns).select(
        "column_name",
        column_type.alias("kind"),
        "row_count",
        "non_null",
        "distinct_values",
    )


def csv_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each column's inferred type and row, non-null and distinct counts for both CSVs."""
    paths = {
        "train": f"{input_dir}/{TRAIN.name}.csv",
        "test": f"{input_dir}/{TEST.name}.csv",
    }
    return tagged_union(
        {
            name: _profile_columns(read_with_inferred_schema(spark, path))
            for name, path in paths.items()
        }
    )


def numeric_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize numeric training columns, including exact quartiles and skewness."""
    sales = TRAIN.read(spark, input_dir)
    return describe_numeric(sales, numeric_columns(sales, without=["id"]))


def correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each numeric training column, rank the others by absolute correlation."""
    sales = TRAIN.read(spark, input_dir)
    return correlation.correlations(sales, numeric_columns(sales, without=["id"]))
