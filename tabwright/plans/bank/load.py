"""Ingestion of the monthly CSV export into a typed table partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.parsing import (
    FIXED_POINT_PATTERN,
    INTEGER_PATTERN,
    NULL_MARKERS,
    null_if_missing,
    parse_number,
)
from tabwright.plans.bank.schema import PANEL, PRODUCTS, SNAPSHOT_COLUMNS
from tabwright.sources.csv import read_with_schema
from tabwright.sources.output import JobOutput

# Numeric columns stored as strings in the raw snapshots, mapped to (regex pattern, target type).
NUMERIC_TEXT_COLUMNS = {
    "age": (INTEGER_PATTERN, "bigint"),
    "antiguedad": (INTEGER_PATTERN, "bigint"),
    "renta": (FIXED_POINT_PATTERN, "double"),
}
TYPED_COLUMNS = [
    n
    for n, dtype in SNAPSHOT_COLUMNS.items()
    if dtype != "string" or n in NUMERIC_TEXT_COLUMNS
]
EXPORT_SCHEMA = ", ".join(f"{name} string" for name in SNAPSHOT_COLUMNS)


def _parse_column(name: str) -> Column:
    if name in NUMERIC_TEXT_COLUMNS:
        return parse_number(F.col(name), *NUMERIC_TEXT_COLUMNS[name])
    if name in TYPED_COLUMNS:
        return F.col(name).try_cast(SNAPSHOT_COLUMNS[name])
    return null_if_missing(F.trim(name))


def parse_export(raw_df: DataFrame) -> DataFrame:
    """Trim and cast the raw columns. ``bad_columns`` lists those that failed to parse per row."""
    parse_errors = [
        F.when(_parse_column(name).isNull() & ~F.trim(name).isin(*NULL_MARKERS), name)
        for name in TYPED_COLUMNS
    ]
    parsed_cols = [_parse_column(name).alias(name) for name in raw_df.columns]
    return raw_df.select(
        *parsed_cols, F.concat_ws(",", *parse_errors).alias("bad_columns")
    )


def load_snapshots(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CSV export to ``snapshots/``, partitioned by month, and return control totals.

    Strings are trimmed, and blanks and ``NA`` become null. Unparseable values also become null;
    they are flagged in the row's ``bad_columns`` and counted in the ``bad_values`` report. Dynamic
    partition overwrite replaces only the months in the export, and only after all files are
    written. The job is idempotent, so it is safe to rerun after an interruption.
    """
    output = JobOutput(spark, output_dir)
    typed_df = parse_export(read_with_schema(spark, csv_path, EXPORT_SCHEMA).distinct())
    table_path = output.path("snapshots")
    writer = typed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(PANEL.period).parquet(table_path)
    invalid_df = read_months(spark, table_path, ["bad_columns"]).filter(
        F.col("bad_columns") != ""
    )
    count_exprs = [
        f"count_if(find_in_set('{n}', bad_columns) > 0) AS {n}" for n in TYPED_COLUMNS
    ]
    output.report("bad_values", invalid_df.selectExpr(*count_exprs))
    columns = [PANEL.period, *NUMERIC_TEXT_COLUMNS, "nomprov", *PRODUCTS]
    return summarize_months(read_months(spark, table_path, columns))


def read_months(
    spark: SparkSession,
    table_path: str,
    columns: Sequence[str],
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Read the given columns and months of a loaded table; partition pruning skips other months."""
    df = spark.read.parquet(table_path)
    if months is not None:
        df = df.filter(F.col(PANEL.period).isin(*months))
    return df.select(*columns)


def summarize_months(typed_df: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a load with its source."""
    return typed_df.groupBy(PANEL.period).agg(
        F.count("*").alias("customers"),
        *[
            F.count_if(F.col(name).isNull()).alias(f"null_{name}")
            for name in NUMERIC_TEXT_COLUMNS
        ],
        F.sum("renta").alias("renta_sum"),
        F.sum(F.bit_count(PANEL.held())).alias("holdings"),
        F.sort_array(F.collect_set("nomprov")).alias("provinces"),
    )
