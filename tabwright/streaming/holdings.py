"""Incremental tracking of each customer's latest product holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.plans.bank.schema import PANEL, SNAPSHOTS
from tabwright.sources.output import JobOutput
from tabwright.streaming.state import LayeredTable, process_available

SCHEMA = "ncodpers bigint, fecha_dato date, bits bigint"


def _get_latest_holdings(rows: DataFrame) -> DataFrame:
    """Keep each customer's latest month, so that older and duplicate rows have no effect."""
    return rows.groupBy("ncodpers").agg(
        F.max("fecha_dato").alias("fecha_dato"),
        F.max_by("bits", "fecha_dato").alias("bits"),
    )


def get_holdings_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the holdings table. A customer may appear in several layers; the latest month wins."""
    return LayeredTable(spark, folder, SCHEMA, _get_latest_holdings)


def upsert_holdings(table: LayeredTable, batch_df: DataFrame) -> None:
    """Upsert snapshot rows. The cost scales with the batch size rather than the table size."""
    updates_df = batch_df.select("ncodpers", "fecha_dato", PANEL.held().alias("bits"))
    table.commit(table.latest_version() + 1, updates_df)


def read_holdings(table: LayeredTable) -> DataFrame:
    """Return one row per customer with their latest month and the products ``held`` in it."""
    return (
        _get_latest_holdings(table.read())
        .withColumn("held", PANEL.names("bits"))
        .drop("bits")
    )


def track_latest_holdings(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new snapshot files into ``holdings/`` and return that table."""
    output = JobOutput(spark, output_dir)
    table = get_holdings_table(spark, output.path("holdings"))
    snapshots = SNAPSHOTS.stream(spark, inbox, files_per_batch)
    checkpoint_dir = output.path("holdings_progress")
    process_available(
        snapshots, lambda batch_df: upsert_holdings(table, batch_df), checkpoint_dir
    )
    return read_holdings(table)
