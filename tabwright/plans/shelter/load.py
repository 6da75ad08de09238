"""Ingestion of the animal shelter CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.ordering import assign_sequential_ids
from tabwright.plans.shelter.schema import TEXT_COLUMNS
from tabwright.runtime import materialize
from tabwright.sources.csv import select_text_columns
from tabwright.sources.output import JobOutput
from tabwright.sources.records import Records


def load_animals(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load animal records as raw text and assign a 1-based ``submission_id`` in ``row_pos`` order.

    Column order may vary between files, but a missing column fails the job. Records that are
    malformed or have no ``row_pos`` are quarantined with their line numbers.
    """
    raw_df = select_text_columns(
        Records.read(spark, csv_path), ["row_pos", *TEXT_COLUMNS]
    )
    typed_df = materialize(
        raw_df.withColumn("row_pos", F.col("row_pos").try_cast("long"))
    )
    JobOutput(spark, output_dir).quarantine(typed_df.filter("row_pos IS NULL"))
    indexed_df = assign_sequential_ids(
        typed_df.filter("row_pos IS NOT NULL"), ["row_pos"], "submission_id"
    )
    return indexed_df.select("row_pos", "submission_id", *TEXT_COLUMNS)
