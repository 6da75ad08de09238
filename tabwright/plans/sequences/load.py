"""Load arbitrary-precision integer sequences and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.integers import is_integer_list, parse_integer_list
from tabwright.sources.csv import read_text_by_header
from tabwright.sources.output import JobOutput


def parse_valid_sequences(df: DataFrame) -> DataFrame:
    """Deduplicate rows whose terms are all integers and return their ``id`` and ``numbers``."""
    valid_df = df.filter(is_integer_list(F.col("terms"))).distinct()
    return valid_df.select("id", parse_integer_list(F.col("terms")).alias("numbers"))


def parse_and_quarantine_sequences(df: DataFrame, output: JobOutput) -> DataFrame:
    """Quarantine invalid rows and parse the rest with ``parse_valid_sequences``."""
    output.quarantine(df.filter(~is_integer_list(F.col("terms"))).distinct())
    return parse_valid_sequences(df)


def load_sequences(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid sequences from a CSV export, adding their length and last term."""
    raw_df = read_text_by_header(spark, csv_path, ["id", "terms"])
    typed_df = raw_df.withColumn("id", F.col("id").cast("long"))
    return parse_and_quarantine_sequences(
        typed_df, JobOutput(spark, output_dir)
    ).withColumns(
        {"term_count": F.size("numbers"), "last_term": F.element_at("numbers", -1)}
    )
