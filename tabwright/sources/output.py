"""Writers for a job's output directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.runtime import TooManyRowsError, scratch_folder
from tabwright.sources.csv import write_csv

MAX_REPORT_ROWS = 100_000

log = logging.getLogger(__name__)


def format_probability(value: Column | str) -> Column:
    """Format a probability to six decimal places for CSV output."""
    return F.format_string("%.6f", value)


class JobOutput:
    """Writes a job's results to subdirectories with fixed names.

    A rerun overwrites those subdirectories and leaves the rest of ``folder`` untouched. If no
    ``folder`` is given, results go to a new directory under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self.spark = spark
        self.folder = (folder or scratch_folder(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self.folder}/{name}"

    def predictions(
        self, df: DataFrame, columns: Mapping[str, Column | str], **options: object
    ) -> None:
        """Write ``predictions/`` as CSV; ``columns`` maps each header name to its source column."""
        output_df = df.select(*columns.values()).toDF(*columns)
        write_csv(output_df, self.path("predictions"), "overwrite", **options)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def quarantine(self, df: DataFrame) -> None:
        """Write rejected rows to ``quarantine/``."""
        self.table("quarantine", df)

    def report(self, name: str, df: DataFrame) -> None:
        """Log a small metrics table and write it to ``reports/<name>/`` as JSON Lines."""
        arrow_table = df.limit(MAX_REPORT_ROWS + 1).toArrow()
        if arrow_table.num_rows > MAX_REPORT_ROWS:
            raise TooManyRowsError(
                f"more than {MAX_REPORT_ROWS} rows in the report {name}"
            )
        self._write_report(name, arrow_table)

    def report_values(self, name: str, **values: object) -> None:
        """Log and write a single-row report built from keyword arguments."""
        self._write_report(name, pa.Table.from_pylist([values]))

    def _write_report(self, name: str, arrow_table: pa.Table) -> None:
        log.info("%s: %s", name, arrow_table.to_pylist())
        report_df = self.spark.createDataFrame(arrow_table).coalesce(1)
        report_df.write.mode("overwrite").json(
            self.path(f"reports/{name}"), ignoreNullFields=False
        )
