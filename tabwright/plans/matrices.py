"""Ingestion of wide numeric CSV exports that have no ID column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.tables import tagged_union
from tabwright.runtime import in_parallel
from tabwright.sources.csv import read_matrix
from tabwright.sources.output import JobOutput

__all__ = ["load_in_file_order"]

EXPORT_NAMES = ("digit_train", "digit_test", "molecule_train", "molecule_test")
LABEL_NAMES = ("label", "activity")


def load_in_file_order(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    exports: Sequence[str] = EXPORT_NAMES,
    label_names: Sequence[str] = LABEL_NAMES,
) -> DataFrame:
    """Number and parse the lines of each ``<export>.csv``, quarantining the malformed ones.

    The header determines the expected field count and whether the first field is a label.
    """

    def read_export(name: str) -> DataFrame:
        return read_matrix(spark, f"{input_dir}/{name}.csv", label_names)

    lines = tagged_union(
        dict(zip(exports, in_parallel(spark, read_export, exports))), "export_name"
    )
    is_malformed = F.col("broken_line").isNotNull()
    JobOutput(spark, output_dir).quarantine(
        lines.filter(is_malformed).drop("label", "features")
    )
    status = F.when(is_malformed, "quarantined").otherwise("loaded").alias("status")
    return lines.select("export_name", "line_no", status, "label", "features")
