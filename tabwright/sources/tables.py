"""Named input tables with declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.functions.vectors import is_complete
from tabwright.runtime import materialize
from tabwright.sources.csv import get_fields_by_name, require_well_formed
from tabwright.sources.records import Records

# Surrogate key column. If the CSV files omit it, it is filled with line numbers in file order.
POSITION_COLUMN = "row_pos"


def read_if_present(read_fn: Callable[[], DataFrame]) -> DataFrame | None:
    """Return the result of ``read_fn``, or None if the path it reads does not exist."""
    try:
        return read_fn()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class Table:
    """An input table, defined by its name in the input directory and its DDL schema.

    If the last column is an array, ``csv_fields`` names the CSV fields that hold its elements.
    The first ``keys`` columns are non-nullable.
    """

    name: str
    schema: str
    csv_fields: tuple[str, ...] = ()
    keys: int = 1

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read ``<name>.parquet``, falling back to ``<name>.csv``; either may be a directory."""
        stem = f"{folder}/{self.name}"
        df = read_if_present(
            lambda: spark.read.schema(self.schema).parquet(f"{stem}.parquet")
        )
        if df is None:
            df = read_if_present(
                lambda: self.read_csv(spark, folder).drop("broken_line")
            )
        if df is None:
            raise FileNotFoundError(f"neither {stem}.parquet nor {stem}.csv exists")
        return df

    def read_csv(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read ``<name>.csv``, matching columns by header. Empty or unparsable values become null.

        A malformed record or a null key fails the job. In a table with an array column, an invalid
        record that has a key is instead retained for quarantine, with a null array and its raw
        text in ``broken_line``.
        """
        path = f"{folder}/{self.name}.csv"
        schema = StructType.fromDDL(self.schema)
        df = self._typed(Records.read(spark, path), schema)
        has_key = F.expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in schema.names[: self.keys])
        )
        is_valid = F.col("_well_formed") & has_key
        if self.csv_fields:
            array_col = schema.names[-1]
            has_valid_array = is_valid & is_complete(
                F.col(array_col), len(self.csv_fields)
            )
            df = df.withColumn(array_col, F.when(has_valid_array, F.col(array_col)))
            is_valid = F.col(array_col).isNotNull()
        corrupt_record = F.when(~is_valid, F.col("_line")).alias("broken_line")
        parsed_df = materialize(df.select("line_no", *schema.names, corrupt_record))
        if not self.csv_fields:
            return require_well_formed(parsed_df, path)
        require_well_formed(parsed_df.filter(~has_key), path)
        return parsed_df.drop("line_no")

    def _typed(self, records: Records, schema: StructType) -> DataFrame:
        scalar_cols = schema.names[:-1] if self.csv_fields else schema.names
        header_cols = {
            name.strip().lower() for header in records.headers for name in header
        }
        names = [
            name
            for name in scalar_cols
            if name != POSITION_COLUMN or POSITION_COLUMN in header_cols
        ]
        # Fall back to a plain split so that a record with the wrong field count still has a key.
        df = records.rows.withColumn("_well_formed", F.col("fields").isNotNull())
        df = df.withColumn("fields", F.coalesce("fields", F.split("text", ",")))
        df = df.withColumn(
            "fields", get_fields_by_name(records, [*names, *self.csv_fields])
        )
        raw_cols = {POSITION_COLUMN: F.col("line_no")}
        raw_cols |= {
            name: F.nullif(F.col("fields")[i], F.lit(""))
            for i, name in enumerate(names)
        }
        if self.csv_fields:
            raw_cols[schema.names[-1]] = F.slice(
                "fields", len(names) + 1, len(self.csv_fields)
            )
        typed_cols = [
            raw_cols[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
        return df.select(
            "line_no", "_well_formed", F.col("text").alias("_line"), *typed_cols
        )

    def stream(
        self, spark: SparkSession, inbox: str, files_per_batch: int | None
    ) -> DataFrame:
        """Stream Parquet files from ``inbox`` and its subdirectories."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(inbox)
