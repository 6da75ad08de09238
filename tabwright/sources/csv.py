"""Read and write RFC 4180 CSV files with headers, where embedded quotes are escaped by doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.parsing import (
    INTEGER_PATTERN,
    SCIENTIFIC_PATTERN,
    null_if_missing,
    parse_number,
)
from tabwright.operators.tables import melt
from tabwright.runtime import materialize
from tabwright.sources.records import Records

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnsError(ValueError):
    """Raised when a CSV header is missing a required column."""


class MalformedRecordsError(ValueError):
    """Raised when CSV records have invalid quoting, the wrong number of fields, or no key."""


def write_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", **options: object
) -> None:
    """Write one CSV file per partition, with a header and without trimming whitespace."""
    df.write.options(**{**DIALECT, **options}).mode(mode).csv(path)


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Scan CSV files with one record per line and headers matching ``schema``.

    The data is not materialized, so column pruning skips parsing unselected columns. A line that
    cannot be parsed fails the job.
    """
    # With enforceSchema off, Spark validates every file's header instead of mapping by position.
    return spark.read.csv(path, schema, **DIALECT, enforceSchema=False, mode="FAILFAST")


def get_fields_by_name(records: Records, names: Sequence[str]) -> Column:
    """Return an array column of the named fields, ignoring header case and column order."""
    index_arrays = []
    for header in records.headers:
        index_by_name = {
            name.strip().lower(): i for i, name in reversed(list(enumerate(header)))
        }
        if missing := [
            name for name in names if name.strip().lower() not in index_by_name
        ]:
            raise MissingColumnsError(
                f"a CSV header lacks the columns {', '.join(missing)}"
            )
        index_arrays.append(
            f"array({', '.join(str(index_by_name[n.strip().lower()]) for n in names)})"
        )
    indices_by_header = ", ".join(index_arrays) or "array(0)"
    return F.expr(f"transform(array({indices_by_header})[header], i -> get(fields, i))")


def select_text_columns(records: Records, names: Sequence[str]) -> DataFrame:
    """Select ``line_no``, the named fields as raw text, and ``broken_line`` for malformed rows."""
    selected_df = records.rows.withColumn("chosen", get_fields_by_name(records, names))
    columns = [F.col("chosen")[i].alias(name) for i, name in enumerate(names)]
    malformed_line = F.when(F.col("fields").isNull(), F.col("text")).alias(
        "broken_line"
    )
    return selected_df.select("line_no", *columns, malformed_line)


def require_well_formed(df: DataFrame, path: str) -> DataFrame:
    """Raise if any row has a ``broken_line``; otherwise drop that column and ``line_no``."""
    malformed_df = df.filter(F.col("broken_line").isNotNull()).select("line_no")
    if line_numbers := [
        str(line_no) for (line_no,) in malformed_df.orderBy("line_no").head(5)
    ]:
        raise MalformedRecordsError(
            f"{path} is malformed, first in data lines {', '.join(line_numbers)}"
        )
    return df.drop("line_no", "broken_line")


def read_text_by_header(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as raw text, preserving empty strings. A malformed record fails the job."""
    return require_well_formed(
        select_text_columns(Records.read(spark, path), columns), path
    )


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files and infer the schema, treating empty fields and ``NA`` as null.

    Inference scans all rows and casts fully numeric columns to ``bigint`` or ``double``. Spark's
    built-in inference supports only one null marker and parses codes like ``1D`` as numbers.
    """
    records = Records.read(spark, path)
    if not records.headers:
        raise MissingColumnsError(f"no file under {path} has a header")
    raw_df = require_well_formed(
        materialize(select_text_columns(records, records.headers[0])), path
    )
    text_df = raw_df.select(
        *[
            null_if_missing(raw_df[i]).alias(name)
            for i, name in enumerate(raw_df.columns)
        ]
    )
    value = F.col("value")
    inferred_type = (
        F.when(
            F.every(parse_number(value, INTEGER_PATTERN, "bigint").isNotNull()),
            "bigint",
        )
        .when(F.every(parse_number(value, SCIENTIFIC_PATTERN).isNotNull()), "double")
        .otherwise("string")
    )
    values_df = melt(text_df, text_df.columns, "string").filter(value.isNotNull())
    column_types = dict(values_df.groupBy("column_name").agg(inferred_type).collect())
    return text_df.selectExpr(
        *[
            f"CAST(`{name}` AS {column_types.get(name, 'string')}) AS `{name}`"
            for name in text_df.columns
        ]
    )


def read_matrix(
    spark: SparkSession, path: str, label_names: Sequence[str]
) -> DataFrame:
    """Read all-numeric files as ``line_no``, ``label``, ``features`` and ``broken_line``.

    The first column is the label if its name is in ``label_names``. A line that is unparseable or
    has the wrong field count is never padded or truncated: its label and features are null, and
    ``broken_line`` holds its raw text.
    """
    records = Records.read(spark, path, quoted_breaks=False)
    lowercase_label_names = [*map(str.lower, label_names)]
    label_counts = [
        int(bool(h) and h[0].strip().lower() in lowercase_label_names)
        for h in records.headers
    ]
    label_count = F.get(F.lit([*label_counts, 0]), F.col("header"))
    numbers = F.col("numbers")
    parsed_df = records.rows.withColumns(
        {
            "numbers": F.transform(
                "fields", lambda field: parse_number(field, SCIENTIFIC_PATTERN)
            ),
            "label": F.when(
                label_count == 1, parse_number(F.col("fields")[0], SCIENTIFIC_PATTERN)
            ),
        }
    )
    label = F.col("label").try_cast("int")
    is_valid = F.forall(numbers, lambda n: n.isNotNull()) & label.eqNullSafe(
        F.col("label")
    )
    return materialize(
        parsed_df.withColumn("sound", is_valid).select(
            "line_no",
            F.when(F.col("sound"), label).alias("label"),
            F.when(
                F.col("sound"), F.slice(numbers, label_count + 1, F.size(numbers))
            ).alias("features"),
            F.when(F.col("sound"), None).otherwise(F.col("text")).alias("broken_line"),
        )
    )
