"""A splittable CSV reader that supports multiline quoted fields and tracks line numbers.

Spark's built-in reader processes each multiline file in a single task and provides no line
numbers. This module reads files as plain text and derives line numbers from per-split line counts.
A newline is inside a quoted field if and only if an odd number of quotes precede it in the file.
Only the lines of multiline records are shuffled.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.joins import lookup_join
from tabwright.operators.ordering import running_total, assign_sequential_ids
from tabwright.runtime import collect_bounded, materialize

MAX_HEADERS = 64
# Quotes spanning more lines than this are treated as unmatched, and their lines as malformed.
MAX_RECORD_LINES = 10_000
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting violates RFC 4180."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(fields, unquote),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines from each unclosed quote through its closing quote into one record."""
    unbalanced = lines.filter(F.regexp_count("text", F.lit('"')) % 2 == 1).select(
        "file", "line_no"
    )
    if unbalanced.isEmpty():
        return lines
    record_starts = (
        assign_sequential_ids(unbalanced, ["line_no"], "turn", ["file"])
        .groupBy("file", F.expr("(turn - 1) div 2"))
        .agg(F.min("line_no").alias("opens"), F.max("line_no").alias("closes"))
        .filter(F.col("closes") - F.col("opens") < MAX_RECORD_LINES)
        .select("opens", F.explode(F.sequence("opens", "closes")).alias("line_no"))
    )
    tagged = lookup_join(lines, record_starts, ["line_no"])
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    grouped = tagged.filter("opens IS NOT NULL").groupBy(
        "file", F.col("opens").alias("start")
    )
    merged = grouped.agg(F.array_join(sorted_lines, "\n")).toDF(
        "file", "line_no", "text"
    )
    return tagged.filter("opens IS NULL").select(*merged.columns).union(merged)


@dataclass(frozen=True)
class Records:
    """The distinct ``headers`` and parsed ``rows`` of a set of CSV files.

    Each row has its raw ``text``, its ``fields`` (null if the field count differs from the
    header's), a ``header`` index into ``headers``, and a ``line_no``. Line numbers start at 1,
    exclude header lines, and continue across files in file name order.
    """

    headers: list[list[str]]
    rows: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, quoted_breaks: bool = True
    ) -> Records:
        """Read a file or directory. If ``quoted_breaks`` is false, each line is one record."""
        # Materialize to keep the generated IDs stable; they are consecutive within a split.
        raw_df = materialize(
            spark.read.text(path, lineSep="\n").selectExpr(
                "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file",
                "_metadata.file_block_start AS block",
                "monotonically_increasing_id() AS serial",
                "value AS text",
            )
        )
        has_header = (F.col("block") == 0).cast("long")
        splits = raw_df.groupBy("file", "block").agg(
            (F.min("serial") + has_header).alias("first"),
            (F.count("*") - has_header).alias("lines"),
        )
        offsets = running_total(splits, ["file", "block"], F.col("lines"))
        with_offsets = lookup_join(raw_df, offsets, ["file", "block"])
        header_df = with_offsets.filter("serial < first").select(
            "file", F.col("text").alias("head")
        )
        raw_headers = collect_bounded(
            header_df.select("head").distinct(), MAX_HEADERS, "CSV headers"
        )
        raw_headers = sorted(line for (line,) in raw_headers)
        headers = [next(csv.reader([line]), []) for line in raw_headers]

        lines = with_offsets.filter("serial >= first")
        lines = lines.selectExpr(
            "file", "before + serial - first + 1 AS line_no", "text"
        )
        records_df = _merge_multiline_records(lines) if quoted_breaks else lines
        header_index = F.lit(0)
        if len(headers) > 1:
            records_df = lookup_join(records_df, header_df, ["file"])
            header_index = (
                F.array_position(F.lit(raw_headers), F.col("head")).cast("int") - 1
            )
        text = F.regexp_replace("text", r"\r\z", "").alias("text")
        num_fields = F.get(F.lit([*map(len, headers), 0]), F.col("header"))
        return cls(
            headers,
            records_df.select("line_no", header_index.alias("header"), text)
            .withColumn("fields", _split_fields(F.col("text")))
            .withColumn(
                "fields", F.when(F.size("fields") == num_fields, F.col("fields"))
            ),
        )
