"""Read ``.warc.zst`` archives into DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm.relations import join_wide_rows, semi_join_documents
from tabwright.llm.warc import format as warc
from tabwright.runtime import materialize, ship_package

_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _iter_captures(path: str, content: memoryview) -> Iterator[dict]:
    for offset, length, record in warc.iter_frames(content):
        fields, block = warc.parse_record(record)
        if (record_type := fields.get("warc-type")) not in ("response", "revisit"):
            continue
        (http_headers, payload), declared_digest = warc.split_message(
            block
        ), fields.get("warc-payload-digest")
        if record_type == "revisit":
            payload = None
            size = _parse_optional_int(http_headers.get("content-length"))
            digest = declared_digest
        else:
            size, digest = len(payload), warc.digest(payload)
            if (
                declared_digest
                and declared_digest.startswith("sha1:")
                and declared_digest != digest
            ):
                raise ValueError(
                    f"the payload at offset {offset} does not match its digest"
                )
        yield {
            "archive": path,
            "offset": offset,
            "length": length,
            "record_type": record_type,
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "page_id": _parse_optional_int(fields.get(warc.PAGE_ID_HEADER.lower())),
            "refers_to": _parse_optional_int(
                fields.get(warc.REFERS_TO_PAGE_ID_HEADER.lower())
            ),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload,
        }


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for row in _iter_captures(path, memoryview(content.as_buffer())):
                    rows.append(row)
                    buffered_bytes += row["length"] + len(row["payload"] or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (ValueError, zstandard.ZstdError) as error:
                raise ValueError(f"{path} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in ``folder`` into one row per response or revisit record.

    Each archive is read by a single task. ``archive``, ``offset`` and ``length`` locate the
    record's frame. A response includes its ``payload``, whose size and digest are recomputed. A
    revisit has a null payload, reports the declared size and digest of the original payload, and
    has the original page's id in ``refers_to``. A corrupt archive raises an error with its path.
    """
    ship_package(spark)
    glob_pattern = f"{{*{warc.ARCHIVE_SUFFIX},{warc.PART_FILE_GLOB}}}"
    files = spark.read.load(folder, "binaryFile", pathGlobFilter=glob_pattern)
    return files.select("path", "content").mapInArrow(
        _parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of every page written by ``write_archives``.

    Each revisit is joined to the payload of the response it references. The join is salted, so a
    payload shared by many pages is copied across many tasks. A missing response raises an error
    with its page id. A folder without archives produces an empty result.
    """
    records = read_archives(spark, folder)
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    revisits = materialize(revisits.select("page_id", "url", "refers_to"))
    referenced_ids = revisits.select("refers_to")
    originals = semi_join_documents(responses, "page_id", referenced_ids.toDF("doc_id"))
    originals = materialize(originals.selectExpr("page_id AS refers_to", "payload"))
    if (
        missing := referenced_ids.distinct()
        .subtract(originals.select("refers_to"))
        .first()
    ):
        raise ValueError(f"{folder} lacks the response of page {missing.refers_to}")
    resolved_revisits = join_wide_rows(
        revisits, originals, "refers_to", salt_by="page_id"
    )
    columns = "page_id", "url", "string(payload) AS html"
    return responses.selectExpr(*columns).union(resolved_revisits.selectExpr(*columns))
