"""Write pages to dictionary-compressed WARC archives, deduplicating payloads."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from fnmatch import fnmatchcase
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.columns import is_hash_sampled, text_or_empty
from tabwright.llm.relations import (
    broadcast_if_small,
    deduplicate_by_id,
    with_group_aggregates,
)
from tabwright.llm.warc import format as warc
from tabwright.runtime import (
    MAX_CONCURRENT_JOBS,
    in_parallel,
    materialize,
    ship_package,
    spread,
)

ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 112 << 10
# Limits for dictionary training: the number of sampled records and the payload bytes per record.
SAMPLE_RECORDS = 2_000
SAMPLE_BYTES = 16 << 10
# Spark's text writer appends a line feed to every row, which completes this skippable frame.
_TRAILER = warc.build_skippable_frame(warc.SKIPPABLE_MAGIC, b"\n")[:-1]
_ROWS_PER_BATCH = 256


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _make_target_uri(page_id: int, url: str | None) -> str:
    return quote(url, safe=punctuation) if url else f"urn:page:{page_id}"


def _build_warcinfo_record(date: str, first_frame: bytes) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(warc.digest(first_frame)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return warc.build_record(
        fields, b"software: tabwright\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original_id"]
    target_uri = _make_target_uri(page["page_id"], page["url"])
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(date, page["page_id"], target_uri),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        warc.PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": warc.digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc.build_message_header("HTTP/1.1 200 OK", http_fields)
    if original_id is None:
        return warc.build_record(fields, http_header + payload)
    original_uri = _make_target_uri(original_id, page["original_url"])
    fields |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _make_record_id(date, original_id, original_uri),
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": date,
        warc.REFERS_TO_PAGE_ID_HEADER: original_id,
    }
    return warc.build_record(fields, http_header)


def _with_revisit_references(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original_id`` and ``original_url`` to pages that duplicate an earlier payload."""
    # Compare payloads by SHA-256, because the SHA-1 digest in the records has known collisions.
    digests = materialize(
        pages.filter(F.length("payload") >= min_bytes).select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    aggs = {"original_id": F.min("page_id"), "original_url": F.min_by("url", "page_id")}
    duplicates = with_group_aggregates(
        digests, "digest", "page_id", aggs, having=F.count("*") > 1
    )
    revisits = duplicates.filter("page_id != original_id").select("page_id", *aggs)
    return pages.join(broadcast_if_small(revisits, "original_url"), "page_id", "left")


def _train_dictionary(pages: DataFrame, num_pages: int, date: str, level: int) -> bytes:
    """Train a Zstandard dictionary on the records of pages sampled by a hash of their ID."""
    truncated_urls = {
        name: F.substring(name, 1, 1024) for name in ("url", "original_url")
    }
    sample = (
        pages.filter(is_hash_sampled("page_id", SAMPLE_RECORDS / max(num_pages, 1)))
        .withColumns(
            {**truncated_urls, "payload": F.substring("payload", 1, SAMPLE_BYTES)}
        )
        .orderBy(F.xxhash64("page_id"))
        .limit(SAMPLE_RECORDS)
    )
    records = [_build_page_record(page, date) for page in sample.toArrow().to_pylist()]
    # The trainer needs several samples. Pad with warcinfo records so that empty input also works.
    records += [_build_warcinfo_record(date, bytes(i)) for i in range(16)]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, records, k=512, d=8, level=level
    ).as_bytes()


def _batch_frames_by_size(
    frames: Iterable[bytes], max_bytes: int
) -> Iterator[list[bytes]]:
    """Group frames into batches of at most ``max_bytes``; an oversized frame gets its own batch."""
    batch, batch_bytes = [], 0
    for frame in frames:
        if batch and batch_bytes + len(frame) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(frame)
        batch_bytes += len(frame)
    if batch:
        yield batch


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the committed, non-empty part files to use the archive suffix, in parallel."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = fs.listStatus(hadoop_path(output_dir))

    def rename_shard(shard: int) -> None:
        for status in (
            statuses[i] for i in range(shard, len(statuses), MAX_CONCURRENT_JOBS)
        ):
            src = status.getPath()
            if (
                fnmatchcase(name := src.getName(), warc.PART_FILE_GLOB)
                and status.getLen()
            ):
                dst = hadoop_path(
                    src.getParent(), name.removesuffix(".txt") + warc.ARCHIVE_SUFFIX
                )
                if not fs.rename(src, dst):
                    raise OSError(f"could not rename {src.toString()}")

    in_parallel(spark, rename_shard, range(MAX_CONCURRENT_JOBS))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 3,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per page to ``*.warc.zst`` files of about ``archive_bytes`` each.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID gets
    the response record, and its duplicates get revisit records. Records are dated ``captured_at``,
    which defaults to the current time. ``output_dir`` must not exist and may be on any file system
    Spark can write to. Writes use Spark's commit protocol, so a failed or retried task leaves no
    partial archive. Files are renamed to the archive suffix after the commit; if the job stops in
    between, ``read_archives`` still finds them all.

    Null HTML is written as an empty payload, and payloads are never truncated. A missing URL
    becomes ``urn:page:<id>``; spaces, control and non-ASCII characters in URLs are percent-encoded.
    Rows with a null ID are dropped, and the rest are deduplicated (see ``deduplicate_by_id``).
    Other columns are ignored, and empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    unique_pages = deduplicate_by_id(pages, id_col, html_col).select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    records_df = _with_revisit_references(
        spread(unique_pages, "page_id"), min_revisit_bytes
    )
    dictionary = _train_dictionary(records_df, unique_pages.count(), date, level)
    dict_frame = warc.build_skippable_frame(
        warc.DICTIONARY_MAGIC, zstandard.compress(dictionary)
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True
        ).compress
        frames = (
            compress(_build_page_record(page, date))
            for batch in batches
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH)
            for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        for chunk in _batch_frames_by_size(frames, archive_bytes):
            content = b"".join(
                [
                    dict_frame,
                    compress(_build_warcinfo_record(date, chunk[0])),
                    *chunk,
                    _TRAILER,
                ]
            )
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    archives = records_df.mapInArrow(build_archives, "content binary").select(
        F.col("content").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    _rename_part_files(spark, output_dir)
