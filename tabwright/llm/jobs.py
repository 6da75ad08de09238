"""Jobs that prepare a text corpus for language-model training.

Most jobs apply one operator to the tables in an input directory and return a per-row report. The
last three output the processed data: trimmed texts, restored pages and shards of token sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.chat import format_conversations
from tabwright.llm.columns import text_or_empty
from tabwright.llm.decontamination import find_contamination
from tabwright.llm.exact_dedup import find_exact_duplicates
from tabwright.llm.language import fit_language_model, identify_languages
from tabwright.llm.markup import extract_declared_language, extract_visible_text
from tabwright.llm.near_dedup import MinHash, find_near_duplicates
from tabwright.llm.packing import VectorBestFit, assemble_sequences, pack_pieces
from tabwright.llm.quality import fit_quality_model, score_quality
from tabwright.llm.schema import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from tabwright.llm.sharding import assign_shards, shard_for_key, write_shards
from tabwright.llm.substrings import remove_repeated_substrings
from tabwright.llm.tokens import TOKEN_ID_DTYPE, tokenize_into_pieces
from tabwright.llm.warc import read_archives, read_pages, write_archives
from tabwright.runtime import materialize
from tabwright.sources.output import JobOutput

__all__ = [
    "exact_copies",
    "near_duplicates",
    "languages",
    "archived_pages",
    "repeated_substrings",
    "formatted_conversations",
    "document_shards",
    "benchmark_contamination",
    "quality_scores",
    "packed_pieces",
    "trimmed_texts",
    "restored_pages",
    "training_shards",
]

EOS_TOKEN_ID = 2


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case, and keep the largest id per group."""
    return find_exact_duplicates(DOCUMENTS.read(spark, input_dir))


def near_duplicates(
    spark: SparkSession, input_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group documents that share most of their five-word shingles and keep the smallest id."""
    return find_near_duplicates(DOCUMENTS.read(spark, input_dir), MinHash(threshold))


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify the language of every web page and every document.

    The text model is trained on the documents' ``lang`` column. Pages also use their declared
    language and URL as evidence, and documents use their source. Each output row has either a
    ``page_id`` or a ``doc_id``.
    """
    documents = DOCUMENTS.read(spark, input_dir)
    html = F.col("html")
    parsed_cols = extract_visible_text(html).alias("text"), extract_declared_language(
        html
    ).alias("declared")
    page_texts = PAGES.read(spark, input_dir).select("page_id", "url", *parsed_cols)
    doc_texts = documents.select("doc_id", F.col("source").alias("url"), "text")
    all_texts = page_texts.unionByName(doc_texts, allowMissingColumns=True)
    predictions = identify_languages(
        all_texts.withColumn("key", F.struct("doc_id", "page_id")),
        fit_language_model(documents),
        id_col="key",
        url_col="url",
        declared_col="declared",
    )
    return predictions.select("id.*", *predictions.columns[1:])


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files to a new ``archives/`` directory and return the records read back."""
    archive_dir = JobOutput(spark, output_dir).path("archives")
    write_archives(PAGES.read(spark, input_dir), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def repeated_substrings(
    spark: SparkSession, input_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Report per-document statistics after removing previously seen substrings."""
    return remove_repeated_substrings(
        DOCUMENTS.read(spark, input_dir), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def formatted_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format every conversation as one training text with a loss mask."""
    return format_conversations(CONVERSATIONS.read(spark, input_dir))


def document_shards(spark: SparkSession, input_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard (by id) and a slot within that shard.

    ``grown_shard`` is the shard the document would be assigned with ``shards + 1`` shards.
    """
    text_bytes = text_or_empty("text").cast("binary")
    manifest = DOCUMENTS.read(spark, input_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest, shards).withColumn(
        "grown_shard", shard_for_key("doc_id", shards + 1)
    )


def benchmark_contamination(
    spark: SparkSession, input_dir: str, window: int = 13
) -> DataFrame:
    """Count each document's words that overlap a benchmark item, flagging overlap of 5% or more."""
    tables = DOCUMENTS.read(spark, input_dir), BENCHMARK.read(spark, input_dir)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(*tables, window=window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's quality, holding a third of the labels out for validation."""
    documents = DOCUMENTS.read(spark, input_dir)
    model = fit_quality_model(
        documents, LABELS.read(spark, input_dir).filter(~_is_held_out())
    )
    return score_quality(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def tokenize_with_checksums(
    docs: DataFrame, fit: VectorBestFit, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces sized for ``fit`` and add a CRC-32 of each piece's token ids."""
    pieces = tokenize_into_pieces(
        docs,
        max_tokens=fit.longest_piece,
        end_id=EOS_TOKEN_ID,
        tokenizer_path=tokenizer_path,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(
    spark: SparkSession,
    input_dir: str,
    max_tokens: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and assign each piece a training sequence and a position within it."""
    packer = VectorBestFit(max_tokens)
    pieces = tokenize_with_checksums(
        DOCUMENTS.read(spark, input_dir), packer, tokenizer_path
    )
    return pack_pieces(pieces.drop("ids"), packer)


def trimmed_texts(
    spark: SparkSession, input_dir: str, min_bytes: int = 100
) -> DataFrame:
    """Return each document's text with previously seen substrings removed.

    If a removal splits a multi-byte character, its remaining bytes are replaced with U+FFFD.
    """
    trimmed = remove_repeated_substrings(DOCUMENTS.read(spark, input_dir), min_bytes)
    return trimmed.select(
        "doc_id", F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    )


def restored_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output directory of ``archived_pages`` back into a table of pages."""
    return read_pages(spark, JobOutput(spark, input_dir).path("archives"))


def training_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shards: int = 16,
    max_tokens: int = 1024,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write documents as packed, shuffled token sequences to a new ``shards/`` directory.

    Special-token strings in the input are tokenized as plain text. Returns the ``sequences`` and
    ``tokens`` counts for each non-empty ``shard``, computed from the written files.
    """
    packer = VectorBestFit(max_tokens)
    shard_dir = JobOutput(spark, output_dir).path("shards")
    pieces = tokenize_into_pieces(
        DOCUMENTS.read(spark, input_dir),
        max_tokens=packer.longest_piece,
        end_id=end_id,
        tokenizer_path=tokenizer_path,
        parse_special_tokens=False,
    )
    sequences = materialize(assemble_sequences(pack_pieces(pieces, packer)))
    sharded_df = assign_shards(sequences, shards, key="sequence_id")
    write_shards(sharded_df, shard_dir)
    token_count = F.expr(f"sum(length(ids)) div {TOKEN_ID_DTYPE.itemsize}")
    written_df = spark.read.schema(sharded_df.schema).parquet(shard_dir)
    return written_df.groupBy("shard").agg(
        F.count("*").alias("sequences"), token_count.alias("tokens")
    )
