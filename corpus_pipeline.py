"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input directory. The first four
stages only filter rows. Every stage drops rows with a null id, deduplicates by id, tolerates extra
columns, processes texts without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.exact_dedup import drop_exact_duplicates
from tabwright.llm.jobs import tokenize_with_checksums
from tabwright.llm.language import drop_unidentified_languages, fit_language_model
from tabwright.llm.near_dedup import MinHash, drop_near_duplicates
from tabwright.llm.packing import VectorBestFit, pack_pieces
from tabwright.llm.schema import BENCHMARK, DOCUMENTS
from tabwright.sources.output import JobOutput


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified as any of the languages in the ``lang`` column.

    ``source`` is used as the host. Texts that are null, have no letters, or mix languages evenly
    are dropped. A null ``lang`` or ``source`` does not cause a row to be dropped; if no document
    has a ``lang``, all are kept.
    """
    return drop_unidentified_languages(docs, fit_language_model(docs), url_col="source")


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id.

    Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep the smallest id per cluster.

    Documents with no words are kept.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with benchmark passages reaches 5%.

    Documents with no words are kept.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into sequences of up to 1024 tokens.

    Returns each chunk with its ids and its position in a sequence. Null text is treated as empty.
    """
    packer = VectorBestFit(max_tokens=1024)
    return pack_pieces(tokenize_with_checksums(docs, packer), packer)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the final result.

    Each result is written as Parquet under its stage name and read back for the next stage.
    If ``output_dir`` is not set, results go to a new directory under ``spark.checkpoint.dir``.
    """
    output = JobOutput(spark, output_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs
