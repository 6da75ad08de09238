"""Benchmark decontamination by winnowing (Schleimer et al., 2003), using only DataFrame functions.

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Identical
windows select the same k-gram, so there are no false negatives. When a document fingerprint matches
a benchmark fingerprint, the surrounding windows become candidates and are verified by exact
comparison. The corpus is scanned once and its text is not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.columns import ascii_lower, indices, bind_once, text_or_empty
from tabwright.llm.relations import (
    broadcast_if_small,
    select_id_and_text,
    select_texts_with_unique_ids,
    deduplicate_by_id,
    anti_join_documents,
)
from tabwright.runtime import materialize

# Applied after lowercasing: matches a run of digits, letters a-z and non-ASCII characters.
_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
# Benchmark fingerprints are joined as a bitmap of 64-bit cells. The bitmap has at most 2**22 rows
# of two integers regardless of benchmark size, so it is always safe to broadcast.
_FINGERPRINT_BITS = 28
_CELL_BITS = 6


def extract_words(text: Column) -> Column:
    """Split text into the ASCII-lowercased words used for matching."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0)


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements with ``combine``, in O(log width) passes."""
    if width == 1:
        return values
    shift = width // 2

    def combine_pairs(partials: Column) -> Column:
        starts = indices(F.size(partials) - shift)
        return F.transform(
            starts, lambda i: combine(F.get(partials, i), F.get(partials, i + shift))
        )

    return bind_once(_sliding_reduce(values, width - shift, combine), combine_pairs)


@dataclass(frozen=True)
class Winnowing:
    """Fingerprinting scheme that detects every shared window whose length is in ``lengths``.

    ``lengths`` must be sorted in ascending order.
    """

    lengths: tuple[int, ...]

    @property
    def gram_words(self) -> int:
        """The number of words in a k-gram."""
        return self.lengths[0] // 2 + 1

    @property
    def window_grams(self) -> int:
        """The number of consecutive k-grams from which one fingerprint is selected."""
        return self.lengths[0] - self.gram_words + 1

    def picks(self, words: Column) -> Column:
        """Return the selected k-grams as longs: hash in the high 32 bits, position in the low 32."""
        hashes = _sliding_reduce(
            F.transform(words, lambda word: F.hash(word)), self.gram_words, F.hash
        )
        packed = F.transform(
            hashes, lambda gram_hash, i: F.shiftleft(gram_hash.cast("long"), 32) + i
        )
        return F.array_distinct(_sliding_reduce(packed, self.window_grams, F.least))

    def windows_around(self, packed_gram: Column) -> Column:
        """Return the ``start`` and ``end`` of every window that could have selected ``packed_gram``."""
        position = packed_gram.bitwiseAND(0xFFFFFFFF).cast("int")
        starts = [position - offset for offset in range(self.window_grams)]
        return F.array(
            *[
                _make_span(start, start + size)
                for start in starts
                for size in self.lengths
            ]
        )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _span_text(span: Column) -> Column:
    return F.concat_ws(
        " ", F.slice("words", span["start"] + 1, span["end"] - span["start"])
    )


def _build_winnowing_schemes(lengths: Sequence[int], window: int) -> list[Winnowing]:
    """Build one scheme per power-of-two bucket of window lengths.

    Bucketing stops short items from making the fingerprints of longer items less selective.
    """
    length_buckets = groupby(sorted({*lengths, window}), int.bit_length)
    return [Winnowing(tuple(bucket)) for _, bucket in length_buckets]


def _compute_fingerprints(
    words_df: DataFrame, schemes: Sequence[Winnowing]
) -> DataFrame:
    """Return one row per scheme and selected k-gram, with its bitmap ``cell`` and ``bit``."""
    selected_grams = F.array(*[scheme.picks(F.col("words")) for scheme in schemes])
    fingerprint = F.pmod(
        F.hash(F.shiftright("pick", 32), "scheme"), F.lit(2**_FINGERPRINT_BITS)
    )
    return (
        words_df.withColumn("picks", selected_grams)
        .select(*words_df.columns, F.posexplode_outer("picks").alias("scheme", "picks"))
        .select(
            *words_df.columns,
            "scheme",
            F.posexplode_outer("picks").alias("number", "pick"),
        )
        .withColumn("cell", F.shiftright(fingerprint, _CELL_BITS))
        .withColumn("bit", fingerprint % 2**_CELL_BITS)
    )


def _find_candidate_windows(
    corpus: DataFrame, items: DataFrame, schemes: Sequence[Winnowing]
) -> DataFrame:
    """Return the ``span`` and ``phrase`` of each document window around a matching fingerprint.

    Every document yields at least one row, even without a match, to preserve its ``n_words``.
    """
    bitmap = (
        _compute_fingerprints(items, schemes)
        .groupBy("cell")
        .agg(
            F.expr("bit_or(shiftleft(1L, bit)) FILTER (WHERE pick IS NOT NULL)").alias(
                "bits"
            )
        )
    )
    words_df = corpus.select("doc_id", extract_words(F.col("text")).alias("words"))
    is_match = F.bit_get("bits", "bit") == 1
    candidate_spans = [
        F.when(is_match & (F.col("scheme") == i), scheme.windows_around(F.col("pick")))
        for i, scheme in enumerate(schemes)
    ]
    span = F.col("span")
    in_bounds = (span["start"] >= 0) & (span["end"] <= F.size("words"))
    # No window starts with "#", so this key never matches; salting with the id avoids join skew.
    placeholder_key = F.concat(F.lit("#"), "doc_id")
    # Avoid lambdas from here on, so codegen fuses the steps into one loop that never copies ``words``.
    return (
        _compute_fingerprints(words_df, schemes)
        .join(F.broadcast(bitmap), "cell", "left")
        .filter(is_match | (F.coalesce("number", F.lit(0)) == 0))
        .withColumn("span", F.explode_outer(F.coalesce(*candidate_spans)))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "span",
            F.when(in_bounds, _span_text(span))
            .otherwise(placeholder_key)
            .alias("phrase"),
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the word positions covered by at least one of the sorted ``spans``."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["words"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["words"].cast(
        "long"
    )


def _compute_overlaps(
    corpus: DataFrame, benchmark: DataFrame, window: int, percent: float
) -> DataFrame:
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    items = materialize(
        benchmark.select("item_id", extract_words(text_or_empty("text")).alias("words"))
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window))).filter(
        "length > 0"
    )
    schemes = _build_winnowing_schemes(
        items.agg(F.collect_set("length")).first()[0], window
    )
    start = F.col("start")
    benchmark_windows = (
        items.withColumn(
            "start", F.explode(indices(F.size("words") - F.col("length") + 1))
        )
        .select(
            _span_text(_make_span(start, start + F.col("length"))).alias("window"),
            "item_id",
        )
        .distinct()
    )
    matched_span = F.when(F.col("window").isNotNull(), F.col("span"))
    n_hit = F.col("n_hit")
    return (
        _find_candidate_windows(corpus, items, schemes)
        .join(
            broadcast_if_small(benchmark_windows, "window"),
            F.col("phrase") == F.col("window"),
            "left",
        )
        .groupBy("doc_id", "n_words")
        .agg(
            F.sort_array(F.collect_set(matched_span)).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", _count_covered_words(F.col("spans")))
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    percent: float = 5,
) -> DataFrame:
    """Find spans where documents share ``window`` consecutive words with a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window`` is
    treated as a single window, and an item with no words never matches. Returns one row per
    document with ``doc_id``, ``n_words``, ``spans`` (word ranges of the matching windows),
    ``item_ids``, ``n_hit`` (number of words covered by the spans) and ``contaminated`` (true if
    ``n_hit`` is positive and at least ``percent`` percent of ``n_words``).

    Null or empty texts have no words and are never flagged. Long texts are not truncated. Rows
    with a null id are dropped, and the rest are deduplicated by id (see ``deduplicate_by_id``).
    Duplicate items count once; an item with a null id contributes to ``n_hit`` but is omitted from
    ``item_ids``. Other columns are ignored. An empty benchmark flags no documents, and an empty
    ``docs`` gives an empty result.
    """
    return _compute_overlaps(
        select_texts_with_unique_ids(docs, id_col, text_col), benchmark, window, percent
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    percent: float = 5,
) -> DataFrame:
    """Return the rows that ``find_contamination`` reports as clean, with all columns unchanged."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    overlaps = _compute_overlaps(
        select_id_and_text(docs, id_col, text_col), benchmark, window, percent
    )
    return anti_join_documents(docs, id_col, overlaps.filter("contaminated"))
