"""Language identification by Bayesian fusion of text, URL and markup evidence.

    posterior  =  prior(language | host)  *  likelihood(markup)  *  likelihood(text)  /  constant

Text is scored with a naive Bayes model over byte trigrams. The normalized scores (votes) are also
summed by group to estimate the other factors. The prior is smoothed hierarchically: global, URL
suffix, domain, then host. The markup factor estimates the reliability of each declared language.
All sums are leave-one-out, so a text's own vote is not double counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.blocks import map_blocks, matrix_to_list_array, texts_to_buffer
from tabwright.llm.columns import is_hash_sampled, bind_once, text_or_empty
from tabwright.llm.markup import parse_url_parts, language_from_tld
from tabwright.llm.relations import deduplicate_by_id, anti_join_documents
from tabwright.operators.joins import lookup_join
from tabwright.runtime import collect_bounded, materialize, spread

UNKNOWN_LANGUAGE = "und"
MAX_LANGUAGES = 256
SAMPLE_PER_LANGUAGE = 10_000
_TRIGRAM_HASH_BITS = 16
_NUM_TRIGRAM_BUCKETS = 1 << _TRIGRAM_HASH_BITS
# Smoothing: the probability mass each language spreads uniformly over all trigrams, seen or not.
_NOISE = 0.02


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps every ASCII byte except a-z to a space."""
    table = np.arange(256, dtype=np.uint8)
    table[: ord("a")] = table[ord("z") + 1 : 128] = ord(" ")
    return table


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all byte trigrams centered on a letter, and per-text offsets into them."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = texts_to_buffer(padded)
    data = _build_letter_table()[data].astype(np.uint32)
    letter_indices = np.flatnonzero(data[1:-1] != ord(" "))
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[letter_indices]
    hashes = trigrams * np.uint32(2654435761) >> (32 - _TRIGRAM_HASH_BITS)
    return hashes.astype(np.intp), np.searchsorted(letter_indices, offsets)


@dataclass(frozen=True)
class TrigramLanguageModel:
    """Trigram log probabilities, with one row per language.

    The first language is ``UNKNOWN_LANGUAGE``, which has a uniform trigram distribution. It scores
    highest when about half of a text's trigrams belong to no language seen in training.

    Trigrams within a text are strongly correlated, so even a long text is weighted as at most
    ``max_evidence`` trigrams. This is decisive for monolingual text, but lets the other evidence
    influence mixed-language text.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    max_evidence: float = 8.0

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of log likelihoods per text, and a mask of the texts that have letters."""
        trigrams, offsets = _hash_trigrams(texts)
        has_letters = np.diff(offsets) > 0
        scores = np.zeros((len(texts), len(self.languages)))
        for column, log_probs in zip(scores.T, self.log_probabilities):
            column[has_letters] = np.add.reduceat(
                log_probs[trigrams], offsets[:-1][has_letters], dtype=float
            )
        # Each byte appears in three trigrams but should count as a single observation.
        return scores / (3 + np.diff(offsets) / self.max_evidence)[:, None], has_letters


def fit_language_model(
    labeled_df: DataFrame,
    *,
    text_col: str = "text",
    language_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> TrigramLanguageModel:
    """Fit a trigram model on a hash-based sample of about ``sample_per_language`` texts per language.

    Unlabeled rows are ignored. With no labeled rows, the model contains only ``UNKNOWN_LANGUAGE``.
    """
    language = F.col(language_col).cast("string").alias("language")
    train_df = labeled_df.select(language, text_or_empty(text_col).alias("text"))
    train_df = train_df.filter(F.col("language") != UNKNOWN_LANGUAGE)
    doc_counts = dict(
        collect_bounded(
            train_df.groupBy("language").count(), MAX_LANGUAGES, "languages"
        )
    )
    languages = (UNKNOWN_LANGUAGE, *sorted(doc_counts))
    sample_rates = F.lit(
        [sample_per_language / doc_counts.get(name, 1) for name in languages]
    )
    language_index = (
        F.array_position(F.lit(list(languages)), F.col("language")) - 1
    ).cast("int")
    sample = train_df.select(language_index.alias("number"), "text")
    sample = sample.filter(is_hash_sampled("text", F.get(sample_rates, "number")))

    def count_trigrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        trigrams, offsets = _hash_trigrams(batch["text"])
        language_indices = np.repeat(batch["number"].to_numpy(), np.diff(offsets))
        counts = np.bincount(language_indices * _NUM_TRIGRAM_BUCKETS + trigrams)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    sparse_counts = (
        map_blocks(sample, count_trigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_TRIGRAM_BUCKETS))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    counts[0] = 1
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TrigramLanguageModel(
        languages,
        np.log((1 - _NOISE) * freqs + _NOISE / _NUM_TRIGRAM_BUCKETS).astype(np.float32),
    )


@dataclass(frozen=True)
class FusionConfig:
    """Weights and thresholds for combining language evidence.

    Each group's votes are smoothed with ``strength`` pseudo-counts from its parent level.
    ``markup_trust`` and ``suffix_trust`` are the prior weights of the declared language and the
    country-code TLD's language. A prediction needs a posterior of at least ``min_confidence`` to
    be accepted.
    """

    strength: float = 10.0
    markup_trust: float = 0.9
    suffix_trust: float = 0.7
    min_confidence: float = 0.65

    def __post_init__(self) -> None:
        if not (
            self.strength > 0
            and 0 <= self.markup_trust < 1
            and 0 <= self.suffix_trust < 1
        ):
            raise ValueError(f"a setting is out of range: {self}")


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return bind_once(weights, divide_by_sum)


def _score_texts(df: DataFrame, model: TrigramLanguageModel) -> DataFrame:
    """Replace ``text`` with ``vote``: likelihoods that sum to 1, or zeros if it has no letters."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores, has_letters = broadcast_model.value.log_likelihoods(batch["text"])
        votes = np.exp(scores - scores.max(axis=1, keepdims=True))
        votes *= (has_letters / votes.sum(axis=1))[:, None]
        yield batch.drop_columns("text").append_column(
            "vote", matrix_to_list_array(votes)
        )

    return map_blocks(
        df, score_batch, f"{df.drop('text').schema.toDDL()}, vote array<double>"
    )


def _add_posteriors(
    scored_df: DataFrame, languages: tuple[str, ...], config: FusionConfig
) -> DataFrame:
    """Add a ``posterior`` column, using the URL part columns and ``declared`` if present."""
    language_names = F.lit(list(languages))
    num_languages = len(languages)
    vote_sums = F.array(*[F.sum(F.col("vote")[i]) for i in range(num_languages)]).alias(
        "votes"
    )

    def smooth_votes(votes: Column, parent_prior: Column) -> Column:
        other_votes = F.zip_with(
            votes, "vote", lambda total, own: F.greatest(total - own, F.lit(0))
        )
        return _normalize_weights(
            F.zip_with(other_votes, parent_prior, lambda n, p: n + config.strength * p)
        )

    def add_group_estimate(
        df: DataFrame, key: str, parent_prior: Column, output_col: str
    ) -> DataFrame:
        group_votes = scored_df.dropna(subset=key).groupBy(key).agg(vote_sums)
        votes = F.col("votes")
        estimate = F.when(votes.isNull(), parent_prior).otherwise(
            smooth_votes(votes, parent_prior)
        )
        return (
            lookup_join(df, group_votes, [key])
            .withColumn(output_col, estimate)
            .drop("votes")
        )

    def bias_prior(language: Column, trust: float) -> Column:
        one_hot = F.transform(
            language_names, lambda name: (name == language).cast("double")
        )
        biased = F.zip_with(
            "overall", one_hot, lambda p, indicator: (1 - trust) * p + trust * indicator
        )
        return F.when(F.array_contains(language_names, language), biased).otherwise(
            F.col("overall")
        )

    global_votes = F.lit(
        [votes or 0.0 for votes in scored_df.agg(vote_sums).first()[0]]
    )
    df = scored_df.withColumn(
        "overall",
        smooth_votes(global_votes, F.lit([1 / num_languages] * num_languages)),
    )
    df = df.withColumns({"prior": F.col("overall"), "given_markup": F.col("overall")})
    if "host" in scored_df.columns:
        tld_prior = bias_prior(language_from_tld(F.col("suffix")), config.suffix_trust)
        df = add_group_estimate(df, "suffix", tld_prior, "prior")
        df = add_group_estimate(df, "domain", F.col("prior"), "prior")
        df = add_group_estimate(df, "host", F.col("prior"), "prior")
    if "declared" in scored_df.columns:
        declared_prior = bias_prior(F.col("declared"), config.markup_trust)
        df = add_group_estimate(df, "declared", declared_prior, "given_markup")

    def unnormalized_posterior(prior: Column, i: Column) -> Column:
        markup_likelihood = F.get("given_markup", i) / F.get("overall", i)
        return (
            prior
            * markup_likelihood
            * F.when(F.col("lettered"), F.get("vote", i)).otherwise(1)
        )

    df = df.withColumn("lettered", F.array_max("vote") > 0)
    return df.withColumn(
        "posterior", _normalize_weights(F.transform("prior", unnormalized_posterior))
    )


def identify_languages(
    df: DataFrame,
    model: TrigramLanguageModel,
    config: FusionConfig = FusionConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    url_col: str | None = None,
    declared_col: str | None = None,
) -> DataFrame:
    """Return ``id``, ``language``, ``confidence``, ``text_language`` and ``accepted`` for each row.

    ``language`` has the highest posterior, and ``text_language`` is predicted from the text alone.
    A row is accepted if both are known languages and ``confidence`` is at least
    ``config.min_confidence``. Ties resolve to ``UNKNOWN_LANGUAGE`` first, then alphabetically.

    Missing or unparseable URLs and language declarations are ignored. A text that is null or has no
    letters is never accepted, although its metadata may still yield a ``language``. Long texts are
    not truncated. Rows with null ids and duplicate rows are processed like any other. Other columns
    are ignored, and empty input gives an empty result.
    """
    input_cols = {"id": F.col(id_col), "text": text_or_empty(text_col)}
    if url_col:
        input_cols |= parse_url_parts(F.col(url_col))
    if declared_col:
        input_cols["declared"] = F.col(declared_col).cast("string")
    columns = [column.alias(name) for name, column in input_cols.items()]
    scored_df = materialize(_score_texts(spread(df, id_col).select(*columns), model))

    def argmax_language(weights_col: str) -> Column:
        max_position = F.array_position(weights_col, F.array_max(weights_col)).cast(
            "int"
        )
        return F.element_at(F.lit(list(model.languages)), max_position)

    is_known = (F.col("language") != UNKNOWN_LANGUAGE) & (
        F.col("text_language") != UNKNOWN_LANGUAGE
    )
    return (
        _add_posteriors(scored_df, model.languages, config)
        .withColumns(
            {
                "language": argmax_language("posterior"),
                "confidence": F.array_max("posterior"),
            }
        )
        .withColumn("text_language", argmax_language("vote"))
        .withColumn(
            "accepted", is_known & (F.col("confidence") >= config.min_confidence)
        )
        .select("id", "language", "confidence", "text_language", "accepted")
    )


def drop_unidentified_languages(
    docs: DataFrame,
    model: TrigramLanguageModel,
    config: FusionConfig = FusionConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    url_col: str | None = None,
    declared_col: str | None = None,
) -> DataFrame:
    """Return the rows that ``identify_languages`` accepts, with all columns unchanged.

    Rows with a null id are dropped, and the rest are deduplicated by id (see ``deduplicate_by_id``).
    If the model has no trained languages, language filtering is skipped.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    if model.languages == (UNKNOWN_LANGUAGE,):
        return docs
    column_kwargs = {
        "text_col": text_col,
        "url_col": url_col,
        "declared_col": declared_col,
    }
    predictions = identify_languages(
        docs, model, config, id_col=id_col, **column_kwargs
    )
    rejected_ids = predictions.filter(~F.col("accepted")).selectExpr("id AS doc_id")
    return anti_join_documents(docs, id_col, rejected_ids)
