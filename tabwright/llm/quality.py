"""Score document quality with k-nearest neighbors (k-NN) in a latent semantic space.

Features are hashed counts of words, word shapes and gaps between repeated words. They are weighted
by TF-IDF and projected onto the leading singular vectors of the labelled documents. The labelled
vectors are broadcast, and each batch of documents is scored by exact brute-force search, so
scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.vectors import to_numpy
from tabwright.llm.blocks import (
    TokenizedTexts,
    hash_strings,
    map_blocks,
    matrix_to_list_array,
)
from tabwright.llm.columns import is_hash_sampled
from tabwright.llm.relations import select_id_and_text, select_texts_with_unique_ids
from tabwright.operators.matrices import aggregate
from tabwright.runtime import materialize, spread

MAX_EXAMPLES = 16_384
MAX_MODEL_BYTES = 256 << 20
_WORD_CELLS = 768
_SHAPE_CELLS = 240
_GAP_CELLS = 16
_NUM_FEATURES = _WORD_CELLS + _SHAPE_CELLS + _GAP_CELLS
_EXAMPLES_PER_TASK = 8_192
_PRODUCTS_PER_BLOCK = 1 << 21
# Word shape rules: collapse each run of uppercase letters, other letters or digits to a placeholder.
_SHAPE_RULES = (
    (r"\p{Lu}{2,}", "AA"),
    (r"\p{Lu}", "A"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{N}+", "0"),
)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return hashed counts per text of words, word shapes and gaps between repeated words."""
    words = TokenizedTexts.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    word_features = (hash_strings(words.vocabulary) % _WORD_CELLS).astype(int)
    shape_features = (hash_strings(shapes) % _SHAPE_CELLS).astype(int) + _WORD_CELLS

    text_indices = words.owners()
    positions_by_word = (
        np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(text_indices)))
        & 0xFFFFFFFF
    )
    current = positions_by_word[1:]
    previous = positions_by_word[:-1]
    is_repeat = (words.codes[current] == words.codes[previous]) & (
        text_indices[current] == text_indices[previous]
    )
    log_gap_bins = np.zeros(len(text_indices), int)
    log_gap_bins[current[is_repeat]] = np.minimum(
        np.frexp((current - previous)[is_repeat])[1], _GAP_CELLS - 1
    )

    feature_indices = (
        word_features[words.codes],
        shape_features[words.codes],
        _NUM_FEATURES - _GAP_CELLS + log_gap_bins,
    )
    size = len(texts) * _NUM_FEATURES
    row_offsets = text_indices * _NUM_FEATURES
    return sum(
        np.bincount(row_offsets + idx, minlength=size) for idx in feature_indices
    ).reshape(-1, _NUM_FEATURES)


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies.

    The three feature groups are normalized separately so they have equal weight at any text length.
    """
    feature_groups = np.split(
        np.sqrt(counts) * idf, [_WORD_CELLS, _WORD_CELLS + _SHAPE_CELLS], axis=1
    )
    return np.hstack([_l2_normalize_rows(group) for group in feature_groups])


@dataclass(frozen=True)
class LatentSpace:
    """An LSA projection: IDF weights and the leading right singular vectors as columns."""

    idf: np.ndarray
    axes: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Project ``term_counts`` rows to unit vectors, or to zero for texts with no words."""
        return _l2_normalize_rows(_tf_idf(counts, self.idf) @ self.axes).astype(
            np.float32
        )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model over the latent vectors in ``examples`` and their binary ``labels``."""

    space: LatentSpace
    examples: np.ndarray
    labels: np.ndarray
    neighbors: int

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbors, weighted by cosine similarity.

        Examples tied with the k-th neighbor are included. If no similarity is positive, the score
        falls back to the mean of all labels, or to 0.5 if the model has no examples.
        """
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = max(len(self.labels) - self.neighbors, 0)
        batch_size = max(_PRODUCTS_PER_BLOCK // len(self.labels), 1)
        for start in range(0, len(vectors), batch_size):
            similarities = vectors[start : start + batch_size] @ self.examples.T
            cutoffs = np.maximum(np.partition(similarities, kth, axis=1)[:, kth], 1e-6)
            row_idx, example_idx = np.divmod(
                np.flatnonzero(similarities >= cutoffs[:, None]), len(self.labels)
            )
            weights = similarities[row_idx, example_idx].astype(float)
            total_weight = np.bincount(row_idx, weights, len(similarities))
            positive_weight = np.bincount(
                row_idx, weights * self.labels[example_idx], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + batch_size],
                where=total_weight > 0,
            )
        return scores


def _sample_labelled_term_counts(
    corpus: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``counts`` for up to ``max_examples`` labelled documents."""
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(corpus.select("doc_id"), "doc_id", "semi")
    )
    # Downsample by hash first so the sort only sees a small multiple of ``max_examples`` rows.
    downsampled = valid_labels.filter(
        is_hash_sampled(
            "doc_id", (2 * max_examples + 100) / max(valid_labels.count(), 1)
        )
    )
    sampled_labels = F.broadcast(
        downsampled.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )

    def count_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = matrix_to_list_array(term_counts(batch["text"]).astype(np.int32))
        yield batch.drop_columns("text").append_column("counts", counts)

    labelled = spread(corpus, "doc_id").join(sampled_labels, "doc_id")
    features = map_blocks(
        labelled, count_terms, "doc_id long, label int, counts array<int>"
    )
    # Use few partitions because each downstream task returns a full Gram matrix.
    return materialize(
        features.repartition(math.ceil(max_examples / _EXAMPLES_PER_TASK))
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    dimensions: int = 64,
    neighbors: int = 15,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit the latent space and k-NN model on at most ``max_examples`` labelled documents.

    Documents are sampled by id hash, and the limit bounds the size of the broadcast model. Labels
    other than 0 and 1 and labels with no matching document are ignored. Conflicts resolve to 0.
    """
    if neighbors < 1 or not 0 < 4 * dimensions * max_examples <= MAX_MODEL_BYTES:
        raise ValueError(
            f"needs a neighbour, and examples within {MAX_MODEL_BYTES} bytes"
        )
    doc_labels = labels.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    sample = _sample_labelled_term_counts(
        select_texts_with_unique_ids(docs, id_col, text_col), doc_labels, max_examples
    )
    counts = sample.select("counts")
    doc_freq = aggregate(counts, lambda batch: (batch["counts"] > 0).sum(axis=0))
    if doc_freq is None:
        space = LatentSpace(np.ones(_NUM_FEATURES), np.zeros((_NUM_FEATURES, 1)))
        return QualityModel(space, np.zeros((0, 1), np.float32), np.zeros(0), neighbors)
    idf = 1 + np.log((1 + sample.count()) / (1 + doc_freq))

    def compute_gram_matrix(batch: dict[str, np.ndarray]) -> np.ndarray:
        weighted = _tf_idf(batch["counts"], idf)
        return weighted.T @ weighted

    eigenvalues, eigenvectors = np.linalg.eigh(aggregate(counts, compute_gram_matrix))
    space = LatentSpace(
        idf, eigenvectors[:, eigenvalues > 1e-9 * eigenvalues[-1]][:, -dimensions:]
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix_to_list_array(space.vectors(to_numpy(batch["counts"])))
            yield batch.drop_columns("counts").append_column("vector", vectors)

    examples = sample.mapInArrow(
        project_batches, "doc_id long, label int, vector array<float>"
    ).toArrow()
    examples = examples.sort_by("doc_id")
    vectors = to_numpy(examples["vector"]).astype(np.float32)
    return QualityModel(space, vectors, examples["label"].to_numpy(), neighbors)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    Texts that are null or have no words get the mean training label. Long texts are not
    truncated. Rows with null ids and duplicate rows are scored normally. Other columns are
    ignored, and empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = broadcast_model.value.space.vectors(term_counts(batch["text"]))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": broadcast_model.value.vote(vectors)}
        )

    corpus = spread(select_id_and_text(docs, id_col, text_col), "doc_id")
    return map_blocks(corpus, score_batch, "doc_id long, score double")
