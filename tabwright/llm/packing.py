"""Pack token pieces into training sequences with best-fit-decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared piece lengths under intra-document attention. Pieces are placed longest first, each in the
best-scoring sequence that has enough capacity left in all three dimensions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.blocks import map_buckets
from tabwright.runtime import materialize

PIECES_PER_POOL = 50_000
_PLACEMENT_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"


@dataclass(frozen=True)
class VectorBestFit:
    """Sequence capacities and the heuristic used to select a sequence for each piece.

    Capacities are normalized to 1 and weighted by ``weights``. ``"norm"`` minimizes the norm of
    the residual capacity after placement, which packs tightest. ``"dot"`` maximizes the dot product
    of the residual capacity and the piece's demand, which balances usage across dimensions.
    ``max_attention`` defaults to the cost of one piece of ``max_tokens``.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot") or self.capacity.min() < 1:
            raise ValueError(
                f"needs positive capacities and the rule 'norm' or 'dot': {self}"
            )

    @property
    def capacity(self) -> np.ndarray:
        """The token, document and attention capacities of an empty sequence."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention], np.int64)

    @property
    def longest_piece(self) -> int:
        """The maximum piece length in tokens."""
        return min(self.max_tokens, math.isqrt(self.capacity[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence index and token offset of each piece.

        ``lengths`` must be sorted in descending order. Ties go to the earliest opened sequence.
        """
        if len(lengths) and lengths[0] > self.longest_piece:
            raise ValueError(
                f"a piece of {lengths[0]} tokens exceeds {self.longest_piece}"
            )
        capacity = self.capacity
        scale = np.array(self.weights) / capacity.astype(float) ** 2
        demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
        sequence_indices = np.arange(len(lengths))
        offsets = np.zeros(len(lengths), np.int64)
        # Pieces longer than half of max_tokens cannot share a sequence, so each opens a new one.
        num_sequences = num_large = int(np.count_nonzero(2 * lengths > self.max_tokens))
        residual = np.tile(capacity, (len(lengths), 1))
        residual[:num_large] -= demands[:num_large]
        free_tokens = residual[:, 0].astype(np.int32)
        for i in range(num_large, len(lengths)):
            demand = demands[i]
            candidates = np.flatnonzero(free_tokens[:num_sequences] >= int(demand[0]))
            remaining = residual[candidates] - demand
            cost = (
                remaining**2.0 @ scale
                if self.rule == "norm"
                else -(remaining + demand) @ (demand * scale)
            )
            cost[(remaining[:, 1] < 0) | (remaining[:, 2] < 0)] = np.inf
            if len(candidates) and cost[best := cost.argmin()] < np.inf:
                selected = candidates[best]
            else:
                selected = num_sequences
                num_sequences = num_sequences + 1
            sequence_indices[i], offsets[i] = (
                selected,
                self.max_tokens - free_tokens[selected],
            )
            residual[selected] -= demand
            free_tokens[selected] -= demand[0]
        return sequence_indices, offsets


def pack_pieces(
    pieces: DataFrame,
    packer: VectorBestFit = VectorBestFit(),
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to the output of ``tokenize_into_pieces``.

    Pieces are hash-partitioned into pools of about ``pieces_per_pool``, regardless of source, and
    each pool is packed independently using only the lengths. The result does not depend on input
    partitioning: equal lengths are ordered by ``doc_id`` and ``piece``, which must be a unique key.

    Existing ``sequence_id`` and ``offset`` columns are replaced, and other columns pass through.
    A piece too long for an empty sequence raises an error. Empty input returns an empty result.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    num_pools = max(1, math.ceil(materialized.count() / pieces_per_pool))

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        pool = pool.sort_by(sort_keys)
        sequence_indices, offsets = packer.place(pool["length"].to_numpy())
        keys = {"doc_id": pool["doc_id"], "piece": pool["piece"]}
        sequence_ids = sequence_indices * num_pools + pool["bucket"][0].as_py()
        return pa.table({**keys, "sequence_id": sequence_ids, "offset": offsets})

    bucket = (
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_pools))
        .cast("int")
        .alias("bucket")
    )
    piece_lengths = materialized.select("doc_id", "piece", "length", bucket)
    return materialized.join(
        map_buckets(piece_lengths, num_pools, pack_pool, _PLACEMENT_SCHEMA),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )
