"""Shard rows by jump consistent hashing (Lamping and Veach, 2014), using only DataFrame functions.

A key's shard depends only on the key and the shard count, so no hash ring or lookup table is
needed. Growing from n to m shards moves a fraction 1 - n/m of the keys, all into the new shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.columns import bind_once
from tabwright.operators.ordering import assign_shuffled_positions

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 0xFFFFFFFF
# A key needs about ln(num_shards) jumps. Exceeding this limit (probability < 1e-50) raises an error.
_MAX_JUMPS = 128


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * _LCG_MULTIPLIER + 1`` modulo 2**64.

    Uses 32-bit halves because integer overflow raises an error in ANSI mode.
    """
    multiplier_high = (_LCG_MULTIPLIER + 2**31) >> 32
    multiplier_low = _LCG_MULTIPLIER - (multiplier_high << 32)
    state_high = F.shiftrightunsigned(state, 32)
    state_low = state.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = state_low * multiplier_low + 1
    result_high = (
        (state_high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK)
        + state_low * multiplier_high
        + F.shiftright(result_low, 32)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit integer key to a shard from 0 to ``num_shards`` - 1."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be from 1 to 2**31 - 1, not {num_shards}"
        )

    def compute_next_jump(state: Column, shard: Column) -> Column:
        def build_accumulator(next_state: Column) -> Column:
            target = F.floor(
                (shard + 1) * (2.0**31 / (F.shiftrightunsigned(next_state, 33) + 1))
            )
            return F.struct(
                next_state.alias("state"), shard.alias("shard"), target.alias("target")
            )

        return bind_once(_next_lcg_state(state), build_accumulator)

    def apply_jump(acc: Column, _: Column) -> Column:
        return F.when(
            acc["target"] < num_shards, compute_next_jump(acc["state"], acc["target"])
        ).otherwise(acc)

    def extract_shard(acc: Column) -> Column:
        max_jumps_error = F.raise_error(
            F.lit(f"a key needs more than {_MAX_JUMPS} jumps")
        )
        return F.when(acc["target"] < num_shards, max_jumps_error).otherwise(
            acc["shard"].cast("int")
        )

    iterations = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(
        iterations,
        compute_next_jump(key, F.lit(0).cast("long")),
        apply_jump,
        extract_shard,
    )


def shard_for_key(key: str, num_shards: int) -> Column:
    """Map a key of any type to a shard. Keys are hashed as strings, so 7 and ``"7"`` share one."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    id_col: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless, zero-based position within its shard.

    Slots follow a pseudorandom order of ``id_col`` (default: ``key``) determined by ``seed``. Each
    shard is numbered by multiple tasks, so skewed keys are safe as long as their ids differ.

    No rows are dropped. Equal keys, including nulls, share a shard, and rows with equal ids get
    adjacent slots. Existing ``shard`` and ``slot`` columns are replaced; all other columns pass
    through unchanged, whatever their contents. Empty input returns an empty result.
    """
    wrapped = df.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(id_col or key).cast("string"), F.lit("")).alias("id"),
        shard_for_key(key, num_shards).alias("shard"),
    )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return assign_shuffled_positions(wrapped, "id", seed, ["shard"]).select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        "shard",
        F.col("before").alias("slot"),
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Each file holds consecutive slots in order, and large shards are written by multiple tasks.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
