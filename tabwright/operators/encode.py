"""Categorical encodings that are fitted on one DataFrame and can be applied to any other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.codes import map_values
from tabwright.functions.vectors import FeatureBlock
from tabwright.operators.joins import lookup_join
from tabwright.operators.ordering import assign_sequential_ids
from tabwright.operators.tables import melt
from tabwright.runtime import TooManyRowsError, collect_bounded

MAX_INDICATORS = 10_000
MAX_INLINE_CODES = 64
UNSEEN_CODE = -1


def collect_categories(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_INDICATORS
) -> dict[str, list[str]]:
    """Collect each column's distinct non-null values as strings, sorted by code point."""
    values = melt(df, columns, "string").filter(F.col("value").isNotNull()).distinct()
    levels: dict[str, list[str]] = {name: [] for name in columns}
    for name, value in sorted(collect_bounded(values, limit, "category levels")):
        levels[name].append(value)
    return levels


def one_hot(column: str, levels: Sequence[str]) -> FeatureBlock:
    """Build one indicator per level, named ``column=level``. Null and unseen values are all zeros.

    The layout depends only on ``levels``, so training and scoring features always match.
    """
    value = F.col(column).cast("string")
    indicators = F.array(*[value.eqNullSafe(level) for level in levels])
    return FeatureBlock([f"{column}={level}" for level in levels], indicators)


def build_code_table(
    df: DataFrame, column: str, code_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Map each distinct non-null value to its 0-based index in sorted order, per group."""
    values = df.select(*by, column).filter(F.col(column).isNotNull()).distinct()
    indexed = assign_sequential_ids(values, [column], code_col, by)
    return indexed.withColumn(code_col, (F.col(code_col) - 1).cast("int"))


def label_encode(
    df: DataFrame,
    training: DataFrame,
    columns: Sequence[str],
    max_inline: int = MAX_INLINE_CODES,
) -> DataFrame:
    """Encode strings as their index in the sorted values of ``training``, or -1 if unseen.

    Up to ``max_inline`` codes are inlined as literals. Above that, lookup tables are joined.
    """
    try:
        levels = collect_categories(training, columns, max_inline)
    except TooManyRowsError:
        for name in columns:
            joined = lookup_join(df, build_code_table(training, name, "_code"), [name])
            df = joined.withColumn(name, F.coalesce("_code", F.lit(UNSEEN_CODE))).drop(
                "_code"
            )
        return df
    codes = {
        name: {level: i for i, level in enumerate(levels[name])} for name in columns
    }
    return df.withColumns(
        {name: map_values(F.col(name), codes[name], UNSEEN_CODE) for name in columns}
    )
