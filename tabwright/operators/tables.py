"""DataFrame utilities for unions, unpivoting and checksums."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(dfs: Mapping[str, DataFrame], tag_col: str = "subset") -> DataFrame:
    """Union DataFrames, recording the name of each row's source in ``tag_col``."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def filter_subsets(df: DataFrame, *names: str) -> DataFrame:
    """Return the rows of a ``tagged_union`` result whose ``subset`` is one of ``names``."""
    return df.filter(F.col("subset").isin(*names))


def numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, excluding those in ``without``."""
    fields = df.schema.fields
    return [
        f.name
        for f in fields
        if isinstance(f.dataType, NumericType) and f.name not in without
    ]


def melt(
    df: DataFrame, columns: Sequence[str], value_type: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``id_cols``, ``column_name`` and ``value``, casting values to ``value_type``."""
    cast_exprs = [f"CAST(`{name}` AS {value_type}) AS `{name}`" for name in columns]
    wide_df = df.selectExpr(*[f"`{name}`" for name in id_cols], *cast_exprs)
    return wide_df.unpivot(
        list(id_cols), [f"`{name}`" for name in columns], "column_name", "value"
    )


def checksum(df: DataFrame) -> str:
    """Return a checksum of the data that is independent of row order and storage layout."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"
