"""Operators for panel data: monthly snapshots of the items each entity holds.

Item flags are packed into a single ``bigint`` bitmask before any shuffle, so lags and
month-over-month changes shuffle eight bytes per row regardless of the number of items.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.dates import month_index, month_start

MAX_ITEMS = 63


@dataclass(frozen=True)
class Panel:
    """Schema of a snapshot table: an entity key, a month (as a date) and a 0/1 column per item.

    Rows with the same entity and period must be exact duplicates; they are counted once.
    """

    entity: str
    period: str
    items: tuple[str, ...]

    def __post_init__(self) -> None:
        if not 0 < len(self.items) <= MAX_ITEMS:
            raise ValueError(
                f"a panel has 1 to {MAX_ITEMS} items, not {len(self.items)}"
            )

    def held(self) -> Column:
        """Return a bitmask of the items whose flag is 1."""
        bit_exprs = [
            f"IF(`{item}` = 1, {1 << i}L, 0L)" for i, item in enumerate(self.items)
        ]
        return F.expr(" | ".join(bit_exprs))

    def flags(self, mask_col: str, items: Sequence[str] | None = None) -> Column:
        """Unpack the bitmask in ``mask_col`` into an array of 0/1 flags, ordered as ``items``."""
        flag_exprs = [
            f"int(getbit({mask_col}, {self.items.index(item)}))"
            for item in items or self.items
        ]
        return F.expr(f"array({', '.join(flag_exprs)})")

    def names(self, mask_col: str, items: Sequence[str] | None = None) -> Column:
        """Return the names of the ``items`` whose bit is set in ``mask_col``, preserving order."""
        name_exprs = [
            f"IF(getbit({mask_col}, {self.items.index(item)}) = 1, '{item}', '')"
            for item in items or self.items
        ]
        return F.expr(f"array_remove(array({', '.join(name_exprs)}), '')")

    def has_any(self, mask_col: str, items: Sequence[str]) -> Column:
        """Return whether any of ``items`` has its bit set in ``mask_col``."""
        return (
            F.col(mask_col).bitwiseAND(
                sum(1 << self.items.index(item) for item in items)
            )
            != 0
        )

    def item_counts(
        self, mask_col: str, items: Sequence[str] | None = None, weight: str = "1"
    ) -> Column:
        """Return an aggregate summing ``weight`` per item where its bit is set in ``mask_col``."""
        positions = [self.items.index(item) for item in items or self.items]
        sum_exprs = [
            f"sum(getbit({mask_col}, {position}) * {weight})" for position in positions
        ]
        return F.expr(f"array({', '.join(sum_exprs)})")

    def in_months(self, months: Sequence[date], lags: int = 0) -> Column:
        """Return a pushdown-friendly filter for ``months`` and the ``lags`` months before each."""
        period = F.col(self.period)
        return reduce(
            or_, [period.between(month_start(month, lags), month) for month in months]
        )

    def after_first_month(self, snapshots_df: DataFrame) -> Column:
        """Return a filter excluding the earliest month, which has no prior month to compare to."""
        return F.col(self.period) > snapshots_df.select(F.min(self.period)).scalar()

    def distinct_rows(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows and partition them by entity for later windows, in a single shuffle.

        Duplicates are combined map-side, and each entity retains at most one row per month.
        """
        row_struct = F.struct(*[name for name in df.columns if name != self.entity])
        grouped_df = df.groupBy(self.entity).agg(
            F.collect_set(row_struct).alias("_rows")
        )
        return grouped_df.select(self.entity, F.inline("_rows"))

    def months_earlier(self, value: Column | str, months: int) -> Column:
        """Return the entity's ``value`` exactly ``months`` calendar months ago, or null if absent.

        Uses a range frame because ``lag()`` would return an older row when a month is missing.
        """
        entity_window = Window.partitionBy(self.entity).orderBy("_month")
        return F.max(value).over(entity_window.rangeBetween(-months, -months))

    def with_history(self, df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Add ``columns``, which may use ``months_earlier``, with a single sort."""
        indexed_df = df.withColumn("_month", month_index(F.col(self.period)))
        return indexed_df.withColumns(columns).drop("_month")

    def with_lags(self, holdings_df: DataFrame, lags: int) -> DataFrame:
        """Add lag and change columns to deduplicated rows that have a ``held`` bitmask.

        ``lag1`` to ``lag<lags>`` are the bitmasks of previous months, or 0 for a missing month.
        ``added`` is the bitmask of items in ``held`` but not in ``lag1``. ``retained`` is true
        if the entity has a row for the previous month.
        """
        lagged_masks = {k: self.months_earlier("held", k) for k in range(1, lags + 1)}
        lag_columns = {
            f"lag{k}": F.coalesce(mask, F.lit(0)) for k, mask in lagged_masks.items()
        }
        lagged_df = self.with_history(
            holdings_df, {**lag_columns, "retained": lagged_masks[1].isNotNull()}
        )
        return lagged_df.withColumn("added", F.expr("held & ~lag1"))

    def holdings(
        self, snapshots_df: DataFrame, lags: int = 1, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per entity and month with ``held``, ``extra_cols`` and lag columns.

        See ``with_lags`` for the derived columns.
        """
        packed_df = snapshots_df.select(
            self.entity, self.period, self.held().alias("held"), *extra_cols
        )
        return self.with_lags(self.distinct_rows(packed_df), lags)

    def additions(
        self, snapshots_df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``holdings`` for every month except the earliest."""
        return self.holdings(snapshots_df, 1, extra_cols).filter(
            self.after_first_month(snapshots_df)
        )

    def unpack_counts(
        self, df: DataFrame, counts_col: str, items: Sequence[str] | None = None
    ) -> DataFrame:
        """Explode an ``item_counts`` array into one row per ``item``, with its ``position``."""
        other_cols = [name for name in df.columns if name != counts_col]
        exploded_df = df.select(
            *other_cols, F.posexplode(counts_col).alias("position", counts_col)
        )
        return exploded_df.withColumn(
            "item", F.get(F.lit(list(items or self.items)), "position")
        )

    def count_additions(self, additions_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Count additions per group and item, including zero counts."""
        counts_df = additions_df.groupBy(*by).agg(
            self.item_counts("added").alias("additions")
        )
        return self.unpack_counts(counts_df, "additions")
