"""Monthly counts of product additions that stay exact with late-arriving and duplicate rows.

Rows may arrive arbitrarily late, so there is no watermark to expire state. Instead, the state is a
layered ledger table of all customer-months seen so far, partitioned by month. Each micro-batch
reads only its own and adjacent months, and updates the counts with the deltas from its new rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.dates import month_index
from tabwright.plans.bank.schema import PANEL, SNAPSHOTS
from tabwright.runtime import collect_bounded, materialize
from tabwright.sources.output import JobOutput
from tabwright.streaming.state import LayeredTable, VersionedTable, process_available

MAX_MONTHS_PER_BATCH = 12_000
_LEDGER_SCHEMA = "ncodpers bigint, held bigint, fecha_dato date"
_COUNTS_SCHEMA = "fecha_dato date, product string, additions bigint"


@dataclass(frozen=True)
class AdditionCounts:
    """The counts table and its ledger. A ledger version takes effect when the counts commit."""

    spark: SparkSession
    folder: str

    @property
    def _counts(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/counts", _COUNTS_SCHEMA)

    @property
    def _ledger(self) -> LayeredTable:
        def rebalance_by_month(df: DataFrame) -> DataFrame:
            return df.hint("rebalance", "fecha_dato")

        return LayeredTable(
            self.spark,
            f"{self.folder}/ledger",
            _LEDGER_SCHEMA,
            rebalance_by_month,
            ("fecha_dato",),
        )

    def read(self) -> DataFrame:
        """Return the counts for every month except the earliest seen so far."""
        counts = self._counts.read()
        return counts.filter(PANEL.after_first_month(counts))

    def apply(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch of snapshot rows. This operation is idempotent."""
        version = self._counts.latest_version()
        packed_df = batch_df.select(
            "ncodpers", "fecha_dato", PANEL.held().alias("held")
        )
        incoming_df = materialize(packed_df.distinct())
        merged_df = (
            incoming_df.withColumn("known", F.lit(None).cast("long"))
            .unionByName(
                self._adjacent_rows(incoming_df, version).withColumn(
                    "known", F.col("held")
                )
            )
            .repartition("ncodpers")
            .groupBy("ncodpers", "fecha_dato")
            .agg(F.max("held").alias("held"), F.max("known").alias("known"))
        )
        added_cols = {
            f"added_{mask_col}": F.coalesce(mask_col, F.lit(0)).bitwiseAND(
                F.bitwise_not(F.coalesce(PANEL.months_earlier(mask_col, 1), F.lit(0)))
            )
            for mask_col in ("held", "known")
        }
        is_new = F.col("known").isNull()
        is_changed = F.col("added_held") != F.col("added_known")
        changes_df = materialize(
            PANEL.with_history(merged_df, added_cols).filter(is_new | is_changed)
        )

        self._ledger.write(
            version + 1, changes_df.filter(is_new).select(*incoming_df.columns)
        )
        combined_df = _compute_count_deltas(changes_df).unionByName(
            self._counts.read(version)
        )
        totals_df = (
            combined_df.groupBy("fecha_dato", "product")
            .sum()
            .toDF(*combined_df.columns)
        )
        self._counts.commit(version + 1, totals_df)

    def _adjacent_rows(self, incoming_df: DataFrame, version: int) -> DataFrame:
        """Return ledger rows for the batch's customers within one month of any month in it."""
        month = month_index(F.col("fecha_dato"))
        months_df = incoming_df.select(month).distinct()
        months = collect_bounded(months_df, MAX_MONTHS_PER_BATCH, "months")
        adjacent_months = sorted(
            {index + offset for (index,) in months for offset in (-1, 0, 1)}
        )
        ledger_df = self._ledger.read(version).filter(month.isin(adjacent_months))
        return ledger_df.select(*incoming_df.columns).join(
            incoming_df.select("ncodpers"), "ncodpers", "semi"
        )


def _compute_count_deltas(changes_df: DataFrame) -> DataFrame:
    """Return the changed rows' current minus previously counted additions, by month and product."""
    signed_df = changes_df.selectExpr(
        "fecha_dato", "stack(2, added_held, 1, added_known, -1) AS (added, direction)"
    )
    sums = PANEL.item_counts("added", weight="direction").alias("additions")
    per_product = PANEL.unpack_counts(
        signed_df.groupBy("fecha_dato").agg(sums), "additions"
    )
    return per_product.select("fecha_dato", F.col("item").alias("product"), "additions")


def track_additions(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply new snapshot files to the counts under ``additions/`` and return the counts."""
    output = JobOutput(spark, output_dir)
    counts = AdditionCounts(spark, output.path("additions"))
    snapshots = SNAPSHOTS.stream(spark, inbox, files_per_batch)
    process_available(snapshots, counts.apply, output.path("additions_progress"))
    return counts.read()
