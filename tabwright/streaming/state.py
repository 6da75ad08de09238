"""Versioned state tables that micro-batches update atomically."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.tables import union_all
from tabwright.runtime import small_table
from tabwright.sources.tables import read_if_present

NO_VERSION = -1
RETAINED_VERSIONS = 3
LAYERS_PER_COMPACTION = 4


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table where a new version becomes visible only after it is fully written.

    Versions rotate through a fixed set of slots, so a write never overwrites the current version.
    """

    spark: SparkSession
    folder: str
    schema: str

    def latest_version(self) -> int:
        """Return the latest committed version, or ``NO_VERSION`` if there is none."""
        reader = self.spark.read.schema("version long")
        commits = read_if_present(lambda: reader.parquet(f"{self.folder}/commits"))
        latest = None if commits is None else commits.agg(F.max("version")).first()[0]
        return NO_VERSION if latest is None else latest

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version``, defaulting to the latest. The table is empty until the first commit."""
        version = self.latest_version() if version is None else version
        empty_df = small_table(self.spark, [], self.schema)
        return union_all([empty_df, *map(self._load, self._parts(version))])

    def write(self, version: int, df: DataFrame) -> None:
        """Write the next version without committing it, overwriting any previous attempt."""
        df.write.mode("overwrite").parquet(self._parts(version)[0])

    def commit(self, version: int, df: DataFrame) -> None:
        """Write the next version, then publish it with a commit marker."""
        self.write(version, df)
        marker = small_table(self.spark, [(version,)], "version long")
        marker.write.parquet(
            f"{self.folder}/commits/slot={version % RETAINED_VERSIONS}", "overwrite"
        )

    def _parts(self, version: int) -> list[str]:
        return (
            []
            if version == NO_VERSION
            else [f"{self.folder}/slot={version % RETAINED_VERSIONS}"]
        )

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)


@dataclass(frozen=True)
class LayeredTable(VersionedTable):
    """A versioned table with tiered compaction, where versions append instead of rewriting.

    Each version adds a layer. Every ``LAYERS_PER_COMPACTION`` layers in a tier are compacted by
    ``merge`` into one layer in the next tier. Both the number of times a row is rewritten and the
    number of layers a reader opens are therefore logarithmic in the number of versions.
    """

    merge: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()

    def write(self, version: int, df: DataFrame) -> None:
        """Write the rows added by the next version, compacting any full tiers."""
        target_path, *retained_paths = self._parts(version)
        to_compact = [
            self._load(path)
            for path in self._parts(version - 1)
            if path not in retained_paths
        ]
        writer = self.merge(union_all([df, *to_compact])).write.partitionBy(
            list(self.partition_by)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            target_path
        )

    def _parts(self, version: int) -> list[str]:
        """Return a version's layer paths, newest first. Slots are reused long after compaction."""
        paths, count, tier = [], version + 1, 0
        while count:
            slots = [
                (count - offset) % (2 * LAYERS_PER_COMPACTION)
                for offset in range(count % LAYERS_PER_COMPACTION)
            ]
            paths += [f"{self.folder}/tier{tier}/layer{slot}" for slot in slots]
            count, tier = count // LAYERS_PER_COMPACTION, tier + 1
        return paths


def process_available(
    stream: DataFrame, batch_fn: Callable[[DataFrame], None], checkpoint_dir: str
) -> None:
    """Call ``batch_fn`` on each available micro-batch. A batch may be replayed after a restart."""
    writer = stream.writeStream.foreachBatch(lambda batch_df, _: batch_fn(batch_df))
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
