"""Storage for model stacking runs, whose predictions are features for downstream runs."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.sources.model_store import read_record, write_record


@dataclass(frozen=True)
class Run:
    """A model's name, all settings that affect its predictions, and its upstream runs."""

    name: str
    settings: Mapping[str, Any]
    upstream: tuple[Run, ...] = ()

    @property
    def params(self) -> str:
        """The settings and upstream run IDs, serialized as deterministic JSON."""
        upstream_ids = [run.run_id for run in self.upstream]
        return json.dumps({**self.settings, "upstream": upstream_ids}, sort_keys=True)

    @property
    def run_id(self) -> str:
        """The MD5 digest of ``params``."""
        return hashlib.md5(self.params.encode(), usedforsecurity=False).hexdigest()


@dataclass(frozen=True)
class RunStore:
    """Stores ``predictions/model=/run_id=/loss=/subset=`` and one JSON metadata record per run."""

    spark: SparkSession
    folder: str

    def _path(self, subdir: str, run: Run) -> str:
        return f"{self.folder}/{subdir}/model={run.name}/run_id={run.run_id}"

    def save(self, run: Run, predictions: DataFrame, loss: float) -> None:
        """Save a run, overwriting any previous copy without affecting other runs."""
        write_record(self.spark, self._path("records", run), None)
        writer = predictions.withColumn("loss", F.lit(f"{loss:.6f}")).write.mode(
            "overwrite"
        )
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            "loss", "subset"
        )
        writer.parquet(self._path("predictions", run))
        metadata = {
            "name": run.name,
            "run_id": run.run_id,
            "params": json.loads(run.params),
            "upstream": [upstream_run.name for upstream_run in run.upstream],
            "loss": loss,
        }
        write_record(self.spark, self._path("records", run), metadata)

    def record(self, run: Run) -> dict[str, Any] | None:
        """Return the run's metadata, or None if the run is missing or only partially written."""
        return read_record(self.spark, self._path("records", run))

    def predictions(self, run: Run) -> DataFrame:
        """Load the run's training and test predictions."""
        if self.record(run) is None:
            raise FileNotFoundError(
                f"run {run.name} ({run.run_id}) is not in {self.folder}"
            )
        return self.spark.read.parquet(self._path("predictions", run)).drop("loss")
