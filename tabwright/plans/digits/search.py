"""Exact and approximate k-nearest-neighbour search over the digit images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.neighbors import NeighborIndex
from tabwright.operators.tables import filter_subsets
from tabwright.plans.digits.features import all_images, usable


def _search_neighbors(
    images: DataFrame, k: int, cell_rows: int, recall: float
) -> DataFrame:
    corpus = filter_subsets(images, "train").select(
        F.col("row_pos").alias("neighbor"), "label", "features"
    )
    queries = filter_subsets(images, "test").select(
        F.col("row_pos").alias("test_pos"), "features"
    )
    neighbors = NeighborIndex.build(corpus, k, cell_rows).search(queries, recall=recall)
    train_pos = F.col("neighbor").alias("train_pos")
    return neighbors.select("test_pos", "place", train_pos, "label", "distance")


def nearest_neighbors(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    """Return the exact ``k`` nearest training images for each test image, using raw pixels."""
    return _search_neighbors(
        usable(all_images(spark, input_dir)), k, cell_rows=1024, recall=1.0
    )


def approximate_neighbors(
    spark: SparkSession, input_dir: str, k: int = 5, recall: float = 0.96
) -> DataFrame:
    """Return ``k`` approximate nearest training images for each test image.

    Only a few small index cells near each query are probed, but the reported distances are exact.
    The search is calibrated to find about ``recall`` of the exact neighbours.
    """
    images = usable(all_images(spark, input_dir))
    return _search_neighbors(images, k, cell_rows=128, recall=recall).drop("label")
