"""Image ingestion from CSV files with one field per pixel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.ordering import assign_sequential_ids
from tabwright.operators.tables import tagged_union
from tabwright.plans.digits.schema import TEST, TRAIN
from tabwright.runtime import in_parallel
from tabwright.sources.output import JobOutput


def load_images(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid images from the train and test CSVs; quarantine rows without exactly 784 pixels.

    ``image_id`` is assigned per table in ``row_pos`` order, including quarantined rows, so it
    matches the source numbering.
    """
    train_df, test_df = in_parallel(
        spark, lambda table: table.read_csv(spark, input_dir), [TRAIN, TEST]
    )
    raw_df = tagged_union({"train": train_df, "test": test_df})
    is_valid = F.col("pixels").isNotNull()
    JobOutput(spark, output_dir).quarantine(raw_df.filter(~is_valid).drop("pixels"))
    image_ids = assign_sequential_ids(
        raw_df.select("subset", "row_pos"), ["row_pos"], "image_id", ["subset"]
    )
    images = raw_df.filter(is_valid).join(image_ids, ["subset", "row_pos"])
    return images.select("subset", "row_pos", "image_id", "label", "pixels")
