"""Streaming inference for house prices."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans.houses.features import HouseEncoding, training_sales
from tabwright.plans.houses.pricing import RIDGE, price
from tabwright.plans.houses.schema import TEST
from tabwright.sources.model_store import has_model, load_model, save_model
from tabwright.sources.output import JobOutput


def save_price_model(spark: SparkSession, training_dir: str, model_dir: str) -> None:
    """Fit and save the ridge model, with a feature encoding fitted on the training sales only."""
    sales = training_sales(spark, training_dir)
    encoding = HouseEncoding.learn(sales)
    model = RIDGE.fit(encoding.encode(sales, "id", "label"))
    save_model(spark, model_dir, model, ["log_price"], asdict(encoding))


def price_arrivals(
    spark: SparkSession,
    inbox: str,
    training_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append price predictions for new house records to ``prices/`` and return that table.

    The first call saves a model under ``model/``; later calls reuse it. Spark's file sink commits
    each batch exactly once.
    """
    output = JobOutput(spark, output_dir)
    if not has_model(spark, output.path("model")):
        save_price_model(spark, training_dir, output.path("model"))
    model, encoding = load_model(spark, output.path("model"))
    houses = HouseEncoding(**encoding).encode(
        TEST.stream(spark, inbox, files_per_batch), "id"
    )
    prices = model.predict(houses).select("id", price().alias("saleprice"))
    writer = prices.writeStream.option(
        "checkpointLocation", output.path("prices_progress")
    )
    writer.trigger(availableNow=True).start(
        output.path("prices"), "parquet"
    ).awaitTermination()
    return spark.read.schema(prices.schema).parquet(output.path("prices"))
