"""Forecast each sequence's next term and backtest the rules on its held-out last term."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.arrays import drop_last
from tabwright.functions.integers import log2_magnitude
from tabwright.operators.forecast import ForecastConfig, forecast_next, with_mode
from tabwright.operators.profile import describe_numeric, histogram
from tabwright.plans.sequences.load import (
    parse_and_quarantine_sequences,
    parse_valid_sequences,
)
from tabwright.plans.sequences.schema import SEQUENCES
from tabwright.runtime import materialize
from tabwright.sources.output import JobOutput

GEOMETRIC_RULES = ForecastConfig(
    window=5, first_x=1, min_r2=0.99999, fallback="geometric"
)
DIFFERENCE_RULES = ForecastConfig(
    window=6, first_x=0, min_r2=0.5, fallback="difference"
)
RULE_SETS = {"geometric": GEOMETRIC_RULES, "difference": DIFFERENCE_RULES}
TAIL_QUANTILES = {"q01": 0.01, "q50": 0.5, "q99": 0.99}


def next_terms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: ForecastConfig = GEOMETRIC_RULES,
) -> DataFrame:
    """Predict each valid sequence's next term by its mode, a quadratic or a geometric trend."""
    output = JobOutput(spark, output_dir)
    sequences = with_mode(
        parse_and_quarantine_sequences(SEQUENCES.read(spark, input_dir), output),
        "numbers",
    )
    forecasts = materialize(
        forecast_next(sequences, "numbers", rules, "next").select(
            "id", "next.method", "mode_term", "next.estimate", "next.prediction"
        )
    )
    # Quotes keep spreadsheets from rounding long integers. Spark cannot quote just one column.
    quoted_prediction = F.concat_ws("", F.lit('"'), "prediction", F.lit('"'))
    output.predictions(forecasts, {"Id": "id", '"Last"': quoted_prediction}, quote="")
    return forecasts


def next_terms_by_differences(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each next term by the mode, a quadratic trend or a trend in the differences."""
    return next_terms(spark, input_dir, output_dir, DIFFERENCE_RULES)


def predict_last_terms(
    sequences: DataFrame, rule_sets: Mapping[str, ForecastConfig]
) -> DataFrame:
    """Hold out each last term as ``hidden`` and forecast it, with one column per rule set.

    Predictions are scored by exact integer match, so ``exact_repeats`` is enabled to make a
    constant window predict exactly the repeated term.
    """
    numbers = F.col("numbers")
    holdout_columns = {
        "hidden": F.element_at(numbers, -1),
        "history": drop_last(numbers),
    }
    df = with_mode(sequences.withColumns(holdout_columns), "history")
    for name, rules in rule_sets.items():
        df = forecast_next(df, "history", replace(rules, exact_repeats=True), name)
    return df.select("id", "hidden", *rule_sets)


def backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rule_sets: Mapping[str, ForecastConfig] = RULE_SETS,
) -> DataFrame:
    """Return exact matches per rule set and method, as counts and shares of all valid sequences."""
    sequences = parse_and_quarantine_sequences(
        SEQUENCES.read(spark, input_dir), JobOutput(spark, output_dir)
    )
    counts = (
        predict_last_terms(sequences, rule_sets)
        .unpivot("hidden", list(rule_sets), "rules", "forecast")
        .withColumn("method", F.explode(F.array("forecast.method", F.lit("all"))))
        .groupBy("rules", "method")
        .agg(
            F.count("*").alias("sequences"),
            F.count_if(F.col("forecast.prediction") == F.col("hidden")).alias("hits"),
        )
    )
    total = F.max("sequences").over(Window.partitionBy("rules"))
    return counts.withColumn("hit_share", F.col("hits") / total)


def backtest_distributions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the held-out terms and the R-squared values of the accepted polynomial fits."""
    sequences = parse_valid_sequences(SEQUENCES.read(spark, input_dir))
    measures = predict_last_terms(sequences, {"fit": GEOMETRIC_RULES}).select(
        F.col("hidden").cast("double").alias("last_term"),
        F.when(F.col("fit.method") == "polynomial", F.col("fit.r2")).alias("fit_r2"),
    )
    summary = describe_numeric(materialize(measures), measures.columns, TAIL_QUANTILES)
    renamed_df = summary.withColumnsRenamed(
        {"column_name": "measure", "non_null": "sequences"}
    )
    return renamed_df.select(
        "measure", "sequences", "minimum", "q01", "q50", "mean", "q99", "maximum"
    )


def last_term_histogram(
    spark: SparkSession, input_dir: str, bins: int = 50
) -> DataFrame:
    """Return a histogram of the log10 magnitudes of the non-zero last terms."""
    sequences = parse_valid_sequences(SEQUENCES.read(spark, input_dir))
    exponent = log2_magnitude(F.element_at("numbers", -1)) * math.log10(2)
    counts = histogram(
        materialize(sequences.select(exponent.alias("log10"))), "log10", bins
    )
    return counts.toDF("bin_no", "lower_log10", "upper_log10", "sequences")
