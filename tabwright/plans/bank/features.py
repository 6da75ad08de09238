"""Customer profile cleaning and feature vector assembly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.codes import bucketize, is_in_flag, not_in_flag
from tabwright.functions.parsing import INTEGER_PATTERN, parse_number
from tabwright.functions.text import prefix_code
from tabwright.functions.vectors import FeatureBlock, assemble, scalar_block
from tabwright.operators.encode import collect_categories, one_hot
from tabwright.operators.impute import (
    fill_low_cardinality_with_median,
    fill_with_median,
)
from tabwright.operators.splits import is_held_out, sample_ranks
from tabwright.operators.tables import filter_subsets, tagged_union, union_all
from tabwright.plans.bank.schema import (
    PANEL,
    PRODUCTS,
    SCORING,
    SNAPSHOTS,
    SPRING_TRAINING_MONTHS,
    TRAINING_MONTH,
    UNKNOWN_PROVINCE,
    WIDE_TARGETS,
)
from tabwright.runtime import collect_bounded, materialize

KEY_COLUMNS = ("ncodpers", "fecha_dato")
NUMERIC_PROFILE_COLUMNS = (
    "employee",
    "sex",
    "age",
    "seniority",
    "deceased",
    "active",
    "income",
)
INCOME_GROUP_COLUMNS = ("age_band", "segment")
FULL_HISTORY_MONTHS = 5
MAX_SCORING_MONTHS = 120

# Cleaning rules: lower bounds of the age bands, and default codes for missing values.
AGE_BAND_EDGES = (18, 25, 35, 45, 55, 65)
DEFAULT_SEGMENT = "02"
DEFAULT_RELATION = "I"
# Prospects do not appear in the scoring data.
PROSPECT_RELATION = "R"

HOLDOUT_SHARE = Fraction(1, 5)
HOLDOUT_SEED = 0


def is_held_out_customer() -> Column:
    """Return whether the customer is in the holdout set, which is stable across months and jobs."""
    return is_held_out(F.col("ncodpers"), HOLDOUT_SHARE, HOLDOUT_SEED)


def province_code() -> Column:
    """Return the province code, replacing nulls with ``UNKNOWN_PROVINCE``."""
    return F.coalesce("cod_prov", F.lit(UNKNOWN_PROVINCE))


def profile_parse_exprs() -> dict[str, Column]:
    """Return expressions that parse the raw customer columns. Invalid numbers become null."""
    return {
        "employee": not_in_flag(F.col("ind_empleado"), ["N", "S"]),
        "sex": not_in_flag(F.col("sexo"), ["H"]),
        "age": parse_number(F.col("age"), INTEGER_PATTERN),
        "seniority": parse_number(F.col("antiguedad"), INTEGER_PATTERN),
        "deceased": is_in_flag(F.col("indfall"), ["S"]),
        "active": F.col("ind_actividad_cliente"),
        "income": parse_number(F.col("renta")),
        "segment": prefix_code(F.col("segmento"), 2, DEFAULT_SEGMENT),
        "relation": F.coalesce("tiprel_1mes", F.lit(DEFAULT_RELATION)),
        "province": province_code(),
    }


def parse_profiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the keys and the given parsed or raw columns, dropping duplicate rows."""
    return (
        df.withColumns(profile_parse_exprs()).select(*KEY_COLUMNS, *columns).distinct()
    )


def with_age_band(profiles: DataFrame) -> DataFrame:
    """Add ``age_band`` to parsed profiles."""
    return profiles.withColumn("age_band", bucketize(F.col("age"), AGE_BAND_EDGES))


def clean_profiles(
    df: DataFrame,
    group_cols: Sequence[str] = ("fecha_dato",),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse raw rows and impute missing values within each ``group_cols`` group.

    Order matters: income is imputed per age band, so age must be imputed first.
    """
    profiles = materialize(parse_profiles(df, [*profile_parse_exprs(), *extra_cols]))
    profiles = with_age_band(
        fill_low_cardinality_with_median(
            profiles, ["age", "seniority"], group_cols, ["seniority"]
        )
    )
    profiles = fill_with_median(
        profiles, ["income"], [*group_cols, *INCOME_GROUP_COLUMNS]
    )
    return profiles.fillna(0, list(NUMERIC_PROFILE_COLUMNS))


def build_customer_months(
    snapshots: DataFrame,
    months: Sequence[date],
    history_months: int,
    scoring_df: DataFrame | None = None,
) -> DataFrame:
    """Build cleaned profiles with lagged holdings and additions, materialized for reuse.

    The ``train`` subset contains the customers in ``months`` and ``test`` those in ``scoring_df``.
    Only those months and the product flags of the preceding ``history_months`` are read from the
    snapshots.
    """
    train_df = snapshots.filter(F.col("fecha_dato").isin(*months)).withColumn(
        "held", PANEL.held()
    )
    subsets = {"train": train_df}
    required_months = list(months)
    if scoring_df is not None:
        subsets["test"] = scoring_df
        scoring_months = scoring_df.select("fecha_dato").distinct()
        required_months += [
            month
            for (month,) in collect_bounded(
                scoring_months, MAX_SCORING_MONTHS, "months"
            )
        ]
    profiles = clean_profiles(
        tagged_union(subsets), ["subset", "fecha_dato"], ["subset", "held"]
    )
    history_df = snapshots.filter(PANEL.in_months(required_months, history_months))
    combined_df = union_all(
        [profiles, history_df.select(*KEY_COLUMNS, PANEL.held().alias("held"))]
    )
    lagged_df = PANEL.with_lags(PANEL.distinct_rows(combined_df), history_months)
    return materialize(lagged_df.filter(F.col("subset").isNotNull()))


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: numeric columns, one-hot categories, then lagged product flags."""

    levels: dict[str, list[str]]
    history_months: int

    @classmethod
    def learn(
        cls,
        customers: DataFrame,
        history_months: int,
        include_provinces: bool = False,
        prospects: bool = True,
    ) -> FeatureLayout:
        """Fit the category levels on the whole ``train`` subset of ``build_customer_months``."""
        categorical_cols = [
            "relation",
            "segment",
            *(["province"] if include_provinces else []),
        ]
        levels = collect_categories(
            filter_subsets(customers, "train"), categorical_cols
        )
        if not prospects:
            levels["relation"] = [
                code for code in levels["relation"] if code != PROSPECT_RELATION
            ]
        return cls(levels, history_months)

    def vector(self) -> Column:
        """Assemble ``features``, with feature names, for rows from ``build_customer_months``."""
        one_hot_blocks = [one_hot(name, levels) for name, levels in self.levels.items()]
        lag_blocks = [
            FeatureBlock(
                [f"{product}_lag{k}" for product in PRODUCTS], PANEL.flags(f"lag{k}")
            )
            for k in range(1, self.history_months + 1)
        ]
        return assemble(
            [scalar_block(NUMERIC_PROFILE_COLUMNS), *one_hot_blocks, *lag_blocks]
        )


def customer_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cleaned and encoded profile for each customer and month."""
    profiles = clean_profiles(SNAPSHOTS.read(spark, input_dir))
    return profiles.select(
        *KEY_COLUMNS, *NUMERIC_PROFILE_COLUMNS, "age_band", "segment", "relation"
    )


def scoring_matrix(
    spark: SparkSession, input_dir: str, month: date = TRAINING_MONTH
) -> DataFrame:
    """Build feature vectors for the scoring customers, using the layout fitted on ``month``."""
    snapshots = SNAPSHOTS.read(spark, input_dir)
    scoring_df = SCORING.read(spark, input_dir)
    customers = build_customer_months(
        snapshots, [month], FULL_HISTORY_MONTHS, scoring_df
    )
    layout = FeatureLayout.learn(customers, FULL_HISTORY_MONTHS)
    return filter_subsets(customers, "test").select("ncodpers", layout.vector())


def multi_month_training_set(
    spark: SparkSession, input_dir: str, months: Sequence[date] = SPRING_TRAINING_MONTHS
) -> DataFrame:
    """Build features (one shared layout) and labels for customers adding a target in ``months``."""
    customers = build_customer_months(
        SNAPSHOTS.read(spark, input_dir), months, history_months=1
    )
    layout = FeatureLayout.learn(customers, history_months=1, prospects=False)
    return customers.filter(PANEL.has_any("added", WIDE_TARGETS)).select(
        *KEY_COLUMNS,
        layout.vector(),
        PANEL.flags("added", WIDE_TARGETS).alias("targets"),
    )


def holdout_split(
    spark: SparkSession,
    input_dir: str,
    month: date = TRAINING_MONTH,
    training_sample: int = 100_000,
    held_out_sample: int = 20_000,
) -> DataFrame:
    """Split the customers in ``month`` into train and holdout, with a fixed-size sample of each."""
    month_df = SNAPSHOTS.read(spark, input_dir).filter(F.col("fecha_dato") == month)
    split_df = (
        month_df.select("ncodpers")
        .distinct()
        .withColumn("held_out", is_held_out_customer())
    )
    sample_size = F.when(F.col("held_out"), held_out_sample).otherwise(training_sample)
    return sample_ranks(split_df, "ncodpers", sample_size, HOLDOUT_SEED, ["held_out"])
