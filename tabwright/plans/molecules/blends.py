"""Out-of-fold stacking features for the molecule dataset, persisted in a run store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.models.base import BINARY, Learner, describe
from tabwright.models.bayes import BernoulliNaiveBayes
from tabwright.models.blending import BlendResult, blend_probabilities, stacking_feature
from tabwright.models.logistic import LogisticLearner
from tabwright.plans.molecules.features import FOLDS, examples, with_folds
from tabwright.plans.molecules.schema import MOLECULES
from tabwright.runtime import small_table
from tabwright.sources.output import JobOutput
from tabwright.sources.run_store import Run, RunStore

FOLD_SEED = 300373
STRICT_LOSS_LIMIT = 0.1

BAYES = BernoulliNaiveBayes(BINARY)
STACKER = LogisticLearner(cost=1)


def _read_examples_with_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    return with_folds(examples(MOLECULES.read(spark, input_dir)), FOLD_SEED, ["label"])


def run_and_store(
    store: RunStore,
    name: str,
    classifier: Learner,
    df: DataFrame,
    max_loss: float | None = None,
    upstream: tuple[Run, ...] = (),
) -> tuple[Run, BlendResult]:
    """Blend ``classifier`` over the folds of ``df`` and save the run unless it is abandoned."""
    cv_params = {"folds": FOLDS, "seed": FOLD_SEED, "max_loss": max_loss}
    run = Run(name, {"model": describe(classifier), **cv_params}, upstream)
    blend = blend_probabilities(classifier, df, FOLDS, max_loss)
    if blend.predictions is not None:
        store.save(run, blend.predictions, blend.mean_loss)
    return run, blend


def blended_probabilities(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    classifier: Learner = BAYES,
    name: str = "bayes",
) -> DataFrame:
    """Return the activity probability as a stacking feature and save the run under ``runs/``."""
    output = JobOutput(spark, output_dir)
    store = RunStore(spark, output.path("runs"))
    _, blend = run_and_store(
        store, name, classifier, _read_examples_with_folds(spark, input_dir)
    )
    output.report_values(
        "cross_validation",
        log_loss=blend.losses,
        accuracy=blend.accuracies,
        mean_log_loss=blend.mean_loss,
        mean_accuracy=blend.mean_accuracy,
    )
    return blend.predictions.select(
        F.col("id").alias("row_pos"),
        "subset",
        "fold",
        F.col("prediction")[1].alias("probability"),
    )


def _summarize_run(store: RunStore, run: Run, blend: BlendResult) -> tuple:
    metadata = (
        run.name,
        run.run_id,
        run.params,
        [parent.name for parent in run.upstream],
    )
    if blend.predictions is None:
        return *metadata, "abandoned", blend.losses[0], None, 0
    return (
        *metadata,
        "stored",
        blend.losses[0],
        blend.mean_loss,
        store.predictions(run).count(),
    )


def blend_runs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run and summarize naive Bayes, naive Bayes with a loss limit, and a stacked model."""
    store = RunStore(spark, JobOutput(spark, output_dir).path("runs"))
    examples_df = _read_examples_with_folds(spark, input_dir)
    bayes_run, bayes_blend = run_and_store(store, "bayes", BAYES, examples_df)
    strict_result = run_and_store(
        store, "bayes_strict", BAYES, examples_df, STRICT_LOSS_LIMIT
    )
    stacking_df = store.predictions(bayes_run).withColumn(
        "features", stacking_feature(F.col("prediction"))
    )
    stacker_result = run_and_store(
        store, "stacker", STACKER, stacking_df.drop("prediction"), upstream=(bayes_run,)
    )
    schema = (
        "run_name string, run_id string, params string, upstream array<string>, "
        "status string, first_loss double, mean_loss double, stored_rows bigint"
    )
    results = [(bayes_run, bayes_blend), strict_result, stacker_result]
    return small_table(
        spark, [_summarize_run(store, *result) for result in results], schema
    )
