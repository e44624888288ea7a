"""Toy pipeline with persisted stages: ingest, impute, derive a feature and compare two classifiers."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepwright import report
from prepwright.functions.draws import SEED, uniform_index
from prepwright.models.comparison import (
    held_out_accuracy,
    highest,
    mark_chosen,
    predict_each,
)
from prepwright.models.linear import LinearModelFamily, LinearModel, LinearSvm, Logistic
from prepwright.models.training import TrainingRows, has_features, has_label
from prepwright.operators.columns import as_doubles
from prepwright.operators.fills import FillValues, fill_missing, fit_means
from prepwright.operators.splits import random_split
from prepwright.session import run_concurrently
from prepwright.sinks.exports import export_csv
from prepwright.sinks.stages import StageRunner, staged_run
from prepwright.sources.datasets import TOY_SAMPLES
from prepwright.sources.readers import read_rows

ID = "sample_id"
FEATURE_COLUMNS = ["feature1", "new_feature"]
TEST_FRACTION = 0.2
CANDIDATE_MODELS = {"svm": LinearSvm(), "logistic": Logistic()}
# Number of possible values for each generated column. Values start at 0.
COLUMN_CARDINALITIES = {"feature1": 101, "feature2": 101, "label": 2}


def draw_samples(ids: DataFrame, seed: int = SEED) -> DataFrame:
    """Generate uniform features and a binary label, determined only by ``sample_id`` and the seed."""
    random_cols = [
        uniform_index(ID, size, name, seed).alias(name)
        for name, size in COLUMN_CARDINALITIES.items()
    ]
    return ids.select(ID, *random_cols)


def generate_samples(
    spark: SparkSession,
    rows: int,
    output: str,
    seed: int = SEED,
    overwrite: bool = False,
) -> DataFrame:
    """Generate random input for the toy pipeline and write it as CSV."""
    return export_csv(draw_samples(spark.range(rows).toDF(ID), seed), output, overwrite)


def fill(samples: DataFrame, means: FillValues) -> DataFrame:
    """Cast the columns in ``means`` to double and impute their missing values."""
    return fill_missing(as_doubles(samples, list(means)), means)


def add_new_feature(samples: DataFrame) -> DataFrame:
    """Add ``new_feature``, computed as half of ``feature1``."""
    return samples.withColumn("new_feature", 0.5 * col("feature1"))


def fit(family: LinearModelFamily, samples: DataFrame) -> LinearModel:
    """Fit a model with C = 1 on the labelled samples, which reduce to about 200 distinct rows."""
    valid_df = samples.filter(has_label() & has_features(FEATURE_COLUMNS))
    return family.fit(TrainingRows.merged(valid_df, FEATURE_COLUMNS), {"c": 1.0})


def build_feature_stages(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Write the raw, mean-imputed and feature stages as CSV, resuming an interrupted run."""
    with staged_run(spark, folder, "toy features", [source]) as runner:
        return _run_data_stages(
            runner, source, filled=list(COLUMN_CARDINALITIES), as_csv=True
        )


def train_models(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Run the data stages, train a linear SVM and a logistic model, and select by test accuracy."""
    with staged_run(spark, folder, "toy training", [source]) as runner:
        # Do not impute labels: their mean is not a valid class.
        features_df = _run_data_stages(
            runner, source, filled=["feature1", "feature2"], as_csv=False
        )
        samples = random_split(features_df, ID, TEST_FRACTION, usable=has_label())
        steps = [
            partial(runner.step, f"train_{name}", partial(_train, family, samples))
            for name, family in CANDIDATE_MODELS.items()
        ]
        results = dict(zip(CANDIDATE_MODELS, run_concurrently(spark, steps)))
        accuracies = {name: result["accuracy"] for name, result in results.items()}
        best_model_name = runner.step("merge", lambda: highest(accuracies))
    report.log_value("Test accuracies", accuracies)
    report.log_value("Best model", best_model_name)
    models = {name: LinearModel(**result["model"]) for name, result in results.items()}
    return mark_chosen(predict_each(samples, ID, models), best_model_name)


def _run_data_stages(
    runner: StageRunner, source: str, filled: list[str], as_csv: bool
) -> DataFrame:
    raw_df = runner.table(
        "raw", lambda: read_rows(runner.spark, source, TOY_SAMPLES), as_csv
    )
    cleaned_df = runner.table(
        "cleaned", lambda: fill(raw_df, fit_means(raw_df, filled)), as_csv
    )
    return runner.table("featured", lambda: add_new_feature(cleaned_df), as_csv)


def _train(family: LinearModelFamily, samples: DataFrame) -> dict:
    model = fit(family, samples.filter(col("split") == "train"))
    return {"model": asdict(model), "accuracy": held_out_accuracy(model.apply(samples))}
