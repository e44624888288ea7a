"""Streaming imputation and scoring. Restarts reuse the artifacts fitted on the first run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepwright.models.linear import Logistic
from prepwright.models.storage import load_model, save_model
from prepwright.operators.columns import abs_columns
from prepwright.operators.fills import fill_missing, fit_means
from prepwright.plans.credit import cleaning, columns
from prepwright.plans.toy import flow
from prepwright.sinks.versions import has_version
from prepwright.sources import files
from prepwright.sources.datasets import CREDIT_APPLICATIONS, TOY_SAMPLES
from prepwright.sources.readers import load_rows
from prepwright.streaming.feeds import Feed
from prepwright.streaming.outputs import append_rows


def fill_applications(
    spark: SparkSession, feed: Feed, folder: str, learn_before: str
) -> DataFrame:
    """Clean incoming loan applications with an imputer fitted on those before ``learn_before``."""
    files.require_disjoint_paths(spark, folder, feed.path)
    imputer_path = f"{folder}/fills.json"
    if not files.exists(spark, imputer_path):
        history = load_rows(spark, feed.path, CREDIT_APPLICATIONS)
        fill_values = cleaning.fit_imputer(
            history.filter(cleaning.applied_before(learn_before))
        )
        files.write_json(spark, imputer_path, fill_values)

    stream = abs_columns(
        feed.rows(spark, CREDIT_APPLICATIONS), columns.DAY_COUNT_COLUMNS
    )
    filled = fill_missing(stream, files.read_json(spark, imputer_path))
    cleaned = filled.select(
        columns.ID_COLUMN, *columns.IMPUTED_COLUMNS, *columns.DAY_COUNT_COLUMNS
    )
    return append_rows(cleaned, feed, folder)


def score_samples(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Score incoming samples with a logistic model fitted on those available at the first run."""
    files.require_disjoint_paths(spark, folder, feed.path)
    model_folder = f"{folder}/model"
    if not has_version(spark, model_folder):
        train_df = load_rows(spark, feed.path, TOY_SAMPLES)
        means = fit_means(train_df, ["feature1"])
        fitted_model = flow.fit(
            Logistic(), flow.add_new_feature(flow.fill(train_df, means))
        )
        save_model(spark, model_folder, fitted_model, means)

    model, means = load_model(spark, model_folder)
    scored = model.apply(
        flow.add_new_feature(flow.fill(feed.rows(spark, TOY_SAMPLES), means))
    )
    scores = scored.select(flow.ID, "new_feature", col("score").alias("probability"))
    return append_rows(scores, feed, folder)
