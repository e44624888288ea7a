"""Entry points that run each streaming job to completion over one table in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from prepwright.sources import datasets
from prepwright.streaming import ingest, monitors, serving
from prepwright.streaming.feeds import Feed
from prepwright.workspace import new_scratch_path

IMPUTER_FIT_CUTOFF = "2025-04-01"


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for the words that occur at least three times in the stream."""
    feed = Feed(datasets.TEXT_LINES.path(data_dir))
    return monitors.track_word_counts(
        spark, feed, new_scratch_path(spark, "word-counts")
    )


def stream_credit_missing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values per day and column, including late applications."""
    feed = Feed(datasets.CREDIT_APPLICATIONS.path(data_dir))
    return monitors.track_missing_values(
        spark, feed, new_scratch_path(spark, "missing-values")
    )


def stream_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's daily accuracy over the deduplicated prediction log."""
    feed = Feed(datasets.MODEL_PREDICTIONS.path(data_dir))
    return monitors.track_accuracy(spark, feed, new_scratch_path(spark, "accuracy"))


def stream_census_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest census lines and return the complete rows, enriched with marital statistics."""
    feed = Feed(datasets.CENSUS_LINES.path(data_dir))
    return ingest.ingest_census(spark, feed, new_scratch_path(spark, "census"))


def stream_car_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of loaded, rejected and ignored car files, with their record counts."""
    feed = Feed(datasets.CAR_FILES.path(data_dir))
    return ingest.ingest_car_files(spark, feed, new_scratch_path(spark, "cars")).drop(
        "path"
    )


def stream_car_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest listing for each car model."""
    feed = Feed(datasets.CAR_LISTINGS.path(data_dir))
    return ingest.keep_earliest_listings(spark, feed, new_scratch_path(spark, "cars"))


def stream_credit_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all applications, cleaned with an imputer fitted on data through Q1 2025."""
    feed = Feed(datasets.CREDIT_APPLICATIONS.path(data_dir))
    return serving.fill_applications(
        spark, feed, new_scratch_path(spark, "credit"), IMPUTER_FIT_CUTOFF
    )


def stream_toy_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's derived feature and predicted probability of label 1."""
    feed = Feed(datasets.TOY_SAMPLES.path(data_dir))
    return serving.score_samples(spark, feed, new_scratch_path(spark, "toy"))
