"""Running counts, computed per micro-batch and merged into a persisted table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from prepwright.operators.dedupe import deduplicate_within_batches
from prepwright.operators.metrics import accuracy, filter_evaluable
from prepwright.operators.profile import missing_counts, percentage
from prepwright.plans.credit.columns import VALUE_COLUMNS
from prepwright.plans.text.counting import MIN_COUNT, count_line_words
from prepwright.session import session_settings
from prepwright.sources.datasets import (
    CREDIT_APPLICATIONS,
    MODEL_PREDICTIONS,
    TEXT_LINES,
)
from prepwright.streaming.feeds import Feed
from prepwright.streaming.outputs import merge_rows

# Keep state on executor disks instead of the JVM heap, and checkpoint only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _sum_counts(df: DataFrame, by: list[str], count_columns: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(*[F.sum(name).alias(name) for name in count_columns])


def track_word_counts(
    spark: SparkSession, feed: Feed, folder: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Track word counts in incoming text; words below ``min_count`` are stored but not returned."""

    def combine(df: DataFrame) -> DataFrame:
        return _sum_counts(df, ["word"], ["n"])

    counts = merge_rows(
        feed.lines(spark, TEXT_LINES), feed, folder, count_line_words, combine
    )
    return counts.filter(col("n") >= min_count)


def track_missing_values(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Track the percentage of missing values per day and column in incoming loan applications."""

    def aggregate(batch: DataFrame) -> DataFrame:
        return missing_counts(batch, VALUE_COLUMNS, by=["day"])

    def combine(df: DataFrame) -> DataFrame:
        totals = _sum_counts(df, ["day", "column_name"], ["n_rows", "missing"])
        return totals.withColumn("missing_pct", percentage("missing", "n_rows"))

    applications = feed.rows(spark, CREDIT_APPLICATIONS)
    daily = applications.select(
        col("applied_at").cast("date").alias("day"), *VALUE_COLUMNS
    )
    table = merge_rows(daily, feed, folder, aggregate, combine)
    return table.select("day", "column_name", "n_rows", "missing", "missing_pct")


def track_accuracy(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Track each model's daily accuracy from a prediction log with late and duplicate entries.

    Duplicates can arrive at any time, so all IDs seen are kept in the distributed state store.
    """

    def aggregate(batch: DataFrame) -> DataFrame:
        return accuracy(batch, ["day", "model"])

    def combine(df: DataFrame) -> DataFrame:
        totals = _sum_counts(df, ["day", "model"], ["n", "n_correct"])
        return totals.withColumn("accuracy", col("n_correct") / col("n"))

    day = col("scored_at").cast("date").alias("day")
    log = filter_evaluable(feed.rows(spark, MODEL_PREDICTIONS))
    df = deduplicate_within_batches(
        log.select("prediction_id", day, "model", "label", "prediction")
    )
    with session_settings(spark, ROCKSDB_STATE_SETTINGS):
        return merge_rows(
            df.dropDuplicates(["prediction_id"]), feed, folder, aggregate, combine
        )
