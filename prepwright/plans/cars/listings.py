"""Transforms for the dealer feed, which has duplicate rows and is heavily skewed to one model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    nullif,
    when,
)

from prepwright import report
from prepwright.functions.numbers import clip, nan_to_null, round_half_even
from prepwright.operators.dedupe import keep_first, count_distinct_ids
from prepwright.operators.groups import with_group_aggregates
from prepwright.operators.outliers import iqr_fences
from prepwright.operators.quantiles import QUARTILE_PROBABILITIES, with_group_quartiles
from prepwright.sinks.monthly import merge_by_month
from prepwright.sources.datasets import CAR_LISTINGS
from prepwright.sources.files import require_disjoint_paths
from prepwright.sources.readers import read_rows
from prepwright.workspace import checkpoint

ID = "listing_id"
CAR_FIELDS = {
    "car_model": "string",
    "year_of_manufacture": "int",
    "price": "double",
    "fuel": "string",
}
EXTRACTION_ORDER = ["source_format", ID]
LISTING_COLUMNS = [ID, "source_format", *CAR_FIELDS]


def round_prices(cars: DataFrame) -> DataFrame:
    """Round ``price`` to two decimal places using half-even rounding."""
    return cars.withColumn("price", round_half_even(col("price"), 2))


def first_listing_per_model(listings: DataFrame) -> DataFrame:
    """Return each model's first listing in extraction order, with its distinct listing count."""
    # Aggregating strings forces a sort of all rows. Group by them so only candidates are sorted.
    numeric_aggs = (
        min_by(name, ID).alias(name) for name in (ID, "year_of_manufacture", "price")
    )
    candidates = listings.groupBy("car_model", "source_format", "fuel").agg(
        *numeric_aggs
    )
    first_listings = keep_first(
        candidates.select(*LISTING_COLUMNS), ["car_model"], EXTRACTION_ORDER
    )

    partial_counts = count_distinct_ids(listings, ID, ["car_model"], rows=count("*"))
    counts = partial_counts.groupBy(col("car_model").alias("counted")).agg(
        F.sum("n").alias("n_listings"), F.sum("rows").alias("rows")
    )
    join_condition = col("car_model").eqNullSafe(col("counted"))
    deduplicated = checkpoint(
        round_prices(first_listings).join(counts, join_condition).drop("counted")
    )
    rows_before, rows_after = deduplicated.agg(F.sum("rows"), count("*")).first()
    report.log_value("Rows", {"before": rows_before or 0, "after": rows_after})
    return deduplicated.drop("rows")


def merge_new_listings(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Incrementally merge new listings by month into a stored table with one row per model.

    ``first_batch`` is the month a model first appeared. Reruns skip listings already merged.
    """
    require_disjoint_paths(spark, folder, source)
    listings = read_rows(spark, source, CAR_LISTINGS, needs_id=True)

    def deduplicate_within_months(new_listings: DataFrame) -> DataFrame:
        cars = new_listings.select(*LISTING_COLUMNS, "month")
        return round_prices(keep_first(cars, ["month", "car_model"], EXTRACTION_ORDER))

    def deduplicate_across_months(cars: DataFrame) -> DataFrame:
        return keep_first(cars, ["car_model"], EXTRACTION_ORDER, month=F.min("month"))

    merged = merge_by_month(
        listings,
        ID,
        "received_at",
        folder,
        deduplicate_within_months,
        deduplicate_across_months,
    )
    return merged.withColumnRenamed("month", "first_batch")


def _select_prices(listings: DataFrame, *extra_columns: str) -> DataFrame:
    return listings.select(
        ID, "car_model", nan_to_null("price").alias("price"), *extra_columns
    )


def encode_model_by_price(listings: DataFrame) -> DataFrame:
    """Target-encode each listing's model as its mean price, with the count of non-null prices."""
    model_price = when(col("car_model").isNotNull(), col("price"))
    aggregates = {
        "model_mean_price": avg(model_price),
        "model_prices": count(model_price),
    }
    return with_group_aggregates(
        _select_prices(listings), "car_model", ID, aggregates
    ).drop("price")


def repair_prices(listings: DataFrame) -> DataFrame:
    """Impute missing prices with the model's median and clip the rest to its IQR fences."""
    capped = clip(col("price"), *iqr_fences(col("q1"), col("q3")))
    return with_group_quartiles(
        _select_prices(listings), "car_model", "price", ID
    ).select(
        ID,
        "car_model",
        *QUARTILE_PROBABILITIES,
        coalesce(capped, "median").alias("price_repaired"),
    )


def compare_feeds(listings: DataFrame, left_feed: str, right_feed: str) -> DataFrame:
    """Compare two feeds by listing count and mean price per model, as in a full outer join.

    A single aggregation replaces the join. Null models must not match across feeds, so their
    grouping key includes the feed name.
    """
    feed = col("source_format")
    model = col("car_model")
    feed_names = (left_feed, right_feed)
    counts = {name: nullif(count_if(feed == name), lit(0)) for name in feed_names}
    presence = (
        when(counts[right_feed].isNull(), f"{left_feed}_only")
        .when(counts[left_feed].isNull(), f"{right_feed}_only")
        .otherwise("both")
    )
    return (
        _select_prices(listings.filter(feed.isin(*feed_names)), "source_format")
        .distinct()
        .groupBy(model, when(model.isNull(), feed).alias("unmatched"))
        .agg(
            *[
                when(counts[name] > 0, model).alias(f"{name}_model")
                for name in feed_names
            ],
            presence.alias("presence"),
            *[counts[name].alias(f"{name}_listings") for name in feed_names],
            *[
                avg(when(feed == name, col("price"))).alias(f"{name}_mean_price")
                for name in feed_names
            ],
        )
        .drop("car_model", "unmatched")
    )
