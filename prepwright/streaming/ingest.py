"""Streaming ingestion of census lines and car files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from prepwright.operators.dedupe import keep_first
from prepwright.plans.cars import listings
from prepwright.plans.cars.etl import Extraction
from prepwright.plans.census.enrichment import with_marital_statistics
from prepwright.plans.census.reading import is_complete, parse_lines
from prepwright.session import run_concurrently
from prepwright.sinks.exports import export_parquet
from prepwright.sources.datasets import CAR_FILES, CAR_LISTINGS, CENSUS_LINES
from prepwright.sources.files import exists
from prepwright.sources.objects import drop_folder_markers
from prepwright.sources.records import MANIFEST_SCHEMA, manifest, parse_objects
from prepwright.streaming.feeds import Feed
from prepwright.streaming.outputs import append_rows, merge_rows


def ingest_census(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Parse incoming census lines, enrich them with marital statistics and append to ``folder``.

    Complete rows are written to ``rows/outcome=complete`` and returned. The rest are quarantined
    in ``rows/outcome=set_aside`` with their raw text, in the same commit.
    """
    parsed = parse_lines(feed.lines(spark, CENSUS_LINES)).drop(
        "n_fields", "is_malformed"
    )
    classified = with_marital_statistics(parsed).withColumns(
        {
            "line": when(~is_complete(), col("line")),
            "outcome": when(is_complete(), "complete").otherwise("set_aside"),
        }
    )
    ingested = append_rows(classified, feed, folder, split_by="outcome")
    return ingested.filter(col("outcome") == "complete").drop("line", "outcome")


def ingest_car_files(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Ingest each incoming car file once and maintain a manifest of loaded and rejected files.

    The Parquet tables ``raw_cars``, ``set_aside`` and ``manifest`` are partitioned by batch. A
    batch replayed after a restart overwrites its own partitions, so writes are idempotent.
    """

    def load_batch(objects: DataFrame, batch_id: int) -> None:
        parsed = parse_objects(drop_folder_markers(objects), listings.CAR_FIELDS)
        extraction = Extraction(parsed.persist())
        tables = {
            "raw_cars": extraction.records,
            "set_aside": extraction.set_aside,
            "manifest": manifest(extraction.outcomes),
        }
        *data_writes, write_manifest = (
            partial(
                export_parquet, df, f"{folder}/{name}/batch={batch_id}", overwrite=True
            )
            for name, df in tables.items()
        )
        try:
            run_concurrently(spark, data_writes)
            write_manifest()
        finally:
            extraction.outcomes.unpersist()

    feed.take_objects(spark, CAR_FILES, load_batch, folder)
    manifest_paths = [path for path in [f"{folder}/manifest"] if exists(spark, path)]
    return spark.read.schema(MANIFEST_SCHEMA).parquet(*manifest_paths).drop("batch")


def keep_earliest_listings(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Maintain the earliest listing per car model from a feed with late and duplicate rows."""
    sort_keys = [col("listed_at").isNull(), "listed_at", listings.ID]
    keep_earliest = partial(keep_first, by=["car_model"], order_by=sort_keys)

    def aggregate(batch: DataFrame) -> DataFrame:
        return listings.round_prices(keep_earliest(batch))

    cars = feed.rows(spark, CAR_LISTINGS).select(
        listings.ID, *listings.CAR_FIELDS, "listed_at"
    )
    return merge_rows(cars, feed, folder, aggregate, keep_earliest)
