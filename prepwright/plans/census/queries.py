"""Census jobs that run on the ``census_lines`` and ``census_people`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from prepwright import report
from prepwright.operators.columns import add_pairwise_products, truncate_floats
from prepwright.operators.profile import missing_counts
from prepwright.plans.census import enrichment
from prepwright.plans.census.reading import (
    FIELDS,
    NUMERIC_FIELDS,
    clean_people,
    read_typed,
)
from prepwright.sinks.exports import export_shards
from prepwright.sources.datasets import CENSUS_LINES, CENSUS_PEOPLE
from prepwright.workspace import new_scratch_path

NUM_SHARDS = 8


def census_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank lines with the declared schema and flag malformed rows."""
    typed = read_typed(
        spark, CENSUS_LINES.path(data_dir), new_scratch_path(spark, "census")
    )
    return typed.drop("raw_line")


def census_enrich_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the complete rows with pairwise products and marital statistics."""
    source = CENSUS_LINES.path(data_dir)
    return enrichment.enrich_and_export(
        spark, source, new_scratch_path(spark, "census-export")
    )


def census_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of missing values in each column."""
    return missing_counts(CENSUS_PEOPLE.table(spark, data_dir), FIELDS)


def census_pairwise_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the six numeric columns to integers and add their exact pairwise products."""
    numeric_df = CENSUS_PEOPLE.table(spark, data_dir).select(
        "person_id", *NUMERIC_FIELDS
    )
    return add_pairwise_products(truncate_floats(numeric_df), NUMERIC_FIELDS)


def census_gain_by_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean capital gain by marital status over the complete rows, as a bias check."""
    return enrichment.gain_by_marital_status(
        clean_people(CENSUS_PEOPLE.table(spark, data_dir))
    )


def census_age_30_50_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the 29 enriched numeric columns for ages 30 to 50, with exact quartiles."""
    return enrichment.describe_age_range(
        clean_people(CENSUS_PEOPLE.table(spark, data_dir)), 30, 50
    )


def census_even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows to eight evenly sized shards and return each person's shard assignment."""
    people = CENSUS_PEOPLE.table(spark, data_dir)
    shards = export_shards(people, new_scratch_path(spark, "census-shards"), NUM_SHARDS)
    report.table("Rows per shard", shards.groupBy("shard").count().orderBy("shard"))
    return shards.select("person_id", "marital_status", "native_country", "shard")
