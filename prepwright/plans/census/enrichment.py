"""Enrich census rows with pairwise products and published marital statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count

from prepwright import report
from prepwright.operators.columns import add_pairwise_products, product_names
from prepwright.operators.joins import full_outer_join_lookup
from prepwright.operators.profile import describe, missing_counts
from prepwright.plans.census.reading import (
    FIELDS,
    NUMERIC_FIELDS,
    is_complete,
    read_typed,
)
from prepwright.session import run_concurrently
from prepwright.sinks.exports import export_csv, export_parquet, require_writable
from prepwright.sources.files import require_disjoint_paths
from prepwright.sources.inline import inline_table
from prepwright.workspace import new_scratch_path

PRODUCT_COLUMNS = list(product_names(NUMERIC_FIELDS))
# Men and women in the United States by marital status, in millions.
MARITAL_STATISTICS = [
    ("Never-married", 47.35, 41.81),
    ("Married-AF-spouse", 67.54, 68.33),
    ("Widowed", 3.58, 11.61),
    ("Divorced", 10.82, 15.09),
]
STATISTICS_JOIN_KEY = "marital_status_statistics"


def marital_statistics(spark: SparkSession) -> DataFrame:
    """Return the published marital statistics as a lookup table."""
    schema = f"{STATISTICS_JOIN_KEY} string, male double, female double"
    return inline_table(spark, MARITAL_STATISTICS, schema)


def with_marital_statistics(people: DataFrame) -> DataFrame:
    """Add ``male`` and ``female``, which are null for statuses missing from the lookup table."""
    lookup = broadcast(marital_statistics(people.sparkSession))
    join_condition = col("marital_status") == col(STATISTICS_JOIN_KEY)
    return people.join(lookup, join_condition, "left").drop(STATISTICS_JOIN_KEY)


def gain_by_marital_status(people: DataFrame) -> DataFrame:
    """Compute the row count and mean capital gain for each marital status."""
    return people.groupBy("marital_status").agg(
        count("*").alias("n"), avg("capital_gain").alias("average_capital_gain")
    )


def describe_age_range(people: DataFrame, min_age: int, max_age: int) -> DataFrame:
    """Compute summary statistics of the enriched numeric columns for an inclusive age range."""
    filtered = people.filter(col("age").between(min_age, max_age))
    enriched = add_pairwise_products(with_marital_statistics(filtered), NUMERIC_FIELDS)
    return describe(
        enriched, [*NUMERIC_FIELDS, *PRODUCT_COLUMNS, "male", "female"]
    ).drop("skewness", "kurtosis")


def enrich_and_export(
    spark: SparkSession, source: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Read census files, keep the complete rows, enrich them and export them as CSV.

    Unmatched lookup statuses are exported as separate rows. The report of capital gain by
    status can be large, so it is also written to ``_reports`` under the output path.
    """
    require_disjoint_paths(spark, output, source)
    require_writable(spark, output, overwrite)
    typed = read_typed(spark, source, new_scratch_path(spark, "census"))
    people = typed.filter(is_complete()).drop("n_fields", "is_malformed", "raw_line")
    enriched = full_outer_join_lookup(
        add_pairwise_products(people, NUMERIC_FIELDS),
        marital_statistics(spark),
        on="marital_status",
        lookup_key=STATISTICS_JOIN_KEY,
    )
    divorced = people.filter(col("marital_status") == "Divorced")
    run_concurrently(
        spark,
        [
            lambda: export_csv(enriched, output, overwrite),
            lambda: report.table(
                "Missing values and row count", missing_counts(typed, FIELDS)
            ),
            lambda: report.table("Five divorced people", divorced.limit(5)),
        ],
    )
    gain_by_status = export_parquet(
        gain_by_marital_status(people), f"{output}/_reports/gain_by_status"
    )
    report.table("Capital gain by marital status", gain_by_status)
    return enriched
