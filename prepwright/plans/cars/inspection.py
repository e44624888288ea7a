"""Inspect landing files before loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from prepwright import report
from prepwright.sources import objects
from prepwright.sources.csv_files import read_csv_inferred
from prepwright.sources.datasets import CAR_FILES
from prepwright.sources.files import require_input
from prepwright.sources.readers import read_listing, read_objects


def list_landing_files(objects_df: DataFrame, prefix: str) -> DataFrame:
    """List the files under ``prefix``. Warn if there are none, as the prefix is probably wrong."""
    listing_df = objects.list_files(objects_df, prefix)
    if listing_df.isEmpty():
        report.warning("No files under the prefix", prefix)
    return listing_df


def inspect_landing(
    spark: SparkSession, source: str, prefix: str = "", list_only: bool = False
) -> None:
    """Report a landing folder's files, their encodings, and the columns of its CSV files.

    With ``list_only``, report only file counts and sizes, without reading file contents.
    """
    listing_df = list_landing_files(read_listing(spark, source, CAR_FILES), prefix)
    by_extension = listing_df.groupBy("extension")
    report.table(
        "Files",
        by_extension.agg(count("*").alias("n"), F.sum("n_bytes").alias("n_bytes")),
    )
    if list_only:
        return
    objects_df = read_objects(spark, source, CAR_FILES, col("path").startswith(prefix))
    report.table(
        "Encodings",
        objects.check_encoding(objects_df).groupBy("is_utf8", "has_bom").count(),
    )
    type_counts_df = (
        objects.infer_csv_types(objects_df)
        .groupBy("column_name", "inferred_type")
        .count()
    )
    report.table("CSV files by column and type", type_counts_df.orderBy(desc("count")))


def preview_csv_file(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Show the inferred schema and the first rows of any CSV file with a header."""
    require_input(spark, source)
    df = read_csv_inferred(spark, source)
    report.log_value("Types", dict(df.dtypes))
    report.table("First rows", df.limit(rows))
    return df
