"""Ingest landing files as-is into a working folder or a table with an inferred schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, split, transform

from prepwright import report
from prepwright.operators.dedupe import keep_last
from prepwright.operators.joins import broadcast_if_small
from prepwright.sinks.folders import is_safe_path, write_files
from prepwright.sinks.tables import open_warehouse
from prepwright.sources.datasets import CAR_FILES
from prepwright.sources.files import qualify_path, require_disjoint_paths
from prepwright.sources.folders import list_folder
from prepwright.sources.inferred_csv import ORIGIN_COLUMNS, InferredCsv
from prepwright.sources.objects import list_files
from prepwright.sources.readers import is_table, read_listing, read_objects
from prepwright.workspace import checkpoint


def mirror_prefix(
    spark: SparkSession, source: str, prefix: str, folder: str
) -> DataFrame:
    """Copy the objects under ``prefix`` to files in ``folder`` and return the folder's listing.

    If ``source`` is a folder, ``prefix`` is relative to it. Subfolders, empty files and hidden
    files are preserved. Paths are deduplicated by latest modification time, then highest file id.
    Paths that could escape the folder (path traversal), are invalid, or collide with another
    object's parent folder are skipped and reported. Existing files are overwritten if they match
    a source object and left unchanged otherwise.
    """
    require_disjoint_paths(spark, folder, source)
    if not is_table(source):
        prefix = f"{qualify_path(spark, source)}/{prefix}"
    listing_df = list_files(read_listing(spark, source, CAR_FILES), prefix)
    listing_df = listing_df.select("relative_path", "modified_at", "file_id")
    latest_df = keep_last(listing_df, ["relative_path"], ["modified_at", "file_id"])
    latest_df = latest_df.withColumn("safe", is_safe_path(col("relative_path")))

    segments = split("relative_path", "/")
    parent_paths = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth), "/")
    )
    folders_df = (
        latest_df.filter("safe")
        .select(explode(parent_paths).alias("folder"))
        .distinct()
    )
    latest_df = latest_df.join(
        folders_df, col("relative_path") == col("folder"), "left"
    )
    latest_df = checkpoint(
        latest_df.withColumn("copied", col("safe") & col("folder").isNull())
    )
    report.log_full_table(
        "Skipped paths", latest_df.filter("NOT copied").select("relative_path")
    )

    to_copy_df = broadcast_if_small(
        latest_df.filter("copied").select("file_id", "relative_path")
    )
    objects_df = read_objects(spark, source, CAR_FILES, col("path").startswith(prefix))
    report.log_value(
        "Files copied", write_files(objects_df.join(to_copy_df, "file_id"), folder)
    )
    return list_folder(spark, folder)


def load_csv_table(
    spark: SparkSession, source: str, table: str, warehouse: str | None = None
) -> DataFrame:
    """Load CSV files with unknown schemas into a new table with the union of their columns.

    ``source`` is a .csv file, a folder of CSV files or a table of objects. See ``InferredCsv`` for
    type inference and the two lineage columns.
    """
    inferred_csv = InferredCsv.of(
        read_objects(spark, source, CAR_FILES, col("path").endswith(".csv"))
    )
    report.log_full_table("Files that are not UTF-8", inferred_csv.undecodable)
    report.log_value("Types", inferred_csv.types)
    tables = open_warehouse(spark, warehouse)
    tables.create_empty(table, like=inferred_csv.records)
    loaded_df = tables.append(table, inferred_csv.records)
    report.table(f"Sample of {table}", tables.sample(table, *ORIGIN_COLUMNS))
    return loaded_df
