"""File exports for downstream systems. Existing output is overwritten only on request."""

import math

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

from prepwright.sources.csv_files import LOSSLESS_DIALECT, read_exported_csv
from prepwright.sources.files import exists

# A multiline CSV file is not splittable and is read by a single task, so keep files small.
CSV_ROWS_PER_FILE = 1_000_000
SHARD_ROWS_PER_FILE = 20_000_000


def require_writable(spark: SparkSession, folder: str, overwrite: bool) -> None:
    """Raise if the output exists and ``overwrite`` is false. Jobs call this early to fail fast."""
    if not overwrite and exists(spark, folder):
        raise FileExistsError(f"The output {folder} exists already.")


def _create_writer(frame: DataFrame, folder: str, overwrite: bool) -> DataFrameWriter:
    require_writable(frame.sparkSession, folder, overwrite)
    return frame.write.mode("overwrite" if overwrite else "errorifexists")


def export_parquet(
    frame: DataFrame, folder: str, overwrite: bool = False, split_by: str | None = None
) -> DataFrame:
    """Write Parquet, optionally partitioned by ``split_by``, and read the output back."""
    writer = _create_writer(frame, folder, overwrite).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(folder, partitionBy=split_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def export_csv(frame: DataFrame, folder: str, overwrite: bool = False) -> DataFrame:
    """Write CSV with headers and read the output back. The round trip is lossless.

    Null is written as an empty field and the empty string as ``""``. Whitespace, line breaks,
    numeric precision and timestamp microseconds are preserved.
    """
    writer = _create_writer(frame, folder, overwrite).option(
        "maxRecordsPerFile", CSV_ROWS_PER_FILE
    )
    writer.options(**LOSSLESS_DIALECT).csv(folder)
    return read_exported_csv(frame.sparkSession, folder, frame.schema)


def export_text(
    frame: DataFrame, line_col: Column, folder: str, overwrite: bool = False
) -> None:
    """Write ``line_col`` as one line of text per row."""
    _create_writer(frame.select(line_col), folder, overwrite).text(folder)


def export_shards(
    frame: DataFrame,
    folder: str,
    num_shards: int,
    overwrite: bool = False,
    rows_per_file: int = SHARD_ROWS_PER_FILE,
) -> DataFrame:
    """Write rows round-robin into evenly sized shards and read them back with a ``shard`` column.

    Rows are not distributed by key, so data skew cannot unbalance the shards. Each shard is a
    single file unless it exceeds ``rows_per_file``, in which case several tasks write a file each.
    """
    files_per_shard = max(1, math.ceil(frame.count() / (num_shards * rows_per_file)))
    sharded_df = frame.repartition(num_shards * files_per_shard)
    sharded_df = sharded_df.withColumn("shard", spark_partition_id() % num_shards)
    return export_parquet(sharded_df, folder, overwrite, split_by="shard")
