"""Input readers for jobs.

A path ending in ``.parquet`` is read as a table with the dataset's declared schema. Any other
path, folder or glob pattern refers to raw files as delivered by the source system.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, struct, xxhash64
from pyspark.sql.streaming import DataStreamReader

from prepwright import report
from prepwright.operators.ranking import add_global_row_numbers
from prepwright.sources.csv_files import read_csv
from prepwright.sources.datasets import Dataset
from prepwright.sources.files import require_input
from prepwright.sources.folders import list_folder, with_content
from prepwright.sources.objects import to_listing
from prepwright.workspace import materialize

Reader = DataFrameReader | DataStreamReader


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a Parquet table with the dataset's schema."""
    require_input(spark, path)
    return spark.read.schema(dataset.schema).parquet(path)


def read_rows(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    *,
    strict: bool = True,
    needs_id: bool = False,
    keep_others: bool = False,
) -> DataFrame:
    """Read a Parquet table or CSV files with a header row; see ``read_csv`` for ``strict``.

    CSV files without the ID column get sequential IDs in file order, or are rejected if the job
    requires stable IDs (``needs_id``). A missing ``file_id`` is set to a hash of the path. Other
    missing columns are null, with a warning. Undeclared columns are dropped, with a warning for
    CSV input, unless ``keep_others`` is set.
    """
    if is_table(path):
        declared_df = read_table(spark, path, dataset)
        return spark.read.parquet(path) if keep_others else declared_df
    require_input(spark, path)
    df = read_csv(spark, path, dataset.types, strict=strict)
    if needs_id and dataset.row_id not in df.columns:
        raise ValueError(
            f"{path} needs the column {dataset.row_id} to tell new rows from old."
        )
    if not keep_others and (
        extras := [name for name in df.columns if name not in dataset.types]
    ):
        report.warning(f"Columns of {path} that are not used", extras)
        df = df.drop(*extras)
    if "file_id" in dataset.types and "file_id" not in df.columns:
        df = df.withColumn("file_id", xxhash64("_metadata.file_path"))
    if dataset.row_id not in df.columns:
        sort_key = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        df = add_global_row_numbers(
            df.withColumn("_place", sort_key), ["_place"], dataset.row_id
        )
    missing = {
        name: dtype for name, dtype in dataset.types.items() if name not in df.columns
    }
    if missing:
        report.warning(f"Columns absent from {path}", list(missing))
    df = df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )
    return df if keep_others else df.select(*dataset.types)


def load_rows(
    spark: SparkSession, path: str, dataset: Dataset, **options: bool
) -> DataFrame:
    """Call ``read_rows`` and materialize CSV input, so multi-pass jobs parse it only once."""
    df = read_rows(spark, path, dataset, **options)
    return df if is_table(path) else materialize(df)


def read_lines(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a table with a ``line`` column, or text files as one row per line."""
    if is_table(path):
        return read_table(spark, path, dataset)
    require_input(spark, path)
    return read_file_lines(spark.read, path)


def read_listing(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """List a table's objects or all files under a folder, with ID, path, timestamp and size."""
    if is_table(path):
        return to_listing(read_table(spark, path, dataset))
    require_input(spark, path)
    return list_folder(spark, path)


def read_objects(
    spark: SparkSession, path: str, dataset: Dataset, wanted: Column
) -> DataFrame:
    """Read objects from a table or from the files under a folder, distributed across cores.

    Only objects whose path satisfies the ``wanted`` predicate are read.
    """
    if is_table(path):
        return spread(read_table(spark, path, dataset)).filter(wanted)
    return with_content(read_listing(spark, path, dataset).filter(wanted))


def read_file_lines(reader: Reader, pattern: str) -> DataFrame:
    """Read the matching text files into a ``line`` column, in batch or streaming mode."""
    return reader.text(pattern).toDF("line")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of few files across all cores before expensive per-row work.

    An unsplittable file is read by one task, however many splits Spark plans for it. A scan with
    more partitions than cores, as any large scan has, is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    underutilized = (
        partitions <= cores
        and 2 * min(partitions, len(df.inputFiles()) or partitions) <= cores
    )
    return df.repartition(cores) if underutilized else df
