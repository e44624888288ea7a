"""Recursively list and read the files in a directory on the executors.

Spark's built-in readers skip empty files and names that start with "_" or ".", but these are valid
data in a landing directory. This module uses PyArrow's file systems instead: local, HDFS and the
common object stores.
"""

import math
import posixpath
from collections.abc import Iterator
from functools import cache, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from prepwright.sources import files
from prepwright.sources.inline import inline_table
from prepwright.workspace import materialize

LISTING_SCHEMA = (
    "file_id bigint, path string, modified_at timestamp_ntz, n_bytes bigint"
)
# Target bytes per task (each opened file adds OPEN_COST_BYTES) and per output Arrow batch.
TASK_BYTES = 128 * 2**20
OPEN_COST_BYTES = 64 * 2**10
BATCH_BYTES = 16 * 2**20

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, modified_at timestamp_ntz, n_bytes bigint"
)
_ARROW_ENTRY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us"),
        "n_bytes": pa.int64(),
    }
)


class FileSystemResolver:
    """Resolves qualified paths to file systems, caching one connection per store."""

    def __init__(self) -> None:
        self._connect = cache(
            lambda root: fs.FileSystem.from_uri(quote(root, safe=":/@"))
        )

    def locate(self, qualified_path: str) -> tuple[fs.FileSystem, str]:
        """Return the file system and the path within it. Names are never URL-decoded."""
        scheme, rest = qualified_path.split(":", 1)
        host, _, path = rest.removeprefix("//").partition("/")
        filesystem, root = self._connect(
            f"{'s3' if scheme == 's3a' else scheme}://{host}/"
        )
        return filesystem, posixpath.join(root, path)


def list_folder(spark: SparkSession, pattern: str) -> DataFrame:
    """List files that match ``pattern`` or are under a matching directory, without reading them.

    The result follows ``LISTING_SCHEMA``. Directories at the same depth are listed in parallel.
    Timestamps are UTC, and file IDs are path hashes.
    """
    paths = files.expand_glob(spark, pattern)
    paths_df = inline_table(spark, [(path,) for path in paths], "path string")
    level_dfs = [materialize(paths_df.mapInArrow(_stat_paths, _ENTRY_SCHEMA))]
    while num_dirs := (dirs_df := level_dfs[-1].filter("is_folder")).count():
        num_partitions = min(num_dirs, 4 * spark.sparkContext.defaultParallelism)
        level_dfs.append(
            materialize(
                dirs_df.repartition(num_partitions).mapInArrow(
                    _list_children, _ENTRY_SCHEMA
                )
            )
        )
    files_df = reduce(DataFrame.union, level_dfs).filter("NOT is_folder")
    return files_df.select(
        xxhash64("path").alias("file_id"), "path", "modified_at", "n_bytes"
    )


def with_content(listing_df: DataFrame) -> DataFrame:
    """Read each listed file into a binary ``content`` column."""
    num_files, cost_bytes = listing_df.agg(
        count("*"), F.sum(col("n_bytes") + OPEN_COST_BYTES)
    ).first()
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_files, parallelism), math.ceil((cost_bytes or 0) / TASK_BYTES)
    )
    return listing_df.repartition(num_partitions, "file_id").mapInArrow(
        _read_contents, f"{LISTING_SCHEMA}, content binary"
    )


def _to_entry_batches(
    paths_and_infos: Iterator[tuple[str, fs.FileInfo]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        (path, not info.is_file, info.mtime_ns and info.mtime_ns // 1000, info.size)
        for path, info in paths_and_infos
        if info.type in (fs.FileType.File, fs.FileType.Directory)
    )
    for chunk in batched(rows, 10_000):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ARROW_ENTRY_TYPE))


def _resolve_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, fs.FileSystem, str]]:
    resolver = FileSystemResolver()
    return (
        (path, *resolver.locate(path))
        for batch in batches
        for path in batch["path"].to_pylist()
    )


def _stat_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_entry_batches(
        (path, filesystem.get_file_info(fs_path))
        for path, filesystem, fs_path in _resolve_paths(batches)
    )


def _list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_entry_batches(
        (posixpath.join(path, info.base_name), info)
        for path, filesystem, fs_path in _resolve_paths(batches)
        for info in filesystem.get_file_info(fs.FileSelector(fs_path))
    )


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolver = FileSystemResolver()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            filesystem, fs_path = resolver.locate(path)
            with filesystem.open_input_file(fs_path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BATCH_BYTES or end == len(batch):
                batch_slice = batch[end - len(contents) : end]
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
