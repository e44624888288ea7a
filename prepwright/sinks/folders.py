"""Write stored objects as individual files from the executors."""

import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    lit,
    octet_length,
    raise_error,
    split,
    when,
)

from prepwright.sources import files
from prepwright.sources.folders import FileSystemResolver

MAX_NAME_BYTES = 255


def is_safe_path(relative_path: Column) -> Column:
    """Check that a path stays within its base directory and every segment is a valid file name."""

    def is_valid_segment(segment: Column) -> Column:
        within_limit = octet_length(segment) <= MAX_NAME_BYTES
        return ~segment.isin("", ".", "..") & ~segment.contains("\0") & within_limit

    return forall(split(relative_path, "/"), is_valid_segment)


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each ``content`` to its unique ``relative_path`` under ``folder``; return the count.

    Missing directories are created and existing files overwritten, so task retries are idempotent.
    An unsafe path fails the job.
    """
    root = files.ensure_folder(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystemResolver().locate(root)
        for batch in batches:
            paths = [f"{base_path}/{path}" for path in batch[0].to_pylist()]
            for parent in set(map(posixpath.dirname, paths)):
                filesystem.create_dir(parent)
            for path, content in zip(paths, batch[1], strict=True):
                with filesystem.open_output_stream(path, compression=None) as file:
                    file.write(content.as_py())
            yield pa.record_batch({"written": [len(paths)]})

    path = col("relative_path")
    unsafe_path_error = raise_error(concat(lit("Not a safe path: "), path))
    validated_path = when(is_safe_path(path), path).otherwise(unsafe_path_error)
    validated_df = files_df.select(validated_path.alias("relative_path"), "content")
    return (
        validated_df.mapInArrow(write_partition, "written bigint")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )
