"""Utilities for paths and small JSON files on any Hadoop-compatible file system.

Used only for metadata (markers, fitted values and models), never for row data.
"""

import json
import re
import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_glob_base(pattern: str) -> str:
    """Return the leading path segments of a glob pattern that contain no wildcards."""
    return re.sub(r"[^/]*[*?\[{].*", "", pattern) or "."


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether a path exists or a glob pattern has any matches."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths of the files and directories matching a path or glob pattern."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist and return its qualified path."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths the caller named and created in this run."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.delete(hadoop_path, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a single file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the total size of a directory."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Return a string that changes when files are added to an input or the input is replaced."""
    if not exists(spark, pattern):
        return f"{pattern}: absent"
    root = _get_glob_base(pattern)
    filesystem, hadoop_path = _resolve_path(spark, root)
    modified_at = filesystem.getFileStatus(hadoop_path).getModificationTime()
    return f"{pattern}: {size_in_bytes(spark, root)} bytes, modified {modified_at}"


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a metadata directory, or ``[]`` if it is missing."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith("."))


def require_input(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` if nothing matches ``pattern``."""
    if not exists(spark, pattern):
        raise FileNotFoundError(f"Input not found: {pattern}")


def require_disjoint_paths(spark: SparkSession, output: str, source: str) -> None:
    """Raise if the output would overwrite the input or be read as input by the next run."""
    paths = (output, _get_glob_base(source))
    output_prefix, source_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in paths
    )
    if output_prefix.startswith(source_prefix) or source_prefix.startswith(
        output_prefix
    ):
        raise ValueError(f"The output {output} must lie outside the input {source}.")


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Atomically write a small JSON document to a new file.

    See ``sinks.versions`` for documents that need to be replaced.
    """
    filesystem, hadoop_path = _resolve_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    payload = json.dumps(content).encode()
    _, temp_path = _resolve_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path)
    try:
        stream.write(payload)
    finally:
        stream.close()
    if not filesystem.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}.")


def read_json(spark: SparkSession, path: str):
    """Read a document written by ``write_json``."""
    require_input(spark, path)
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
