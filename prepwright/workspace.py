"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from prepwright.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Cleanup only ever deletes paths that this process generated and registered here.
_open_jobs: list[list[str]] = []
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="prepwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for one run's scratch files."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    if _open_jobs:
        _open_jobs[-1].append(folder)
    return folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder to avoid recomputing it on each read."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and read it back.

    Unlike ``checkpoint``, this allows column pruning, and partition pruning on ``split_by``.
    """
    folder = new_scratch_path(frame.sparkSession, "rows")
    frame.write.parquet(folder, partitionBy=split_by)
    materialized = frame.sparkSession.read.schema(frame.schema).parquet(folder)
    _materialized_paths[materialized] = folder
    return materialized


def release(frame: DataFrame) -> None:
    """Delete the files backing a result of ``materialize``. No-op for any other DataFrame."""
    if folder := _materialized_paths.pop(frame, None):
        files.remove_owned_path(frame.sparkSession, folder)


@contextmanager
def freeing_working_files(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit, even after an error.

    Intended to wrap one whole job that writes its results elsewhere, while no other job is
    running in the same process.
    """
    _open_jobs.append([])
    try:
        yield
    finally:
        for folder in _open_jobs.pop():
            files.remove_owned_path(spark, folder)
