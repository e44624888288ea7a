"""Helpers for processing size-limited Arrow batches with NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_TASK_BYTES = 2**20
_MIN_SPLIT_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` to bound worker memory.

    The setting must not be restored, because results are evaluated lazily after operators return.
    """
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and increase parallelism ahead of an expensive UDF.

    The input is repartitioned only if it is too small for Spark to split across all cores.
    """
    limit_arrow_batch_size(df.sparkSession)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    if 2 * _MIN_TASK_BYTES <= size_bytes < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(min(parallelism, size_bytes // _MIN_TASK_BYTES))
    return df


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows of doubles, zero-padded to ``width`` (default: the longest vector)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros(
        (len(lengths), lengths.max(initial=0) if width is None else width)
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def as_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Much faster than the hash-based ``np.unique``."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
