"""Deterministic random values derived from a row id, a seed and a namespace.

``rand()`` depends on partitioning, so a task retry or a rerun may produce different values.
Hashing the id gives the same value regardless of where or when the row is processed.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

SEED = 42


def shuffle_key(row_id: Column | str, namespace: str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit integer. Different namespaces give independent values."""
    return xxhash64(lit(f"{namespace}/{seed}"), row_id)


def uniform(row_id: Column | str, namespace: str, seed: int = SEED) -> Column:
    """Return a uniform double in [0, 1)."""
    return shiftrightunsigned(shuffle_key(row_id, namespace, seed), 11) * 2.0**-53


def sampling_threshold(sample_size: int, n_rows: float) -> float:
    """Return a ``uniform`` cutoff for sampling at least ``sample_size`` of ``n_rows`` rows.

    The probability that too few rows fall below the cutoff is at most about 1e-15.
    """
    return (sample_size + 9 * math.sqrt(sample_size) + 40) / n_rows


def uniform_index(
    row_id: Column | str, size: int, namespace: str, seed: int = SEED
) -> Column:
    """Return a uniform integer from 0 to ``size - 1``."""
    return pmod(shuffle_key(row_id, namespace, seed), lit(size)).cast("int")
