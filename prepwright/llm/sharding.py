"""Deterministic corpus shuffling and sharding, with a computable shard and slot for every row."""

import math
from dataclasses import asdict, dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    get,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
)

from prepwright.functions.draws import SEED
from prepwright.llm.batches import mix64
from prepwright.llm.columns import (
    constant_array,
    search_sorted_right,
    pack_row,
    row_hash,
    unpack_row,
)
from prepwright.operators.ranking import add_global_row_numbers
from prepwright.sources import files
from prepwright.workspace import checkpoint

FEISTEL_ROUNDS = 8
# Id runs and ranges are embedded in the query plan, at 16 bytes each.
MAX_ID_RUNS = 200_000
MAX_ID_RANGES = 200_000
# An id range up to this size runs in a single task and is never treated as skewed.
SMALL_RANGE_ROWS = 1000
# Shards are written once and read every epoch, so a higher compression level pays off.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6"}


@dataclass(frozen=True)
class ShardPermutation:
    """Invertible mapping from row number to (shard, slot). A data loader needs only these fields.

    A Feistel network permutes the integers below the next power of four. Out-of-range results are
    permuted again (cycle walking), which yields a permutation of the row numbers. The permuted
    numbers are assigned to shards round-robin.
    """

    rows: int
    shards: int
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError("There must be at least one shard.")

    def locate(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot of each row number."""
        slot, shard = np.divmod(self._walk(row_numbers, self._keys()), self.shards)
        return shard, slot

    def row_numbers(self, shard: np.ndarray | int, slots: np.ndarray) -> np.ndarray:
        """Return the row numbers stored in the given slots (the inverse of ``locate``)."""
        return self._walk(np.asarray(slots) * self.shards + shard, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return np.random.SeedSequence(self.seed).generate_state(
            FEISTEL_ROUNDS, np.uint64
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.rows).any():
            raise ValueError(f"The shuffle has only {self.rows} rows.")
        half_bits = max(1, math.ceil((self.rows - 1).bit_length() / 2))
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.rows]
        return values.astype(np.int64)


def assign_shards(
    docs: DataFrame, num_shards: int, *, doc_id: str = "doc_id", seed: int = SEED
) -> DataFrame:
    """Add ``row_number`` (0-based, ordered by the integer ``doc_id``), ``shard`` and ``slot``.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The assignment depends
    on the data and the seed, not on partitioning. Every row gets a unique position regardless of
    its text: null ids sort first, ties on id are broken by a content hash, and duplicate rows are
    numbered consecutively.

    Ids from a counter or ``monotonically_increasing_id`` form only a few contiguous runs at any
    corpus size. Such rows are assigned without being shuffled; other ids require a shuffle.
    """
    return _apply_permutation(
        docs, ShardPermutation(docs.count(), num_shards, seed), doc_id
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    *,
    doc_id: str = "doc_id",
    seed: int = SEED,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Write the result of ``assign_shards`` to a new ``folder`` and read it back.

    Each ``shard=N`` partition holds Parquet files of consecutive slots, each written by one task.
    """
    spark = docs.sparkSession
    permutation = ShardPermutation(docs.count(), num_shards, seed)
    files_per_shard = max(1, math.ceil(permutation.rows / (num_shards * rows_per_file)))
    file_index = col("shard") * files_per_shard + floor(col("slot") / rows_per_file)
    sharded = _apply_permutation(docs, permutation, doc_id)
    partitioned = sharded.repartitionById(
        num_shards * files_per_shard, file_index.cast("int")
    )
    ordered = partitioned.sortWithinPartitions("shard", "slot")
    ordered.write.options(**COMPRESSION).parquet(folder, partitionBy="shard")
    files.write_json(spark, f"{folder}/_shuffle.json", asdict(permutation))
    return spark.read.schema(sharded.schema).parquet(folder)


def read_permutation(spark: SparkSession, folder: str) -> ShardPermutation:
    """Load the permutation that ``write_shards`` used for ``folder``."""
    return ShardPermutation(**files.read_json(spark, f"{folder}/_shuffle.json"))


def _apply_permutation(
    docs: DataFrame, permutation: ShardPermutation, doc_id: str
) -> DataFrame:
    @arrow_udf("shard int, slot bigint")
    def locate(row_numbers: pa.Array) -> pa.Array:
        shard, slot = permutation.locate(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    rows = pack_row(docs, id=col(doc_id).cast("bigint"))
    runs = _find_id_runs(rows)
    numbered = _number_by_runs(rows, runs) if runs else _number_by_ranges(rows)
    sharded = numbered.withColumn("place", locate("row_number"))
    return unpack_row(
        sharded,
        row_number=col("row_number"),
        shard=col("place.shard"),
        slot=col("place.slot"),
    )


def _find_id_runs(rows: DataFrame) -> list[range] | None:
    """Return the sorted runs of consecutive ids.

    Return None if there are too many runs or any id is null or duplicated. Each row emits +1 at
    its id and -1 at id + 1, so the deltas cancel within a run and only its boundaries remain.
    """
    deltas = rows.selectExpr("stack(2, id, 1, try_add(id, 1L), -1) AS (id, step)")
    net_deltas = deltas.groupBy("id").agg(F.sum("step").alias("step"))
    boundary_deltas = dict(
        net_deltas.filter("step != 0 OR id IS NULL").take(2 * MAX_ID_RUNS + 1)
    )
    if None in boundary_deltas or len(boundary_deltas) > 2 * MAX_ID_RUNS:
        return None
    bounds = sorted(boundary_deltas)
    if any(
        rows_per_id > 1 for rows_per_id in accumulate(map(boundary_deltas.get, bounds))
    ):
        return None
    return list(map(range, bounds[::2], bounds[1::2]))


def _number_by_runs(rows: DataFrame, runs: list[range]) -> DataFrame:
    """Number each row as its position within its run plus the total length of earlier runs."""
    starts = constant_array(run.start for run in runs)
    offsets = constant_array(accumulate(map(len, runs), initial=0))
    rows = rows.withColumn("run", search_sorted_right(starts, col("id")) - 1)
    index_in_run = col("id") - get(starts, col("run"))
    return rows.withColumn("row_number", get(offsets, col("run")) + index_in_run)


def _number_by_ranges(rows: DataFrame) -> DataFrame:
    """Number the rows within id ranges, offset by the row count of earlier ranges.

    Range bounds are precomputed from the ids alone, so the text is not materialized and task
    retries are deterministic. If a skewed or null id makes a range larger than one task's share,
    fall back to a global sort, which produces the same numbering.
    """
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(16 * num_tasks, MAX_ID_RANGES)
    quantiles = constant_array((i / num_ranges for i in range(1, num_ranges)), "double")
    bounds = (
        rows.agg(percentile_approx("id", quantiles, 2 * num_ranges)).first()[0] or []
    )
    rows = rows.withColumn(
        "id_range", search_sorted_right(constant_array(bounds), col("id"))
    )

    sizes = dict(rows.groupBy("id_range").count().collect())
    if max(sizes.values(), default=0) > max(
        SMALL_RANGE_ROWS, sum(sizes.values()) / num_tasks
    ):
        return _number_by_sorting(rows)
    offsets = constant_array(
        accumulate((sizes.get(i, 0) for i in range(len(bounds))), initial=0)
    )
    local_rank = row_number().over(
        Window.partitionBy("id_range").orderBy("id", row_hash())
    )
    return rows.withColumn("row_number", get(offsets, col("id_range")) + local_rank - 1)


def _number_by_sorting(rows: DataFrame) -> DataFrame:
    """Number the rows with a range sort that can split duplicate ids and rows across partitions."""
    # Checkpoint the tiebreakers so a retried task sends each duplicate row to the same range.
    tiebreakers = {"content": row_hash(), "copy": monotonically_increasing_id()}
    numbered = add_global_row_numbers(
        checkpoint(rows.withColumns(tiebreakers)), ["id", *tiebreakers], "row_number"
    )
    return numbered.withColumn("row_number", col("row_number") - 1)
