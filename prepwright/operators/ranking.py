"""Row numbers and running totals that stay parallel on skewed data.

A window partitioned by the group key would sort a hot key in a single task. Instead, each group is
split into ordered range partitions (``_slice``). Windows run within each partition, which then adds
the total of the preceding partitions as an offset, computed by a small aggregation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from prepwright.workspace import checkpoint

# Maximum number of rows a single task should sort for one group.
ROWS_PER_WINDOW = 2_000_000


def with_partition_row_numbers(sorted_df: DataFrame) -> DataFrame:
    """Add each sorted row's partition id (``_slice``) and zero-based index in it (``_serial``)."""
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return sorted_df.withColumns({"_slice": spark_partition_id(), "_serial": row_index})


def sum_before(amount: Column, window: WindowSpec) -> Column:
    """Sum ``amount`` over the preceding rows of an ordered window; 0 for the first row."""
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)) - amount


def running_totals(
    frame: DataFrame,
    amount: Column,
    *,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    largest_group: float = math.inf,
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the preceding rows in the group.

    ``order_by`` must be unique within a group; null keys form their own group. Pass a measured
    upper bound on group size as ``largest_group`` to skip range partitioning for small groups.
    """
    group_window = Window.partitionBy(*by)
    if largest_group <= ROWS_PER_WINDOW:
        return frame.withColumn(
            "before", sum_before(amount, group_window.orderBy(*order_by))
        )

    # Range boundaries are sampled, so checkpoint to give both reads below the same partition ids.
    repartitioned_df = frame.repartitionByRange(*by, *order_by)
    checkpointed_df = checkpoint(
        repartitioned_df.withColumn("_slice", spark_partition_id())
    )
    # A struct key makes the join null-safe, and the window reuses the join's partitioning.
    join_key = struct(*by, "_slice").alias("_cell")
    offsets_df = (
        checkpointed_df.groupBy(*by, "_slice")
        .agg(F.sum(amount).alias("_amount"))
        .select(
            join_key,
            sum_before(col("_amount"), group_window.orderBy("_slice")).alias("_offset"),
        )
    )
    local_prefix_sum = sum_before(
        amount, Window.partitionBy("_cell").orderBy(*order_by)
    )
    return (
        checkpointed_df.select("*", join_key)
        .join(offsets_df, "_cell")
        .select(*frame.columns, (col("_offset") + local_prefix_sum).alias("before"))
    )


def add_group_row_numbers(
    frame: DataFrame, *, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the one-based row number within each group."""
    totals_df = running_totals(frame, lit(1), by=by, order_by=order_by)
    return totals_df.select(*frame.columns, (col("before") + 1).alias("position"))


def add_global_row_numbers(
    frame: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a one-based global row number as column ``name``, using a single shuffle.

    ``order_by`` must be unique. After sorting, each task numbers its own rows and adds an offset
    from a table with one row per partition.
    """
    indexed_df = checkpoint(with_partition_row_numbers(frame.orderBy(*order_by)))
    offset = sum_before(col("count"), Window.orderBy("_slice")).alias("_offset")
    offsets_df = broadcast(
        indexed_df.groupBy("_slice").count().select("_slice", offset)
    )
    numbered_df = indexed_df.join(offsets_df, "_slice").withColumn(
        name, expr("_offset + _serial + 1")
    )
    return numbered_df.drop("_slice", "_serial", "_offset")


def first_rows(
    frame: DataFrame, limit: int, *, by: Sequence[str], row_id: str
) -> DataFrame:
    """Return each group's first ``limit`` rows by unique id, with ``position`` and ``group_rows``.

    Spark pushes a small limit below the shuffle, so each task emits at most ``limit`` rows per
    group. If that is still too many rows across all tasks, the limit is applied in two stages,
    starting with subsets of the partitions.
    """

    def limit_per_group(df: DataFrame, *keys: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*keys).orderBy(row_id))
        return df.withColumn("position", position).filter(within_limit)

    keyed_df = frame.withColumn("_group", struct(*by))
    within_limit = col("position") <= limit
    group_sizes_df = keyed_df.groupBy("_group").agg(count("*").alias("group_rows"))
    n_partitions = frame.rdd.getNumPartitions()
    if limit > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        limited_df = add_group_row_numbers(
            keyed_df, by=["_group"], order_by=[row_id]
        ).filter(within_limit)
    elif n_partitions * limit > ROWS_PER_WINDOW:
        salted_df = keyed_df.withColumn(
            "_team", spark_partition_id() % math.ceil(math.sqrt(n_partitions))
        )
        limited_df = limit_per_group(
            limit_per_group(salted_df, "_group", "_team"), "_group"
        )
    else:
        limited_df = limit_per_group(keyed_df, "_group")
    return limited_df.join(group_sizes_df, "_group").select(
        *frame.columns, "position", "group_rows"
    )


def top_rows(
    frame: DataFrame, limit: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank``. Each task emits at most ``limit`` rows."""
    rank = row_number().over(Window.orderBy(*order_by))
    return frame.orderBy(*order_by).limit(limit).select(rank.alias("rank"), "*")
