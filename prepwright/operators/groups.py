"""Add group-level aggregates to each row, handling heavily skewed group sizes."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count

from prepwright.operators.joins import GroupLookup
from prepwright.workspace import materialize

SMALL_GROUP_ROWS = 25_000


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    row_id: str,
    aggs: Mapping[str, Column],
    of_large_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate rows and add ``aggs``, computed over the distinct rows of each ``key``.

    Group sizes are counted first. Small groups are repartitioned by key, deduplicated in the same
    shuffle and aggregated with a window. A large group is never sent to a single task: it uses
    partial aggregation, and the result is joined back. Null keys form their own group.

    If an aggregate buffers its whole group in memory, pass ``of_large_groups`` as an alternative
    implementation that returns ``key``, ``group_rows`` and the same aggregate columns.
    """
    row_count = count("*").alias("group_rows")

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(
            row_count, *[expr.alias(name) for name, expr in aggs.items()]
        )

    def add_window_aggs(df: DataFrame) -> DataFrame:
        window_exprs = {
            name: expr.over(Window.partitionBy(key)) for name, expr in aggs.items()
        }
        return df.repartition(key).distinct().withColumns(window_exprs)

    sizes_df = rows.groupBy(key).agg(
        row_count, (count("*") > SMALL_GROUP_ROWS).alias("_large")
    )
    large_groups = GroupLookup.of(sizes_df.filter("_large"), key)
    if not large_groups.size_in_bytes:
        return add_window_aggs(rows)

    flagged_df = large_groups.attach(rows, key, row_id)
    large_df = materialize(flagged_df.filter("_large").drop("_large").distinct())
    joined_df = GroupLookup.of((of_large_groups or aggregate)(large_df), key).attach(
        large_df, key, row_id
    )
    return joined_df.unionByName(
        add_window_aggs(flagged_df.filter(col("_large").isNull()).drop("_large"))
    )
