"""Deduplication to one row per key, by an explicit ordering and never by physical row order."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, max_by, min_by, shiftright, struct


def deduplicate_by_id(
    frame: DataFrame, id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``id_col`` and ``columns`` once per ID, for feeds that redeliver identical rows.

    Only the selected columns are read and shuffled, with map-side deduplication before the shuffle.
    """
    return frame.select(id_col, *columns).distinct()


def deduplicate_within_batches(frame: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a row that was delivered millions
    of times would otherwise overload a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return frame.mapInArrow(deduplicate, frame.schema)


def count_distinct_ids(
    frame: DataFrame, id_col: str, columns: Sequence[str], **figures: Column
) -> DataFrame:
    """Return ``columns`` with partial counts ``n`` that sum to each group's distinct ID count.

    Use this instead of ``deduplicate_by_id`` when only counts are needed. Each integer ID sets one
    bit in a bitmap of 64 consecutive IDs. Logs assign IDs sequentially, so many rows merge before
    the shuffle; sparse IDs just cost one row each. ``figures`` are additional aggregates over the
    merged rows, including duplicates.
    """
    bitmask = F.expr(f"shiftleft(1L, int(`{id_col}` & 63))")
    buckets = frame.groupBy(*columns, shiftright(id_col, 6).alias("_word"))
    extra_aggs = (expr.alias(name) for name, expr in figures.items())
    return buckets.agg(bit_count(bit_or(bitmask)).alias("n"), *extra_aggs).drop("_word")


def keep_first(
    frame: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **figures: Column,
) -> DataFrame:
    """Keep the first row of each group in ascending order, taking all fields from that row.

    Null keys form their own group. Each task emits one row per key, so a hot key costs no more
    than a rare one. ``figures`` are aggregates over the whole group; they are added as columns or
    replace those of the same name.
    """
    return _keep_one_per_group(min_by, frame, by, order_by, figures)


def keep_last(
    frame: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **figures: Column,
) -> DataFrame:
    """Like ``keep_first``, but keep the last row, such as the latest message, fetch or version."""
    return _keep_one_per_group(max_by, frame, by, order_by, figures)


def _keep_one_per_group(agg_func, frame, by, order_by, figures) -> DataFrame:
    value_cols = [
        name for name in frame.columns if name not in by and name not in figures
    ]
    agg_df = frame.groupBy(*by).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row"),
        *[expr.alias(name) for name, expr in figures.items()],
    )
    return agg_df.select(*by, "_row.*", *figures).select(
        *dict.fromkeys([*frame.columns, *figures])
    )
