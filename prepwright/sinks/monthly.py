"""Incrementally load unprocessed rows into a merged table in monthly batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    expr,
    raise_error,
    shiftright,
    trunc,
    when,
)

from prepwright import report
from prepwright.operators.joins import broadcast_if_small
from prepwright.sinks.merged import MergedTable, Transform
from prepwright.workspace import release, materialize


def merge_by_month(
    df: DataFrame,
    id_column: str,
    time_column: str,
    folder: str,
    aggregate: Transform,
    combine: Transform,
) -> DataFrame:
    """Merge the new rows of each calendar month as one batch, oldest first, and return the table.

    ``aggregate`` reduces input rows with a ``month`` column to the table's rows for each month;
    ``combine`` is the table's merge function. Rows are deduplicated by integer ID within a month,
    so a month may arrive in any number of files and loads, which may overlap or be replayed.

    Processed IDs are tracked in a bitmap with 64 IDs per row. It is stored in the same parts as the
    table, so both are committed atomically. Bitmap rows have a non-null ``_word``.
    """
    month = trunc(time_column, "month")
    missing_key_error = raise_error(
        f"Every row needs its {id_column} and its {time_column} to be merged."
    )
    month = when(month.isNotNull() & col(id_column).isNotNull(), month).otherwise(
        missing_key_error
    )
    bit_mask = expr(f"shiftleft(1L, int(`{id_column}` & 63))")
    df = df.withColumns(
        {"month": month, "_word": shiftright(id_column, 6), "_bits": bit_mask}
    )

    def get_aggregates(state_df: DataFrame) -> DataFrame:
        return state_df.filter("_word IS NULL").drop("_word", "_bits")

    def build_id_bitmap(state_df: DataFrame) -> DataFrame:
        word_groups = state_df.filter("_word IS NOT NULL").groupBy("month", "_word")
        return word_groups.agg(bit_or("_bits").alias("_bits"))

    def aggregate_with_bitmap(new_df: DataFrame) -> DataFrame:
        return aggregate(new_df).unionByName(
            build_id_bitmap(new_df), allowMissingColumns=True
        )

    def combine_with_bitmap(state_df: DataFrame) -> DataFrame:
        return combine(get_aggregates(state_df)).unionByName(
            build_id_bitmap(state_df), allowMissingColumns=True
        )

    table = MergedTable(
        df.sparkSession, folder, aggregate_with_bitmap(df).schema, combine_with_bitmap
    )
    word_groups = df.groupBy("month", "_word")
    word_groups = word_groups.agg(
        (count("*") > bit_count(bit_or("_bits"))).alias("repeats")
    )
    month_has_duplicates = dict(
        word_groups.groupBy("month").agg(bool_or("repeats")).collect()
    )
    if any(month_has_duplicates.values()):
        df = df.dropDuplicates(["month", id_column])
    if table.last_batch >= 0:
        processed_ids_df = build_id_bitmap(table.read()).filter(
            col("month").isin(list(month_has_duplicates))
        )
        processed_ids_df = broadcast_if_small(
            processed_ids_df.withColumnRenamed("_bits", "_taken")
        )
        df = df.join(processed_ids_df, ["month", "_word"], "left").filter(
            "_bits & ifnull(_taken, 0) = 0"
        )

    batches_df = materialize(aggregate_with_bitmap(df), split_by="month")
    months = sorted(
        month_start
        for (month_start,) in batches_df.select("month").distinct().collect()
    )
    for month_start in months:
        table.merge(
            batches_df.filter(col("month") == month_start),
            table.last_batch + 1,
            month_start.isoformat(),
        )
    release(batches_df)
    report.log_value(
        "Months merged", [month_start.isoformat() for month_start in months]
    )
    return get_aggregates(table.read())
