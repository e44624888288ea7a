"""Frequency statistics: value counts, modes and approximate distinct counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from prepwright.functions.missing import missing_to_null
from prepwright.operators.columns import column_name
from prepwright.operators.ranking import add_group_row_numbers

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14


def _count_values(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Count the non-missing values of all columns in one scan and one shuffle.

    Values keep their type, so ties are broken numerically for numbers and bytewise for strings.
    Return the counts, with one *slot* column per data type, and a column-to-slot mapping.
    """
    dtypes = {name: df.schema[name].dataType for name in columns}
    slots = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    nulls = {dtype: lit(None).cast(dtype) for dtype in slots}
    value_structs = [
        struct(
            *[
                (
                    missing_to_null(df, name) if dtype == dtypes[name] else nulls[dtype]
                ).alias(slot)
                for dtype, slot in slots.items()
            ]
        )
        for name in columns
    ]
    counts_df = (
        df.select(posexplode(array(*value_structs)).alias("column_no", "cell"))
        .select("column_no", "cell.*")
        .dropna(how="all", subset=list(slots.values()))
        .groupBy("column_no", *slots.values())
        .agg(count("*").alias("n"))
    )
    return counts_df, {name: slots[dtypes[name]] for name in columns}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's values as strings, with count ``n``, its ``rank`` and ``is_mode``."""
    counts_df, slot_by_col = _count_values(df, columns)
    slots = list(dict.fromkeys(slot_by_col.values()))
    ranked_df = add_group_row_numbers(
        counts_df, by=["column_no"], order_by=[desc("n"), *slots]
    )
    return ranked_df.select(
        column_name(columns),
        coalesce(*[col(slot).cast("string") for slot in slots]).alias("value"),
        "n",
        col("position").cast("int").alias("rank"),
        (col("position") == 1).alias("is_mode"),
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with each column's mode (``<name>_mode``) and its count (``<name>_n``).

    Missing values are ignored, and ties go to the smallest value. This scales to any cardinality,
    as each task emits only its top candidate per column.
    """
    counts_df, slot_by_col = _count_values(df, columns)
    agg_exprs = []
    for index, name in enumerate(columns):
        candidate = struct(
            (-col("n")).alias("order"), col(slot_by_col[name]).alias("value")
        )
        mode = F.min(when(col("column_no") == index, candidate))
        agg_exprs += [
            mode["value"].alias(f"{name}_mode"),
            coalesce(-mode["order"], lit(0)).alias(f"{name}_n"),
        ]
    return counts_df.agg(*agg_exprs)


def estimate_distinct(df: DataFrame, column: str, by: str) -> DataFrame:
    """Return ``n_rows`` and a distinct count ``estimate`` per group, plus a total with a null key.

    Null counts as one value. The total is the union of the per-group HyperLogLog sketches.
    """
    hashed = xxhash64(column, col(column).isNull())
    groups_df = df.groupBy(by).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(hashed, SKETCH_REGISTER_BITS).alias("sketch"),
    )
    total_df = groups_df.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return groups_df.unionByName(total_df, allowMissingColumns=True).select(
        by, "n_rows", hll_sketch_estimate("sketch").alias("estimate")
    )
