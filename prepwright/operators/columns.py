"""Column cleaning and derived columns. Each step is a single projection with no shuffle."""

import json
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    struct,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from prepwright.functions.missing import is_floating, missing_to_null
from prepwright.functions.numbers import (
    array_of_doubles,
    clip,
    coerce_number,
    nan_to_null,
    truncate_to_int,
)

Bounds = tuple[float | None, float | None]


def truncate_floats(df: DataFrame) -> DataFrame:
    """Cast every floating-point column to 32-bit integers, truncating toward zero."""
    float_cols = [name for name in df.columns if is_floating(df, name)]
    return df.withColumns({name: truncate_to_int(col(name)) for name in float_cols})


def trim_text(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces in every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: trim(name) for name in string_cols})


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles, counting each row's parse failures in ``n_coerced``."""
    parsed = {name: coerce_number(col(name)) for name in columns}
    failures = [
        (col(name).isNotNull() & parsed[name].isNull()).cast("int") for name in columns
    ]
    return df.withColumns({**parsed, "n_coerced": sum(failures)})


def abs_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Take absolute values. Integers widen to 64 bits, as the minimum int32 would overflow."""

    def abs_expr(name: str) -> Column:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        return F.abs(col(name).cast("bigint") if is_integral else col(name))

    return df.withColumns({name: abs_expr(name) for name in columns})


def as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to doubles, replacing NaN with null."""
    return df.withColumns({name: nan_to_null(name) for name in columns})


def clip_columns(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Clip columns to ``(lower, upper)``. Missing values become null, never a bound."""
    return df.withColumns(
        {
            name: clip(missing_to_null(df, name), *limits)
            for name, limits in bounds.items()
        }
    )


def product_names(columns: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Map each pairwise product name ``a_x_b`` to its two input columns, including squares."""
    return {f"{a}_x_{b}": (a, b) for a, b in combinations_with_replacement(columns, 2)}


def add_pairwise_products(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the product of each pair of 32-bit integer columns, in 64 bits to avoid overflow."""
    bigints = {name: col(name).cast("bigint") for name in columns}
    pairs = product_names(columns)
    return df.withColumns(
        {name: bigints[a] * bigints[b] for name, (a, b) in pairs.items()}
    )


def with_feature_list(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``features`` array of doubles, and list missing inputs in ``missing_columns``.

    The feature array never contains nulls: if any value is missing, the whole array is null.
    """
    exprs = {name: nan_to_null(name) for name in columns}
    missing = array(
        *[when(expr.isNull(), name).otherwise("") for name, expr in exprs.items()]
    )
    flagged_df = df.withColumn("missing_columns", array_remove(missing, ""))
    is_complete = array_size("missing_columns") == 0
    return flagged_df.withColumn("features", when(is_complete, array(*exprs.values())))


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, re-evaluating them for every
    reference. Emitting the columns from a generator blocks that pushdown.
    """
    computed = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(computed)))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, ``column_no`` and ``value`` (NaN as null).

    Grouping the result by ``column_no`` computes a statistic for many columns in one scan.
    """
    values = posexplode(array_of_doubles(columns)).alias("column_no", "value")
    return df.select(*keep, values).withColumn("value", nan_to_null("value"))


def per_column(values: Sequence, data_type: str = "double") -> Column:
    """Look up the entry of ``values`` at an unpivoted row's ``column_no``."""
    lookup_array = from_json(lit(json.dumps(list(values))), f"array<{data_type}>")
    return get(lookup_array, col("column_no"))


def column_name(columns: Sequence[str]) -> Column:
    """Return the source column name of an unpivoted row."""
    return per_column(columns, "string").alias("column_name")
