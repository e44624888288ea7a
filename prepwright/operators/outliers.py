"""Outlier detection and capping using Tukey's fences, 1.5 IQRs beyond the quartiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from prepwright.operators.columns import (
    Bounds,
    as_doubles,
    clip_columns,
    column_name,
    per_column,
    unpivot_numeric,
)
from prepwright.operators.quantiles import Quartiles

IQR_MULTIPLIER = 1.5


def iqr_fences[Number: (float, Column)](
    q1: Number, q3: Number
) -> tuple[Number, Number]:
    """Return the lower and upper fences for quartiles given as numbers or columns."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def fences(quartiles: Quartiles) -> Bounds:
    """Return a column's fences, or ``(None, None)`` if it has no values."""
    return (
        (None, None) if quartiles.q1 is None else iqr_fences(quartiles.q1, quartiles.q3)
    )


def cap_outliers(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Clip values to their fences. Columns are cast to double and missing values stay missing."""
    return clip_columns(as_doubles(df, list(bounds)), bounds)


def outlier_values(
    df: DataFrame, bounds: Mapping[str, Bounds], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per value strictly outside the fences, with its ``side`` and ``fence``."""
    columns = list(bounds)
    lower, upper = map(per_column, zip(*bounds.values()))
    too_low = col("value") < lower
    too_high = col("value") > upper
    return (
        unpivot_numeric(df, columns, keep)
        .filter(too_low | too_high)
        .select(
            *keep,
            column_name(columns),
            "value",
            when(too_low, "low").otherwise("high").alias("side"),
            when(too_low, lower).otherwise(upper).alias("fence"),
        )
    )
