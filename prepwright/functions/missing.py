"""Missing-value helpers. A value is missing if it is null, or NaN in a floating-point column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull
from pyspark.sql.types import DoubleType, FloatType


def is_floating(df: DataFrame, column: str) -> bool:
    """Check whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(df.schema[column].dataType, (FloatType, DoubleType))


def missing_to_null(df: DataFrame, column: str) -> Column:
    """Convert missing values to null, preserving the column's data type."""
    return expr(
        f"nanvl(`{column}`, null)" if is_floating(df, column) else f"`{column}`"
    )


def is_missing(df: DataFrame, column: str) -> Column:
    """Check whether the value is null or NaN. Strings such as "?", "NaN" and "" are not missing."""
    return isnull(missing_to_null(df, column))
