"""Missing value imputation. Fitting is separate from applying, so fill values fitted on one data
set can be saved and applied to later batches or to a stream.

An all-missing column has no mean, median or mode; its fill value is ``None`` and it stays null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct, when

from prepwright.functions.missing import missing_to_null
from prepwright.functions.numbers import nan_to_null
from prepwright.operators.columns import unpivot_numeric
from prepwright.operators.frequencies import column_modes
from prepwright.operators.quantiles import exact_quartiles

FillValues = dict[str, float | int | str | None]


def fit_means(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the mean of each column, ignoring missing values."""
    return df.agg(*[avg(nan_to_null(c)).alias(c) for c in columns]).first().asDict()


def fit_modes(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the mode of each column, ignoring missing values. Ties go to the smallest value."""
    modes = column_modes(df, columns).first()
    return {name: modes[f"{name}_mode"] for name in columns}


def fit_modes_and_means(
    df: DataFrame, modes: Sequence[str], means: Sequence[str]
) -> FillValues:
    """Compute ``fit_modes`` for some numeric columns and ``fit_means`` for others in one scan.

    Rows are grouped by column and candidate mode; a mean-imputed column forms a single group.
    """
    columns = [*modes, *means]
    column_no = col("column_no")
    candidates_df = (
        unpivot_numeric(df, columns)
        .dropna()
        .withColumn("mode", when(column_no < len(modes), col("value")))
        .groupBy("column_no", "mode")
        .agg((-count("*")).alias("order"), coalesce("mode", avg("value")).alias("fill"))
    )
    dtypes = {name: df.schema[name].dataType for name in modes}

    def select_fill(index: int, name: str) -> Column:
        fill_value = F.min(when(column_no == index, struct("order", "fill")))["fill"]
        return fill_value.cast(dtypes.get(name, "double")).alias(name)

    return (
        candidates_df.agg(*[select_fill(*item) for item in enumerate(columns)])
        .first()
        .asDict()
    )


def fit_medians(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the exact median of each column, ignoring missing values."""
    return {
        name: quartiles.median
        for name, quartiles in exact_quartiles(df, columns).items()
    }


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Impute null and NaN. Fractional values widen an integer column instead of being truncated."""
    return df.withColumns(
        {
            c: coalesce(missing_to_null(df, c), lit(value))
            for c, value in fill_values.items()
        }
    )
