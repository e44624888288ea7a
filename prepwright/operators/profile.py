"""Data profiling: missing-value counts, numeric distributions and aggregates for plotting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from prepwright.functions.missing import is_missing
from prepwright.functions.numbers import grid_bin
from prepwright.operators.columns import column_name, per_column, unpivot_numeric
from prepwright.operators.moments import compute_moments, with_shape_statistics
from prepwright.operators.outliers import fences
from prepwright.operators.quantiles import Quartiles, exact_quartiles


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if that is 0."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(100.0 * numerator, denominator)


def missing_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``missing``, ``n_rows`` and ``missing_pct`` per group and column in a single scan."""
    missing_aggs = [count_if(is_missing(df, name)).alias(name) for name in columns]
    wide_df = df.groupBy(*by).agg(count("*").alias("n_rows"), *missing_aggs)
    long_df = wide_df.unpivot([*by, "n_rows"], list(columns), "column_name", "missing")
    missing_pct = percentage("missing", "n_rows").alias("missing_pct")
    return long_df.select(*by, "column_name", "missing", "n_rows", missing_pct)


def _unpivot_with_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot and add one null row per column, so every column appears even for an empty table."""
    placeholders_df = df.sparkSession.range(0, len(columns), 1, 1).select(
        col("id").cast("int").alias("column_no"),
        lit(None).cast("double").alias("value"),
    )
    return unpivot_numeric(df, columns).unionByName(placeholders_df)


def quartile_columns(quartiles: Mapping[str, Quartiles]) -> list[Column]:
    """Build ``q1``, ``median`` and ``q3`` for rows unpivoted in the order of ``quartiles``."""
    values_by_quartile = zip(Quartiles._fields, zip(*quartiles.values()))
    return [per_column(values).alias(name) for name, values in values_by_quartile]


def describe(
    df: DataFrame,
    columns: Sequence[str],
    quartiles: Mapping[str, Quartiles] | None = None,
) -> DataFrame:
    """Return count, mean, std, min, max, quartiles, skewness and kurtosis per numeric column.

    Exact quartiles are computed unless precomputed ``quartiles`` are provided.
    """
    quartiles = quartiles or exact_quartiles(df, columns)
    return with_shape_statistics(
        compute_moments(_unpivot_with_placeholders(df, columns), ["column_no"])
    ).select(
        column_name(columns),
        "n",
        "mean",
        "std",
        "min",
        *quartile_columns({name: quartiles[name] for name in columns}),
        "max",
        "skewness",
        "kurtosis",
    )


def box_statistics(df: DataFrame, quartiles: Mapping[str, Quartiles]) -> DataFrame:
    """Compute box plot statistics per column: quartiles, fences, whiskers and outlier counts."""
    columns = list(quartiles)
    lower, upper = map(per_column, zip(*map(fences, quartiles.values())))
    value = col("value")
    inlier_value = when(value.between(lower, upper), value)
    return (
        _unpivot_with_placeholders(df, columns)
        .groupBy("column_no")
        .agg(
            count(value).alias("n"),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_if(value < lower).alias("n_below"),
            count_if(value > upper).alias("n_above"),
        )
        .select(
            column_name(columns),
            "n",
            *quartile_columns(quartiles),
            lower.alias("lower_fence"),
            upper.alias("upper_fence"),
            "whisker_low",
            "whisker_high",
            "n_below",
            "n_above",
        )
    )


def scatter_bins(
    df: DataFrame,
    column_pairs: Sequence[tuple[str, str]],
    bin_widths: Mapping[str, float],
) -> DataFrame:
    """Compute a 2D histogram per column pair, so scatter plots can be drawn at any data volume."""
    bins = {name: grid_bin(col(name), width) for name, width in bin_widths.items()}
    cells = [
        struct(bins[x].alias("x_bin"), bins[y].alias("y_bin")) for x, y in column_pairs
    ]
    x_names, y_names = zip(*column_pairs)
    return (
        df.select(posexplode(array(*cells)).alias("column_no", "cell"))
        .select("column_no", "cell.*")
        .dropna()
        .groupBy("column_no", "x_bin", "y_bin")
        .agg(count("*").alias("n"))
        .select(
            per_column(x_names, "string").alias("x_column"),
            per_column(y_names, "string").alias("y_column"),
            "x_bin",
            "y_bin",
            "n",
        )
    )


def partition_sizes(df: DataFrame) -> DataFrame:
    """Return ``n_rows`` for each non-empty ``partition``, to help diagnose data skew."""
    return df.groupBy(spark_partition_id().alias("partition")).agg(
        count("*").alias("n_rows")
    )
