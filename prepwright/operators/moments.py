"""Count, mean, variance, skewness and kurtosis, in a form that can be merged across batches.

A *moments* row contains ``n``, ``missing``, ``min``, ``max``, ``mean`` and ``m2``, ``m3``, ``m4``:
the sums of the second to fourth powers of the deviations from the mean.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    kurtosis,
    lit,
    skewness,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

MOMENT_FIELDS = ("n", "missing", "min", "max", "mean", "m2", "m3", "m4")


def compute_moments(long_df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute the moments of the ``value`` column for each group in a single pass."""
    n, variance = count("value"), var_pop("value")
    zero = lit(0.0)
    return long_df.groupBy(*by).agg(
        n.alias("n"),
        (count("*") - n).alias("missing"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        avg("value").alias("mean"),
        coalesce(n * variance, zero).alias("m2"),
        coalesce(n * skewness("value") * variance**1.5, zero).alias("m3"),
        coalesce(n * (kurtosis("value") + 3) * variance**2, zero).alias("m4"),
    )


def merge_moments(moments_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge per-batch moments into one row per group. Assumes few batches per group."""
    return _recenter_moments(
        moments_df.groupBy(*by).agg(*_moment_aggregates(lambda agg: agg))
    )


def running_moments(
    moments_df: DataFrame, by: Sequence[str], order_by: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute cumulative moments within each group, up to and including the current batch.

    The input has one row per batch and group, so the window partitions are small.
    """
    cumulative_window = Window.partitionBy(*by).orderBy(order_by)
    aggregates = _moment_aggregates(lambda agg: agg.over(cumulative_window))
    return _recenter_moments(moments_df.select(*by, order_by, *keep, *aggregates))


def _moment_aggregates(apply_window: Callable[[Column], Column]) -> list[Column]:
    """Build the directly mergeable aggregates, plus the ``parts`` used to derive higher moments."""
    n = apply_window(F.sum("n"))
    batch_moments = struct("n", "mean", "m2", "m3", "m4")
    return [
        n.alias("n"),
        apply_window(F.sum("missing")).alias("missing"),
        apply_window(F.min("min")).alias("min"),
        apply_window(F.max("max")).alias("max"),
        try_divide(apply_window(F.sum(col("n") * col("mean"))), n).alias("mean"),
        apply_window(collect_list(when(col("n") > 0, batch_moments))).alias("parts"),
    ]


def _recenter_moments(merged_df: DataFrame) -> DataFrame:
    """Recenter each batch's moments on the combined mean and sum them (Pébay 2008).

    This avoids the catastrophic cancellation that raw power sums would cause.
    """

    def sum_recentered(power: int) -> Column:
        def add_batch(acc: Column, batch: Column) -> Column:
            delta = batch["mean"] - col("mean")
            moment_terms = {
                2: batch["m2"],
                3: batch["m3"] + 3 * delta * batch["m2"],
                4: batch["m4"] + 4 * delta * batch["m3"] + 6 * delta**2 * batch["m2"],
            }
            return acc + moment_terms[power] + batch["n"] * delta**power

        return aggregate("parts", lit(0.0), add_batch).alias(f"m{power}")

    return merged_df.select(
        "*", sum_recentered(2), sum_recentered(3), sum_recentered(4)
    ).drop("parts")


def with_shape_statistics(moments_df: DataFrame) -> DataFrame:
    """Add sample ``std`` and bias-corrected ``skewness`` and excess ``kurtosis`` to moments.

    These require at least two, three and four values respectively, and are exactly 0 for a
    constant column.
    """
    n = col("n").cast("double")
    variance = col("m2") / n
    g1 = try_divide(col("m3") / n, variance**1.5)
    g2 = try_divide(col("m4") / n, variance**2) - 3

    def guard_statistic(min_count: int, statistic: Column) -> Column:
        return when(
            n >= min_count, when(col("min") == col("max"), 0.0).otherwise(statistic)
        )

    return moments_df.withColumns(
        {
            "std": guard_statistic(2, sqrt(col("m2") / (n - 1))),
            "skewness": guard_statistic(3, g1 * sqrt(n * (n - 1)) / (n - 2)),
            "kurtosis": guard_statistic(
                4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
            ),
        }
    )
