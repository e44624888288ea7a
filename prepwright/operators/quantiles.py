"""Exact quartiles at any scale, and approximate quartiles with a bounded rank error.

Spark's ``percentile`` buffers all distinct values of a group in one task, so it is only used for
groups known to be small. Quantiles ignore missing values and interpolate linearly at
``probability * (n - 1)``.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    col,
    concat,
    count,
    explode_outer,
    flatten,
    floor,
    get,
    inline,
    lit,
    percentile,
    struct,
    transform,
    when,
)

from prepwright.functions.numbers import interpolate, magnitude_bucket, nan_to_null
from prepwright.operators.columns import per_column, unpivot_numeric
from prepwright.operators.groups import with_group_aggregates
from prepwright.operators.joins import broadcast_if_small
from prepwright.operators.ranking import running_totals, sum_before

QUARTILE_PROBABILITIES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# 128 buckets per power of two.
BUCKET_BITS = 8


class Quartiles(NamedTuple):
    """The quartiles of one column; all are ``None`` if it has no values."""

    q1: float | None = None
    median: float | None = None
    q3: float | None = None


@dataclass(frozen=True)
class RankedValues:
    """The counts and order statistics needed to compute a column's quartiles.

    ``at`` maps zero-based ranks to values. Imputation and capping affect ranks predictably, so the
    resulting quartiles can be derived without another scan.
    """

    n: int = 0
    missing: int = 0
    at: dict[int, float] = field(default_factory=dict)

    def quartiles(self) -> Quartiles:
        """Return the exact quartiles."""

        def compute_quantile(probability: float) -> float:
            position = probability * (self.n - 1)
            lower = self.at[math.floor(position)]
            upper = self.at[math.ceil(position)]
            return lower if lower == upper else lower + (upper - lower) * (position % 1)

        return (
            Quartiles(*map(compute_quantile, QUARTILE_PROBABILITIES.values()))
            if self.n
            else Quartiles()
        )

    def filled(self, fill_value: float | None) -> "RankedValues":
        """Return the order statistics after imputing missing values with ``fill_value``.

        The column must have been passed to ``rank_columns`` as ``fillable``.
        """
        if fill_value is None or not self.missing:
            return self

        def get_value_at(rank: int) -> float:
            unshifted_value = self.at[rank] if rank < self.n else math.inf
            shifted_value = (
                self.at[rank - self.missing] if rank >= self.missing else -math.inf
            )
            return min(unshifted_value, max(fill_value, shifted_value))

        size = self.n + self.missing
        positions = [
            probability * (size - 1) for probability in QUARTILE_PROBABILITIES.values()
        ]
        ranks = [*map(math.floor, positions), *map(math.ceil, positions)]
        return RankedValues(size, 0, {rank: get_value_at(rank) for rank in ranks})

    def capped(self, lower: float, upper: float) -> "RankedValues":
        """Return the order statistics after clipping values to ``[lower, upper]``."""
        return replace(
            self, at={r: min(max(value, lower), upper) for r, value in self.at.items()}
        )


def rank_columns(
    df: DataFrame, columns: Sequence[str], fillable: Collection[str] = ()
) -> dict[str, RankedValues]:
    """Find the order statistics around each column's quartiles in two scans, without a full sort.

    The first scan builds histograms and selects the buckets that contain a target rank. The second
    ranks only the distinct values in those buckets. At most 18 values per column are collected to
    the driver.
    """
    values_df = _with_bucket(unpivot_numeric(df, columns))
    is_fillable = per_column([name in fillable for name in columns], "boolean")
    targets = _locate_target_ranks(values_df, "column_no", is_fillable).collect()
    unresolved = [row for row in targets if row.low != row.high]
    targets_by_column = [
        [row for row in unresolved if row.column_no == i] for i in range(len(columns))
    ]
    resolved_values = (
        _resolve_rank_values(values_df, targets_by_column) if unresolved else {}
    )

    ranked_by_column = {}
    for row in targets:
        ranked = ranked_by_column.setdefault(
            row.column_no, RankedValues(row.size, row.missing)
        )
        if row.rank is not None:
            ranked.at[row.rank] = resolved_values.get(
                (row.column_no, row.rank), row.low
            )
    return {
        name: ranked_by_column.get(column_no, RankedValues())
        for column_no, name in enumerate(columns)
    }


def _with_bucket(values_df: DataFrame) -> DataFrame:
    return values_df.withColumn("bucket", magnitude_bucket(col("value"), BUCKET_BITS))


def _quartile_ranks(size: Column) -> Column:
    positions = transform(
        lit(list(QUARTILE_PROBABILITIES.values())), lambda p: p * (size - 1)
    )
    return flatten(transform(positions, lambda pos: array(floor(pos), ceil(pos))))


def _locate_target_ranks(
    values_df: DataFrame, key: str, is_fillable: Column
) -> DataFrame:
    """Find the bucket of each target ``rank`` per group; missing values get a null-rank row."""
    group_window = Window.partitionBy(key)
    n, start, size, missing = map(col, ("n", "start", "size", "missing"))
    n_imputed = when(is_fillable, missing).otherwise(0)
    imputed_ranks = _quartile_ranks(size + n_imputed)
    ranks = array_union(
        _quartile_ranks(size),
        concat(imputed_ranks, transform(imputed_ranks, lambda rank: rank - n_imputed)),
    )
    ranks_in_bucket = F.filter(ranks, lambda rank: (rank >= start) & (rank < start + n))
    return (
        values_df.groupBy(key, "bucket")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("value").alias("n"),
            count("*").alias("rows"),
        )
        .select(
            "*",
            sum_before(n, group_window.orderBy("bucket")).alias("start"),
            F.sum(n).over(group_window).alias("size"),
            F.sum(col("rows") - n).over(group_window).alias("missing"),
        )
        .withColumn("rank", explode_outer(ranks_in_bucket))
        .filter(col("rank").isNotNull() | col("bucket").isNull())
    )


def _rank_in_buckets(
    values_df: DataFrame, key: str, max_bucket_size: float = math.inf
) -> DataFrame:
    """Return each distinct value's ``count`` and the number of rows ``before`` it in its bucket."""
    counts_df = values_df.groupBy(key, "bucket", "value").count()
    return running_totals(
        counts_df,
        col("count"),
        by=[key, "bucket"],
        order_by=["value"],
        largest_group=max_bucket_size,
    )


def _contains_rank() -> Column:
    offset = col("rank") - col("start") - col("before")
    return (offset >= 0) & (offset < col("count"))


def _resolve_rank_values(
    values_df: DataFrame, targets_by_column: Sequence[Sequence[Row]]
) -> dict[tuple[int, int], float]:
    """Map each (column number, rank) in ``targets_by_column`` to its exact value."""
    buckets = per_column(
        [sorted({row.bucket for row in rows}) for rows in targets_by_column],
        "array<double>",
    )
    rank_locations = per_column(
        [
            [{"of": r.bucket, "start": r.start, "rank": r.rank} for r in rows]
            for rows in targets_by_column
        ],
        "array<struct<of double, start bigint, rank bigint>>",
    )
    max_bucket_size = max(row.n for rows in targets_by_column for row in rows)
    candidates_df = values_df.filter(array_contains(buckets, col("bucket")))
    matched_df = (
        _rank_in_buckets(candidates_df, "column_no", max_bucket_size)
        .select("*", inline(rank_locations))
        .filter((col("of") == col("bucket")) & _contains_rank())
        .select("column_no", "rank", "value")
    )
    return {(column_no, rank): value for column_no, rank, value in matched_df.collect()}


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute the exact quartiles of each column. All columns share the same two scans."""
    return {
        name: ranked.quartiles() for name, ranked in rank_columns(df, columns).items()
    }


def estimated_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> dict[str, Quartiles]:
    """Estimate quartiles in a single scan, each within ``rank_error * n`` ranks of the exact one.

    Per-partition sketches are merged by tree aggregation, so no task receives all of them.
    """
    estimates = df.approxQuantile(
        list(columns), list(QUARTILE_PROBABILITIES.values()), rank_error
    )
    return {name: Quartiles(*values) for name, values in zip(columns, estimates)}


def with_group_quartiles(
    df: DataFrame, key: str, column: str, row_id: str
) -> DataFrame:
    """Deduplicate rows and add the exact ``q1``, ``median`` and ``q3`` of ``column`` per ``key``.

    Scales to any number of groups of any size. NaN values in ``column`` are converted to null.
    """
    enriched_df = with_group_aggregates(
        df.withColumn(column, nan_to_null(column)),
        key,
        row_id,
        {"_quartiles": percentile(column, list(QUARTILE_PROBABILITIES.values()))},
        of_large_groups=lambda large_groups_df: _quartiles_of_large_groups(
            large_groups_df, key, column
        ),
    )
    quartile_cols = [
        get("_quartiles", index).alias(name)
        for index, name in enumerate(QUARTILE_PROBABILITIES)
    ]
    return enriched_df.select(*df.columns, *quartile_cols)


def _quartiles_of_large_groups(df: DataFrame, key: str, column: str) -> DataFrame:
    """Apply the ``rank_columns`` algorithm to any number of groups, without collecting results."""
    # Wrap the key in a struct to make the joins null-safe.
    values_df = _with_bucket(
        df.select(struct(key).alias("group"), col(column).alias("value"))
    )
    targets_df = broadcast_if_small(
        _locate_target_ranks(values_df, "group", is_fillable=lit(False))
    )
    join_keys = ["group", "bucket"]
    ranked_df = _rank_in_buckets(
        values_df.join(targets_df, join_keys, "left_semi"), "group"
    )
    matched_df = ranked_df.join(targets_df, join_keys).filter(_contains_rank())

    def compute_quantile(probability: float) -> Column:
        position = probability * (col("size") - 1)
        lower, upper = (
            F.max(when(col("rank") == round_fn(position), col("value")))
            for round_fn in (floor, ceil)
        )
        return interpolate(lower, upper, position % 1)

    return (
        matched_df.unionByName(
            targets_df.filter(col("rank").isNull()), allowMissingColumns=True
        )
        .groupBy("group", "size", "missing")
        .agg(
            array(*map(compute_quantile, QUARTILE_PROBABILITIES.values())).alias(
                "_quartiles"
            )
        )
        .select(
            "group.*", (col("size") + col("missing")).alias("group_rows"), "_quartiles"
        )
    )
