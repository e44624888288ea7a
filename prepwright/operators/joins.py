"""Joins of a large, skewed table to a table with one row per key."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from prepwright.workspace import checkpoint

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 1_000_000
SALTED_KEYS = 50_000


def _size_in_bytes(table: DataFrame) -> int:
    """Estimate table size as 16 bytes per value plus the byte length of non-numeric values."""
    lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = sum(lengths, start=lit(16 * len(table.columns)).cast("bigint"))
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it fits in ``BROADCAST_BYTES``."""
    table = checkpoint(frame)
    return broadcast(table) if _size_in_bytes(table) <= BROADCAST_BYTES else table


def join_group_aggregates(
    rows: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-key aggregates so that Spark's skew join handling can split hot keys.

    That requires both sides to be shuffled for the join itself, but an aggregate is already
    partitioned by its key. The aggregates are therefore checkpointed first.
    """
    return rows.join(checkpoint(agg_df), on, how)


@dataclass(frozen=True)
class GroupLookup:
    """A lookup table of per-group aggregates to join back to the source rows.

    The table has one row per ``key`` value, including null, with the group's row count in
    ``group_rows``. It is broadcast if it fits in ``BROADCAST_BYTES``. Otherwise a shuffle join is
    used, with hot keys salted in proportion to their row counts.
    """

    table: DataFrame
    key: str
    size_in_bytes: int

    @classmethod
    def of(cls, agg_df: DataFrame, key: str) -> "GroupLookup":
        """Build a lookup by checkpointing ``agg_df`` and estimating its size."""
        table = checkpoint(agg_df)
        return cls(table, key, _size_in_bytes(table))

    def part(self, condition: Column, *columns: Column | str) -> "GroupLookup":
        """Filter and project the lookup, keeping the original size estimate as an upper bound."""
        return replace(
            self,
            table=self.table.filter(condition).select(self.key, "group_rows", *columns),
        )

    def attach(self, rows: DataFrame, on: str, row_id: str) -> DataFrame:
        """Left join the aggregates to ``rows``; they are null where ``on`` has no matching key."""
        agg_cols = [
            name for name in self.table.columns if name not in (self.key, "group_rows")
        ]
        # Wrap the join key in a struct so that null keys match and can be salted.
        left = rows.withColumn("_key", struct(col(on).alias(self.key)))
        right = self.table.withColumn("_key", struct(self.key))
        if self.size_in_bytes <= BROADCAST_BYTES:
            joined_df = left.join(
                broadcast(right.select("_key", *agg_cols)), "_key", "left"
            )
            return joined_df.select(*rows.columns, *agg_cols)

        # Salt at most the SALTED_KEYS largest groups; no other can hold a large share of the rows.
        hot_keys = broadcast(
            right.filter(col("group_rows") > ROWS_PER_SALT)
            .orderBy(desc("group_rows"), self.key)
            .limit(SALTED_KEYS)
            .select("_key", ceil(col("group_rows") / ROWS_PER_SALT).alias("_salts"))
        )
        num_salts = coalesce("_salts", lit(1))
        left = left.join(hot_keys, "_key", "left").withColumn(
            "_salt", pmod(xxhash64(row_id), num_salts)
        )
        right = right.join(hot_keys, "_key", "left").select(
            "_key", explode(sequence(lit(0), num_salts - 1)).alias("_salt"), *agg_cols
        )
        return left.join(right, ["_key", "_salt"], "left").select(
            *rows.columns, *agg_cols
        )


def full_outer_join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str, lookup_key: str
) -> DataFrame:
    """Full outer join to a small, static lookup table, keeping both key columns.

    Spark shuffles both sides of a full outer join, which limits parallelism to the number of keys.
    A broadcast left join unioned with the unmatched lookup rows avoids shuffling ``rows``. If the
    lookup is too large to broadcast, fall back to a regular full outer join.
    """
    condition = col(on) == col(lookup_key)
    if _size_in_bytes(lookup) > BROADCAST_BYTES:
        return rows.join(lookup, condition, "full")
    matched_keys = (
        rows.select(on).join(broadcast(lookup), condition, "left_semi").distinct()
    )
    unmatched_df = lookup.join(broadcast(matched_keys), condition, "left_anti")
    return rows.join(broadcast(lookup), condition, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
