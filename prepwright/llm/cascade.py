"""Bloom filter cascade for exact set membership over a known universe, as a column expression."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from prepwright.llm.columns import constant_array
from prepwright.workspace import checkpoint

# A level with h hash functions has a false positive rate of 1 / 2**h.
LEAST_HASHES = 7


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter. ``depth`` seeds the hashes so that false positives differ across levels."""

    depth: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, depth: int, n_hashes: int
    ) -> "BloomLevel":
        """Build a filter from the ``key`` column, with partial aggregation before the shuffle."""
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        positions = [
            _place(col("key"), depth, probe, n_words) for probe in range(n_hashes)
        ]
        bits = keys.select(explode(array(positions)).alias("place"))
        mask = expr("shiftleft(1L, int(place % 64))")
        words_by_index = dict(
            bits.groupBy(shiftright("place", 6)).agg(bit_or(mask)).collect()
        )
        return cls(
            depth, n_hashes, tuple(words_by_index.get(i, 0) for i in range(n_words))
        )

    def might_contain(self, key: Column) -> Column:
        """Test membership of ``key``. False positives are possible, but false negatives are not."""
        words = constant_array(self.words)

        def is_bit_set(probe: Column) -> Column:
            position = _place(key, self.depth, probe, len(self.words))
            word = get(words, shiftright(position, 6).cast("int"))
            return bit_get(word, (position % 64).cast("int")) == 1

        return forall(sequence(lit(0), lit(self.hashes - 1)), is_bit_set)


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade in which each level stores the previous level's false positives.

    Level 0 stores the members. Levels alternate between members and non-members until one has no
    false positives.
    """

    levels: tuple[BloomLevel, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> "Cascade":
        """Build a cascade that is exact over ``universe``. Both inputs need a non-null ``key``.

        Level 0 is sized to produce about as many false positives as there are members. The
        cascade uses about 1.44 * (log2(universe / members) + 7) bits per member, and the
        universe is scanned twice but never shuffled.
        """
        included = checkpoint(members.select("key").distinct())
        excluded = universe.select("key")
        n_included, levels = included.count(), []
        while n_included:
            n_excluded = excluded.agg(approx_count_distinct("key")).first()[0]
            n_hashes = max(
                LEAST_HASHES, math.ceil(math.log2(1 + n_excluded / n_included))
            )
            levels.append(BloomLevel.of(included, n_included, len(levels), n_hashes))
            positives = excluded.filter(levels[-1].might_contain(col("key"))).distinct()
            included, excluded = (
                checkpoint(positives.join(included, "key", "left_anti")),
                included,
            )
            n_included = included.count()
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership of a key from the universe.

        A key is a member if it matches an odd number of consecutive levels, starting at level 0.
        """
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _place(key: Column, depth: int, probe: Column | int, words: int) -> Column:
    return pmod(xxhash64(lit(depth), lit(probe), key), lit(64 * words))
