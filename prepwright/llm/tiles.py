"""Pairwise comparison within groups of any size.

Large groups are split into blocks. A *tile* is a block, or a pair of blocks, compared in one task.
Pairs exist only as array indices within that task and are never materialized as a table.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from prepwright.llm.batches import limit_arrow_batch_size
from prepwright.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    roots_to_edges,
    union_find,
)
from prepwright.operators.joins import join_group_aggregates
from prepwright.workspace import checkpoint

# Takes a table and returns a predicate that maps two arrays of row indices to a match mask.
PairPredicate = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def assign_pair_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate ``members`` (group, id, weight, kin) to tiles, with no pair repeated in a group.

    Every pair in a group is covered, except that pairs with the same non-null ``kin`` may be
    skipped. The ``kin`` with the largest total weight gets dedicated blocks that are paired only
    with the other blocks, so a group dominated by one ``kin`` has roughly linear rather than
    quadratic cost. Two rows in a ``tile`` form a candidate pair if their ``side`` values sum to 0.
    """
    kin_weights = members.groupBy("group", "kin").agg(F.sum("weight").alias("weight"))
    core = F.max(when(col("kin").isNotNull(), struct("weight", "kin")))
    groups = kin_weights.groupBy("group").agg(
        F.sum("weight").alias("total"), core.alias("core")
    )

    total = col("total")
    isolated_core = when(total > block_weight, col("core"))
    core_weight = coalesce(isolated_core["weight"], lit(0))
    layouts = groups.filter(~total.eqNullSafe(col("core.weight"))).select(
        "group",
        isolated_core["kin"].alias("core_kin"),
        ceil(core_weight / block_weight).alias("core_blocks"),
        ceil((total - core_weight) / block_weight).alias("mixed_blocks"),
    )

    in_core = col("kin") == col("core_kin")
    id_hash = xxhash64("id")
    core_blocks = col("core_blocks")
    mixed_blocks = col("mixed_blocks")
    block = when(in_core, mixed_blocks + pmod(id_hash, core_blocks))
    block = block.otherwise(pmod(id_hash, mixed_blocks))
    num_replicas = when(in_core, mixed_blocks).otherwise(mixed_blocks + core_blocks)
    assigned = join_group_aggregates(members, layouts, "group").withColumn(
        "block", block
    )
    assigned = assigned.withColumn("met", explode(sequence(lit(0), num_replicas - 1)))
    tile = xxhash64("group", least("block", "met"), greatest("block", "met"))
    side = signum(col("block") - col("met")).cast("tinyint")
    return assigned.select(*members.columns, tile.alias("tile"), side.alias("side"))


def map_tiles(
    rows: DataFrame, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to tables of complete tiles, sorted by ``tile``. Small tiles are batched."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, current_tile = [], None
        for batch in filter(len, batches):
            tiles = batch["tile"].to_numpy()
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            if last_tile_start or (buffer and tiles[-1] != current_tile):
                yield func(pa.Table.from_batches([*buffer, batch[:last_tile_start]]))
                buffer = []
            buffer.append(batch[last_tile_start:])
            current_tile = tiles[-1]
        if buffer:
            yield func(pa.Table.from_batches(buffer))

    limit_arrow_batch_size(rows.sparkSession)
    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def find_components_in_groups(
    members: DataFrame, features: DataFrame, predicate: PairPredicate, tile_weight: int
) -> DataFrame:
    """Find the exact connected components of pairs that share a group and satisfy ``predicate``.

    ``members`` has the columns group, id and weight. ``features`` holds the predicate's inputs for
    each id. The output has the same format as that of ``connected_components``.

    A group that fits in one tile is resolved in a single pass. Larger groups are first hashed into
    overlapping tiles, which connects dense clusters at linear cost. A second pass compares all
    members still in different components, so no edge that would merge two components is missed.
    """

    def find_spanning_edges(tiles: DataFrame) -> DataFrame:
        rows = tiles.select("tile", "id", "kin").join(features, "id")
        return map_tiles(
            rows, lambda table: _link_tile_components(table, predicate), EDGE_SCHEMA
        )

    num_tiles = 2 * ceil(F.sum("weight") / tile_weight) - 1
    groups = members.groupBy("group").agg(
        count("*").alias("size"), num_tiles.alias("tiles")
    )
    members = checkpoint(
        join_group_aggregates(members, groups.filter("size > 1").drop("size"), "group")
    )

    buckets = [
        pmod(xxhash64(lit(salt), "group", "id"), col("tiles")) for salt in (0, 1)
    ]
    tiled = members.select(
        "group", "id", explode(array_distinct(array(buckets))).alias("deal")
    )
    tiled = tiled.withColumns({"tile": xxhash64("group", "deal"), "kin": col("id")})
    components = connected_components(find_spanning_edges(tiled))

    multi_tile = members.filter("tiles > 1")
    if multi_tile.count() == 0:
        return components
    component = coalesce("component_id", "id").alias("kin")
    labeled = checkpoint(
        multi_tile.join(components, "id", "left").select(
            "group", "id", "weight", component
        )
    )
    new_edges = checkpoint(
        find_spanning_edges(assign_pair_tiles(labeled, tile_weight // 2))
    )
    return (
        connected_components(components.union(new_edges))
        if new_edges.count()
        else components
    )


def _link_tile_components(rows: pa.Table, predicate: PairPredicate) -> pa.RecordBatch:
    """Return spanning edges by comparing each tile's unconnected rows at increasing offsets."""
    tiles = rows["tile"].to_numpy()
    is_match = predicate(rows)
    component_ids, nodes = np.unique(rows["kin"].to_numpy(), return_inverse=True)
    roots = np.arange(len(component_ids))
    left = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - left - 1
    for offset in range(1, remaining_in_tile.max() + 1):
        left = left[remaining_in_tile[left] >= offset]
        candidates = left[roots[nodes[left]] != roots[nodes[left + offset]]]
        matches = candidates[is_match(candidates, candidates + offset)]
        roots = union_find(roots, nodes[matches], nodes[matches + offset])
    return roots_to_edges(component_ids, roots)
