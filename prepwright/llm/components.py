"""Connected components of a graph given as an edge list of integer ids."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from prepwright.workspace import checkpoint, release, materialize

EDGE_SCHEMA = "id bigint, component_id bigint"
LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``component_id``, the smallest id in its component.

    ``edges`` has the same two columns, with each row pointing from an id to a smaller one. Each
    task first merges its local edges. Hooking and pointer jumping then combine the partial results
    in a number of iterations polylogarithmic in the size of the largest component. Iterations use
    only partial aggregates and joins that Spark can split, so no task collects a whole component.
    """
    edges = checkpoint(edges)
    num_tasks = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    pointers = materialize(
        edges.coalesce(num_tasks)
        .mapInArrow(_merge_partition_edges, EDGE_SCHEMA)
        .distinct()
    )
    while not _has_converged(pointers):
        previous = pointers
        pointers = materialize(_hook_and_jump(pointers))
        release(previous)
    return pointers


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the ``left``/``right`` index pairs and map each index to the smallest in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def roots_to_edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Convert ``union_find`` roots, given as indices into ascending ``ids``, to edges."""
    is_non_root = roots != np.arange(len(ids))
    return pa.record_batch(
        {"id": ids[is_non_root], "component_id": ids[roots[is_non_root]]}
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes = np.concatenate(
            [batch[column].to_numpy() for column in (0, 1) for batch in buffer]
        )
        ids, indices = np.unique(nodes, return_inverse=True)
        return roots_to_edges(
            ids, union_find(np.arange(len(ids)), *np.split(indices, 2))
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * LINKS_PER_TASK:
            yield merge(buffer)
            buffer = []
    if buffer:
        yield merge(buffer)


def _has_converged(pointers: DataFrame) -> bool:
    """Check that no id has multiple outgoing edges, or both an outgoing and an incoming edge."""
    nodes = pointers.selectExpr(
        "stack(2, id, 1, 0, component_id, 0, 1) AS (id, points, pointed)"
    )
    counts = nodes.groupBy("id").agg((F.sum("points") + F.max("pointed")).alias("uses"))
    return counts.filter("uses > 1").count() == 0


def _hook_and_jump(pointers: DataFrame) -> DataFrame:
    """Run one iteration of hooking and pointer jumping.

    An id's parent is its smallest destination. Each edge is redirected to its destination's
    parent, and an id's outgoing edges, except the one to its parent, are moved to that parent.
    """
    parents = checkpoint(
        pointers.groupBy("id").agg(F.min("component_id").alias("parent"))
    )
    joined = pointers.join(parents, "id").join(
        parents.toDF("component_id", "beyond"), "component_id", "left"
    )
    src = when(col("component_id") == col("parent"), col("id")).otherwise(col("parent"))
    dst = coalesce("beyond", "component_id")
    edge_cols = greatest(src, dst).alias("id"), least(src, dst).alias("component_id")
    return joined.filter(src != dst).select(*edge_cols).distinct()
