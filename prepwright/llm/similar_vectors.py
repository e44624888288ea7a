"""Near-duplicate embedding detection with spherical-cap filters and exact cosine verification."""

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from prepwright.functions.draws import SEED
from prepwright.llm.batches import as_list_array, as_matrix, limit_arrow_batch_size
from prepwright.llm.columns import is_bounded_vector
from prepwright.llm.components import connected_components, union_find
from prepwright.llm.tiles import map_tiles, assign_pair_tiles
from prepwright.operators.joins import join_group_aggregates
from prepwright.workspace import checkpoint, materialize

# Each code has FILTERS_PER_VECTOR filters per vector in the largest label, so unrelated vectors
# rarely collide. A vector passes PASSED_PER_CODE of them on average. Filters that share a codeword
# are correlated and add little recall, so many sparse codes with large subcodes minimize shuffle.
FILTERS_PER_VECTOR = 64
PASSED_PER_CODE = 0.5
MAX_SUBCODE_SIZE = 1024

# Sample trial pairs until this many collide, or stop at the limit if collisions are very rare.
TRIAL_COLLISIONS = 400
MAX_TRIAL_PAIRS = 200_000

ROWS_PER_CHUNK = 256
BLOCK_ROWS = 1024


def find_similar_vectors(
    rows: DataFrame,
    min_cosine: float,
    *,
    label: str | None = None,
    recall: float = 0.999,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    seed: int = SEED,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning vec_id, n_links, component_id and kept per row.

    Two vectors with the same dimension (and ``label``, if given) are linked if they share a filter
    and their double-precision cosine similarity is at least ``min_cosine``. A pair exactly at the
    threshold shares a filter with probability ``recall``. Closer pairs are more likely to, and
    identical vectors are always linked. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that id.

    A row is kept with no links if its id, label or vector is null, or if the vector is empty, all
    zeros, or contains a null or non-finite element. Duplicate rows are linked to each other and
    get the same result. Distinct vectors should not share an id, as that merges their components.
    Other columns are ignored.

    Identical vectors are deduplicated first. Each pair is verified and counted only in the first
    filter it shares, in descending order of filter size, so a dense cluster is compared about once.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1).")
    limit_arrow_batch_size(rows.sparkSession)
    rows = rows.select(
        col(vec_id).cast("bigint").alias("vec_id"),
        (col(label) if label else lit(0)).alias("label"),
        col(vector).alias("vector"),
    )
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid &= is_bounded_vector(col("vector"), math.inf) & exists(
        "vector", lambda x: x != 0
    )

    grouped = rows.filter(is_valid).groupBy("label", "vector")
    distinct = grouped.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    distinct = materialize(distinct.withColumn("id", monotonically_increasing_id()))
    max_label_size = (
        distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    filters = CapFilters.tuned(max_label_size, min_cosine, recall, seed)

    tiles = assign_pair_tiles(_find_filter_collisions(distinct, filters), BLOCK_ROWS)
    tiles = tiles.select("tile", "side", "id", "earlier").join(
        distinct.drop("label"), "id"
    )
    schema = "id bigint, first_id bigint, n_links bigint, component_id bigint"
    matches = checkpoint(
        map_tiles(tiles, lambda table: _verify_candidates(table, min_cosine), schema)
    )

    edges = matches.filter("component_id < first_id").selectExpr(
        "first_id AS id", "component_id"
    )
    components = connected_components(edges).withColumnRenamed("id", "first_id")
    link_counts = matches.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    results = distinct.join(link_counts, "id", "left").join(
        components, "first_id", "left"
    )
    results = rows.filter(is_valid).join(results, ["label", "vector"])
    results = results.unionByName(rows.filter(~is_valid), allowMissingColumns=True)

    n_links = coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1
    component_id = coalesce("component_id", "first_id", "vec_id")
    return results.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


@dataclass(frozen=True)
class CapFilters:
    """Independent random product codes, each with ``words ** subcodes`` filter directions.

    A direction is the sum of one Gaussian codeword from each subcode. A unit vector passes the
    filter (lies in the spherical cap) if its inner product with the direction is at least
    ``height``.
    """

    codes: int
    subcodes: int
    words: int
    height: float
    seed: int

    @classmethod
    def tuned(
        cls, num_vectors: int, cosine: float, recall: float, seed: int = SEED
    ) -> "CapFilters":
        """Size the filters so that a pair at ``cosine`` collides with probability ``recall``.

        In any dimension, a pair's inner products with the codewords are independent bivariate
        normals with correlation equal to its cosine. The per-code collision probability can
        therefore be estimated by simulation, without reading any data.
        """
        num_filters = FILTERS_PER_VECTOR * num_vectors
        subcodes = max(2, math.ceil(math.log(num_filters, MAX_SUBCODE_SIZE)))
        words = math.ceil(num_filters ** (1 / subcodes))
        height = -NormalDist(sigma=math.sqrt(subcodes)).inv_cdf(
            PASSED_PER_CODE / words**subcodes
        )
        code = cls(1, subcodes, words, height, seed)

        rng = np.random.default_rng(seed)
        trials = 0
        collisions = 0
        while collisions < TRIAL_COLLISIONS and trials < MAX_TRIAL_PAIRS:
            left, noise = rng.standard_normal(
                (2, ROWS_PER_CHUNK, subcodes, words), np.float32
            )
            right = cosine * left + math.sqrt(1 - cosine**2) * noise
            hits = [
                set(zip(*code.list_decode(scores), strict=True))
                for scores in (left, right)
            ]
            trials += ROWS_PER_CHUNK
            collisions += len({pair for pair, _ in hits[0] & hits[1]})
        # Use a conservative lower bound: two standard errors below the estimate.
        collision_prob = (collisions - 2 * math.sqrt(collisions)) / trials
        if collision_prob <= 0:
            raise ValueError(f"A cosine of {cosine} is too low to be found by filters.")
        return replace(
            code, codes=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        )

    def list_decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every (row, direction) whose total score is at least ``height``.

        ``scores`` is indexed by row, subcode and codeword. A partial direction is pruned if the
        best remaining codewords cannot bring it to the threshold, so the cost scales with the
        number of filters passed rather than the total number of filters.
        """
        max_scores = scores.max(axis=2)
        max_remaining = max_scores.sum(axis=1, keepdims=True) - max_scores.cumsum(
            axis=1
        )
        rows = np.flatnonzero(max_scores[:, 0] + max_remaining[:, 0] >= self.height)
        partial_sums = np.zeros(len(rows))
        directions = np.zeros(len(rows), np.int64)
        for subcode in range(self.subcodes):
            thresholds = self.height - partial_sums - max_remaining[rows, subcode]
            feasible, word = np.nonzero(scores[rows, subcode] >= thresholds[:, None])
            rows = rows[feasible]
            directions = directions[feasible] * self.words + word
            partial_sums = partial_sums[feasible] + scores[rows, subcode, word]
        return rows, directions

    def passed(self, unit_vectors: np.ndarray) -> pa.ListArray:
        """Return the ids of all filters that each unit vector passes."""
        rng = np.random.default_rng(self.seed)
        unit_vectors = unit_vectors.astype(np.float32)
        hits = [np.empty((2, 0), np.int64)]
        for code in range(self.codes):
            # Sample in dimension-major order so the codewords do not depend on batch padding.
            shape = unit_vectors.shape[1], self.subcodes * self.words
            codewords = rng.spawn(1)[0].standard_normal(shape, np.float32)
            for start in range(0, len(unit_vectors), ROWS_PER_CHUNK):
                scores = unit_vectors[start : start + ROWS_PER_CHUNK] @ codewords
                rows, directions = self.list_decode(
                    scores.reshape(-1, self.subcodes, self.words)
                )
                hits.append((start + rows, directions * self.codes + code))
        rows, filter_ids = np.hstack(hits)
        return as_list_array(
            filter_ids[rows.argsort()], np.bincount(rows, minlength=len(unit_vectors))
        )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors)
    # Rescale first so that squaring extreme values does not overflow or underflow a double.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_filter_collisions(distinct: DataFrame, filters: CapFilters) -> DataFrame:
    """Return the members of filters with two or more vectors, each with its ``earlier`` filters.

    ``kin`` is a member's first earlier filter. Members with the same ``kin`` are already compared
    in that filter.
    """

    @arrow_udf("array<bigint>")
    def find_passed_filters(vectors: pa.Array) -> pa.Array:
        return filters.passed(_l2_normalize(vectors))

    hits = distinct.withColumn("filter", explode(find_passed_filters("vector")))
    group = xxhash64("label", size("vector"), "filter").alias("group")
    members = checkpoint(hits.select("id", group))
    collisions = join_group_aggregates(
        members, members.groupBy("group").count().filter("count > 1"), "group"
    )
    groups_by_size = sort_array(collect_list(struct("count", "group")), asc=False)[
        "group"
    ]
    groups_per_id = checkpoint(
        collisions.groupBy("id").agg(groups_by_size.alias("groups"))
    )
    earlier = F.slice("groups", 1, col("place"))
    return groups_per_id.select(
        "*", posexplode("groups").alias("place", "group")
    ).select(
        "group",
        "id",
        lit(1).alias("weight"),
        get(earlier, 0).alias("kin"),
        earlier.alias("earlier"),
    )


def _verify_candidates(rows: pa.Table, min_cosine: float) -> pa.RecordBatch:
    """Return the link count and smallest connected id of each row with a match in its tile."""
    rows = rows.sort_by([("tile", "ascending"), ("side", "ascending")])
    unit_vectors = _l2_normalize(rows["vector"])
    earlier = rows["earlier"].combine_chunks()
    tiles, sides, copies = (
        rows[name].to_numpy() for name in ("tile", "side", "copies")
    )
    first_ids, nodes = np.unique(rows["first_id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(first_ids))
    n_links = np.zeros(len(rows), np.int64)

    for start, end in pairwise(
        [0, *np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, len(rows)]
    ):
        if sides[start] == 0:
            left = right = slice(start, end)
        else:
            middle = start + np.searchsorted(sides[start:end], 0)
            left = slice(start, middle)
            right = slice(middle, end)
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        if left == right:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            adjacency &= ~_overlap_matrix(earlier[left], earlier[right])
            n_links[left] += adjacency @ copies[right]
            n_links[right] += copies[left] @ adjacency
            left_idx, right_idx = np.nonzero(adjacency)
            roots = union_find(roots, nodes[left][left_idx], nodes[right][right_idx])

    columns = {
        "id": rows["id"].to_numpy(),
        "first_id": first_ids[nodes],
        "n_links": n_links,
    }
    return pa.record_batch(columns | {"component_id": first_ids[roots[nodes]]}).filter(
        n_links > 0
    )


def _overlap_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the left and right lists that share an element."""
    overlapping = np.zeros((len(left), len(right)), bool)
    common = np.intersect1d(left.flatten(), right.flatten())

    def encode_multi_hot(lists: pa.ListArray, vocab: np.ndarray) -> np.ndarray:
        values = lists.flatten().to_numpy()
        row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths())
        in_vocab = np.isin(values, vocab)
        encoded = np.zeros((len(lists), len(vocab)), np.float32)
        encoded[row_idx[in_vocab], np.searchsorted(vocab, values[in_vocab])] = 1
        return encoded

    for start in range(0, len(common), BLOCK_ROWS):
        vocab = common[start : start + BLOCK_ROWS]
        overlapping |= (
            encode_multi_hot(left, vocab) @ encode_multi_hot(right, vocab).T > 0
        )
    return overlapping
