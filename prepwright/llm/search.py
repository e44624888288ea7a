"""Exact top-k search by integer inner product, using an impact-ordered index."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from prepwright.llm.batches import as_matrix
from prepwright.llm.columns import is_bounded_vector

# Vector components per task, applied separately to candidates and queries.
BLOCK_COMPONENTS = 2**22
MIN_BLOCK_ROWS = 1024
QUANTIZATION_LEVELS = 127
# Postings are scanned until at most this many candidates remain per requested result.
RESCORED_PER_RESULT = 20
# Products of components below this magnitude cannot overflow a double.
MAX_COMPONENT_MAGNITUDE = 1e150


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    scale: int = 1024,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates as query_id, rank (1-based), vec_id and score.

    Each component x is quantized to floor(scale * x). The score is the exact inner product of
    those integers, clamped to the 64-bit range. Ties go to the smaller id. Candidates with the
    query's own id are excluded, and if fewer than ``k`` remain, all are returned.

    Rows are dropped if their id or vector is null, or if a component is null, NaN, infinite or at
    least 1e150 in magnitude after scaling. Shorter vectors are zero-padded. Duplicate candidates
    are ranked once per occurrence; queries are deduplicated by id, keeping the smallest vector.
    Other columns are ignored.

    Each block of candidates is indexed and searched by a task, for one block of queries. A task
    emits only ``k`` rows per query. Blocks stay balanced even if many rows share an id or vector.
    """

    def select_valid(rows: DataFrame) -> DataFrame:
        rows = rows.select(
            col(vec_id).cast("bigint").alias("id"), col(vector).alias("vector")
        )
        is_bounded = is_bounded_vector(col("vector"), MAX_COMPONENT_MAGNITUDE / scale)
        return rows.filter(col("id").isNotNull() & is_bounded)

    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = select_valid(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    candidates = select_valid(candidates)
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        rows.agg(count("*"), F.max(size("vector"))).first()
        for rows in (queries, candidates)
    )
    dim = max(1, query_dim or 0, candidate_dim or 0)
    candidates = _limit_duplicates(candidates, k)

    cores = candidates.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(1, math.ceil(n_queries * dim / BLOCK_COMPONENTS))
    index_blocks = max(1, math.ceil(n_candidates * dim / BLOCK_COMPONENTS))
    index_blocks = max(index_blocks, min(cores, n_candidates // MIN_BLOCK_ROWS))

    def assign_tiles(
        rows: DataFrame, blocks: int, other_blocks: int, tile: Column
    ) -> DataFrame:
        rows = rows.withColumn("own", pmod(xxhash64("id", "vector"), lit(blocks)))
        rows = rows.withColumn(
            "other", explode(sequence(lit(0), lit(other_blocks - 1)))
        )
        rows = rows.select("id", "vector", tile.alias("tile"))
        return rows.repartition(
            4 * min(index_blocks * query_blocks, 16 * cores), "tile"
        )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        def quantize(rows: pa.Table) -> np.ndarray:
            return np.floor(scale * as_matrix(rows["vector"], dim))

        index = ImpactIndex(candidate_rows["id"].to_numpy(), quantize(candidate_rows))
        matches = [np.empty((3, 0), np.int64)]
        for query_id, query in zip(
            query_rows["id"].to_numpy(), quantize(query_rows), strict=True
        ):
            ids, scores = index.search(query, k, without=query_id)
            matches.append([np.full(len(ids), query_id), ids, scores])
        return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])

    block = col("own")
    other_block = col("other").cast("bigint")
    query_tiles = assign_tiles(
        queries, query_blocks, index_blocks, block * index_blocks + other_block
    ).groupBy("tile")
    index_tiles = assign_tiles(
        candidates, index_blocks, query_blocks, other_block * index_blocks + block
    ).groupBy("tile")
    matches = query_tiles.cogroup(index_tiles).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _limit_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row; more cannot be returned and would skew one block."""
    repeated_ids = array_repeat("id", least("count", lit(k)).cast("int"))
    counts = candidates.groupBy("id", "vector").count()
    return counts.select(explode(repeated_ids).alias("id"), "vector")


class ImpactIndex:
    """Inverted index over a block of vectors, with each dimension's postings by descending impact.

    A component's impact is its magnitude divided by ``step``, rounded down. Postings with the same
    impact form a segment. Components smaller than one step have no posting.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.peaks = np.abs(vectors).max(axis=0, initial=0)
        self.step = max(1.0, np.ceil(self.peaks.max() / QUANTIZATION_LEVELS))
        quantized = (vectors.T / self.step).astype(np.int8, order="C")
        self.postings = np.argsort(-np.abs(quantized), axis=1, kind="stable")
        self.signed_impacts = np.take_along_axis(quantized, self.postings, axis=1)
        # Segment end offsets, indexed by dimension and impact.
        levels = -np.arange(QUANTIZATION_LEVELS + 2)
        self.segment_ends = np.array(
            [
                np.searchsorted(-np.abs(row), levels, side="right")
                for row in self.signed_impacts
            ]
        )

    def search(
        self, query: np.ndarray, k: int, without: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows, excluding the id ``without``."""
        rows = np.flatnonzero(self.ids != without)
        if len(rows) > k:
            rows = self.possible_members(query, k, rows)
        scores = self._exact_scores(query, rows)
        top_k = np.lexsort((self.ids[rows], ~scores))[:k]
        return self.ids[rows[top_k]], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, rows: np.ndarray
    ) -> np.ndarray:
        """Prune ``rows`` to the candidates that could still be in the top ``k``.

        Segments are accumulated in descending order of contribution, with the cutoff halving on
        each pass. After a pass, ``max_gain`` bounds what unread postings and quantization error can
        add to any row. The lowest exact score among the current top k is the pruning threshold:
        a row is dropped if its partial score plus ``max_gain`` is below it.
        """
        dimensions = np.flatnonzero((query != 0) & (self.peaks > 0))
        if not len(dimensions):
            return rows
        weights = query[dimensions] * self.step
        max_impacts = self.peaks[dimensions] / self.step
        accumulators = np.zeros(len(self.ids))
        starts = np.zeros(len(dimensions), int)
        cutoff = (np.abs(weights) * max_impacts).max() / 4
        while True:
            cutoff /= 2
            min_impacts = np.clip(
                np.ceil(cutoff / np.abs(weights)), 1, QUANTIZATION_LEVELS + 1
            ).astype(int)
            ends = self.segment_ends[dimensions, min_impacts]
            for dim, weight, start, end in zip(
                dimensions, weights, starts, ends, strict=True
            ):
                contributions = weight * self.signed_impacts[dim, start:end]
                np.add.at(accumulators, self.postings[dim, start:end], contributions)
            starts = ends

            # The last factor allows for rounding in sums too large to be exact in a double.
            max_gain = (
                np.abs(weights) @ np.minimum(min_impacts, max_impacts) * (1 + 1e-6)
            )
            partial_scores = accumulators[rows]
            threshold = self._exact_scores(
                query, rows[np.argpartition(partial_scores, -k)[-k:]]
            ).min()
            candidates = rows[
                np.maximum(partial_scores + max_gain, -(2.0**63)) >= threshold
            ]
            if len(candidates) <= RESCORED_PER_RESULT * k or (min_impacts == 1).all():
                return candidates

    def _exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if np.abs(query) @ self.peaks < 2**53:
            return (self.vectors[rows] @ query).astype(np.int64)
        to_python_int = np.vectorize(int, otypes=[object])
        scores = to_python_int(self.vectors[rows]) @ to_python_int(query)
        return np.array(
            [min(max(score, -(2**63)), 2**63 - 1) for score in scores], np.int64
        )
