"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from prepwright.llm import search
from prepwright.sources.inline import inline_table
from tests.llm.corpus import EMBEDDINGS_SCHEMA, with_conflicting_columns


def brute_force(queries, candidates, k):
    def quantize(rows):
        non_null = [
            (n, v)
            for n, v, _ in rows
            if n is not None and v is not None and None not in v
        ]
        finite = [(n, v) for n, v in non_null if all(map(math.isfinite, v))]
        return [(n, [math.floor(1024 * x) for x in vector]) for n, vector in finite]

    def score(left, right):
        dot_product = sum(a * b for a, b in zip(left, right, strict=False))
        return min(max(dot_product, -(2**63)), 2**63 - 1)

    matches = []
    for query_id, query in dict(quantize(queries)).items():
        ranked = sorted(
            (-score(query, v), n) for n, v in quantize(candidates) if n != query_id
        )
        matches += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(ranked[:k], 1)
        ]
    return sorted(matches)


def run_search(spark, queries, candidates, k):
    input_dfs = (
        with_conflicting_columns(inline_table(spark, rows, EMBEDDINGS_SCHEMA))
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, search.find_top_k_matches(*input_dfs, k).collect()))


@pytest.mark.parametrize("block_components", [2**22, 16 * 12])
def test_results_match_brute_force(spark, monkeypatch, block_components):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", block_components)
    vectors = (np.random.default_rng(0).standard_normal((500, 16)) / 4).tolist()
    edge_cases = [None, [], [0.0] * 16, [1.0, None], [math.nan], [math.inf], [0.5]]
    edge_cases += [[1e7] * 16, [-1e30] * 3]
    edge_case_rows = [(1000 + n, vector, None) for n, vector in enumerate(edge_cases)]
    tied_rows = [(2000 - n, vectors[0], 0) for n in range(30)]
    base_rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    candidates = [
        *base_rows,
        *edge_case_rows,
        *tied_rows,
        base_rows[1],
        (None, vectors[2], 0),
    ]
    queries = [*base_rows[:20], base_rows[1], *edge_case_rows]
    assert run_search(spark, queries, candidates, 10) == brute_force(
        queries, candidates, 10
    )


def test_skewed_ids_and_duplicate_rows_do_not_create_oversized_blocks(
    spark, monkeypatch
):
    class SizeLimitedIndex(search.ImpactIndex):
        def __init__(self, ids, vectors):
            if len(ids) > 200:
                raise MemoryError(f"A block of {len(ids)} rows")
            super().__init__(ids, vectors)

    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 100 * 8)
    monkeypatch.setattr(search, "ImpactIndex", SizeLimitedIndex)
    vectors = np.random.default_rng(2).standard_normal((800, 8)).tolist()
    rows = [(min(n, 400), vector, 0) for n, vector in enumerate(vectors)]
    rows += [(500, [3 * x for x in vectors[0]], 0)] * 400
    assert run_search(spark, rows[:5], rows, 10) == brute_force(rows[:5], rows, 10)


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    rows = [(1, [0.5, -0.5], 0), (2, [-0.0001, 1.0], 0)]
    assert run_search(spark, rows, rows, 10) == [
        (1, 1, 2, -524_800),
        (2, 1, 1, -524_800),
    ]
    assert run_search(spark, rows, [], 10) == run_search(spark, [], rows, 10) == []


@pytest.mark.parametrize("spread", [3, 600, 1e12])
def test_index_prunes_most_rows_without_dropping_top_k(spread):
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.standard_t(4, (3000, 24)) * spread)
    index = search.ImpactIndex(np.arange(3000), vectors)
    rows = np.arange(3000)
    for query in np.floor(rng.standard_normal((20, 24)) * 100):
        candidates = index.possible_members(query, 10, rows)
        assert set(np.argsort(-(vectors @ query))[:10]) <= set(candidates)
        assert len(candidates) <= 300
