"""Tests for spherical-cap filters against a brute-force all-pairs comparison."""

import math
from itertools import product

import numpy as np
import pytest

from prepwright.llm import similar_vectors
from prepwright.llm.similar_vectors import CapFilters, find_similar_vectors
from prepwright.sources.inline import inline_table
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    reference_connected_components,
    with_conflicting_columns,
)


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(rows):
    ids, labels = (np.array([row[field] for row in rows]) for field in (0, 2))
    vectors = normalize_vectors(np.array([row[1] for row in rows], float))
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist(), strict=True)
    return [(n, degree, roots[n], roots[n] == n) for n, degree in degrees]


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_degrees_and_components_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.standard_normal((100, 32)))
    cluster = rotate_vectors(np.repeat(base[:1], 150, axis=0), 0.966, rng)
    chain = [
        math.cos(step / 4) * base[1] + math.sin(step / 4) * base[2] for step in range(9)
    ]
    above_threshold = rotate_vectors(base[10:30], 0.931, rng)
    below_threshold = rotate_vectors(base[30:50], 0.929, rng)
    scaled = 5 * base[50:55]
    duplicates = np.repeat(cluster[:1], 30, axis=0)
    vectors = np.vstack(
        [base, cluster, chain, above_threshold, below_threshold, scaled, duplicates]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(n, vector, 0) for n, vector in zip(ids, vectors.tolist(), strict=True)]
    rows += [rows[60], (900, rows[0][1], 1)]

    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None] * 32,
        [math.nan] * 32,
        [math.inf] * 32,
    ] * 2
    isolated_rows = [
        (1000 + n, vector, 0)
        for n, vector in enumerate([*invalid_vectors, [*rows[0][1], 0.0]])
    ]
    isolated_rows += [
        (1100, rows[0][1], None),
        (1101, rows[0][1], None),
        (None, rows[0][1], 0),
    ]
    embeddings_df = with_conflicting_columns(
        inline_table(spark, rows + isolated_rows, EMBEDDINGS_SCHEMA)
    )
    actual = find_similar_vectors(
        embeddings_df, 0.93, label="label", recall=1 - 1e-7
    ).collect()
    expected = brute_force(rows) + [(row[0], 0, row[0], True) for row in isolated_rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_without_labels_compares_all_vectors_regardless_of_magnitude(spark):
    rows = [(1, [1e200, 1e200], 0), (2, [1e-200, 1.1e-200], 1), (3, [1.0, -1.0], None)]
    actual = find_similar_vectors(
        inline_table(spark, rows, EMBEDDINGS_SCHEMA), 0.93
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(
        inline_table(spark, [], EMBEDDINGS_SCHEMA), 0.93, label="label"
    ).isEmpty()


@pytest.mark.parametrize("corpus_size", [1, 5000, 10**10])
def test_recall_at_threshold_holds_across_corpus_sizes(corpus_size):
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.standard_normal((600, 64)))
    filters = CapFilters.tuned(corpus_size, 0.93, recall=0.999)
    filter_sets = (
        map(set, filters.passed(side).to_pylist())
        for side in (vectors, rotate_vectors(vectors, 0.93, rng))
    )
    collisions = np.reshape(
        [not a.isdisjoint(b) for a, b in product(*filter_sets)], (600, 600)
    )
    assert collisions.diagonal().mean() >= 0.99
    assert collisions[~np.eye(600, dtype=bool)].mean() <= 30 / corpus_size


def test_list_decoding_returns_all_directions_meeting_score_threshold():
    scores = np.random.default_rng(2).standard_normal((20, 3, 6))
    decoded = CapFilters(codes=1, subcodes=3, words=6, height=2.5, seed=0).list_decode(
        scores
    )
    expected = [
        (row, direction)
        for row in range(20)
        for direction, codewords in enumerate(product(range(6), repeat=3))
        if scores[row, range(3), codewords].sum() >= 2.5
    ]
    assert list(zip(*decoded, strict=True)) == expected
