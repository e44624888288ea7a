"""Tests for MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from prepwright.llm import near_duplicates
from prepwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.helpers import collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_words,
    reference_connected_components,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)

SIMILARITY_CONFIG = SimilarityConfig(shingle_words=3, threshold=0.85)
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(texts, shingle_words=3, threshold_pct=85):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if 0 < threshold_pct * max(len(a), len(b)) <= 100 * min(len(a), len(b))
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    roots = reference_connected_components(shingles, edges)
    return sorted((n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles)


def apply_random_edits(words, seed, num_edits):
    words, rng = list(words), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return words


def make_edge_case_texts():
    """Build near-threshold clusters, a transitive chain, texts sharing a passage and edge cases."""
    base = generate_words(1, 150)
    passage = generate_words(2, 120)
    cluster = [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(90)]
    chain = [generate_words(3, 400)[start : start + 200] for start in range(0, 200, 10)]
    shared_passage_docs = [passage + generate_words(100 + n, 6 + n) for n in range(30)]
    boundary_doc = [f"w{n}" for n in range(102)]
    long_doc = generate_words(4, 60_000)
    word_lists = [
        *cluster,
        base,
        *chain,
        *shared_passage_docs,
        boundary_doc,
        boundary_doc[:87],
        boundary_doc[16:],
        long_doc,
    ]
    word_lists += [
        long_doc[:55_000],
        long_doc[:30_000] + generate_words(5, 30_000),
        *[base] * 40,
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "",
        "One",
        "oNE ",
        "one two",
        "two one",
        "one one",
        "one one one one",
    ]
    texts = [
        *map(" ".join, word_lists),
        *edge_cases,
        "É",
        "é",
        "a\u00a0b",
        "a\x0bb",
        "a b",
        "a\x1cb",
        "a\0b",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_rows", [None, 12])
def test_components_match_brute_force(spark, monkeypatch, tile_rows):
    if tile_rows:
        monkeypatch.setattr(near_duplicates, "TILE_SKETCHES", tile_rows)
        monkeypatch.setattr(near_duplicates, "TILE_TEXT_BYTES", tile_rows * 9000)
    texts = make_edge_case_texts()
    result_df = find_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, texts)), SIMILARITY_CONFIG
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        dict(enumerate(texts))
    )


def test_odd_sketch_filter_accepts_threshold_pairs_and_rejects_dissimilar_pairs(spark):
    lengths = (202, 172, 122)
    texts = [
        " ".join(f"{n}w{i}" for i in range(size))
        for n in range(150)
        for size in lengths
    ]
    signature = near_duplicates._compute_signature(
        col("text").cast("binary"), SIMILARITY_CONFIG
    )
    rows = sorted(
        create_documents_df(spark, texts)
        .select("doc_id", signature["sketch"])
        .collect()
    )
    bits = np.unpackbits(
        np.array([list(sketch) for _, sketch in rows], np.uint8), axis=1
    )

    threshold_distances, dissimilar_distances = (
        (bits[::3] != bits[offset::3]).sum(axis=1) for offset in (1, 2)
    )
    assert threshold_distances.max() <= SIMILARITY_CONFIG.most_differing_bits()
    assert (
        dissimilar_distances > SIMILARITY_CONFIG.most_differing_bits()
    ).mean() > 0.97
    estimates = 1 + 512 / (4 * SIMILARITY_CONFIG.samples) * np.log(
        1 - 2 * threshold_distances / 512
    )
    assert estimates.mean() == pytest.approx(0.85, abs=0.01) and estimates.std() < 0.025


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    base = generate_words(1, 300)
    text, similar_text, dissimilar_text = (
        " ".join(apply_random_edits(base, edits, edits)) for edits in (0, 2, 40)
    )
    rows = [
        (7, similar_text),
        (3, text),
        (3, text),
        (9, text),
        (4, dissimilar_text),
        (5, None),
        (6, ""),
        (None, text),
    ]
    deduplicated = collect_rows(
        drop_near_duplicates(with_conflicting_columns(create_documents_df(spark, rows)))
    )
    assert_conflicting_columns_preserved(deduplicated)
    expected = [(3, text), (4, dissimilar_text), (5, None), (6, ""), (None, text)]
    assert (
        sorted(((row["doc_id"], row["text"]) for row in deduplicated), key=repr)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_rejects_threshold_too_low_for_sample_count():
    with pytest.raises(ValueError, match="samples"):
        SimilarityConfig(threshold=0.01)
