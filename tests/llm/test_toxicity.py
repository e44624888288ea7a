"""Tests for the Kneser-Ney toxicity models and their held-out accuracy. Insults are synthetic."""

import random

import numpy as np
import pytest

from prepwright.llm import toxicity
from prepwright.llm.toxicity import fit_toxicity_model, hash_bigrams, score_toxicity
from prepwright.sources.inline import inline_table
from tests.helpers import collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_words,
    create_documents_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("grumbox", "zlorfy", "blegwort")


def document(number, words=150):
    """Generate a deterministic document. Every fifth document has one insult per 50 words."""
    tokens = generate_words(number, words)
    rng = random.Random(-number)
    if number % 5 == 0:
        for index in rng.sample(range(words), words // 50):
            tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


def make_training_tables(spark):
    docs_df = create_documents_df(
        spark, [*map(document, range(300)), None, "", (7, document(7)), (None, "x")]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (0, 1),
        (1, None),
        (2, 9),
        (None, 1),
    ]
    return with_conflicting_columns(docs_df), inline_table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(*make_training_tables(spark))


def test_classifies_held_out_documents(spark, model):
    holdout_df = create_documents_df(
        spark, [(n, document(n)) for n in range(1000, 1200)]
    )
    scored = collect_by_id(score_toxicity(holdout_df, model))
    assert {n for n, row in scored.items() if row["predicted"]} == set(
        range(1000, 1200, 5)
    )


def test_probabilities_sum_to_one_per_class_and_context(model):
    unknown = hash_bigrams("qqq")
    vocabulary = np.concatenate([model.pieces, unknown])
    for context in [0, *hash_bigrams("grumb"), *hash_bigrams("ka"), *unknown]:
        probabilities = model.chances(np.int64(context) << 32 | vocabulary)
        assert probabilities.sum(axis=0, dtype=float) == pytest.approx([1, 1], abs=1e-4)


def test_scores_edge_case_texts_without_truncation(spark, model):
    clean = document(2001, 30_000)
    toxic = document(2000, 30_000)
    texts = [
        None,
        "",
        "?!",
        clean,
        f"{clean} {toxic}",
        "GRUMBOX!",
        "unheard of",
        (3, clean),
    ]
    rows = collect_rows(
        score_toxicity(
            with_conflicting_columns(create_documents_df(spark, texts)), model
        )
    )
    assert_conflicting_columns_preserved(rows, "score")
    assert len(rows) == len(texts) and all(0 <= row["score"] <= 1 for row in rows)
    assert {row["doc_id"] for row in rows if row["predicted"]} == {4, 5}
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    assert {row["log_ratio"] for row in rows if row["doc_id"] < 3} == {0.0}
    assert len({row["score"] for row in rows if row["doc_id"] == 3}) == 1


def test_respects_sample_and_model_size_limits(spark, reported, model):
    pruned = fit_toxicity_model(
        *make_training_tables(spark), max_documents_per_class=100, max_entries=1000
    )
    assert reported()["Documents sampled with label 0"] == {"used": 100, "of": 241}
    assert reported()["Least count of a modelled expression"] > toxicity.MIN_COUNT
    assert (
        sum(map(len, (pruned.pairs, pruned.contexts, pruned.pieces)))
        <= 1000
        < len(model.pairs)
    )
    toxic_ratio, clean_ratio = pruned.log_ratios([document(1000), document(1001)])
    assert toxic_ratio > toxicity.NEUTRAL_RATIO > clean_ratio


def test_model_at_size_limit_is_not_pruned(spark, reported, model):
    num_entries = sum(map(len, (model.pairs, model.contexts, model.pieces)))
    refitted = fit_toxicity_model(*make_training_tables(spark), max_entries=num_entries)
    assert refitted.pairs.equals(model.pairs) and np.array_equal(
        refitted.seen, model.seen
    )
    assert "Least count of a modelled expression" not in reported()


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_log_ratio_is_zero_when_a_class_is_missing(spark, labels):
    docs_df = create_documents_df(spark, [document(0, 3000)])
    empty_model = fit_toxicity_model(
        docs_df, inline_table(spark, labels, LABELS_SCHEMA)
    )
    assert score_toxicity(docs_df, empty_model).first().log_ratio == 0


def test_empty_input_returns_no_scores(spark, model):
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
