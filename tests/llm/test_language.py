"""Tests for hyperdimensional language profiles and their held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pytest

from prepwright.llm import language
from prepwright.llm.language import (
    TrigramEncoder,
    fit_language_model,
    identify_languages,
)
from prepwright.sources.inline import inline_table
from tests.helpers import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    generate_words,
    create_documents_df,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def samples(doc_ids, num_words):
    languages = list(SYLLABLES)
    return [
        (n, " ".join(generate_words(n, num_words, languages[n % 3])), languages[n % 3])
        for n in doc_ids
    ]


TRAINING_ROWS = [
    *samples(range(60), 80),
    (60, None, "dd"),
    (61, "123", "ee"),
    (None, "kaki", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(inline_table(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    )


def test_classifies_short_held_out_texts(spark, model):
    held_out_df = inline_table(spark, samples(range(100, 400), 4), LABELLED_SCHEMA)
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(held_out_df, model).collect()
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    refitted_model = fit_language_model(
        inline_table(spark, TRAINING_ROWS[::-1], LABELLED_SCHEMA).repartition(3)
    )
    assert refitted_model.languages == model.languages == ("aa", "bb", "cc")
    assert np.array_equal(refitted_model.prototypes, model.prototypes)


def test_handles_edge_case_texts(spark, model):
    long_text = " ".join(
        generate_words(1, 500, "aa") + generate_words(2, 100_000, "cc")
    )
    texts = [
        None,
        "",
        " 12_3 ²\0\u0301",
        "BERUNG Einlich!",
        long_text,
        "漢字と仮名",
        "q",
    ]
    texts.append((3, "berung einlich"))
    rows = collect_rows(
        identify_languages(
            with_conflicting_columns(create_documents_df(spark, texts)), model
        )
    )
    assert_conflicting_columns_preserved(rows, "score")
    assert len(rows) == len(texts) and all(0 <= row["score"] <= 1 for row in rows)
    predictions = {(row["doc_id"], row["lang_pred"], row["score"]) for row in rows}
    assert {(0, "und", 0), (1, "und", 0), (2, "und", 0)} < predictions and len(
        predictions
    ) == 7
    assert {
        (n, lang) for n, lang, score in predictions if score >= model.chance_score
    } == {
        (3, "bb"),
        (4, "cc"),
    }
    assert all(lang in model.languages for n, lang, _ in predictions if n > 2)


def test_profiles_approximate_trigram_cosine_similarity():
    def compute_trigram_weights(text):
        counts = Counter(f" {text} "[start : start + 3] for start in range(len(text)))
        return Counter(
            {trigram: round(math.sqrt(count)) for trigram, count in counts.items()}
        )

    encoder = TrigramEncoder(4096, seed=1)
    for left, right in [
        ("abc", "cba"),
        (" ".join(generate_words(1, 900)), " ".join(generate_words(2, 30))),
    ]:
        a, b = compute_trigram_weights(left), compute_trigram_weights(right)
        norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
        expected = sum(a[key] * b[key] for key in a) / norm_product
        assert encoder.profile(left) @ encoder.profile(right) == pytest.approx(
            expected, abs=0.05
        )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        inline_table(spark, [(1, "same", "zz"), (2, "same", "yy")], LABELLED_SCHEMA)
    )
    assert tied_model.identify("same") == ("yy", pytest.approx(1))


def test_training_and_prediction_handle_empty_input(spark, model):
    empty_df = inline_table(spark, [], LABELLED_SCHEMA)
    assert fit_language_model(empty_df).identify("kaki") == ("und", 0)
    assert identify_languages(empty_df, model).isEmpty()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(inline_table(spark, TRAINING_ROWS, LABELLED_SCHEMA))
