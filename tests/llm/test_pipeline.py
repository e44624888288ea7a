"""End-to-end tests for the corpus pipeline stages on a synthetic corpus with known cases."""

from collections import Counter

import pytest

import corpus_pipeline
from prepwright.llm.queries import load_tokenizer
from prepwright.sources.inline import inline_table
from prepwright.workspace import materialize
from tests.helpers import collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_words,
    with_conflicting_columns,
)

FOOTER = "kakiku mamita torano"


def make_body(seed, num_words=150):
    return " ".join(generate_words(seed, num_words, "aa" if seed % 2 else "bb"))


@pytest.fixture(scope="module")
def stages(spark):
    """Run the stages in order and return their output rows, keyed by stage name."""
    rows = [
        (n, f"{make_body(n)}\n{FOOTER}", "aa" if n % 2 else "bb", f"s{n % 3}", 0)
        for n in range(60)
    ]
    rows += [
        (60, None, "aa", "s0", None),
        (61, "", None, "s0", 0),
        (62, "12 34", "bb", None, 5),
    ]
    rows += [
        (63, "漢字と仮名", None, "s1", 5),
        (None, make_body(65), None, None, 0),
        rows[5],
    ]
    rows += [
        (70, make_body(1), "bb", "s2", 0),
        (71, make_body(2) + " ber", "bb", "s0", 0),
    ]
    rows += [(n, make_body(81), "aa", "s1", 0) for n in range(80, 86)]
    rows += [(90, make_body(91, 30_000), "aa", "s3", 0)]
    docs_df = with_conflicting_columns(inline_table(spark, rows, DOCUMENTS_SCHEMA))
    results = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = collect_rows(docs_df)
    return results


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_language_id_drops_unknown_languages_and_corrects_labels(stages):
    assert ids(stages["language_id"]) == Counter(
        [*range(60), 5, None, 70, 71, *range(80, 86), 90]
    )
    assert {
        row["lang"] for row in stages["language_id"] if row["doc_id"] in (None, 70)
    } == {"aa"}


def test_line_dedup_removes_footers_without_dropping_or_emptying_documents(stages):
    assert ids(stages["line_dedup"]) == ids(stages["language_id"])
    texts = {row["doc_id"]: row["text"] for row in stages["line_dedup"]}
    assert all(texts[n] == make_body(n) for n in range(60)) and texts[80] == make_body(
        81
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stages["line_dedup"])


def test_near_dedup_keeps_one_document_per_cluster(stages):
    assert ids(stages["near_dedup"]) == Counter([*range(60), None, 80, 90])


def test_source_mix_upsamples_small_sources_up_to_three_times(stages):
    # Two sources are capped; the others get 3,731 words per unit of weight.
    source_counts = Counter(row["source"] for row in stages["source_mix"])
    assert source_counts == {"s0": 60, "s1": 50, "s2": 25, "s3": 1, None: 3}
    assert max(ids(stages["source_mix"]).values()) == 3
    assert_conflicting_columns_preserved(stages["source_mix"])


def test_tokenization_preserves_mix_order(stages):
    token_rows = sorted(stages["bpe_tokens"], key=lambda row: row["sequence"])
    expected = load_tokenizer().encode([row["text"] for row in stages["source_mix"]])
    assert [row["token_ids"] for row in token_rows] == expected.to_pylist()
    assert [row["decoded"] for row in token_rows] == load_tokenizer().decode(
        expected
    ).to_pylist()
    assert [row["sequence"] for row in token_rows] == list(range(len(token_rows)))


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.keep_known_languages, [3, 3, 4, 5]),
        (corpus_pipeline.strip_boilerplate, [None, 1, 2, 3, 3, 4, 5]),
        (corpus_pipeline.keep_one_of_each, [None, 1, 2, 3, 5]),
        (corpus_pipeline.mix_sources, [3] * 6 + [4] * 3 + [5]),
        (corpus_pipeline.tokenize, [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, stage, expected):
    rows = [
        (None, None, None, None, None),
        (1, "", "aa", "a", 0),
        (2, " \n", None, "a", None),
    ]
    rows += [(n, make_body(1), "aa", None, 0) for n in (3, 3, 4)] + [
        (5, make_body(2, 40_000), "bb", "b", 0)
    ]
    actual = collect_rows(
        stage(
            spark,
            with_conflicting_columns(inline_table(spark, rows, DOCUMENTS_SCHEMA)),
            "",
        )
    )
    assert ids(actual) == Counter(expected)
    assert_conflicting_columns_preserved(actual, "token_ids", "n_tokens", "decoded")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    inline_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and {"doc_id", "sequence", "token_ids"} <= set(
        result_df.columns
    )
