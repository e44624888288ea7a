"""Tests for per-site boilerplate removal against a brute-force reference."""

from collections import Counter

import pytest

from prepwright.llm.boilerplate import remove_boilerplate
from prepwright.llm.url_filter import url_host
from prepwright.operators import joins
from prepwright.sources.inline import inline_table
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_operators,
    collect_by_id,
    with_conflicting_columns,
)

PAGES_SCHEMA = "doc_id bigint, source string, text string"


def brute_force(rows, max_ratio, min_pages=3):
    def get_line_keys(text):
        return (
            [line.strip(" \t\r") for line in text.split("\n")]
            if text is not None
            else []
        )

    page_counts = Counter(site for _, site, _ in rows)
    line_counts = Counter(
        (site, key) for _, site, text in rows for key in set(get_line_keys(text)) if key
    )
    boilerplate = {
        k
        for k, n in line_counts.items()
        if n >= min_pages and n / page_counts[k[0]] > max_ratio
    }
    for doc_id, site, text in rows:
        lines = zip((text or "").split("\n"), get_line_keys(text), strict=False)
        content_lines = [line for line, key in lines if (site, key) not in boilerplate]
        cleaned = None if text is None else "\n".join(content_lines)
        yield doc_id, cleaned, len(get_line_keys(text)), len(get_line_keys(text)) - len(
            content_lines
        )


def pages():
    template = "Home\r\nstory {}\n\n  Home\nhalf {}\nfifth {}"
    rows = [(n, "big", template.format(n, n % 2, n % 5)) for n in range(40)]
    rows += [(40 + n, "other", f"story {n}" + "\nHome" * (n < 3)) for n in range(20)]
    rows += [(60 + n, None, f"Imprint\nnote {n}\n") for n in range(4)]
    rows += [
        (70, "tiny", "same\nsame\nsame"),
        (70, "tiny", "same\nsame\nsame"),
        (None, None, ""),
    ]
    return [
        *rows,
        (71, None, None),
        (72, None, "Imprint"),
        (73, None, "Imprint\nx\n" * 50_000),
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_removal_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 8)
    pages_df = with_conflicting_columns(inline_table(spark, pages(), PAGES_SCHEMA))
    result_df = remove_boilerplate(pages_df, "source", max_ratio=0.2)
    assert_no_python_operators(result_df)
    if broadcast_bytes:
        assert "hashpartitioning" not in get_physical_plan(result_df)

    rows = collect_rows(result_df)
    assert_conflicting_columns_preserved(rows)
    actual = [(r["doc_id"], r["text"], r["n_lines"], r["removed_lines"]) for r in rows]
    assert sorted(actual, key=repr) == sorted(brute_force(pages(), 0.2), key=repr)
    assert (0, "story 0\n\nfifth 0", 6, 3) in actual and (
        40,
        "story 0\nHome",
        2,
        0,
    ) in actual


def test_groups_by_url_host_and_can_preserve_fully_duplicated_pages(spark):
    rows = [(n, f"https://A.example/{n}", "copied\ntext") for n in range(4)]
    rows += [
        (4, "http://a.example/4", "copied\nown"),
        (5, "http://b.example/", "copied\nown"),
    ]
    pages_df = inline_table(spark, [*rows, (6, None, None)], PAGES_SCHEMA)
    result = collect_by_id(
        remove_boilerplate(pages_df, url_host("source"), spare_whole_pages=True)
    )
    assert [result[n]["text"] for n in (0, 4, 5, 6)] == [
        "copied\ntext",
        "own",
        "copied\nown",
        None,
    ]
    assert [result[n]["removed_lines"] for n in (0, 4, 5, 6)] == [0, 1, 0, 0]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(inline_table(spark, [], PAGES_SCHEMA), "source").isEmpty()
