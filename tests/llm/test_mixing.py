"""Tests for source mixing targets, training positions and curriculum order."""

from collections import Counter

import numpy as np
import pytest

from prepwright.llm import mixing
from prepwright.sources.inline import inline_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_operators,
    with_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id bigint, source string, text string"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes, weight_cycle=(5, 2, 1)):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * rate > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * rate for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_mix_meets_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        sampled_size = sum(row["size"] * len(row["positions"]) for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows) / 2
        assert all(
            len(row["positions"]) <= 3 * bool(row["size"]) for row in source_rows
        )


def test_edge_case_sources_meet_capped_targets_regardless_of_row_order(spark):
    counts = {"B": 2, "a": 300, "b": 150, "é": 25, "\uffff": 90, "😀": 60, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, "word\u00a0x\t" * (5 + n % 9)) for n, source in enumerate(sources)
    ]
    rows += [
        (None, "a", "no id"),
        (-1, "a", "twice"),
        (-1, "a", "twice"),
        (-2, "b", "w " * 3000),
    ]
    rows += [(-3, "a", None), (-4, "blank", " \n"), (-5, "blank", "")]

    def build_plan(df):
        return mixing.plan_mix(
            df, mixing.assign_schedules_round_robin(df, [(6, 4), (2,), (0, 2, 0)])
        )

    plan_df = build_plan(
        with_conflicting_columns(inline_table(spark, rows, DOCS_SCHEMA))
    )
    assert_no_python_operators(mixing.build_training_mix(plan_df))
    actual = collect_rows(plan_df)
    assert len(actual) == len(rows)
    assert all(row["size"] == len(split_words(row["text"])) for row in actual)
    assert any(row["target"] == 3 * row["source_size"] > 0 for row in actual)
    assert_conflicting_columns_preserved(actual, "size", "target")
    assert_mix_meets_targets(actual)
    reordered_df = inline_table(spark, rows[::-1], DOCS_SCHEMA).repartition(3)
    assert_same_rows(build_plan(with_conflicting_columns(reordered_df)), actual)


def test_cumulative_source_consumption_matches_schedule_integral(spark, tmp_path):
    schedules = {"falling": [4.0, 0.0], "late": [0.0, 0.0, 6.0, 0.0], "flat": [1.0]}
    rows = [(n, [*schedules, "unplanned"][n % 4], "one two three") for n in range(2000)]
    plan_df = mixing.plan_mix(
        inline_table(spark, rows, DOCS_SCHEMA),
        inline_table(spark, schedules.items(), SCHEDULES_SCHEMA),
    )
    mix = collect_rows(mixing.build_training_mix(plan_df))
    assert [row["position"] for row in mix] == sorted(row["position"] for row in mix)
    assert Counter(row["source"] for row in mix) == {
        "falling": 800,
        "late": 800,
        "flat": 400,
    }

    grid = np.linspace(0, 1, 30_001)
    for source, weights in schedules.items():
        cumulative_weights = np.interp(
            grid, np.linspace(0, 1, len(weights)), weights
        ).cumsum()
        source_rows = [row for row in mix if row["source"] == source]
        cdf_values = np.interp(
            [row["position"] for row in source_rows],
            grid,
            cumulative_weights / cumulative_weights[-1],
        )
        assert cdf_values == pytest.approx(
            (np.arange(len(source_rows)) + 0.5) / len(source_rows), abs=2e-4
        )
        assert [row["epoch"] for row in source_rows] == [
            i // 500 for i in range(len(source_rows))
        ]


@pytest.mark.parametrize("hot_id", [None, 7])
def test_duplicate_rows_get_distinct_positions_spread_across_training(spark, hot_id):
    rows = [(hot_id, "b", "the same row")] * 600
    rows += [(n, "b" if n % 10 == 0 else "a", f"row number {n}") for n in range(1200)]

    def build_plan(df):
        return mixing.plan_mix(
            df, mixing.assign_schedules_round_robin(df, [(5,), (2,)])
        )

    actual = collect_rows(build_plan(inline_table(spark, rows, DOCS_SCHEMA)))
    assert Counter(
        (row["doc_id"], row["source"], row["text"]) for row in actual
    ) == Counter(rows)
    assert_mix_meets_targets(actual)
    positions = [
        pos
        for row in actual
        if row["text"] == "the same row"
        for pos in row["positions"]
    ]
    assert len(set(positions)) == len(positions)
    assert np.histogram(positions, 4, (0, 1))[0].min() > len(positions) / 5
    assert_same_rows(
        build_plan(inline_table(spark, rows[::-1], DOCS_SCHEMA).repartition(3)), actual
    )


def test_recovers_row_order_from_parquet_files(spark, tmp_path):
    ordered_df = spark.range(0, 500, 1, 7)
    ordered_df.write.parquet(str(tmp_path / "mix"))
    reloaded_df = mixing.with_storage_order(spark.read.parquet(str(tmp_path / "mix")))
    assert sorted(map(tuple, reloaded_df.collect())) == [(n, n) for n in range(500)]
    assert {
        row.sequence for row in mixing.with_storage_order(ordered_df).collect()
    } == {None}


def test_budget_exceeding_all_caps_uses_max_epochs(spark):
    docs_df = inline_table(
        spark, [(1, "a", "x y"), (2, "b", "z " * 200_000)], DOCS_SCHEMA
    )
    plan_df = mixing.plan_mix(
        docs_df, mixing.assign_schedules_round_robin(docs_df, [(1,)]), budget_share=9
    )
    assert [len(row.positions) for row in plan_df.select("positions").collect()] == [
        3,
        3,
    ]


def test_empty_input_returns_empty_mix(spark):
    docs_df = inline_table(spark, [], DOCS_SCHEMA)
    plan_df = mixing.plan_mix(
        docs_df, mixing.assign_schedules_round_robin(docs_df, [(1,)])
    )
    assert mixing.build_training_mix(plan_df).isEmpty()


@pytest.mark.parametrize("schedules", [[[-1.0]], [[1.0, None]], [[]], [[1.0], [2.0]]])
def test_rejects_invalid_schedules(spark, schedules):
    schedules_df = inline_table(
        spark, [("a", weights) for weights in schedules], SCHEDULES_SCHEMA
    )
    with pytest.raises(ValueError, match="one schedule"):
        mixing.plan_mix(inline_table(spark, [(1, "a", "x")], DOCS_SCHEMA), schedules_df)
