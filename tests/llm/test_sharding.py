"""Tests for the Feistel permutation, shard assignment and shard writing."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from prepwright.llm import sharding
from prepwright.llm.sharding import (
    ShardPermutation,
    assign_shards,
    read_permutation,
    write_shards,
)
from prepwright.session import session_settings
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

EDGE_CASE_ROWS = [
    (None, "no id"),
    (5, "five"),
    (5, "five"),
    (5, "other"),
    (-9, None),
    (2**62, ""),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (4, "long " * 200_000),
    *((10 + 3 * n, f"text {n}") for n in range(200)),
]


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(rows):
    permutation = ShardPermutation(rows, 7)
    shard, slot = permutation.locate(np.arange(rows))
    assert sorted(slot * 7 + shard) == list(range(rows))
    assert permutation.row_numbers(shard, slot).tolist() == list(range(rows))


def test_permutation_handles_huge_corpus_and_rejects_out_of_range_rows():
    permutation = ShardPermutation(10**15, 40)
    row_numbers = np.array([0, 12345, 10**15 - 1])
    assert (
        permutation.row_numbers(*permutation.locate(row_numbers)) == row_numbers
    ).all()
    with pytest.raises(ValueError, match="only"):
        permutation.locate(np.array([10**15]))


def test_permutation_decorrelates_adjacent_rows_and_depends_on_seed():
    row_numbers = np.arange(20_000)
    shard, slot = ShardPermutation(20_000, 40).locate(row_numbers)
    assert abs(np.corrcoef(row_numbers, slot)[0, 1]) < 0.03
    assert 0.02 < (shard[1:] == shard[:-1]).mean() < 0.03
    assert (
        ShardPermutation(20_000, 40, seed=1).locate(row_numbers)[0] == shard
    ).mean() < 0.03


def test_edge_case_rows_are_numbered_by_id_regardless_of_row_order(spark):
    sharded_rows = collect_rows(
        assign_shards(with_conflicting_columns(create_documents_df(spark, ROWS)), 6)
    )
    assert_conflicting_columns_preserved(sharded_rows, "shard", "slot")
    sharded_rows.sort(key=lambda row: row["row_number"])
    assert [row["row_number"] for row in sharded_rows] == list(range(len(ROWS)))
    assert [row["doc_id"] for row in sharded_rows] == [
        None,
        *sorted(row[0] for row in ROWS[1:]),
    ]

    reordered_df = with_conflicting_columns(
        create_documents_df(spark, ROWS[::-1]).repartition(3)
    )
    assert_same_rows(assign_shards(reordered_df, 6), sharded_rows)


@pytest.mark.parametrize(("hot_id", "texts"), [(None, 1500), (7, 1500), (7, 1)])
def test_skewed_id_is_spread_across_partitions_with_same_assignments(
    spark, monkeypatch, hot_id, texts
):
    skewed_rows = [(hot_id, f"hot {n % texts}") for n in range(1500)]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, *skewed_rows, *((n, "x") for n in range(1500))]
        )
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_rows = collect_rows(
            assign_shards(docs_df, 6).withColumn("task", spark_partition_id())
        )
    assert (
        max(Counter(row.pop("task") for row in sharded_rows).values())
        < len(sharded_rows) / 4
    )

    monkeypatch.setattr(sharding, "SMALL_RANGE_ROWS", len(sharded_rows))
    assert_same_rows(assign_shards(docs_df, 6), sharded_rows)


def test_contiguous_id_runs_get_same_assignments_without_shuffle(spark, monkeypatch):
    ids = [*range(2**33, 2**33 + 90), -(2**63), *range(-3, 50), 51, 2**63 - 2]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(n, f"text {n}") for n in ids])
    )
    run_based_df = assign_shards(docs_df, 6)
    assert "Exchange" not in get_physical_plan(run_based_df)
    sharded_rows = sorted(collect_rows(run_based_df), key=lambda row: row["row_number"])
    assert [(row["row_number"], row["doc_id"]) for row in sharded_rows] == list(
        enumerate(sorted(ids))
    )

    monkeypatch.setattr(sharding, "MAX_ID_RUNS", 4)
    range_based_df = assign_shards(docs_df, 6)
    assert "Window" in get_physical_plan(range_based_df)
    assert_same_rows(range_based_df, sharded_rows)


@pytest.mark.parametrize("ids", [[1, 2, 2, 3], [1, 1], [None, 1, 2], [1, 2**63 - 1]])
def test_duplicate_null_and_max_ids_get_unique_row_numbers(spark, ids):
    sharded_df = assign_shards(
        create_documents_df(spark, [(n, "text") for n in ids]), 2
    )
    assert sorted(sharded_df.select("row_number", "doc_id").collect()) == list(
        enumerate(ids)
    )


def test_shard_files_contain_all_documents_in_slot_order(spark, tmp_path):
    output_dir = tmp_path / "shards"
    written_rows = collect_rows(
        write_shards(
            create_documents_df(spark, ROWS), str(output_dir), 4, rows_per_file=20
        )
    )
    assert sorted(((r["doc_id"], r["text"]) for r in written_rows), key=repr) == sorted(
        ROWS, key=repr
    )

    permutation = read_permutation(spark, str(output_dir))
    slots = defaultdict(list)
    for path in sorted(output_dir.glob("shard=*/*.parquet")):
        shard, columns = (
            int(path.parent.name.split("=")[1]),
            pq.ParquetFile(path).read().to_pydict(),
        )
        assert len(columns["slot"]) <= 20
        assert (
            permutation.row_numbers(shard, columns["slot"]).tolist()
            == columns["row_number"]
        )
        slots[shard] += columns["slot"]
    assert slots == {shard: list(range(len(ROWS[shard::4]))) for shard in range(4)}


def test_empty_input_returns_no_shards(spark, tmp_path):
    written_df = write_shards(
        create_documents_df(spark, []), str(tmp_path / "shards"), 3
    )
    assert written_df.isEmpty() and {"text", "shard", "slot"} <= set(written_df.columns)
