"""Tests for random and stratified splits, row generation, and balanced sharding."""

import math

import pytest
from prepwright.plans.census.queries import census_even_shards
from prepwright.plans.text.queries import text_partition_sizes
from prepwright.plans.toy.queries import toy_rows_generate
from prepwright.sinks.exports import export_shards
from prepwright.sources import datasets
from tests.helpers import add_rows, collect_rows, read_table_rows, to_pandas


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (toy_rows_generate, datasets.TOY_SAMPLES),
    ],
)
def test_random_values_do_not_depend_on_other_rows(
    spark, small_dir, tmp_path, query, dataset
):
    add_rows(tmp_path, dataset, read_table_rows(small_dir, dataset)[::-3], files=4)
    all_rows = collect_rows(query(spark, small_dir))
    assert all(row in all_rows for row in collect_rows(query(spark, str(tmp_path))))


def test_generated_rows_are_uniform_and_independent(spark, sample_dir):
    samples = to_pandas(toy_rows_generate(spark, sample_dir)).set_index("sample_id")
    sqrt_n = math.sqrt(len(samples))
    assert set(samples.feature1) == set(samples.feature2) == set(range(101))
    assert set(samples.label) == {0, 1}
    assert ((samples.mean() - [50, 50, 0.5]).abs() < 5 * samples.std() / sqrt_n).all()
    assert (samples.corr().abs() > 5 / sqrt_n).sum().sum() == 3


def test_large_shard_is_written_by_multiple_tasks(spark, tmp_path):
    shards = export_shards(
        spark.range(800), str(tmp_path / "out"), 4, rows_per_file=100
    )
    assert len(list(tmp_path.glob("out/shard=3/*.parquet"))) == 2
    assert to_pandas(shards).shard.value_counts().between(185, 215).all()
