"""Tests that code paths for large or skewed data preserve results and keep plans distributed."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from prepwright.operators import groups, joins, quantiles, ranking
from prepwright.operators.dedupe import count_distinct_ids, deduplicate_within_batches
from prepwright.operators.metrics import roc_auc
from prepwright.plans.cars import queries as cars
from prepwright.plans.evaluation import queries as evaluation
from prepwright.session import session_settings
from prepwright.sources.inline import inline_table
from tests.helpers import (
    assert_same_rows,
    auc,
    get_physical_plan,
    collect_rows,
    to_pandas,
)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data paths: disable broadcasts, single-task ranking and partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "SALTED_KEYS", 3)
    monkeypatch.setattr(groups, "SMALL_GROUP_ROWS", 15)
    monkeypatch.setattr(ranking, "ROWS_PER_WINDOW", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", ["hot", None])
def test_hot_key_is_distributed_evenly_across_partitions(spark, hot_key):
    join_key = when(col("id") % 2 == 0, hot_key).otherwise(col("id").cast("string"))
    df = spark.range(8000).withColumn("key", join_key)
    aggregates_df = df.groupBy("key").agg(
        count("*").alias("group_rows"), F.min("id").alias("first")
    )
    joined_df = joins.GroupLookup.of(aggregates_df, "key").attach(df, "key", "id")
    result_pdf = to_pandas(joined_df.withColumn("task", spark_partition_id()))
    assert result_pdf["first"].tolist() == [i if i % 2 else 0 for i in range(8000)]
    assert result_pdf.task.value_counts().max() < 1.3 * 8000 / 8


@pytest.mark.usefixtures("as_if_large")
def test_roc_auc_with_tied_scores_spanning_multiple_ranges(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 3000)
    scores = np.where(rng.random(3000) < 0.5, 0.25, rng.normal(labels).round(1))
    rows = [(i, labels[i], scores[i]) for i in [*range(3000), *range(500)]]
    result_df = roc_auc(
        inline_table(spark, rows, "id bigint, label int, score double"), [], "id"
    )
    assert result_df.first().auc == pytest.approx(auc(labels, scores), abs=1e-12)


@pytest.mark.usefixtures("as_if_large")
def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000).withColumn("order", (col("id") * 7919) % 1000)
    numbered_pdf = to_pandas(ranking.add_global_row_numbers(df, ["order"], "position"))
    assert (numbered_pdf.position == numbered_pdf.order + 1).all()


@pytest.mark.parametrize("limit", [3, 1200])
def test_first_rows_with_skewed_group_and_sparse_ids(spark, limit):
    file_col = nullif(col("id") % 7 * (col("id") % 2), lit(0)).alias("file")
    df = spark.range(4000).select(xxhash64("id").alias("id"), file_col)
    result_df = ranking.first_rows(df, limit, by=["file"], row_id="id")
    assert re.search(
        r"WindowGroupLimit .* Partial|_slice", get_physical_plan(result_df)
    )

    input_pdf = to_pandas(df)
    ids_by_file = input_pdf.groupby("file", dropna=False).id
    expected_pdf = input_pdf.assign(
        position=ids_by_file.cumcount() + 1, group_rows=ids_by_file.transform("size")
    )
    np.testing.assert_array_equal(
        to_pandas(result_df), expected_pdf[expected_pdf.position <= limit]
    )


def test_count_distinct_ids_buckets_adjacent_ids(spark):
    ids = [*range(-64, 128), *range(70), 2**63 - 1, -(2**63)]
    df = inline_table(spark, [(i, "same") for i in ids], "id bigint, kind string")
    assert sorted(to_pandas(count_distinct_ids(df, "id", ["kind"])).n) == [
        1,
        1,
        64,
        64,
        64,
    ]


@pytest.mark.parametrize("size", [1, 2, 5, 1003])
def test_quartiles_before_and_after_imputation_and_capping(spark, size):
    rng = np.random.default_rng(size)
    columns = {
        "crowded": 1e9 + rng.random(size),
        "vast": rng.normal(size=size) * 10.0 ** rng.integers(-300, 300, size),
        "tiny": rng.integers(-9, 9, size) * 5e-324,
        "steps": rng.integers(-2, 3, size) * 1.0,
    }
    for column_index, values in enumerate(columns.values()):
        values[1:][rng.random(size - 1) < column_index * 0.25] = np.nan
    df = inline_table(
        spark, zip(*columns.values()), ", ".join(f"{n} double" for n in columns)
    )

    for name, ranked in quantiles.rank_columns(
        df, list(columns), fillable=columns
    ).items():
        variants = [
            (ranked, columns[name]),
            (ranked.capped(-1, 0.5), columns[name].clip(-1, 0.5)),
        ]
        for fill_value in (-1e300, 0.0, ranked.quartiles().median, 1e300):
            variants.append(
                (
                    ranked.filled(fill_value),
                    np.nan_to_num(columns[name], nan=fill_value),
                )
            )
        for actual, values in variants:
            expected = np.nanquantile(values, [0.25, 0.5, 0.75])
            np.testing.assert_allclose(
                actual.quartiles(), expected, rtol=1e-14, atol=5e-324
            )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(cars.car_sources_compare(spark, small_dir))
    assert "In(source_format, [csv,json])" in plan
    assert "remarks" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        cars.car_column_modes,
        cars.car_sources_compare,
        evaluation.cv_grid_winners,
        evaluation.prediction_confusion_matrix,
        evaluation.prediction_roc_auc,
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "HashAggregate" in plan[plan.rindex("Exchange") :]


def test_deduplicates_within_batches_without_shuffle(spark):
    deduped_df = deduplicate_within_batches(
        spark.range(0, 9000, 1, 3).select((col("id") % 2).alias("id"))
    )
    assert to_pandas(deduped_df).id.tolist() == [0, 0, 0, 1, 1, 1]
    assert "Exchange" not in get_physical_plan(deduped_df)


def test_join_group_aggregates_uses_aqe_skew_join(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS v"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, settings):
        joined_df = joins.join_group_aggregates(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000 and "skew=true" in get_physical_plan(
            joined_df
        )


def test_full_outer_join_matches_with_and_without_broadcast(spark, monkeypatch):
    df = spark.range(3)
    lookup_df = spark.range(2, 5).toDF("key")
    broadcast_rows = collect_rows(
        joins.full_outer_join_lookup(df, lookup_df, "id", "key")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    shuffled_df = joins.full_outer_join_lookup(df, lookup_df, "id", "key")
    assert (
        "Broadcast" not in get_physical_plan(shuffled_df) and len(broadcast_rows) == 5
    )
    assert_same_rows(shuffled_df, broadcast_rows)
