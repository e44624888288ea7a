"""Tests for how training and hyperparameter search partition work for large datasets or models."""

import threading
import tracemalloc
import uuid
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql.functions import col, udf

from prepwright.models import training
from prepwright.models.linear import Logistic
from prepwright.models.training import TrainingRows
from prepwright.session import run_with_prefetch
from prepwright.sources.datasets import HEART_EXAMS
from tests.helpers import auc, to_pandas

FEATURE_COLUMNS = ["x", "y"]


@pytest.fixture
def points(spark):
    """Return points in two folds, with a binary label that is a noisy function of x."""
    return spark.range(600, numPartitions=2).selectExpr(
        "id",
        "hash(id, 1) / 1e9 AS x",
        "hash(id, 2) / 1e9 AS y",
        "int(hash(id, 1) / 1e9 + hash(id, 3) / 2e9 > 0) AS label",
        "int(id % 2) AS fold",
    )


def _with_evaluation_counter(df, column, counter):
    """Wrap ``column`` in an identity UDF that increments ``counter`` on each evaluation."""

    @udf(df.schema[column].dataType)
    def count_evaluation(value):
        counter.add(1)
        return value

    return df.withColumn(column, count_evaluation(column))


@contextmanager
def _capture_stage_task_counts(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = [
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    ]
    task_counts += [stage.numTasks for stage in stages if stage]


def test_validation_fold_partitions_depend_on_row_count_not_file_count(
    points, monkeypatch
):
    monkeypatch.setattr(training, "TASK_ROWS", 150)
    fold = TrainingRows.of(
        points.repartition(12), "id", FEATURE_COLUMNS, max_rows=100
    ).held_out(1)
    assert fold.rdd.getNumPartitions() == 2
    assert to_pandas(fold).row_id.tolist() == list(range(1, 600, 2))


@pytest.mark.parametrize(("task_rows", "expected"), [(600, 5), (100, 6)])
def test_linear_fit_coalesces_partitions_into_fewer_tasks(
    spark, points, monkeypatch, task_rows, expected
):
    baseline_model = Logistic().fit(
        TrainingRows.of(points, "id", FEATURE_COLUMNS), {"c": 1.0}
    )
    monkeypatch.setattr(training, "PARTITION_ROWS", 20)
    monkeypatch.setattr(training, "TASK_ROWS", task_rows)
    training_rows = TrainingRows.of(points, "id", FEATURE_COLUMNS)
    with _capture_stage_task_counts(spark) as task_counts:
        model = Logistic().fit(training_rows, {"c": 1.0})
    assert (training_rows.partitions, max(task_counts)) == (30, expected)
    assert model.weights == pytest.approx(baseline_model.weights)


def test_prefetch_preserves_order_and_respects_concurrency_limit(spark):
    numbers = iter(range(5))
    results = run_with_prefetch(spark, (lambda n=n: n for n in numbers), at_once=2)
    assert (next(results), next(numbers)) == (0, 2)
    assert list(results) == [1, 3, 4]


def _assert_exact_auc(search):
    predictions = to_pandas(search.predictions).drop_duplicates()
    for (grid_point, fold), rows in predictions.groupby(["point", "fold"]):
        expected = auc(rows.label, rows.score)
        assert search.candidates[grid_point].fold_scores[fold] == pytest.approx(
            expected, abs=1e-12
        )


def test_checkpointed_training_rows_do_not_duplicate_features(points, monkeypatch):
    saved_columns = []
    checkpoint = training.checkpoint
    monkeypatch.setattr(
        training,
        "checkpoint",
        lambda df: saved_columns.append(df.columns) or checkpoint(df),
    )
    flags = {f"flag {n}": col("id") % 12 == n for n in range(12)}
    flagged_df = points.withColumns(flags)
    features = [*FEATURE_COLUMNS, *flags]
    fold = to_pandas(TrainingRows.of(flagged_df, "id", features).held_out(1))
    assert saved_columns == [["row_id", "features", "label", "weight", "fold"]]
    assert fold[features].equals(
        to_pandas(flagged_df.filter("fold = 1"))[features].astype(float)
    )


@pytest.mark.parametrize(("most_rows", "expected"), [(600, 12), (40, 15)])
def test_task_count_is_capped_at_default_parallelism_unless_row_limit_exceeded(
    spark, points, monkeypatch, most_rows, expected
):
    baseline_model = Logistic().fit(
        TrainingRows.of(points, "id", FEATURE_COLUMNS), {"c": 1.0}
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    monkeypatch.setattr(training, "PARTITION_ROWS", 20)
    monkeypatch.setattr(training, "TASK_ROWS", 20)
    monkeypatch.setattr(training, "MAX_PARTITION_ROWS", most_rows)
    training_rows = TrainingRows.of(points, "id", FEATURE_COLUMNS)
    with _capture_stage_task_counts(spark) as task_counts:
        model = Logistic().fit(training_rows, {"c": 1.0})
    assert (training_rows.partitions, max(task_counts)) == (30, expected)
    assert model.weights == pytest.approx(baseline_model.weights)
