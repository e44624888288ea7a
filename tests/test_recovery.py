"""Tests for stage retries, resuming interrupted runs, and merge atomicity."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from prepwright.plans.cars.listings import merge_new_listings
from prepwright.plans.cars.queries import car_price_repair_by_model
from prepwright.plans.cars.sql import MERGED_LISTINGS
from prepwright.plans.credit.profiles import update_running_profile
from prepwright.plans.credit.sql import RUNNING_PROFILE_SQL
from prepwright.plans.evaluation.queries import prediction_roc_auc
from prepwright.plans.toy import flow
from prepwright.plans.toy.sql import FEATURED_SAMPLES_SQL
from prepwright.sinks.merged import MergedTable
from prepwright.sinks.stages import staged_run
from prepwright.sources.datasets import CAR_LISTINGS, CREDIT_APPLICATIONS, TOY_SAMPLES
from prepwright.workspace import freeing_working_files, release, materialize
from tests.helpers import add_rows, assert_same_rows, run_sql


def _fail(*_):
    raise RuntimeError("stopped for the test")


def test_failed_step_is_retried_once(spark, tmp_path):
    attempts = iter([_fail, lambda: "done", _fail, _fail, lambda: "too late"])
    with staged_run(spark, str(tmp_path), "flow", []) as stages:
        assert stages.step("first", lambda: next(attempts)()) == "done"
        with pytest.raises(RuntimeError):
            stages.step("second", lambda: next(attempts)())


def test_interrupted_run_restarts_when_input_changes(spark, tmp_path):
    source, processed = tmp_path / "input.txt", []
    for content in ("one", None, "another"):
        if content:
            source.write_text(content)
        with pytest.raises(RuntimeError):
            with staged_run(
                spark, str(tmp_path / "run"), "flow", [str(source)]
            ) as stages:
                stages.step("read", lambda: processed.append(source.read_text()))
                _fail()
    assert processed == ["one", "another"]


def test_stages_resume_after_failure_and_are_overwritten_on_rerun(
    spark, small_dir, tmp_path
):
    def run():
        return flow.build_feature_stages(
            spark, TOY_SAMPLES.path(small_dir), str(tmp_path)
        )

    def list_cleaned_files():
        return set(tmp_path.glob("cleaned/*.csv"))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(flow, "add_new_feature", _fail)
        run()
    first_run_files = list_cleaned_files()
    assert_same_rows(run(), run_sql(small_dir, FEATURED_SAMPLES_SQL))
    assert first_run_files and list_cleaned_files() == first_run_files
    assert_same_rows(run(), run_sql(small_dir, FEATURED_SAMPLES_SQL))
    assert list_cleaned_files().isdisjoint(first_run_files)
    assert all(
        file.read_text().startswith("sample_id,feature1,")
        for file in list_cleaned_files()
    )


parametrize_monthly_jobs = pytest.mark.parametrize(
    ("job", "dataset", "time", "expected"),
    [
        (merge_new_listings, CAR_LISTINGS, "received_at", MERGED_LISTINGS),
        (
            update_running_profile,
            CREDIT_APPLICATIONS,
            "applied_at",
            RUNNING_PROFILE_SQL,
        ),
    ],
    ids=["listings", "profile"],
)


def test_merge_rejects_rows_missing_key_or_timestamp(spark, tmp_path):
    (tmp_path / "a.csv").write_text("applied_at,target\n2025-01-01 10:00:00,1\n")
    with pytest.raises(ValueError, match="needs the column application_id"):
        update_running_profile(spark, str(tmp_path / "a.csv"), str(tmp_path / "table"))
    no_timestamp_path = add_rows(
        tmp_path / "in", CREDIT_APPLICATIONS, [{"application_id": 1}]
    )
    with pytest.raises(
        PySparkException, match="needs its application_id and its applied_at"
    ):
        update_running_profile(spark, no_timestamp_path, str(tmp_path / "table"))


def test_cleanup_deletes_only_working_files_of_current_job(spark, small_dir):
    def all_exist(files):
        return all(os.path.exists(path.removeprefix("file:")) for path in files)

    source_df = TOY_SAMPLES.table(spark, small_dir)
    existing_df = materialize(spark.range(1))
    with freeing_working_files(spark):
        first_df = materialize(spark.range(1))
        second_df = materialize(spark.range(1))
        for df in (first_df, source_df, existing_df.select("id")):
            release(df)
        assert not all_exist(first_df.inputFiles()) and all_exist(
            second_df.inputFiles()
        )
    assert not all_exist(second_df.inputFiles())
    assert all_exist(source_df.inputFiles() + existing_df.inputFiles())


def _make_counts_table(spark, table_dir, **options):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return MergedTable(
        spark, str(table_dir), "id bigint, n bigint", sum_counts, **options
    )


def _make_ones_df(spark, num_rows):
    return spark.range(num_rows).withColumn("n", lit(1).cast("bigint"))


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    _make_counts_table(spark, tmp_path).merge(_make_ones_df(spark, 2), 0)
    failing_df = _make_ones_df(spark, 3).withColumn(
        "n", raise_error("stopped for the test").cast("bigint")
    )
    with pytest.raises(PySparkException):
        _make_counts_table(spark, tmp_path).merge(failing_df, 1)

    table = _make_counts_table(spark, tmp_path)
    assert table.last_batch == 0 and dict(table.read().collect()) == {0: 1, 1: 1}
    for _ in range(2):
        table.merge(_make_ones_df(spark, 3), 1)
    assert dict(table.read().collect()) == {0: 2, 1: 2, 2: 1}


def test_large_table_is_compacted_only_after_change_threshold(spark, tmp_path):
    table = _make_counts_table(spark, tmp_path, small_table_bytes=0)
    part_counts = []
    for batch_id, num_rows in enumerate([50_000, 2, 1, 30_000]):
        table.merge(_make_ones_df(spark, num_rows), batch_id)
        part_counts.append(
            len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()})
        )
        assert table.read().filter("id = 0").first().n == batch_id + 1
    table.merge(_make_ones_df(spark, 1), 4)
    assert part_counts == [1, 2, 3, 4]
    assert all("/0000000004_" in path for path in table.read().inputFiles())
    assert table.read().count() == 50_000


def test_repeated_merges_retain_only_recent_and_previous_run_parts(spark, tmp_path):
    _make_counts_table(spark, tmp_path).merge(_make_ones_df(spark, 1), 0)
    table = _make_counts_table(spark, tmp_path)
    for batch_id in range(1, 51):
        previous_df = table.read()
        table.merge(_make_ones_df(spark, 1), batch_id)
    assert (
        previous_df.first().n,
        _make_counts_table(spark, tmp_path).read().first().n,
    ) == (50, 51)
    for pattern in ("0*", "_merged/0*"):
        assert sorted(int(path.name[:10]) for path in tmp_path.glob(pattern)) == [
            0,
            49,
            50,
        ]
