"""End-to-end tests of the training jobs, from raw data to a saved model, evaluated on the test set.

Tree-based models use small hyperparameter grids here; the code path is the same for any grid size.
"""

import numpy as np
import pytest
from prepwright.plans.heart import flow
from prepwright.plans.heart.sql import CLEANED_EXAMS_SQL
from prepwright.plans.toy import flow as toy
from prepwright.plans.toy.queries import toy_staged_training
from prepwright.sources.datasets import (
    CENSUS_PEOPLE,
    CREDIT_APPLICATIONS,
    HEART_EXAMS,
    STAT_PAGES,
    TOY_SAMPLES,
)
from tests.helpers import auc, run_sql, to_pandas


def _get_test_rows(rows):
    return rows[rows.split == "test"]


def _auc(rows, score_col="score"):
    return auc(_get_test_rows(rows).label, _get_test_rows(rows)[score_col])


def _accuracy(rows):
    return (_get_test_rows(rows).label == _get_test_rows(rows).prediction).mean()


def _assert_stratified(rows, test_fraction):
    for _, group in rows[rows.split != "unused"].groupby("label"):
        assert len(_get_test_rows(group)) == pytest.approx(
            test_fraction * len(group), abs=0.5
        )


def _assert_covers_exams(rows, data_dir):
    cleaned = run_sql(data_dir, f"FROM ({CLEANED_EXAMS_SQL}) ORDER BY exam_id")
    assert list(zip(rows.exam_id, rows.label)) == [
        (e["exam_id"], e["target"]) for e in cleaned
    ]
    assert (rows.score.isna() == (rows.split == "unused")).all()
    assert (rows.prediction.isna() == rows.score.isna()).all()
    assert _auc(rows) >= 0.7


def _assert_best_is_chosen(results, metric_fn, model_names):
    metrics = {name: metric_fn(results[results.model == name]) for name in model_names}
    assert set(results.model) == set(model_names)
    assert (
        results.chosen == (results.model == max(model_names, key=metrics.get))
    ).all()
    return metrics


def test_branching_flow_resumes_without_retraining(
    spark, sample_dir, tmp_path, reported
):
    def run(broken):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(flow, broken, None)
            source_paths = HEART_EXAMS.path(sample_dir), STAT_PAGES.path(sample_dir)
            return flow.run_branching_flow(spark, *source_paths, str(tmp_path))

    with pytest.raises(TypeError):
        run(broken="highest")
    results = to_pandas(run(broken="tune"))

    for _, rows in results.groupby("model"):
        _assert_covers_exams(rows, sample_dir)
    _assert_stratified(results[results.model == "svm_fe1"], 0.1)
    assert (
        results.groupby(["exam_id", results.model.str[-3:]]).split.nunique() == 1
    ).all()
    model_names = ["svm_fe1", "logistic_fe1", "svm_fe2", "logistic_fe2"]
    assert reported()["Test accuracies"] == _assert_best_is_chosen(
        results, _accuracy, model_names
    )


def test_toy_flow_scores_all_rows_and_selects_best_model(spark, sample_dir):
    results = to_pandas(toy_staged_training(spark, sample_dir))
    assert results.score.notna().all() and results.prediction.isin([0, 1]).all()
    assert ((results.split == "unused") == ~results.label.isin([0, 1])).all()
    assert (
        min(_assert_best_is_chosen(results, _accuracy, ["svm", "logistic"]).values())
        >= 0.68
    )


def test_toy_flow_models_converge(spark, sample_dir):
    samples = toy.add_new_feature(TOY_SAMPLES.table(spark, sample_dir))
    assert all(
        toy.fit(family, samples).converged for family in toy.CANDIDATE_MODELS.values()
    )
