"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from prepwright.operators.metrics import estimated_roc_auc
from prepwright.plans.cars.queries import car_dedupe_size_estimate
from prepwright.plans.credit.columns import DAY_COUNT_COLUMNS, NUMERIC_COLUMNS
from prepwright.plans.credit.queries import (
    credit_approx_fill_and_cap,
    credit_approx_quartiles,
)
from prepwright.plans.evaluation.queries import prediction_approx_auc
from prepwright.plans.text.queries import word_heavy_hitters
from prepwright.session import session_settings
from prepwright.sources.datasets import CAR_LISTINGS, CREDIT_APPLICATIONS, TEXT_LINES
from prepwright.sources.inline import inline_table
from tests.helpers import add_rows, auc, collect_rows, read_table_rows, to_pandas


def _assert_near_quartiles(values, estimates):
    rank_tolerance = 0.001 * len(values) + 1
    for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
        assert pd.isna(estimates[name]) == values.empty
        assert (values < estimates[name]).sum() <= quantile * len(
            values
        ) + rank_tolerance
        assert (values <= estimates[name]).sum() >= quantile * len(
            values
        ) - rank_tolerance


def _read_numeric_columns(data_dir):
    applications_pdf = pd.DataFrame(read_table_rows(data_dir, CREDIT_APPLICATIONS))
    return applications_pdf.sort_values("application_id")[NUMERIC_COLUMNS].astype(float)


def test_falls_back_to_exact_auc_for_tightly_clustered_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 2000)
    margins = labels + rng.normal(size=2000)
    model_scores = {"wide": margins, "crowded": 1000 + 1e-9 * margins}
    rows = [
        (name, i, labels[i], scores[i])
        for name, scores in model_scores.items()
        for i in range(2000)
    ]
    predictions_df = inline_table(
        spark, rows, "model string, id bigint, label int, score double"
    )
    actual = {
        row["model"]: row["auc"]
        for row in collect_rows(estimated_roc_auc(predictions_df, ["model"], "id"))
    }
    assert actual["wide"] == pytest.approx(auc(labels, margins), abs=0.005)
    assert actual["crowded"] == pytest.approx(
        auc(labels, model_scores["crowded"]), abs=1e-12
    )


def _assert_heavy_hitters(spark, data_dir):
    counts = Counter(
        w
        for row in read_table_rows(data_dir, TEXT_LINES)
        for w in row["line"].split(" ")
    )
    total = counts.total()
    actual = {
        row["word"]: row
        for row in collect_rows(word_heavy_hitters(spark, str(data_dir)))
    }
    assert {word for word, n in counts.items() if n * 1000 >= total} <= actual.keys()
    for word, row in actual.items():
        assert counts[word] >= 0.0008 * total
        assert abs(row["n_estimate"] - counts[word]) <= 0.0002 * total
        assert row["total_words"] == total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    lines = [
        f"the r{i} s{i} t{i} w{i % 200 if i % 2 else i % 260}" for i in range(80_000)
    ]
    add_rows(tmp_path, TEXT_LINES, [{"line": line} for line in lines], files=3)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        _assert_heavy_hitters(spark, tmp_path)


def test_empty_input_returns_no_heavy_hitters(spark, tmp_path):
    add_rows(tmp_path, TEXT_LINES, [])
    assert word_heavy_hitters(spark, str(tmp_path)).isEmpty()
