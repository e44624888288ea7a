"""Helpers for reading tables without Spark, writing test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def read_table_rows(data_dir, dataset):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(dataset.path(str(data_dir))).to_pylist()


def add_rows(data_dir, dataset, rows, files=1):
    """Append ``rows`` to a table as new Parquet files. Missing fields are written as null."""
    table_dir = Path(dataset.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in dataset.types.items()}
    )
    for part in range(files):
        name = f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows[part::files], schema), table_dir / name
        )
    return str(table_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_rows(df):
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def to_pandas(df):
    """Convert a Spark DataFrame to pandas, sorted by its first column."""
    pandas_df = df.toArrow().to_pandas()
    return pandas_df.sort_values(df.columns[0], kind="stable", ignore_index=True)


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order and float rounding. Null and NaN are distinct."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def _row_sort_key(row):
    """Build a sort key with non-float fields first, so rounding cannot reorder keyed rows."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(None if isinstance(value, float) else value) for value in values
    ]
    return exact_values, [
        f"{value + 0:.6g}" for value in values if isinstance(value, float)
    ]


def auc(labels, scores):
    """Compute the area under the ROC curve using the rank-sum formula."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank()[is_positive]
    n_pos = is_positive.sum()
    return (ranks.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (~is_positive).sum())


def reference_logistic_probabilities(features, labels, c, test_features):
    """Fit L2 logistic regression by Newton's method; return probabilities for ``test_features``."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            c * design.T @ (probabilities - np.asarray(labels)) + penalty @ weights
        )
        hessian = (
            c * (design.T * probabilities * (1 - probabilities)) @ design + penalty
        )
        weights -= np.linalg.solve(hessian, gradient)
    return 1 / (1 + np.exp(-np.asarray(test_features) @ weights[:-1] - weights[-1]))


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
