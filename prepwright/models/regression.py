"""Least-squares regression from a single aggregation of column means and covariances."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
)

from prepwright.models.linear import LinearModel

# Singular values below this fraction of the largest indicate collinearity and are treated as zero.
COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(df: DataFrame, features: Sequence[str]) -> LinearModel | None:
    """Regress ``label`` on ``features``, or return ``None`` if the input is empty.

    Rows must have no missing values. The model's ``margin`` is its prediction. For collinear
    features, the solution with the minimum-norm standardised weights is used. A constant feature
    gets weight 0.
    """
    columns = [*features, "label"]
    cov_exprs = [array(*[covar_pop(a, b) for b in columns]) for a in features]
    row_count, means, cov_matrix = df.agg(
        count("*"), array(*map(avg, columns)), array(*cov_exprs)
    ).first()
    if not row_count:
        return None
    cov_xx = np.array(cov_matrix)[:, :-1]
    cov_xy = np.array(cov_matrix)[:, -1]
    stddev = np.sqrt(np.diag(cov_xx))
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    correlations = cov_xx * np.outer(scale, scale)
    weights = (
        scale
        * np.linalg.lstsq(correlations, scale * cov_xy, rcond=COLLINEARITY_TOLERANCE)[0]
    )
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(dict(zip(features, weights.tolist())), intercept)


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n``, ``rmse`` and ``r2`` (null if ``label`` is constant)."""
    mse = avg((col("label") - col("prediction")) ** 2)
    return predictions.agg(
        count("*").alias("n"),
        sqrt(mse).alias("rmse"),
        (1 - try_divide(mse, var_pop("label"))).alias("r2"),
    )
