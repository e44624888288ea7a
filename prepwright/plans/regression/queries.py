"""Regression jobs over the ``regression_points`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from prepwright import report
from prepwright.models.linear import LinearModel
from prepwright.models.regression import fit_least_squares, regression_metrics
from prepwright.models.training import has_features
from prepwright.operators.columns import as_doubles
from prepwright.sources.datasets import REGRESSION_POINTS

FEATURE_COLUMNS = ["feature1", "feature2"]
NUMERIC_COLUMNS = [*FEATURE_COLUMNS, "label"]
TEST_FRACTION = 0.2


def _prediction_column(model: LinearModel | None) -> Column:
    return (model.margin() if model else lit(None).cast("double")).alias("prediction")


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on all complete rows and return its coefficients and metrics."""
    points_df = REGRESSION_POINTS.table(spark, data_dir).dropna(subset=NUMERIC_COLUMNS)
    model = fit_least_squares(points_df, FEATURE_COLUMNS)
    terms = {"intercept": model and model.intercept}
    terms |= {f"coef_{name}": model and model.weights[name] for name in FEATURE_COLUMNS}
    coefficients = [
        lit(value).cast("double").alias(name) for name, value in terms.items()
    ]
    metrics_df = regression_metrics(
        points_df.select("label", _prediction_column(model))
    )
    return metrics_df.select("n", *coefficients, "rmse", "r2")
