"""Evaluation jobs over the ``model_predictions`` and ``task_metrics`` tables in a data directory.

The prediction log contains duplicate rows; every job counts each prediction only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepwright.operators import metrics
from prepwright.plans.evaluation.winners import (
    GRID_POINT_KEYS,
    summarize_grid_search,
    store_best_models,
)
from prepwright.sources.datasets import MODEL_PREDICTIONS, TASK_METRICS
from prepwright.workspace import new_scratch_path

ID_COLUMN = "prediction_id"


def prediction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and model."""
    predictions_df = MODEL_PREDICTIONS.table(spark, data_dir)
    return metrics.confusion_matrix(predictions_df, ["run_id", "model"], ID_COLUMN)


def prediction_accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 per grid point on the test set (rows with a null fold)."""
    test_df = MODEL_PREDICTIONS.table(spark, data_dir).filter(col("fold").isNull())
    return metrics.accuracy_and_f1(test_df, GRID_POINT_KEYS, ID_COLUMN)


def prediction_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, plus accuracy and averages."""
    return metrics.classification_report(
        MODEL_PREDICTIONS.table(spark, data_dir), ["model"], ID_COLUMN
    )


def prediction_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return metrics.roc_auc(
        MODEL_PREDICTIONS.table(spark, data_dir), ["model"], ID_COLUMN
    )


def prediction_approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each grid point's ROC AUC to within 0.005, without sorting the scores."""
    predictions_df = MODEL_PREDICTIONS.table(spark, data_dir)
    return metrics.estimated_roc_auc(predictions_df, ["model", "params"], ID_COLUMN)


def cv_grid_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean fold accuracy per grid point and flag the best per model and per run."""
    return summarize_grid_search(MODEL_PREDICTIONS.table(spark, data_dir), ID_COLUMN)


def run_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest reported accuracy in each flow run."""
    return store_best_models(
        spark, TASK_METRICS.path(data_dir), new_scratch_path(spark, "winners")
    )
