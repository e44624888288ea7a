"""Select the best grid point and the best model for each training run."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from prepwright import report
from prepwright.operators.dedupe import keep_last
from prepwright.operators.metrics import accuracy, select_best_per_group
from prepwright.sinks.exports import export_parquet
from prepwright.sources.datasets import TASK_METRICS
from prepwright.sources.files import require_disjoint_paths
from prepwright.sources.readers import read_rows

GRID_POINT_KEYS = ["run_id", "model", "params"]
# Models in the branching heart flow, in tie-breaking order.
FLOW_MODELS = ("svm_fe1", "logistic_fe1", "svm_fe2", "logistic_fe2")


def summarize_grid_search(predictions_df: DataFrame, id_column: str) -> DataFrame:
    """Compute mean fold accuracy per grid point and flag the best per model and per run.

    Means are compared at nine decimal places so floating-point summation order cannot break a tie.
    """
    fold_accuracy_df = accuracy(
        predictions_df.filter(col("fold").isNotNull()),
        [*GRID_POINT_KEYS, "fold"],
        id_column,
    )
    grid_points_df = fold_accuracy_df.groupBy(*GRID_POINT_KEYS).agg(
        count("*").cast("int").alias("n_folds"), avg("accuracy").alias("mean_accuracy")
    )
    sort_key = struct(-F.round("mean_accuracy", 9), "model", "params")
    return grid_points_df.withColumn(
        "best_of_run", sort_key == F.min(sort_key).over(Window.partitionBy("run_id"))
    ).select(
        *grid_points_df.columns,
        (sort_key == F.min(sort_key).over(Window.partitionBy("run_id", "model"))).alias(
            "best_of_model"
        ),
        "best_of_run",
    )


def store_best_models(
    spark: SparkSession, source: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Write the best model for each flow run, based on the accuracies its training tasks reported.

    A retried task's latest message supersedes earlier ones, even if its value is missing. Best
    models are written to ``output/winners``, and runs without one to ``output/undecided``.
    """
    require_disjoint_paths(spark, output, source)
    messages_df = read_rows(spark, source, TASK_METRICS)
    accuracies_df = messages_df.filter(col("metric") == "accuracy").drop("metric")
    latest_df = keep_last(
        accuracies_df, ["flow_run_id", "model"], ["reported_at", "message_id"]
    )
    best_models_df = select_best_per_group(
        latest_df, ["flow_run_id"], "model", "value", preference=FLOW_MODELS
    ).select(
        "flow_run_id",
        col("model").alias("best_model"),
        col("value").alias("best_accuracy"),
        col("n_candidates").cast("int").alias("n_models"),
    )
    exported_df = export_parquet(best_models_df, f"{output}/winners", overwrite)
    unmatched_runs_df = (
        messages_df.select("flow_run_id")
        .distinct()
        .join(exported_df, "flow_run_id", "left_anti")
    )
    unmatched_runs_df = export_parquet(
        unmatched_runs_df, f"{output}/undecided", overwrite
    )
    report.table(
        "Runs without a valid accuracy", unmatched_runs_df.orderBy("flow_run_id")
    )
    return exported_df
