"""Two-branch flow comparing expected maximum heart rate and excess blood pressure as features.

Each branch writes its cleaned and feature tables and tunes two linear models. The best of the four
models is selected by test accuracy. Every step is persisted, so an interrupted run can resume.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession

from prepwright import report
from prepwright.models.comparison import (
    held_out_accuracy,
    highest,
    mark_chosen,
    predict_each,
    training_part,
)
from prepwright.models.linear import (
    C_GRID,
    L2_GRID,
    LinearModelFamily,
    LinearModel,
    LinearSvm,
    Logistic,
)
from prepwright.models.training import has_features, has_label
from prepwright.models.tuning import Metric, tune
from prepwright.operators.splits import random_split, stratified_split
from prepwright.plans.heart.cleaning import FEATURE_COLUMNS, ID_COLUMN
from prepwright.plans.heart.features import (
    TEST_SHARE,
    blood_pressure_excess,
    cleaned_with_smoking,
    max_heart_rate,
)
from prepwright.plans.heart.smoking import SMOKING_COLUMNS
from prepwright.session import run_concurrently
from prepwright.sinks.stages import StageRunner, staged_run


@dataclass(frozen=True)
class Branch:
    """Branch configuration: derived feature, split strategy, model families and tuning metric."""

    name: str
    feature: Callable[[], Column]
    split: Callable[..., DataFrame]
    families: dict[str, LinearModelFamily]
    metric: Metric


BRANCHES = (
    Branch(
        name="fe1",
        feature=max_heart_rate,
        split=partial(stratified_split, label="label"),
        families={"svm_fe1": LinearSvm(c=C_GRID), "logistic_fe1": Logistic(c=C_GRID)},
        metric="accuracy",
    ),
    Branch(
        name="fe2",
        feature=blood_pressure_excess,
        split=random_split,
        families={
            "svm_fe2": LinearSvm(l2=L2_GRID),
            "logistic_fe2": Logistic(l2=L2_GRID),
        },
        metric="auc",
    ),
)


def run_branching_flow(
    spark: SparkSession, source: str, pages: str, folder: str
) -> DataFrame:
    """Run both feature branches and flag the most accurate of their four models."""
    with staged_run(spark, folder, "heart branches", [source, pages]) as stages:
        exams = cleaned_with_smoking(stages, source, pages)
        tasks = [partial(_run_branch, stages, exams, branch) for branch in BRANCHES]
        prediction_dfs, branch_accuracies = zip(*run_concurrently(spark, tasks))
        accuracies = {
            name: accuracy
            for branch in branch_accuracies
            for name, accuracy in branch.items()
        }
        best_model_name = stages.step("merge", lambda: highest(accuracies))
    report.log_value("Test accuracies", accuracies)
    report.log_value(
        "Best model",
        {"model": best_model_name, "accuracy": accuracies.get(best_model_name)},
    )
    return mark_chosen(reduce(DataFrame.unionByName, prediction_dfs), best_model_name)


def _run_branch(
    stages: StageRunner, exams: DataFrame, branch: Branch
) -> tuple[DataFrame, dict[str, float | None]]:
    """Train the branch's models and return their predictions and test accuracies."""
    cleaned_df = stages.table(f"cleaned_{branch.name}", lambda: exams)
    enriched_df = cleaned_df.withColumnRenamed("target", "label").select(
        "*", branch.feature()
    )
    feature_columns = [*FEATURE_COLUMNS, *SMOKING_COLUMNS, enriched_df.columns[-1]]
    is_usable = has_features(feature_columns) & has_label()
    features_df = stages.table(
        f"features_{branch.name}",
        lambda: branch.split(
            enriched_df, ID_COLUMN, test_share=TEST_SHARE, usable=is_usable
        ),
    )
    get_training_rows = cache(
        lambda: training_part(features_df, ID_COLUMN, feature_columns, as_columns=True)
    )

    def train(family: LinearModelFamily) -> dict:
        model, _ = tune(get_training_rows(), family, branch.metric)
        return {
            "model": asdict(model),
            "accuracy": held_out_accuracy(model.apply(features_df)),
        }

    training_results = {
        name: stages.step(f"train_{name}", partial(train, family))
        for name, family in branch.families.items()
    }
    models = {
        name: LinearModel(**result["model"])
        for name, result in training_results.items()
    }
    accuracies = {name: result["accuracy"] for name, result in training_results.items()}
    return predict_each(features_df, ID_COLUMN, models, score_unused=False), accuracies
