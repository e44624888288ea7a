"""Queries that run the toy pipeline on the ``toy_samples`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from prepwright.plans.toy import flow
from prepwright.sinks.exports import export_csv
from prepwright.sources.datasets import TOY_SAMPLES
from prepwright.workspace import new_scratch_path


def toy_rows_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seeded random features and a label per sample ID and write them as the raw stage."""
    samples_df = flow.draw_samples(TOY_SAMPLES.table(spark, data_dir))
    return export_csv(samples_df, f"{new_scratch_path(spark, 'toy')}/raw")


def toy_feature_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature stage: mean-imputed numeric columns plus the derived feature."""
    return flow.build_feature_stages(
        spark, TOY_SAMPLES.path(data_dir), new_scratch_path(spark, "toy")
    )


def toy_staged_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' predictions for every sample, flagging the more accurate model."""
    return flow.train_models(
        spark, TOY_SAMPLES.path(data_dir), new_scratch_path(spark, "toy")
    )
