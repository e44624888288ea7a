"""Heart jobs over the ``heart_exams`` and ``stat_pages`` tables in a data directory."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepwright import report
from prepwright.models.linear import C_GRID, LinearSvm, Logistic
from prepwright.models.training import TrainingRows, has_label
from prepwright.operators.columns import coerce_numeric, with_feature_list
from prepwright.operators.ranking import first_rows
from prepwright.plans.heart import cleaning, flow
from prepwright.plans.heart.cleaning import FEATURE_COLUMNS, ID_COLUMN, with_numeric_age
from prepwright.sources.datasets import HEART_EXAMS, STAT_PAGES
from prepwright.sources.inline import inline_table
from prepwright.sources.readers import spread
from prepwright.workspace import new_scratch_path

MANUAL_ENTRY_COLUMNS = ["age", "chol", "cigs"]


def _get_source_paths(data_dir: str) -> tuple[str, str]:
    return HEART_EXAMS.path(data_dir), STAT_PAGES.path(data_dir)


def heart_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 18 retained columns after clipping and imputation, excluding footer rows."""
    return cleaning.clean_exports(
        spark, HEART_EXAMS.path(data_dir), new_scratch_path(spark, "heart")
    )


def heart_clean_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``heart_clean``, but drop footer rows by position instead of by content."""
    return cleaning.clean_first_rows(HEART_EXAMS.table(spark, data_dir))


def heart_first_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 899 rows of each export, with their position and the file's row count."""
    exams_df = HEART_EXAMS.table(spark, data_dir).select(
        ID_COLUMN, "file_id", "age", "target"
    )
    return first_rows(
        exams_df, cleaning.VALID_ROWS_PER_EXPORT, by=["file_id"], row_id=ID_COLUMN
    ).select(
        ID_COLUMN,
        "file_id",
        col("position").cast("int"),
        col("group_rows").alias("file_rows"),
        "age",
        "target",
    )


def heart_coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the manually entered columns to numbers and count the values that fail to parse."""
    return coerce_numeric(
        HEART_EXAMS.table(spark, data_dir).select(ID_COLUMN, *MANUAL_ENTRY_COLUMNS),
        MANUAL_ENTRY_COLUMNS,
    )


def heart_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw exam's label with its feature vector or the names of its missing features."""
    exams_df = with_feature_list(
        with_numeric_age(HEART_EXAMS.table(spark, data_dir)), FEATURE_COLUMNS
    )
    return exams_df.select(
        ID_COLUMN, "features", "missing_columns", col("target").alias("label")
    )


def heart_branching_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from the two-branch flow's four models, flagging the most accurate."""
    return flow.run_branching_flow(
        spark, *_get_source_paths(data_dir), new_scratch_path(spark, "heart")
    )
