"""Credit jobs that run on the ``credit_applications`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, transform

from prepwright.operators import frequencies, outliers, profile
from prepwright.operators.columns import abs_columns
from prepwright.operators.encoding import OneHot, TargetCodes
from prepwright.operators.fills import fill_missing
from prepwright.operators.quantiles import estimated_quartiles, exact_quartiles
from prepwright.plans.credit import cleaning, profiles, tables
from prepwright.plans.credit.columns import (
    CATEGORICAL_COLUMNS,
    DAY_COUNT_COLUMNS,
    IMPUTED_COLUMNS,
    FLAG_COLUMNS,
    ID_COLUMN,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    STRING_COLUMNS,
)
from prepwright.sinks.exports import export_parquet
from prepwright.sources.datasets import CREDIT_APPLICATIONS
from prepwright.workspace import new_scratch_path

FIRST_TEST_DAY = "2025-05-01"
# Column pairs for the scatter plots, and the bin width for each column.
SCATTER_PAIRS = [
    ("ext_source_2", "ext_source_3"),
    ("amt_income_total", "amt_credit"),
    ("days_birth", "amt_credit"),
    ("days_employed", "days_birth"),
]
BIN_WIDTHS = {
    "ext_source_2": 0.03125,
    "ext_source_3": 0.03125,
    "amt_income_total": 25_000,
    "amt_credit": 50_000,
    "days_birth": 365,
    "days_employed": 365,
}


def credit_final_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table for analysts, generate its reports and return its rows."""
    source = CREDIT_APPLICATIONS.path(data_dir)
    return tables.build_final_table(
        spark, source, warehouse=new_scratch_path(spark, "tables")
    )


def credit_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the columns with many missing values using the mode, exact median or a constant."""
    applications = CREDIT_APPLICATIONS.table(spark, data_dir)
    return fill_missing(applications, cleaning.fit_imputer(applications)).select(
        ID_COLUMN, *IMPUTED_COLUMNS
    )


def credit_cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the numeric columns at their IQR fences, without imputing or taking absolute values."""
    applications = CREDIT_APPLICATIONS.table(spark, data_dir).select(
        ID_COLUMN, *NUMERIC_COLUMNS
    )
    quartiles = exact_quartiles(applications, NUMERIC_COLUMNS)
    fences = {
        name: outliers.fences(column_quartiles)
        for name, column_quartiles in quartiles.items()
    }
    return outliers.cap_outliers(applications, fences)


def credit_approx_fill_and_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and cap all numeric values using approximate quartiles, which need only one scan."""
    return profiles.clean_with_approx_quartiles(
        CREDIT_APPLICATIONS.table(spark, data_dir)
    )


def credit_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the string columns, replacing each category with its mean target."""
    applications = CREDIT_APPLICATIONS.table(spark, data_dir).select(
        ID_COLUMN, *CATEGORICAL_COLUMNS
    )
    return TargetCodes.learn(applications, STRING_COLUMNS, "target").apply(
        applications, STRING_COLUMNS, ID_COLUMN
    )


def credit_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the one-hot encoded applications and return each row's active indices and columns."""
    applications = CREDIT_APPLICATIONS.table(spark, data_dir)
    encoder = OneHot.learn(applications, NOMINAL_COLUMNS)
    export_parquet(encoder.apply(applications), new_scratch_path(spark, "one-hot"))
    feature_names = lit(encoder.names).cast("array<string>")
    return applications.withColumn("hot_positions", encoder.hot_positions()).select(
        ID_COLUMN,
        "hot_positions",
        transform("hot_positions", lambda position: get(feature_names, position)).alias(
            "hot_columns"
        ),
        lit(len(encoder.names)).alias("width"),
    )


def credit_prepare_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, cap and encode all applications, fitting only on those made before May 2025."""
    applications = CREDIT_APPLICATIONS.table(spark, data_dir)
    folder = new_scratch_path(spark, "preparation")
    prepared = cleaning.prepare_with_holdout(applications, FIRST_TEST_DAY, folder)
    return prepared.select(
        ID_COLUMN, "split", "target", *FLAG_COLUMNS, *NUMERIC_COLUMNS
    )


def credit_missing_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each column is missing before and after filling."""
    return profiles.count_missing_before_and_after(
        CREDIT_APPLICATIONS.table(spark, data_dir)
    )


def credit_cleaned_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the cleaned numeric columns, including exact quartiles, skewness and kurtosis."""
    applications = CREDIT_APPLICATIONS.table(spark, data_dir)
    numeric_cleaner = cleaning.NumberCleaning.learn(applications)
    return profile.describe(
        numeric_cleaner.apply(applications), NUMERIC_COLUMNS, numeric_cleaner.quartiles
    )


def credit_approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of each numeric column."""
    applications = CREDIT_APPLICATIONS.table(spark, data_dir)
    summary = profile.describe(
        applications,
        NUMERIC_COLUMNS,
        estimated_quartiles(applications, NUMERIC_COLUMNS),
    )
    return summary.select("column_name", "n", "min", "q1", "median", "q3", "max")


def credit_incremental_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running statistics of the numeric columns as of each month end."""
    source = CREDIT_APPLICATIONS.path(data_dir)
    return profiles.update_running_profile(
        spark, source, new_scratch_path(spark, "running-profile")
    )


def credit_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for each categorical column, with the mode flagged."""
    return frequencies.value_counts(
        CREDIT_APPLICATIONS.table(spark, data_dir), CATEGORICAL_COLUMNS
    )


def credit_outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outlier capped during cleaning, with the IQR fence it crosses."""
    applications = CREDIT_APPLICATIONS.table(spark, data_dir)
    numeric_cleaner = cleaning.NumberCleaning.learn(applications)
    return outliers.outlier_values(
        numeric_cleaner.fill(applications), numeric_cleaner.fences, keep=[ID_COLUMN]
    )


def credit_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column before imputation and capping."""
    applications = abs_columns(
        CREDIT_APPLICATIONS.table(spark, data_dir), DAY_COUNT_COLUMNS
    )
    return profile.box_statistics(
        applications, exact_quartiles(applications, NUMERIC_COLUMNS)
    )


def credit_cleaned_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics after imputation and capping, to show the effect of cleaning."""
    applications = CREDIT_APPLICATIONS.table(spark, data_dir)
    numeric_cleaner = cleaning.NumberCleaning.learn(applications)
    return profile.box_statistics(
        numeric_cleaner.apply(applications), numeric_cleaner.quartiles
    )


def credit_scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D bin counts for four scatter plots so they can be rendered at any data size."""
    applications = abs_columns(
        CREDIT_APPLICATIONS.table(spark, data_dir), DAY_COUNT_COLUMNS
    )
    return profile.scatter_bins(applications, SCATTER_PAIRS, BIN_WIDTHS)
