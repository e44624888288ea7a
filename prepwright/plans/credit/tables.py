"""Build the raw and cleaned credit application tables that analysts query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from prepwright import report
from prepwright.operators.fills import fill_missing
from prepwright.operators.frequencies import value_counts
from prepwright.operators.profile import describe, missing_counts
from prepwright.operators.rules import out_of_bounds, violation_counts
from prepwright.plans.credit.cleaning import NumberCleaning, Preparation, input_rules
from prepwright.plans.credit.columns import (
    CATEGORICAL_COLUMNS,
    ID_COLUMN,
    MODE_IMPUTED_COLUMNS,
    NUMERIC_COLUMNS,
    VALUE_COLUMNS,
)
from prepwright.plans.credit.profiles import count_missing_before_and_after
from prepwright.session import run_concurrently
from prepwright.sinks.tables import open_warehouse
from prepwright.sources.datasets import CREDIT_APPLICATIONS
from prepwright.sources.readers import load_rows, read_rows
from prepwright.workspace import checkpoint


def load_initial_table(
    spark: SparkSession,
    source: str,
    table: str = "initial_data_table",
    warehouse: str | None = None,
) -> DataFrame:
    """Load the raw application CSV files into a newly created table.

    All columns are kept: declared columns use their schema types, and extra columns are strings.
    """
    applications_df = read_rows(spark, source, CREDIT_APPLICATIONS, keep_others=True)
    table_store = open_warehouse(spark, warehouse)
    table_store.create_empty(table, like=applications_df)
    loaded_df = table_store.append(table, applications_df)
    report.table(f"Sample of {table}", table_store.sample(table, ID_COLUMN))
    return loaded_df


def build_final_table(
    spark: SparkSession,
    source: str,
    table: str = "final_data_table",
    warehouse: str | None = None,
) -> DataFrame:
    """Write the cleaned applications to the final table and report data quality statistics.

    The value counts can be large, so they are also written to the ``TABLE_value_counts`` table.
    """
    applications_df = load_rows(spark, source, CREDIT_APPLICATIONS).select(
        ID_COLUMN, *VALUE_COLUMNS
    )
    preparation, raw_counts_df, missing_stats = run_concurrently(
        spark,
        [
            lambda: Preparation.learn(applications_df),
            lambda: checkpoint(value_counts(applications_df, CATEGORICAL_COLUMNS)),
            lambda: [
                row.asDict()
                for row in count_missing_before_and_after(applications_df).collect()
            ],
        ],
    )
    report.records("Missing before and after filling", missing_stats)
    is_fill_value = col("is_mode") & col("column_name").isin(*MODE_IMPUTED_COLUMNS)
    modes = dict(
        raw_counts_df.filter(is_fill_value).select("column_name", "value").collect()
    )
    applications_df, numeric_cleaning = (
        fill_missing(applications_df, modes),
        preparation.numbers,
    )
    table_store = open_warehouse(spark, warehouse)

    def write_and_profile_table() -> DataFrame:
        final_df = table_store.replace(table, preparation.apply(applications_df))
        report_tasks = [
            lambda: report.table(
                "Statistics",
                describe(final_df, NUMERIC_COLUMNS, numeric_cleaning.quartiles),
            ),
            lambda: _report_remaining_missing_values(final_df, missing_stats),
            lambda: report.table(
                f"Sample of {table}", table_store.sample(table, ID_COLUMN)
            ),
        ]
        run_concurrently(spark, report_tasks)
        return final_df

    def write_value_counts() -> None:
        # Mode imputation adds a column's missing count to its mode; other counts are unchanged.
        missing_by_column = {
            row["column_name"]: row["missing_before"] for row in missing_stats
        }
        increments = (
            when(is_fill_value & (col("column_name") == name), missing_by_column[name])
            for name in modes
        )
        adjusted_count = col("n") + coalesce(*increments, lit(0))
        counts_df = table_store.replace(
            f"{table}_value_counts", raw_counts_df.withColumn("n", adjusted_count)
        )
        report.table("Value counts and modes", counts_df.orderBy("rank", "column_name"))

    tasks = [
        write_and_profile_table,
        write_value_counts,
        lambda: _report_anomalies(applications_df, numeric_cleaning),
    ]
    return run_concurrently(spark, tasks)[0]


def _report_remaining_missing_values(
    final_df: DataFrame, missing_stats: list[dict]
) -> None:
    """Report missing values, counted on the written table to expose failed imputation."""
    stats_by_column = {row["column_name"]: row for row in missing_stats}
    remaining_missing = (
        missing_counts(final_df, VALUE_COLUMNS).filter("missing > 0").collect()
    )
    report.records(
        "Still missing",
        (
            stats_by_column[stats.column_name]
            | {"missing_after": stats.missing, "pct_after": stats.missing_pct}
            for stats in remaining_missing
        ),
    )


def _report_anomalies(
    applications_df: DataFrame, numeric_cleaning: NumberCleaning
) -> None:
    outlier_rules = {
        name: out_of_bounds(name, fences)
        for name, fences in numeric_cleaning.fences.items()
    }
    counts = dict(
        violation_counts(
            numeric_cleaning.fill(applications_df), input_rules() | outlier_rules
        ).collect()
    )
    report.log_value("Targets that are neither 0 nor 1", counts["credit_target"])
    report.records(
        "Outliers",
        (
            {
                "column": name,
                "lower_fence": lower,
                "upper_fence": upper,
                "n": counts[name],
            }
            for name, (lower, upper) in numeric_cleaning.fences.items()
        ),
    )
