"""Data profiles of loan applications that combine multiple operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from prepwright.functions.numbers import clip
from prepwright.operators.columns import abs_columns, column_name, unpivot_numeric
from prepwright.operators.moments import (
    MOMENT_FIELDS,
    merge_moments,
    compute_moments,
    running_moments,
    with_shape_statistics,
)
from prepwright.operators.outliers import iqr_fences
from prepwright.operators.profile import missing_counts, percentage, quartile_columns
from prepwright.operators.quantiles import estimated_quartiles
from prepwright.plans.credit.columns import (
    CONSTANT_FILL_VALUES,
    DAY_COUNT_COLUMNS,
    IMPUTED_COLUMNS,
    ID_COLUMN,
    NUMERIC_COLUMNS,
    VALUE_COLUMNS,
)
from prepwright.sinks.monthly import merge_by_month
from prepwright.sources.datasets import CREDIT_APPLICATIONS
from prepwright.sources.files import require_disjoint_paths
from prepwright.sources.readers import read_rows


def count_missing_before_and_after(applications: DataFrame) -> DataFrame:
    """Each column's gaps before and after filling.

    One scan is enough: a fill closes every gap, unless there was no value to learn it from.
    """
    name = col("column_name")
    missing_before = col("missing")
    n_rows = col("n_rows")
    is_imputed = name.isin(*CONSTANT_FILL_VALUES) | (
        name.isin(*IMPUTED_COLUMNS) & (missing_before < n_rows)
    )
    missing_after = when(is_imputed, 0).otherwise(missing_before)
    return missing_counts(applications, VALUE_COLUMNS).select(
        name,
        missing_before.alias("missing_before"),
        missing_after.alias("missing_after"),
        col("missing_pct").alias("pct_before"),
        percentage(missing_after, n_rows).alias("pct_after"),
    )


def clean_with_approx_quartiles(applications: DataFrame) -> DataFrame:
    """Return each numeric ``value``, its column's approximate quartiles and its ``cleaned`` value."""
    applications = abs_columns(applications, DAY_COUNT_COLUMNS)
    quartiles = quartile_columns(estimated_quartiles(applications, NUMERIC_COLUMNS))
    capped = clip(col("value"), *iqr_fences(col("q1"), col("q3")))
    return (
        unpivot_numeric(applications, NUMERIC_COLUMNS, keep=[ID_COLUMN])
        .select(ID_COLUMN, column_name(NUMERIC_COLUMNS), "value", *quartiles)
        .withColumn("cleaned", coalesce(capped, "median"))
    )


def update_running_profile(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Incrementally merge new applications by month into the running statistics in ``folder``.

    Per-month moments are stored alongside the cumulative ones, so the source only needs to
    contain new rows, and late-arriving rows are still assigned to the correct month.
    """
    require_disjoint_paths(spark, folder, source)
    applications = read_rows(spark, source, CREDIT_APPLICATIONS, needs_id=True)

    def compute_monthly_moments(new_rows: DataFrame) -> DataFrame:
        monthly = compute_moments(
            unpivot_numeric(new_rows, NUMERIC_COLUMNS, keep=["month"]),
            ["month", "column_no"],
        )
        return monthly.withColumn("own", struct(*MOMENT_FIELDS))

    def accumulate_moments(partial_moments: DataFrame) -> DataFrame:
        monthly = merge_moments(
            partial_moments.select("month", "column_no", "own.*"),
            ["month", "column_no"],
        )
        monthly = monthly.withColumn("own", struct(*MOMENT_FIELDS))
        return running_moments(
            monthly, by=["column_no"], order_by="month", keep=["own"]
        )

    profile = merge_by_month(
        applications,
        ID_COLUMN,
        "applied_at",
        folder,
        compute_monthly_moments,
        accumulate_moments,
    )
    stat_columns = ["n", "missing", "mean", "std", "min", "max", "skewness", "kurtosis"]
    return with_shape_statistics(profile).select(
        "month", column_name(NUMERIC_COLUMNS), *stat_columns
    )
