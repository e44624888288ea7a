"""Clean clinic exports: clip to valid ranges, impute missing values and drop invalid rows.

Each export ends with non-exam footer rows ("scraps"), identified by non-numeric text in ``age``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, trim

from prepwright import report
from prepwright.functions.missing import is_missing
from prepwright.functions.numbers import PADDED_DECIMAL_PATTERN, plain_decimal
from prepwright.operators.columns import as_doubles, clip_columns
from prepwright.operators.fills import FillValues, fill_missing, fit_modes_and_means
from prepwright.operators.ranking import first_rows
from prepwright.operators.rules import out_of_bounds, enforce_rules
from prepwright.session import run_concurrently
from prepwright.sinks.exports import export_parquet
from prepwright.sources.datasets import HEART_EXAMS
from prepwright.sources.files import require_disjoint_paths
from prepwright.sources.readers import load_rows

ID_COLUMN = "exam_id"
# Export columns to retain. FLAG_COLUMNS is the subset of blood sugar and medication flags.
RETAINED_COLUMNS = [
    "age",
    "sex",
    "painloc",
    "painexer",
    "cp",
    "trestbps",
    "smoke",
    "fbs",
    "prop",
    "nitr",
    "pro",
    "diuretic",
    "thaldur",
    "thalach",
    "exang",
    "oldpeak",
    "slope",
    "target",
]
FLAG_COLUMNS = ["fbs", "prop", "nitr", "pro", "diuretic"]
FEATURE_COLUMNS = [name for name in RETAINED_COLUMNS if name not in ("smoke", "target")]
MEAN_IMPUTED_COLUMNS = ["thaldur", "thalach", "oldpeak"]
MODE_IMPUTED_COLUMNS = [
    name for name in RETAINED_COLUMNS if name not in (*MEAN_IMPUTED_COLUMNS, "smoke")
]

# Plausible ranges for resting blood pressure and ST depression. These bounds are applied before
# fitting the imputer; the flag bounds are applied afterwards.
MEASURE_BOUNDS = {"trestbps": (100, None), "oldpeak": (0.0, 4.0)}
FLAG_BOUNDS = dict.fromkeys(FLAG_COLUMNS, (None, 1))
# Number of rows before the footer in a standard export.
VALID_ROWS_PER_EXPORT = 899


def parse_age() -> Column:
    """Parse the ``age`` string as a number, returning null for footer rows."""
    return plain_decimal(trim("age"))


def is_scrap() -> Column:
    """Return a predicate matching footer rows, whose ``age`` is non-null and non-numeric."""
    return col("age").isNotNull() & ~col("age").rlike(PADDED_DECIMAL_PATTERN)


def input_rules() -> dict[str, Column]:
    """Return the violation predicates for raw rows. Missing values are not violations."""
    return {
        "heart_age": is_scrap(),
        **{
            f"heart_{name}": out_of_bounds(name, bounds)
            for name, bounds in MEASURE_BOUNDS.items()
        },
        "heart_flags": greatest(*FLAG_COLUMNS) > 1,
    }


def read_exams(spark: SparkSession, source: str) -> DataFrame:
    """Read exports and report whether they are empty. Values that fail to cast become null."""
    exams_df = load_rows(spark, source, HEART_EXAMS, strict=False)
    report.log_value("Input is empty", exams_df.isEmpty())
    return exams_df


def with_numeric_age(exams_df: DataFrame) -> DataFrame:
    """Return the raw rows with ``age`` parsed as a number."""
    return exams_df.withColumn("age", parse_age())


def filter_valid_exams(exams_df: DataFrame) -> DataFrame:
    """Drop footer rows and parse ``age`` as a number."""
    return with_numeric_age(exams_df.filter(~is_scrap()))


def fit_imputer(exams_df: DataFrame) -> FillValues:
    """Compute the 17 modes and means in a single scan of all raw rows, including footer rows."""
    clipped_df = clip_columns(with_numeric_age(exams_df), MEASURE_BOUNDS)
    return fit_modes_and_means(clipped_df, MODE_IMPUTED_COLUMNS, MEAN_IMPUTED_COLUMNS)


def clip_and_impute(exams_df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute missing values, then clip to bounds. Expects ``age`` to be numeric already."""
    imputed_df = fill_missing(as_doubles(exams_df, MEAN_IMPUTED_COLUMNS), fill_values)
    return clip_columns(imputed_df, MEASURE_BOUNDS | FLAG_BOUNDS)


def clean(exams_df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Drop footer rows, then impute and clip the retained columns."""
    return clip_and_impute(filter_valid_exams(exams_df), fill_values).select(
        ID_COLUMN, *RETAINED_COLUMNS
    )


def clean_first_rows(
    exams_df: DataFrame, rows: int = VALID_ROWS_PER_EXPORT
) -> DataFrame:
    """Like ``clean``, but drop footers by position, keeping each export's first ``rows`` rows."""
    parsed_df = with_numeric_age(exams_df).select(
        ID_COLUMN, "file_id", *RETAINED_COLUMNS
    )
    first_rows_df = first_rows(parsed_df, rows, by=["file_id"], row_id=ID_COLUMN)
    return clip_and_impute(first_rows_df, fit_imputer(exams_df)).select(
        ID_COLUMN, *RETAINED_COLUMNS
    )


def validate_cleaned_exams(cleaned_df: DataFrame, fill_values: FillValues) -> None:
    """Raise if an imputed column still has missing values or a value is out of bounds."""
    imputed_columns = [
        name for name, fill_value in fill_values.items() if fill_value is not None
    ]
    missing_rules = {
        f"{name} has gaps": is_missing(cleaned_df, name) for name in imputed_columns
    }
    bounds = MEASURE_BOUNDS | FLAG_BOUNDS
    range_rules = {
        f"{name} is out of bounds": out_of_bounds(name, bounds[name]) for name in bounds
    }
    enforce_rules(cleaned_df, missing_rules | range_rules)


def clean_exports(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Clean and stage clinic exports for downstream jobs, and quarantine their footer rows."""
    require_disjoint_paths(spark, folder, source)
    exams_df = read_exams(spark, source)

    def write_cleaned_exams() -> DataFrame:
        fill_values = fit_imputer(exams_df)
        cleaned_df = export_parquet(
            clean(exams_df, fill_values), f"{folder}/cleaned", overwrite=True
        )
        validate_cleaned_exams(cleaned_df, fill_values)
        return cleaned_df

    def quarantine_footer_rows() -> int:
        return export_parquet(
            exams_df.filter(is_scrap()), f"{folder}/scraps", overwrite=True
        ).count()

    cleaned_df, quarantined_count = run_concurrently(
        spark, [write_cleaned_exams, quarantine_footer_rows]
    )
    report.log_value("Scraps set aside", quarantined_count)
    return cleaned_df
