"""Application preprocessing: absolute day counts, imputation, outlier capping and flag encoding.

Parameters are fitted on one dataset and can then be saved and applied to any other.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from prepwright.operators.columns import Bounds, abs_columns
from prepwright.operators.encoding import TargetCodes
from prepwright.operators.fills import FillValues, fill_missing, fit_medians, fit_modes
from prepwright.operators.outliers import cap_outliers, fences
from prepwright.operators.quantiles import Quartiles, rank_columns
from prepwright.plans.credit.columns import (
    CONSTANT_FILL_VALUES,
    DAY_COUNT_COLUMNS,
    FLAG_COLUMNS,
    ID_COLUMN,
    MEDIAN_IMPUTED_COLUMNS,
    MODE_IMPUTED_COLUMNS,
    NUMERIC_COLUMNS,
)
from prepwright.session import run_concurrently
from prepwright.sinks.versions import new_version
from prepwright.sources import files


def input_rules() -> dict[str, Column]:
    """Return the input validation rules as predicates that are true for invalid applications."""
    return {"credit_target": col("target").isNull() | ~col("target").isin(0, 1)}


def applied_before(cutoff_date: str) -> Column:
    """Match applications made before the start of ``cutoff_date``, in any session time zone."""
    return col("applied_at") < lit(cutoff_date).cast("timestamp_ntz")


def fit_imputer(applications: DataFrame) -> FillValues:
    """Compute the fill value (mode, exact median or constant) for each imputed column."""
    modes, medians = run_concurrently(
        applications.sparkSession,
        [
            lambda: fit_modes(applications, MODE_IMPUTED_COLUMNS),
            lambda: fit_medians(applications, MEDIAN_IMPUTED_COLUMNS),
        ],
    )
    return {**modes, **medians, **CONSTANT_FILL_VALUES}


@dataclass(frozen=True)
class NumberCleaning:
    """Fitted numeric cleaning parameters: fill values, post-imputation fences, final quartiles."""

    fills: FillValues
    fences: dict[str, Bounds]
    quartiles: dict[str, Quartiles]

    @classmethod
    def learn(
        cls,
        applications: DataFrame,
        median_columns: Sequence[str] = MEDIAN_IMPUTED_COLUMNS,
    ) -> "NumberCleaning":
        """Fit fill values, IQR fences and quartiles in two shared scans of the raw applications."""
        ranked = rank_columns(
            abs_columns(applications, DAY_COUNT_COLUMNS),
            NUMERIC_COLUMNS,
            fillable={*median_columns, *CONSTANT_FILL_VALUES},
        )
        fill_values = {
            name: ranked[name].quartiles().median for name in median_columns
        } | CONSTANT_FILL_VALUES
        imputed = {
            name: column.filled(fill_values.get(name))
            for name, column in ranked.items()
        }
        bounds = {name: fences(column.quartiles()) for name, column in imputed.items()}
        capped_quartiles = {
            name: column.capped(*bounds[name]).quartiles()
            for name, column in imputed.items()
        }
        return cls(fill_values, bounds, capped_quartiles)

    def fill(self, applications: DataFrame) -> DataFrame:
        """Convert day counts to absolute values and impute missing values, without capping."""
        return fill_missing(abs_columns(applications, DAY_COUNT_COLUMNS), self.fills)

    def apply(self, applications: DataFrame) -> DataFrame:
        """Impute missing values with ``fill``, then cap outliers."""
        return cap_outliers(self.fill(applications), self.fences)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessor that cleans numeric columns and target-encodes flag columns."""

    numbers: NumberCleaning
    codes: TargetCodes

    @classmethod
    def learn(
        cls,
        applications: DataFrame,
        median_columns: Sequence[str] = MEDIAN_IMPUTED_COLUMNS,
    ) -> "Preparation":
        """Fit numeric cleaning and target encoding concurrently; they read different columns."""
        fit_tasks = [
            lambda: NumberCleaning.learn(applications, median_columns),
            lambda: TargetCodes.learn(applications, FLAG_COLUMNS, "target"),
        ]
        return cls(*run_concurrently(applications.sparkSession, fit_tasks))

    def apply(self, applications: DataFrame) -> DataFrame:
        """Clean the numeric columns and target-encode the flag columns."""
        return self.codes.apply(
            self.numbers.apply(applications), FLAG_COLUMNS, ID_COLUMN
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted parameters to a new directory, such as one from ``new_version``."""
        self.codes.save(f"{folder}/codes")
        files.write_json(spark, f"{folder}/numbers.json", asdict(self.numbers))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preparation":
        """Load a preprocessor written by ``save``."""
        numeric_cleaner = NumberCleaning(
            **files.read_json(spark, f"{folder}/numbers.json")
        )
        return cls(numeric_cleaner, TargetCodes.load(spark, f"{folder}/codes"))


def prepare_with_holdout(
    applications: DataFrame, first_test_day: str, folder: str
) -> DataFrame:
    """Fit the preprocessor on the training split, save it to ``folder`` and apply it to all rows.

    Applications from ``first_test_day`` on get ``split`` "test" and never leak into other rows.
    """
    is_train = applied_before(first_test_day)
    preprocessor = Preparation.learn(applications.filter(is_train))
    with new_version(applications.sparkSession, folder) as version_dir:
        preprocessor.save(applications.sparkSession, version_dir)
    split = when(is_train, "train").otherwise("test")
    return preprocessor.apply(applications).withColumn("split", split)
