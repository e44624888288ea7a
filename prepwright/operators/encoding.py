"""Categorical encoders. Category matching is case- and whitespace-sensitive."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    when,
)

from prepwright.operators.joins import GroupLookup

MAX_INDICATORS = 5_000
MAX_INDEXED_CATEGORIES = 5_000


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    return df.unpivot(list(id_cols), list(columns), "column_name", "category")


def _collect_categories(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict | None:
    """Collect each column's categories in bytewise order; ``None`` if over ``limit`` in total."""
    rows = _unpivot_categories(df, columns).dropna().distinct().take(limit + 1)
    if len(rows) > limit:
        return None
    ordered = sorted(rows, key=lambda row: row.category.encode())
    return {
        name: [row.category for row in ordered if row.column_name == name]
        for name in columns
    }


@dataclass(frozen=True)
class TargetCodes:
    """Mean target encoder for string columns of any cardinality."""

    codes: GroupLookup

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str], target: str) -> "TargetCodes":
        """Fit all columns in one scan. Null targets are skipped; null categories get no code."""
        means_df = (
            _unpivot_categories(df, columns, target)
            .groupBy("column_name", "category")
            .agg(
                when(col("category").isNotNull(), avg(target)).alias("code"),
                count("*").alias("group_rows"),
            )
        )
        return cls(GroupLookup.of(means_df, "category"))

    def apply(self, df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
        """Replace the columns with their target codes; null and unseen categories become null."""
        for name in columns:
            lookup = self.codes.part(
                col("column_name") == name, col("code").alias("_code")
            )
            df = (
                lookup.attach(df, name, row_id)
                .withColumn(name, col("_code"))
                .drop("_code")
            )
        return df

    def save(self, path: str) -> None:
        """Write the codes as Parquet to a new directory."""
        self.codes.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetCodes":
        """Load codes written by ``save``."""
        return cls(GroupLookup.of(spark.read.parquet(path), "category"))


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder that sorts each column's categories bytewise and drops the first."""

    categories: dict[str, list[str]]

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], max_indicators: int = MAX_INDICATORS
    ) -> "OneHot":
        """Fit the encoder.

        Each category becomes a column, so exceeding ``max_indicators`` raises ``ValueError``.
        The categories are never truncated.
        """
        categories = _collect_categories(df, columns, max_indicators + len(columns))
        if categories is None:
            raise ValueError(
                f"{', '.join(columns)} would need over {max_indicators} indicator columns; "
                "use target codes for columns with so many categories."
            )
        return cls({name: values[1:] for name, values in categories.items()})

    @property
    def names(self) -> list[str]:
        """The indicator names, formatted as ``column_category``, in index order."""
        return [
            f"{name}_{value}"
            for name, values in self.categories.items()
            for value in values
        ]

    def indicators(self) -> list[Column]:
        """Return one boolean per indicator; a null, dropped or unseen category sets none."""
        return [
            col(name).eqNullSafe(value)
            for name, values in self.categories.items()
            for value in values
        ]

    def hot_positions(self) -> Column:
        """Return the zero-based indices of a row's active indicators, in ascending order."""
        indices, offset = [], 0
        for name, values in self.categories.items():
            position = array_position(lit(values).cast("array<string>"), col(name))
            indices.append(when(position > 0, position + (offset - 1)).cast("int"))
            offset += len(values)
        return array_compact(array(*indices))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the categorical columns with one boolean column per indicator.

        Spark cannot write columns whose names differ only in case, so those get their index
        as a suffix: ``housing_Rented#4`` and ``housing_rented#7``.
        """
        name_counts = Counter(name.lower() for name in self.names)
        names = [
            c if name_counts[c.lower()] == 1 else f"{c}#{i}"
            for i, c in enumerate(self.names)
        ]
        other_cols = [name for name in df.columns if name not in self.categories]
        return df.select(
            *other_cols, *[flag.alias(c) for flag, c in zip(self.indicators(), names)]
        )


@dataclass(frozen=True)
class CategoryIndex:
    """Encodes categories as integer indices for tree models.

    Categories are indexed from 1 in bytewise order. Index 0 is reserved for null and unseen values.
    """

    categories: dict[str, list[str]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_categories: int = MAX_INDEXED_CATEGORIES,
    ) -> "CategoryIndex":
        """Fit the encoder.

        Trees need one bin per category, so exceeding ``max_categories`` raises ``ValueError``.
        Categories are never merged.
        """
        categories = _collect_categories(df, columns, max_categories)
        if categories is None:
            raise ValueError(
                f"{', '.join(columns)} have over {max_categories} categories; "
                "use target codes for columns with so many."
            )
        return cls(categories)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their indices, marked as nominal (unordered) for MLlib."""

        def encode(name: str) -> Column:
            categories = self.categories[name]
            position = array_position(lit(categories).cast("array<string>"), col(name))
            ml_attr = {"type": "nominal", "num_vals": max(2, len(categories) + 1)}
            return coalesce(position, lit(0.0)).alias(
                name, metadata={"ml_attr": ml_attr}
            )

        return df.select(
            *[encode(c) if c in self.categories else c for c in df.columns]
        )
