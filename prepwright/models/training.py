"""Training data preparation and the model family interface shared by all classifiers."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import ClassVar, Protocol

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, when

from prepwright import report
from prepwright.functions.draws import sampling_threshold, uniform
from prepwright.functions.numbers import array_of_doubles
from prepwright.workspace import checkpoint, materialize

# Default row limit for jobs whose model size or per-row cost would otherwise grow with the data.
MAX_TRAINING_ROWS = 50_000

# Target rows per partition. Once there are MANY_PARTITIONS, they grow up to MAX_PARTITION_ROWS.
PARTITION_ROWS = 10_000
MANY_PARTITIONS = 4_000
MAX_PARTITION_ROWS = 1_000_000
# Target rows per task where task startup overhead would otherwise dominate.
TASK_ROWS = 250_000
# Up to this many tasks, MLlib aggregates their results without an intermediate stage.
FEW_TASKS = 5
MAX_PARALLEL_FITS = 16
# Declares the number of classes so that MLlib does not scan the labels to infer it.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

Params = dict[str, float]


class Classifier(Protocol):
    """A fitted model."""

    def apply(self, frame: DataFrame) -> DataFrame:
        """Add ``score`` (higher favours class 1) and ``prediction``; both null if a feature is."""


def has_features(features: Sequence[str]) -> Column:
    """Return a predicate that checks that all features are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in features))


def has_label() -> Column:
    """Return a predicate that checks that ``label`` is 0 or 1."""
    return col("label").isin(0, 1)


def with_scores(frame: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add ``score`` and ``prediction``, which is 1 when the score exceeds ``threshold``."""
    scored_df = frame.withColumn("score", score)
    return scored_df.withColumn("prediction", (col("score") > threshold).cast("int"))


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(rows.withMetadata("label", BINARY_LABEL_METADATA))


def _with_feature_columns(vectors_df: DataFrame, features: Sequence[str]) -> DataFrame:
    columns = [f"_values[{index}] AS `{name}`" for index, name in enumerate(features)]
    unpacked_df = vectors_df.withColumn("_values", vector_to_array("features"))
    return unpacked_df.selectExpr(
        "row_id", *columns, "features", "label", "weight", "fold"
    )


def _num_tasks_per_pass(size: float, cores: int) -> int:
    """Choose the number of tasks for one pass over the data.

    Each task sends partial sums to the driver, so prefer larger tasks once every core is in use.
    """
    capped_tasks = min(size / TASK_ROWS, max(cores, 2 * FEW_TASKS))
    return math.ceil(max(FEW_TASKS, capped_tasks, size / MAX_PARTITION_ROWS))


@dataclass(frozen=True)
class TrainingRows:
    """A training set whose ``frame`` has ``features``, ``label``, ``weight`` and ``fold``.

    Constructor input must have a ``label`` column; ``fold`` and ``weight`` are optional.
    If ``frame`` is a sample, ``sampled_from`` holds the full data set without feature vectors.
    For materialised data, ``tasks`` is the task count for passes with little per-row work.
    """

    frame: DataFrame
    features: tuple[str, ...]
    weights: Mapping[tuple[int | None, int], float]
    sampled_from: "TrainingRows | None" = None
    tasks: int | None = None

    @classmethod
    def in_place(cls, rows: DataFrame, features: Sequence[str]) -> "TrainingRows":
        """Prepare data for a single linear fit, without repartitioning or materialising it."""
        defaults = {"fold": lit(None).cast("int"), "weight": lit(1.0)}
        rows = rows.withColumns(
            {c: defaults[c] for c in defaults if c not in rows.columns}
        )
        weight_sums = rows.groupBy("fold", "label").sum("weight").collect()
        weights = {(fold, label): weight for fold, label, weight in weight_sums}
        return cls(_assemble_features(rows, features), tuple(features), weights)

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        row_id: str,
        features: Sequence[str],
        max_rows: int | None = None,
        as_columns: bool = False,
    ) -> "TrainingRows":
        """Materialise data once for a hyperparameter search, with the ID aliased to ``row_id``.

        Rows are partitioned and sorted by ID alone, so a random forest draws the same samples
        regardless of input layout. Input over ``max_rows`` is reduced to a seeded sample of that
        size, stratified by class and fold, and the sampling is logged. The full data set is then
        stored partitioned by fold, so evaluation reads only one fold and recomputes nothing.

        Every fit scans the stored rows twice, so features are stored only as a vector. For linear
        fits on few features, ``as_columns`` instead stores input over ``TASK_ROWS`` as plain
        columns partitioned by fold. This skips the shuffle and sort, and each fit reads only its
        own folds.
        """
        dataset = cls.in_place(rows, features)
        columns = [
            col(row_id).alias("row_id"),
            *features,
            "features",
            "label",
            "weight",
            "fold",
        ]
        dataset = replace(dataset, frame=dataset.frame.select(*columns))
        if max_rows is not None and dataset.size > max_rows:
            report.log_value(
                "Training rows sampled", {"used": max_rows, "of": int(dataset.size)}
            )
            by_fold_df = materialize(dataset.frame.drop("features"), split_by="fold")
            dataset = replace(dataset, frame=by_fold_df)._sample(max_rows)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        dataset = replace(
            dataset,
            tasks=min(dataset.partitions, _num_tasks_per_pass(dataset.size, cores)),
        )
        if as_columns and dataset.size > TASK_ROWS:
            by_fold_df = materialize(dataset.frame.drop("features"), split_by="fold")
            vector = array_to_vector(array_of_doubles(features))
            return replace(dataset, frame=by_fold_df.withColumn("features", vector))
        partitioned_df = dataset.frame.drop(*features).repartition(
            dataset.partitions, "row_id"
        )
        vectors_df = checkpoint(partitioned_df.sortWithinPartitions("row_id"))
        return replace(dataset, frame=_with_feature_columns(vectors_df, features))

    @classmethod
    def merged(cls, rows: DataFrame, features: Sequence[str]) -> "TrainingRows":
        """Merge identical rows into one weighted row, leaving a linear model's optimum unchanged.

        With low-cardinality features, each training pass is then cheap at any input size.
        """
        weighted_df = rows.groupBy(*features, "label").agg(F.count("*").alias("weight"))
        return cls.in_place(checkpoint(weighted_df), features)

    @property
    def size(self) -> float:
        """The weighted row count."""
        return sum(self.weights.values())

    @property
    def labels(self) -> set[int]:
        """The distinct class labels in the data."""
        return {label for _, label in self.weights}

    @property
    def folds(self) -> list[int]:
        """The non-empty folds, in ascending order."""
        return sorted({fold for fold, _ in self.weights if fold is not None})

    @property
    def most_categories(self) -> int:
        """The highest cardinality of any categorical feature; 0 if all features are numeric."""
        attrs = self.frame.schema["features"].metadata["ml_attr"]["attrs"]
        return max(
            (feature["num_vals"] for feature in attrs.get("nominal", [])), default=0
        )

    @property
    def partitions(self) -> int:
        """The partition count, derived only from the row count so that runs are reproducible."""
        target_partitions = min(self.size / PARTITION_ROWS, MANY_PARTITIONS)
        return math.ceil(max(1, target_partitions, self.size / MAX_PARTITION_ROWS))

    def in_few_tasks(self) -> DataFrame:
        """Coalesce ``frame`` to ``tasks`` partitions, as each task sends a result on every pass."""
        return self.frame.coalesce(self.tasks) if self.tasks else self.frame

    def held_out(self, fold: int) -> DataFrame:
        """Return all rows of a fold, including those excluded from the training sample.

        The result is coalesced because each task has to deserialise the scoring model.
        """
        in_fold = col("fold") == fold
        if self.sampled_from is None:
            return self.in_few_tasks().filter(in_fold).drop("features")
        size = self.sampled_from.size - self.sampled_from.without_fold(fold).size
        return self.sampled_from.frame.filter(in_fold).coalesce(
            max(1, math.ceil(size / TASK_ROWS))
        )

    def without_fold(self, fold: int) -> "TrainingRows":
        """Return the training set with ``fold`` excluded."""
        weights = {
            key: weight for key, weight in self.weights.items() if key[0] != fold
        }
        return replace(
            self, frame=self.frame.filter(col("fold") != fold), weights=weights
        )

    def _sample(self, size: int) -> "TrainingRows":
        """Take a stratified sample: the rows with the lowest random keys in each class and fold.

        A threshold filter runs first, so only about ``size`` rows are sorted.
        """
        if size < 1:
            raise ValueError("max_training_rows must be at least 1.")
        quotas = {}
        quota_expr = lit(0)
        threshold = lit(0.0)
        cumulative_count = 0
        for (fold, label), count in sorted(self.weights.items(), key=str):
            cumulative_count += count
            if quota := round(size * cumulative_count / self.size) - sum(
                quotas.values()
            ):
                quotas[fold, label] = quota
                in_stratum = col("fold").eqNullSafe(fold) & (col("label") == label)
                quota_expr = when(in_stratum, quota).otherwise(quota_expr)
                threshold = when(
                    in_stratum, sampling_threshold(quota, count)
                ).otherwise(threshold)
        rand_key = uniform("row_id", "training sample")
        rank = row_number().over(
            Window.partitionBy("fold", "label").orderBy(rand_key, "row_id")
        )
        ranked_df = self.frame.filter(rand_key < threshold).withColumn("_place", rank)
        sample_df = ranked_df.filter(col("_place") <= quota_expr).drop("_place")
        vectors_df = _assemble_features(sample_df, self.features)
        return replace(self, frame=vectors_df, weights=quotas, sampled_from=self)


class ModelFamily(ABC):
    """A classifier type and its hyperparameter grid."""

    name: ClassVar[str]

    @abstractmethod
    def grid(self) -> list[list[Params]]:
        """Return the grid points, simplest first, in groups that can share computation."""

    @abstractmethod
    def fit(self, rows: TrainingRows, params: Params) -> Classifier:
        """Fit one grid point. Single-class data yields a model that always predicts that class."""

    def fit_group(
        self, rows: TrainingRows, param_sets: Sequence[Params]
    ) -> list[Classifier]:
        """Fit a model for each grid point in a group."""
        return [self.fit(rows, params) for params in param_sets]

    def predict_group(
        self, rows: TrainingRows, param_sets: Sequence[Params], frame: DataFrame
    ) -> list[DataFrame]:
        """Fit each grid point in a group and score ``frame`` with it, dropping the features."""
        return [
            model.apply(frame).drop(*rows.features)
            for model in self.fit_group(rows, param_sets)
        ]

    def predict_points(
        self, rows: TrainingRows, param_sets: Sequence[Params], frame: DataFrame
    ) -> DataFrame:
        """Union the results of ``predict_group``; ``point`` is the index into ``param_sets``."""
        results = enumerate(self.predict_group(rows, param_sets, frame))
        return reduce(
            DataFrame.union, (df.withColumn("point", lit(i)) for i, df in results)
        )

    def parallel_fits(self, rows: TrainingRows) -> int:
        """Return the number of fits to run concurrently.

        Each fit caches the data, so run only enough to keep the cores busy.
        """
        cores = rows.frame.sparkSession.sparkContext.defaultParallelism
        return min(MAX_PARALLEL_FITS, math.ceil(4 * cores / self._tasks(rows)))

    def _tasks(self, rows: TrainingRows) -> int:
        """Return the number of tasks in one training pass."""
        return rows.partitions
