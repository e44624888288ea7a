"""Logistic regression and linear support vector machines.

Regularisation is set in one of two ways. With ``c``, the fit minimises c times the summed loss plus
half the squared weights, by default of the unscaled features. With ``l2``, it minimises the mean
loss plus l2 times half the squared weights of the standardised features. The intercept is never
penalised.
"""

# Models are pickled by value for the executors. Postponed annotations keep the classes named in
# type hints from being serialised with them.
from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from prepwright.models.training import (
    TASK_ROWS,
    ModelFamily,
    Params,
    TrainingRows,
    with_scores,
)

C_GRID = (0.1, 1.0, 10.0)
L2_GRID = (0.1, 1.0)
# Magnitude of the constant margin used when the training data has only one class.
SATURATION_MARGIN = 20.0


@dataclass(frozen=True)
class LinearModel:
    """Weights keyed by feature name. Scoring is a column expression, so it supports streaming."""

    weights: dict[str, float]
    intercept: float
    gives_chances: bool = False
    converged: bool = True

    @classmethod
    def constant(cls, rows: TrainingRows, outputs_probabilities: bool) -> "LinearModel":
        """Build a constant model that predicts the only class in the training data."""
        margin = SATURATION_MARGIN * ((1 in rows.labels) - (0 in rows.labels))
        return cls(dict.fromkeys(rows.features, 0.0), margin, outputs_probabilities)

    def margin(self) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        terms = [
            f"double(`{name}`) * {weight!r}D" for name, weight in self.weights.items()
        ]
        return expr(_balanced_sum([*terms, f"{self.intercept!r}D"]))

    def apply(self, frame: DataFrame) -> DataFrame:
        """Add ``score`` (the positive-class probability or the margin) and ``prediction``."""
        if self.gives_chances:
            return with_scores(frame, 1 / (1 + exp(-self.margin())), threshold=0.5)
        return with_scores(frame, self.margin(), threshold=0.0)


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree; a 1,000-term chain would overflow the planner's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


@dataclass(frozen=True, kw_only=True)
class LinearModelFamily(ModelFamily):
    """A linear classifier with a hyperparameter grid of ``c`` or ``l2`` values.

    Training stops when the gradient falls to ``tolerance`` times the objective, or the fit no
    longer improves.
    """

    c: Sequence[float] = ()
    l2: Sequence[float] = ()
    standardise: bool = False
    tolerance: float
    max_iterations: int = 1000

    gives_chances: ClassVar[bool]

    def grid(self) -> list[list[Params]]:
        return [[{"c": value}] for value in self.c] + [
            [{"l2": value}] for value in self.l2
        ]

    def fit(self, rows: TrainingRows, params: Params) -> LinearModel:
        if len(rows.labels) < 2:
            return LinearModel.constant(rows, self.gives_chances)
        model, iterations = self._fit(
            rows.in_few_tasks(),
            regParam=params["l2"] if "l2" in params else 1 / (params["c"] * rows.size),
            standardization=self.standardise or "l2" in params,
            weightCol="weight",
            tol=self.tolerance,
            maxIter=self.max_iterations,
        )
        weights = dict(
            zip(rows.features, model.coefficients.toArray().tolist(), strict=True)
        )
        converged = iterations < self.max_iterations
        return LinearModel(weights, model.intercept, self.gives_chances, converged)

    def _tasks(self, rows: TrainingRows) -> int:
        """Return the task count, counting an oversized task as several since it caches more."""
        return max(rows.tasks or rows.partitions, math.ceil(rows.size / TASK_ROWS))

    @abstractmethod
    def _fit(self, train_df: DataFrame, **estimator_params) -> tuple[Model, int]:
        """Fit the MLlib estimator and return the model and its iteration count."""


@dataclass(frozen=True, kw_only=True)
class Logistic(LinearModelFamily):
    """Logistic regression; scores are probabilities, accurate to about five decimals by default."""

    tolerance: float = 1e-7

    name = "logistic"
    gives_chances = True

    def _fit(self, train_df: DataFrame, **estimator_params) -> tuple[Model, int]:
        model = LogisticRegression(**estimator_params).fit(train_df)
        return model, model.summary.totalIterations


@dataclass(frozen=True, kw_only=True)
class LinearSvm(LinearModelFamily):
    """A linear support vector machine with the hinge loss; scores are signed margins."""

    # The hinge loss is non-smooth, so its gradient never vanishes. A tighter tolerance takes
    # several times as many passes and lowers the objective by only about 0.01%.
    tolerance: float = 0.01

    name = "linear_svm"
    gives_chances = False

    def _fit(self, train_df: DataFrame, **estimator_params) -> tuple[Model, int]:
        model = LinearSVC(**estimator_params).fit(train_df)
        return model, model.summary().totalIterations
