"""L2-regularised logistic regression, fitted with Newton's method."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.models.base import FitSpec, Learner, Model, TrainingSet, feature_values
from riskframe.models.newton import LogisticProblem, minimise


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """Minimises half the sum of squared weights plus ``c`` times the summed log loss.

    The penalty applies to the weights of the unscaled features, but not to the intercept. Fitting raises an error if
    it does not converge.
    """

    c: float = 1.0

    needs_vectors = False
    has_small_models = True

    @classmethod
    def fit_together(
        cls, data: TrainingSet, specs: Sequence[FitSpec]
    ) -> list[LogisticModel]:
        """Fit all specs using shared scans. There is no sampling, so the rows need no repartitioning or sorting."""
        data.require_complete()
        problems = [
            LogisticProblem(learner.c, holdout, _base_rate_weights(data, holdout))
            for learner, holdout in specs
        ]
        df = data.rows.select(
            F.array(*feature_values(data.features)).alias("features"), "label", "fold"
        )
        solutions = (weights.tolist() for weights in minimise(df, problems))
        return [
            LogisticModel(data.features, weights, intercept)
            for *weights, intercept in solutions
        ]


def _base_rate_weights(data: TrainingSet, holdout: int | None) -> np.ndarray:
    negatives, positives = data.label_counts(holdout)
    return np.append(np.zeros(len(data.features)), np.log(positives / negatives))


@dataclass(frozen=True)
class LogisticModel(Model):
    """A fitted logistic regression, scored as a plain SQL expression in both batch and streaming queries."""

    features: Sequence[str]
    weights: Sequence[float]
    intercept: float

    def log_odds(self) -> Column:
        terms = (
            f"`{name}` * {weight!r}D"
            for name, weight in zip(self.features, self.weights, strict=True)
        )
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def row_loss(self) -> Column:
        """Return the log loss of each labelled row, in a numerically stable form that cannot overflow."""
        negative_margin = self.log_odds() * (1 - F.col("label") * 2)
        return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
            F.exp(-F.abs(negative_margin))
        )

    @classmethod
    def score_together(
        cls, df: DataFrame, models: Sequence[LogisticModel]
    ) -> DataFrame:
        return df.withColumn(
            "scores", F.array(*(1 / (1 + F.exp(-model.log_odds())) for model in models))
        )
