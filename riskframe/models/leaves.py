"""Staged scores and feature attributions for a boosted tree model, computed from each leaf's feature bounds."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskframe.models.base import feature_values
from riskframe.models.mllib import MAX_DEPTH, MllibModel
from riskframe.session import broadcast_model


class Leaf(NamedTuple):
    """A tree leaf that adds ``log_odds`` to rows whose ``features`` all fall within ``(lows, highs]``."""

    tree: int
    log_odds: float
    features: list[int]
    lows: np.ndarray
    highs: np.ndarray

    def admits(self, values: np.ndarray) -> np.ndarray:
        selected = values[..., self.features]
        return (selected > self.lows) & (selected <= self.highs)


@dataclass(frozen=True)
class BoosterLeaves:
    features: Sequence[str]
    leaves: Sequence[Leaf]

    @classmethod
    def of(cls, model: MllibModel) -> BoosterLeaves:
        (booster,) = model.members
        # MLlib's margin is half the log odds.
        leaves = [
            Leaf(
                index,
                2 * weight * value,
                list(bounds),
                *np.reshape(list(bounds.values()), (-1, 2)).T,
            )
            for index, (tree, weight) in enumerate(
                zip(booster._java_obj.trees(), booster.treeWeights, strict=True)
            )
            for value, bounds in _iter_leaf_bounds(tree.rootNode(), {})
        ]
        return cls(model.features, leaves)

    def staged_scores(self, spark: SparkSession) -> Column:
        """Return an array column with the predicted probability after each boosting iteration."""
        return self._per_row(spark, self._staged)

    def contributions(self, spark: SparkSession, baseline: Sequence[float]) -> Column:
        """Return an array column of each feature's exact Shapley value, in log odds relative to ``baseline``."""
        return self._per_row(spark, partial(self._shapley, baseline=np.array(baseline)))

    def log_odds(self, values: Sequence[float]) -> float:
        return sum(
            leaf.log_odds for leaf in self.leaves if leaf.admits(np.array(values)).all()
        )

    def _staged(self, rows: np.ndarray) -> np.ndarray:
        tree_log_odds = np.zeros((self.leaves[-1].tree + 1, len(rows)))
        for leaf in self.leaves:
            tree_log_odds[leaf.tree] += leaf.log_odds * leaf.admits(rows).all(axis=1)
        return 0.5 + 0.5 * np.tanh(0.5 * tree_log_odds.cumsum(axis=0).T)

    def _shapley(self, rows: np.ndarray, baseline: np.ndarray) -> np.ndarray:
        """Sum the closed-form Shapley values of all leaves (Lundberg et al., 2020).

        A coalition reaches a leaf if it includes every required feature (in bounds only for the row) and no blocking
        feature (in bounds only for the baseline). A leaf therefore only contributes to rows that are in bounds wherever
        the baseline is not, which prunes most rows.
        """
        shap_values = np.zeros_like(rows)
        factorials = np.array(
            [
                float(math.factorial(count))
                for count in range(min(len(baseline), MAX_DEPTH) + 1)
            ]
        )
        for leaf in self.leaves:
            in_bounds = leaf.admits(rows).T
            required = ~leaf.admits(baseline)
            reachable = np.flatnonzero(in_bounds[required].all(axis=0))
            blocking = ~in_bounds.take(reachable, axis=1)
            n_blocking = blocking.sum(axis=0)
            a, b = required.sum(), np.arange((~required).sum() + 1)
            weighted_log_odds = (
                leaf.log_odds * factorials[a] * factorials[b] / factorials[a + b]
            )
            gains, losses = (
                (weighted_log_odds * (1 / np.maximum(count, 1))).take(n_blocking)
                for count in (a, b)
            )
            for feature, is_required, is_blocking in zip(
                leaf.features, required, blocking, strict=True
            ):
                shap_values[:, feature][reachable] += (
                    gains if is_required else -losses * is_blocking
                )
        return shap_values

    def _per_row(
        self, spark: SparkSession, compute: Callable[[np.ndarray], np.ndarray]
    ) -> Column:
        broadcast_fn = broadcast_model(spark, compute)

        @F.arrow_udf("array<double>")
        def evaluate_batch(*columns: pa.Array) -> pa.Array:
            matrix = broadcast_fn.value(
                np.array([column.to_numpy() for column in columns]).T
            )
            return pa.FixedSizeListArray.from_arrays(
                matrix.ravel(), matrix.shape[1]
            ).cast(pa.list_(pa.float64()))

        return evaluate_batch(*feature_values(self.features))


def _iter_leaf_bounds(
    node: Any, bounds: dict[int, tuple[float, float]]
) -> Iterator[tuple[float, dict]]:
    """Yield the prediction and feature bounds of each leaf under an MLlib tree node."""
    if not node.numDescendants():
        yield node.prediction(), bounds
        return
    split = node.split()
    feature = split.featureIndex()
    threshold = split.threshold()
    low, high = bounds.get(feature, (-math.inf, math.inf))
    yield from _iter_leaf_bounds(
        node.leftChild(), bounds | {feature: (low, min(high, threshold))}
    )
    yield from _iter_leaf_bounds(
        node.rightChild(), bounds | {feature: (max(low, threshold), high)}
    )
