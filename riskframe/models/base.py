"""Base classes and shared utilities for classifiers.

A learner holds hyperparameters, and fitting it produces a model. Fitting and scoring are both batched, so that a grid
search can share work between its candidates.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, ClassVar, NamedTuple, Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskframe.functions.draws import DEFAULT_SEED, row_hash
from riskframe.functions.numeric import nan_to_null
from riskframe.session import run_concurrently
from riskframe.sources.scratch import checkpoint

# MLlib rejects NaN, so tree models receive missing values as a sentinel larger than any other value.
MISSING_SENTINEL = 1e300
MAX_PARTITION_ROWS = 1 << 20


def feature_values(features: Sequence[str]) -> list[Column]:
    return [F.coalesce(nan_to_null(name), F.lit(MISSING_SENTINEL)) for name in features]


def feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*feature_values(features)))


def partition_count(n_rows: int) -> int:
    """Return the number of partitions to train on.

    Each partition adds a histogram to merge at every step, so square-root scaling balances scan and merge costs.
    """
    return max(
        math.ceil(math.sqrt(n_rows) / 100), math.ceil(n_rows / MAX_PARTITION_ROWS)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training data with ``keys`` that identify a row, numeric ``features``, a 0/1 ``label`` and a ``fold``."""

    rows: DataFrame
    keys: Sequence[str]
    features: Sequence[str]

    @cached_property
    def _summary(self) -> list[Row]:
        has_missing = F.array(
            *(F.bool_or(nan_to_null(name).isNull()) for name in self.features)
        ).alias("gaps")
        return (
            self.rows.groupBy("fold", "label")
            .agg(F.count("*").alias("n"), has_missing)
            .collect()
        )

    def label_counts(self, holdout: int | None = None) -> list[int]:
        """Return the row counts for labels 0 and 1, excluding the ``holdout`` fold."""
        return [
            sum(
                row.n
                for row in self._summary
                if row.label == label and row.fold != holdout
            )
            for label in (0, 1)
        ]

    def require_complete(self) -> None:
        incomplete = [
            name
            for i, name in enumerate(self.features)
            if any(row.gaps[i] for row in self._summary)
        ]
        if incomplete:
            raise ValueError(
                f"only trees can use features with missing values: {', '.join(incomplete)}"
            )

    @cached_property
    def vectors(self) -> DataFrame:
        """The ``(features, label, fold)`` DataFrame, checkpointed once and shared by all fits.

        MLlib samples rows by their position within a partition. Partitioning and sort order are derived here from a
        hash of the keys and the row count, so a fit is independent of the cluster and of input order or partitioning.
        """
        key_hash = row_hash(self.keys, DEFAULT_SEED, "training").alias("_lot")
        hashed = self.rows.select(key_hash, *self.features, "label", "fold")
        n_partitions = partition_count(sum(self.label_counts()))
        partitioned = hashed.repartition(n_partitions, "_lot").sortWithinPartitions(
            hashed.columns
        )
        return checkpoint(
            partitioned.select(
                feature_vector(self.features).alias("features"), "label", "fold"
            )
        )


class FitSpec(NamedTuple):
    """A learner to fit on all folds except ``left_out``."""

    learner: Learner
    left_out: int | None = None


class Learner(ABC):
    """The hyperparameters of a binary classifier."""

    # Whether fitting reads ``TrainingSet.vectors``, which requires a shuffle and a copy of the data.
    needs_vectors: ClassVar[bool] = True
    # Whether models stay small regardless of training set size, so the models of all folds fit in memory at once.
    has_small_models: ClassVar[bool] = False

    @classmethod
    @abstractmethod
    def fit_together(cls, data: TrainingSet, specs: Sequence[FitSpec]) -> list[Model]:
        """Fit one model per spec. All learners must be instances of this class."""


class Model(ABC):
    """A fitted binary classifier, which reads its features from the columns named in ``features``."""

    features: Sequence[str]

    @classmethod
    @abstractmethod
    def score_together(cls, df: DataFrame, models: Sequence[Self]) -> DataFrame:
        """Add ``scores``, an array of each model's probability of label 1. All models must be of this class."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1."""
        return (
            self.score_together(df, [self])
            .withColumn("score", F.col("scores")[0])
            .drop("scores")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or an empty dict for a model without splits."""
        return {}


def group_indices_by_type(items: Iterable[Any]) -> dict[type, list[int]]:
    """Map each type to the indices of the items of that type."""
    indices = defaultdict(list)
    for index, item in enumerate(items):
        indices[type(item)].append(index)
    return indices


def fit_all(data: TrainingSet, specs: Sequence[FitSpec]) -> list[Model]:
    """Fit one model per spec. Learners are batched by class, and the batches run concurrently."""
    if not all(all(data.label_counts(spec.left_out)) for spec in specs):
        raise ValueError("both labels must occur among the training rows")
    groups = group_indices_by_type(spec.learner for spec in specs)
    # Materialize the shared vectors before the concurrent jobs that read them start.
    df = data.vectors if any(cls.needs_vectors for cls in groups) else data.rows
    jobs = (
        partial(cls.fit_together, data, [specs[i] for i in indices])
        for cls, indices in groups.items()
    )
    models = {}
    for indices, fitted in zip(
        groups.values(), run_concurrently(df.sparkSession, jobs), strict=True
    ):
        models.update(zip(indices, fitted, strict=True))
    return [models[index] for index in range(len(specs))]
