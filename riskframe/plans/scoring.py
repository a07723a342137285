"""Score new applications with a preprocessor and model fitted on the history. Nothing is fitted on the new rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.base import FitSpec, Learner, Model, fit_all
from riskframe.models.storage import load_model, save_model
from riskframe.operators.classification import DEFAULT_THRESHOLD, prediction
from riskframe.operators.impute import (
    FillValue,
    fill_values_from_table,
    fill_values_to_table,
)
from riskframe.plans.cleaning import clean, clean_submissions, learn_fills
from riskframe.plans.features import Encoding, TrainingMatrix, prepare
from riskframe.plans.training import Split
from riskframe.schema import KEY_COLUMNS, present_columns
from riskframe.sources.scratch import working_tables
from riskframe.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state: fill values for cleaning, plus category codes and medians for encoding."""

    fills: Sequence[FillValue]
    encoding: Encoding

    @classmethod
    @contextmanager
    def learn(cls, history: DataFrame) -> Iterator[tuple[Preprocessor, TrainingMatrix]]:
        """Fit on raw loans. Yield the preprocessor and a training matrix that is only valid inside the context."""
        fills = learn_fills(history)
        with working_tables(history.sparkSession) as store:
            matrix = prepare(store(clean(history, fills=fills)), is_stored=True)
            yield cls(fills, matrix.encoding), matrix

    def clean(self, feed: DataFrame) -> DataFrame:
        """Clean a batch or a stream of submissions."""
        return clean_submissions(feed, self.fills)

    def encode(self, cleaned: DataFrame) -> DataFrame:
        """Encode a cleaned batch. ``n_unseen`` counts each row's categorical values not seen during fitting."""
        encoded = self.encoding.apply(cleaned).withColumnRenamed("defaulted", "label")
        return encoded.withColumn("n_unseen", self.encoding.count_unseen())

    def save(self, spark: SparkSession, folder: str) -> None:
        fill_values_to_table(spark, self.fills).write.parquet(f"{folder}/fill_values")
        self.encoding.save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        return cls(
            fill_values_from_table(spark.read.parquet(f"{folder}/fill_values")),
            Encoding.load(spark, folder),
        )


@dataclass(frozen=True)
class Scorer:
    """A model and the preprocessor it was trained with, saved and replaced together as one version."""

    preparation: Preprocessor
    model: Model

    @classmethod
    def fit(cls, history: DataFrame, learner: Learner) -> Scorer:
        """Clean the raw loans and train on all remaining rows, with no holdout set."""
        with Preprocessor.learn(history) as (preprocessor, matrix):
            (model,) = fit_all(
                Split.of(matrix, test_share=0).training, [FitSpec(learner)]
            )
        return cls(preprocessor, model)

    def score_cleaned(
        self, cleaned: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the key columns, ``label`` if present, the probability of default and the predicted class."""
        scores = self.model.score(self.preparation.encode(cleaned))
        passthrough_columns = present_columns(scores, [*KEY_COLUMNS, "label"])
        return scores.select(
            *passthrough_columns, "score", prediction(threshold).alias("prediction")
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        with warehouse.new_version(name) as folder:
            self.preparation.save(warehouse.spark, str(folder))
            save_model(warehouse.spark, self.model, f"{folder}/model")

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Scorer:
        folder = warehouse.current_folder(name)
        return cls(
            Preprocessor.load(warehouse.spark, folder),
            load_model(warehouse.spark, f"{folder}/model"),
        )


def score_batch(
    warehouse: Warehouse,
    scorer_name: str,
    feed: DataFrame,
    table: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score submissions with a saved scorer and overwrite ``table`` with the scores."""
    scorer = Scorer.load(warehouse, scorer_name)
    return warehouse.replace(
        table, scorer.score_cleaned(scorer.preparation.clean(feed), threshold)
    )
