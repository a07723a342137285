"""Default models with fixed hyperparameters, and training diagnostics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.draws import DEFAULT_SEED
from riskframe.models.base import FitSpec, Learner, Model, TrainingSet, fit_all
from riskframe.models.boosting import BoostedTrees
from riskframe.models.forest import RandomForest
from riskframe.models.leaves import BoosterLeaves
from riskframe.models.logistic import LogisticLearner
from riskframe.models.tuning import Grids, Winner, score_with_named, search
from riskframe.operators.auc import exact_auc_by_index
from riskframe.operators.classification import prediction
from riskframe.operators.curves import row_log_loss
from riskframe.operators.splitting import (
    N_FOLDS,
    TEST_FOLD,
    TEST_SHARE,
    assign_folds,
    subset_column,
)
from riskframe.plans.features import TrainingMatrix, get_key_columns
from riskframe.sources.tables import create_local_df

# Candidate inverse regularization strengths for logistic regression.
C_VALUES = (0.01, 0.1, 1.0, 10.0)

DEFAULT_LEARNERS = {
    "logistic": LogisticLearner(c=1.0),
    "random_forest": RandomForest(n_trees=100, depth=10, features_per_split="sqrt"),
    "boosted_trees": BoostedTrees(n_rounds=100, depth=3, rate=0.1, row_share=0.8),
    "min_leaf_boosting": BoostedTrees(
        n_rounds=100, depth=6, rate=0.1, min_leaf_rows=20, bins=255
    ),
}


@dataclass(frozen=True)
class Split:
    """A train/test split with a fold assigned to every row. Test rows are assigned ``TEST_FOLD``."""

    rows: DataFrame
    training: TrainingSet

    @classmethod
    def of(
        cls,
        matrix: TrainingMatrix,
        n_folds: int = 1,
        test_share: float = TEST_SHARE,
        seed: int = DEFAULT_SEED,
    ) -> Split:
        """Split the matrix. The test set depends on ``seed`` and ``test_share``, but not on ``n_folds``."""
        keys = get_key_columns(matrix.rows)
        rows = assign_folds(matrix.rows, keys, n_folds, test_share, seed)
        return cls(
            rows,
            TrainingSet(rows.filter(F.col("fold") != TEST_FOLD), keys, matrix.features),
        )

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("fold") == TEST_FOLD)


def fit_learners(
    training_set: TrainingSet, learners: Mapping[str, Learner]
) -> dict[str, Model]:
    """Fit each learner on the full training set."""
    return dict(
        zip(
            learners,
            fit_all(training_set, [FitSpec(learner) for learner in learners.values()]),
            strict=True,
        )
    )


def train_and_score(matrix: TrainingMatrix, learner: Learner) -> DataFrame:
    """Hold out 20% of the loans, fit on the rest, and score both the training and test sets."""
    split = Split.of(matrix)
    (model,) = fit_all(split.training, [FitSpec(learner)])
    return model.score(split.rows).select(
        "id", subset_column(), "label", "score", prediction().alias("prediction")
    )


def held_out_scores(
    matrix: TrainingMatrix, learners: Mapping[str, Learner]
) -> DataFrame:
    """Fit each learner on 80% of the loans and return its scores on the holdout set."""
    split = Split.of(matrix)
    return score_with_named(
        split.test, fit_learners(split.training, learners), ["id", "label"]
    )


def cross_validate_grids(matrix: TrainingMatrix, grids: Grids) -> DataFrame:
    """Return each candidate's cross-validated AUC on the training set."""
    return search(Split.of(matrix, N_FOLDS).training, grids, N_FOLDS).ranking


def rank_features(matrix: TrainingMatrix, learners: Mapping[str, Learner]) -> DataFrame:
    """Fit the learners on the training set and return their :func:`importance_table`."""
    return importance_table(
        matrix.rows.sparkSession, fit_learners(Split.of(matrix).training, learners)
    )


def importance_table(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Rank each tree model's features by normalized gain importance. Other models produce no rows."""
    rows = []
    for name, model in models.items():
        importances = sorted(
            model.importances().items(), key=lambda item: (-item[1], item[0])
        )
        rows += [
            (name, feature, importance, rank)
            for rank, (feature, importance) in enumerate(importances, start=1)
        ]
    return create_local_df(
        spark,
        rows,
        "model string, feature string, importance double, importance_rank int",
    )


def regularization_path(
    matrix: TrainingMatrix, c_values: Sequence[float] = C_VALUES
) -> DataFrame:
    """Fit logistic regression on all rows for each ``c`` and return the weights and objective value."""
    training_set = Split.of(matrix, test_share=0).training
    models = fit_all(training_set, [FitSpec(LogisticLearner(c)) for c in c_values])
    losses = training_set.rows.agg(
        *(F.sum(model.row_loss()) for model in models)
    ).first()
    rows = []
    for c, model, loss in zip(c_values, models, losses, strict=True):
        objective = sum(weight**2 for weight in model.weights) / 2 + c * loss
        terms = [
            *zip(model.features, model.weights, strict=True),
            ("intercept", model.intercept),
        ]
        rows += [
            (c, term, weight, sum(training_set.label_counts()), objective)
            for term, weight in terms
        ]
    schema = "c double, term string, weight double, n_rows bigint, objective double"
    return create_local_df(training_set.rows.sparkSession, rows, schema)


def cross_validate_penalty(
    matrix: TrainingMatrix, c_values: Sequence[float] = C_VALUES
) -> tuple[DataFrame, Winner]:
    """Return out-of-fold scores for each ``c`` with ``mean_auc`` and ``is_best``, and the refitted best candidate."""
    c_values = sorted(c_values)
    training_set = Split.of(matrix, N_FOLDS, test_share=0).training
    result = search(
        training_set, {"logistic": [LogisticLearner(c) for c in c_values]}, N_FOLDS
    )
    c = F.lit([float(c) for c in c_values])[F.col("candidate_no")].alias("c")
    scores = result.fold_scores.join(
        F.broadcast(result.ranking), ["family", "candidate_no"]
    )
    return (
        scores.select("id", c, "fold", "label", "score", "mean_auc", "is_best"),
        result.winners["logistic"],
    )


def learning_curve(
    matrix: TrainingMatrix, learner: BoostedTrees, n_rounds: int
) -> DataFrame:
    """Compute the train and test log loss and the test AUC after each boosting round."""
    split = Split.of(matrix)
    (model,) = fit_all(split.training, [FitSpec(replace(learner, n_rounds=n_rounds))])
    scores = BoosterLeaves.of(model).staged_scores(matrix.rows.sparkSession)
    round_scores = split.rows.select(
        "fold", "label", F.posexplode(scores).alias("place", "score")
    )

    subsets = {"train": F.col("fold") != TEST_FOLD, "test": F.col("fold") == TEST_FOLD}
    counts = (
        F.count_if(in_subset).alias(f"n_{subset}")
        for subset, in_subset in subsets.items()
    )
    means = (
        F.avg(F.when(in_subset, F.col("loss"))).alias(f"{subset}_log_loss")
        for subset, in_subset in subsets.items()
    )
    losses = (
        round_scores.withColumn("loss", row_log_loss())
        .groupBy("place")
        .agg(*counts, *means)
    )
    aucs = exact_auc_by_index(split.test, scores).select(
        "place", F.col("auc").alias("test_auc")
    )
    return losses.join(aucs, "place").select(
        (F.col("place") + 1).alias("round_no"), *losses.columns[1:], "test_auc"
    )
