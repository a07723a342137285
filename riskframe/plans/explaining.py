"""Feature attribution for scores: each feature's contribution to a loan's log odds relative to a baseline loan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.base import MISSING_SENTINEL, Learner, Model
from riskframe.models.leaves import BoosterLeaves
from riskframe.models.logistic import LogisticModel
from riskframe.models.storage import load_model, save_model
from riskframe.operators.order_statistics import Distribution
from riskframe.operators.reshape import explode_records
from riskframe.plans.scoring import Preprocessor
from riskframe.plans.training import DEFAULT_LEARNERS, Split, fit_learners
from riskframe.sources.files import Location
from riskframe.sources.tables import create_local_df
from riskframe.sources.warehouse import Warehouse

EXPLAINED_LEARNERS = {
    name: DEFAULT_LEARNERS[name] for name in ("logistic", "boosted_trees")
}


@dataclass(frozen=True)
class Explainer:
    """Explains logistic or boosted tree models against a ``baseline`` loan with each feature's upper median."""

    preparation: Preprocessor
    models: Mapping[str, Model]
    baseline: Mapping[str, float]

    @classmethod
    def fit(
        cls, history: DataFrame, learners: Mapping[str, Learner] = EXPLAINED_LEARNERS
    ) -> Explainer:
        with Preprocessor.learn(history) as (preprocessor, matrix):
            data = Split.of(matrix, test_share=0).training
            models = fit_learners(data, learners)
            middle_values = Distribution.of_columns(
                data.rows, data.features
            ).middle_values()
        return cls(
            preprocessor,
            models,
            {
                name: middle_values.get(name, [MISSING_SENTINEL])[-1]
                for name in data.features
            },
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        spark = warehouse.spark
        with warehouse.new_version(name) as folder:
            self.preparation.save(spark, str(folder))
            baseline = create_local_df(
                spark, self.baseline.items(), "feature string, value double"
            )
            baseline.coalesce(1).write.parquet(f"{folder}/baseline")
            for model_name, model in self.models.items():
                save_model(spark, model, f"{folder}/models/{model_name}")

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Explainer:
        spark = warehouse.spark
        folder = warehouse.current_folder(name)
        models_folder = Location(spark, f"{folder}/models")
        models = {
            model_name: load_model(spark, f"{models_folder}/{model_name}")
            for model_name in models_folder.names()
        }
        return cls(
            Preprocessor.load(spark, folder),
            models,
            dict(spark.read.parquet(f"{folder}/baseline").collect()),
        )

    def explain(self, feed: DataFrame) -> DataFrame:
        """Return one row per model, submission and feature, with its exact Shapley value and rank by contribution.

        A loan's contributions sum to ``log_odds`` minus ``base_log_odds``, and are ranked without a shuffle.
        """
        spark = feed.sparkSession
        features = next(iter(self.models.values())).features
        baseline = [self.baseline[name] for name in features]
        records = (
            {"model": name} | _build_explanation_columns(spark, model, baseline)
            for name, model in self.models.items()
        )
        values = F.array(*(F.col(name).cast("double") for name in features)).alias(
            "values"
        )
        explanations = self.preparation.encode(self.preparation.clean(feed)).select(
            "id", values, explode_records(records)
        )

        def build_reason(contribution: Column, index: Column) -> Column:
            name = F.lit(list(features))[index].alias("feature")
            value = F.col("values")[index].alias("feature_value")
            return F.struct(
                (-contribution).alias("order"),
                name,
                value,
                contribution.alias("contribution"),
            )

        ranked = F.posexplode(
            F.sort_array(F.transform("contributions", build_reason))
        ).alias("place", "reason")
        log_odds = F.aggregate(
            "contributions", F.col("base_log_odds"), lambda acc, x: acc + x
        )
        return (
            explanations.withColumn("log_odds", log_odds)
            .select("model", "id", ranked, "log_odds", "base_log_odds")
            .selectExpr(
                "model",
                "id",
                "reason.*",
                "place + 1 AS reason_rank",
                "log_odds",
                "base_log_odds",
            )
            .drop("order")
        )


def _build_explanation_columns(
    spark: SparkSession, model: Model, baseline: Sequence[float]
) -> dict:
    if isinstance(model, LogisticModel):
        terms = list(zip(model.features, model.weights, baseline, strict=True))
        contributions = F.array(
            *(
                (F.col(name) - baseline_value) * weight
                for name, weight, baseline_value in terms
            )
        )
        base_log_odds = model.intercept + sum(
            weight * baseline_value for _, weight, baseline_value in terms
        )
        return {"contributions": contributions, "base_log_odds": base_log_odds}
    leaves = BoosterLeaves.of(model)
    return {
        "contributions": leaves.contributions(spark, baseline),
        "base_log_odds": leaves.log_odds(baseline),
    }
