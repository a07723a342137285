"""Save and load fitted models as Parquet, which, unlike pickle, can be inspected and is safe to load."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from riskframe.models.base import Model
from riskframe.models.logistic import LogisticModel
from riskframe.models.mllib import MllibModel
from riskframe.sources.tables import create_local_df

_HEADER_SCHEMA = (
    "kind string, features array<string>, weights array<double>, intercept double"
)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model to the directory ``path``, which must not already contain a model."""
    match model:
        case LogisticModel():
            header = ("logistic", model.features, model.weights, model.intercept)
        case MllibModel():
            header = ("mllib", model.features, model.weights, None)
            PipelineModel(list(model.members)).save(f"{path}/mllib")
        case _:
            raise TypeError(f"cannot save a {type(model).__name__}")
    create_local_df(spark, [header], _HEADER_SCHEMA).write.parquet(f"{path}/header")


def load_model(spark: SparkSession, path: str) -> Model:
    kind, features, weights, intercept = (
        spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/header").first()
    )
    match kind:
        case "logistic":
            return LogisticModel(features, weights, intercept)
        case "mllib":
            return MllibModel(
                features, PipelineModel.load(f"{path}/mllib").stages, weights
            )
    raise ValueError(f"{path} holds a model of the unknown kind {kind!r}; fit it again")
