"""Queries that build model features and analyze how each relates to default."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.operators.association import correlations
from riskframe.operators.encoding import CategoryEncoder
from riskframe.operators.splitting import TEST_SHARE, assign_folds, subset_column
from riskframe.plans import portfolio
from riskframe.plans.cleaning import clean
from riskframe.plans.features import prepare, rank_features_by_auc, with_label
from riskframe.plans.scoring import Preprocessor
from riskframe.queries.inputs import feed, history
from riskframe.schema import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    columns_of_type,
)
from riskframe.sources.scratch import scratch_folder


def prepare_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the history, encode all string columns including ``loan_id``, and impute the remaining missing values."""
    return prepare(clean(history(spark, data_dir)), exclude=["id"]).rows


def imputed_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with missing values after cleaning, and the median used to impute each for training."""
    with Preprocessor.learn(history(spark, data_dir)) as (_, matrix):
        return matrix.imputed_columns()


def split_features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned history with the target column renamed to ``label``."""
    return with_label(clean(history(spark, data_dir)))


def select_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``id`` and the string columns of the cleaned history, which still need encoding."""
    cleaned = clean(history(spark, data_dir))
    return cleaned.select("id", *columns_of_type(cleaned, StringType))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the categorical columns of the raw history."""
    categories = history(spark, data_dir).select("id", *CATEGORY_COLUMNS)
    return CategoryEncoder.learn(categories, CATEGORY_COLUMNS).encode(
        categories, ["id"]
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each cleaned loan's feature vector and explode it into rows of position, value and feature name."""
    matrix = prepare(clean(history(spark, data_dir)))
    entries = matrix.vectors().select(
        "id", F.posexplode(vector_to_array("features")).alias("position", "value")
    )
    return entries.withColumn(
        "feature", F.lit(list(matrix.features))[F.col("position")]
    )


def encode_new_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on the history, save and reload it, and use it to clean and encode the feed."""
    folder = scratch_folder(spark, "preparation")
    with Preprocessor.learn(history(spark, data_dir)) as (fitted, _):
        fitted.save(spark, folder)
    preprocessor = Preprocessor.load(spark, folder)
    return preprocessor.encode(preprocessor.clean(feed(spark, data_dir))).drop(
        "loan_id"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an exact 80/20 train/test split of the submissions, stratified by label."""
    with_folds = assign_folds(
        with_label(history(spark, data_dir)), ["id"], n_folds=1, test_share=TEST_SHARE
    )
    return with_folds.select("id", "label", subset_column())


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the submissions to five folds, stratified by label."""
    return assign_folds(with_label(history(spark, data_dir)), ["id"]).select(
        "id", "label", "fold"
    )


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and loan amount totals for each value of each categorical column after cleaning."""
    return portfolio.aggregate_by_segment(clean(history(spark, data_dir)))


def default_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each decile of each numeric column after cleaning."""
    return portfolio.aggregate_by_decile(clean(history(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the cleaned numeric, flag and target columns to detect redundant features or target leakage."""
    return correlations(
        clean(history(spark, data_dir)), [*NUMERIC_COLUMNS, *FLAG_COLUMNS, "defaulted"]
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by univariate AUC, as a baseline for model performance."""
    with Preprocessor.learn(history(spark, data_dir)) as (_, matrix):
        return rank_features_by_auc(matrix)
