"""Queries that run a streaming job until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.cleaning import learn_fills
from riskframe.plans.scoring import Scorer
from riskframe.plans.training import DEFAULT_LEARNERS
from riskframe.queries.inputs import history
from riskframe.schema import FEED_SCHEMA, SCORE_LOG_SCHEMA
from riskframe.sources.tables import stream_table
from riskframe.sources.warehouse import Warehouse
from riskframe.streaming import intake, monitors


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "loan_feed", FEED_SCHEMA)


def stream_clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean the feed, using fill values computed from the loan history."""
    warehouse = Warehouse.temporary(spark)
    fills = learn_fills(history(spark, data_dir))
    intake.clean_feed(
        _read_feed_stream(spark, data_dir), fills, warehouse, "submissions"
    ).awaitTermination()
    return warehouse.read("submissions")


def stream_score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression model on the loan history, save it, and use it to score the feed."""
    warehouse = Warehouse.temporary(spark)
    Scorer.fit(history(spark, data_dir), DEFAULT_LEARNERS["logistic"]).save(
        warehouse, "scorer"
    )
    intake.score_feed(
        _read_feed_stream(spark, data_dir), "scorer", warehouse, "scores"
    ).awaitTermination()
    return warehouse.read("scores")


def stream_first_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's first submission and submission count, including late-arriving data."""
    warehouse = Warehouse.temporary(spark)
    intake.track_first_submissions(
        _read_feed_stream(spark, data_dir), warehouse, "first_submissions"
    ).awaitTermination()
    return warehouse.read("first_submissions")


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, incomplete and out-of-range submissions per day to detect ingestion problems."""
    warehouse = Warehouse.temporary(spark)
    monitors.monitor_quality(
        _read_feed_stream(spark, data_dir), warehouse, "daily_quality"
    ).awaitTermination()
    return warehouse.read("daily_quality")


def stream_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill values used in cleaning (median, means and modes) over all submissions in the feed."""
    warehouse = Warehouse.temporary(spark)
    monitors.track_fill_values(
        _read_feed_stream(spark, data_dir), warehouse, "fill_values"
    ).awaitTermination()
    return warehouse.read("fill_values").select(
        "column_name", "number_value", "text_value", "n_values"
    )


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily confusion matrix counts and mean score."""
    warehouse = Warehouse.temporary(spark)
    scores_df = stream_table(spark, data_dir, "holdout_scores", SCORE_LOG_SCHEMA)
    monitors.monitor_models(
        scores_df, warehouse, "daily_model_figures"
    ).awaitTermination()
    return warehouse.read("daily_model_figures")
