"""Streams that maintain small summary tables. Each micro-batch overwrites its table, so replays are idempotent."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.classification import DEFAULT_THRESHOLD, outcome_counts
from riskframe.operators.dedup import deduplicate_by_key
from riskframe.operators.filters import drop_null_rows
from riskframe.operators.impute import fill_values_to_table
from riskframe.plans.audit import is_complete, is_credit_score_in_range
from riskframe.plans.cleaning import STANDARD_RULES, CleaningRules
from riskframe.sources.warehouse import Batch, Warehouse
from riskframe.streaming.runner import start_stream
from riskframe.streaming.tallies import aggregate_value_stats, update_fill_values

LATE_AFTER = timedelta(hours=1)


def monitor_quality(
    feed: DataFrame, warehouse: Warehouse, table: str, interval: str | None = None
) -> StreamingQuery:
    """Count deliveries, distinct submissions and their data quality violations per submission date."""
    violations = {
        "n_late": F.col("received_at") > F.col("submitted_at") + F.lit(LATE_AFTER),
        "n_missing_critical": ~is_complete(),
        "n_out_of_range": ~is_credit_score_in_range(),
        "n_no_loan_id": F.isnull("loan_id"),
    }
    submitted_on = F.col("submitted_at").cast("date").alias("submitted_on")
    submissions_df = deduplicate_by_key(
        feed.select(
            submitted_on, "id", *(expr.alias(name) for name, expr in violations.items())
        ),
        "id",
    )
    # Union in a date-only row per delivery, so counting null ids gives the row count before deduplication.
    daily_metrics_df = (
        submissions_df.unionByName(feed.select(submitted_on), allowMissingColumns=True)
        .groupBy("submitted_on")
        .agg(
            F.count_if(F.isnull("id")).alias("n_deliveries"),
            F.count("id").alias("n_submissions"),
            *(F.count_if(name).alias(name) for name in violations),
        )
    )
    return _start_overwrite_stream(daily_metrics_df, warehouse, table, interval)


def monitor_models(
    scores: DataFrame,
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Track the confusion matrix counts, mean score and unscored row count per model and scoring date."""
    daily_metrics_df = scores.groupBy(
        "model", F.col("scored_at").cast("date").alias("scored_on")
    ).agg(
        F.count_if(F.isnull("score")).alias("n_unscored"),
        *outcome_counts(threshold),
        F.avg("score").alias("mean_score"),
    )
    return _start_overwrite_stream(daily_metrics_df, warehouse, table, interval)


def track_fill_values(
    feed: DataFrame,
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> StreamingQuery:
    """Incrementally maintain exact fill values over all distinct submissions, using each batch's updated counts."""
    submissions_df = deduplicate_by_key(
        drop_null_rows(feed, rules.critical).select("id", *rules.fills), "id"
    )

    def refresh_fill_values(updates_df: DataFrame, batch: Batch) -> None:
        fill_values = update_fill_values(
            warehouse, table, updates_df, batch, rules.fills
        )
        warehouse.replace(table, fill_values_to_table(warehouse.spark, fill_values))

    return start_stream(
        aggregate_value_stats(submissions_df, rules.fills),
        warehouse,
        table,
        refresh_fill_values,
        "update",
        interval,
    )


def _start_overwrite_stream(
    summary_df: DataFrame, warehouse: Warehouse, table: str, interval: str | None
) -> StreamingQuery:
    def overwrite_table(batch_df: DataFrame, _: Batch) -> None:
        warehouse.replace(table, batch_df.hint("rebalance"))

    return start_stream(
        summary_df, warehouse, table, overwrite_table, "complete", interval
    )
