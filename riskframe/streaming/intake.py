"""Streaming jobs that ingest, clean and score loans, and track each loan's first submission.

Each job can be stopped at any point and restarted with exactly-once results. None drops late-arriving rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.dedup import deduplicate_by_key
from riskframe.operators.impute import FillValue
from riskframe.plans.cleaning import clean_submissions
from riskframe.plans.intake import REQUIRED_FIELDS
from riskframe.plans.scoring import Scorer
from riskframe.schema import RAW_LOAN_SCHEMA
from riskframe.sources.csv import (
    parse_lines,
    refuse_hidden_files,
    sort_delivery,
    with_origin,
)
from riskframe.sources.scratch import cached
from riskframe.sources.tables import BYTES_PER_BATCH
from riskframe.sources.warehouse import Batch, Warehouse
from riskframe.streaming.runner import start_stream

FIRST_SUBMISSION_COLUMNS = (
    "income",
    "loan_amount",
    "credit_score",
    "defaulted",
    "submitted_on",
)


def ingest_csv(
    input_dir: str,
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Ingest each CSV file that arrives in ``input_dir`` once. Invalid lines are written to ``<table>_quarantine``.

    Spark would silently skip hidden files, so they fail the stream at startup or on the next micro-batch.
    """
    refuse_hidden_files(warehouse.spark, input_dir)

    def ingest_batch(lines_df: DataFrame, batch: Batch) -> None:
        refuse_hidden_files(warehouse.spark, input_dir)
        with cached(
            parse_lines(lines_df, RAW_LOAN_SCHEMA, REQUIRED_FIELDS)
        ) as parsed_df:
            validation_result = sort_delivery(parsed_df)
            warehouse.append(table, validation_result.records, batch)
            warehouse.append(f"{table}_quarantine", validation_result.unsound, batch)

    raw_df = warehouse.spark.readStream.option(
        "maxBytesPerTrigger", bytes_per_batch
    ).text(input_dir)
    return start_stream(
        with_origin(raw_df), warehouse, table, ingest_batch, interval=interval
    )


def ingest_ledger(warehouse: Warehouse, table: str) -> DataFrame:
    """Summarize :func:`ingest_csv` output per file: loaded and quarantined rows, defaults and total loan amount."""
    loaded_df = warehouse.read(table).withColumn("is_loaded", F.lit(True))
    quarantined_df = warehouse.read(f"{table}_quarantine").withColumn(
        "is_loaded", F.lit(False)
    )
    return (
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if("is_loaded").alias("n_loaded"),
            F.count_if(~F.col("is_loaded")).alias("n_quarantined"),
            F.count_if(F.col("defaulted") == 1).alias("n_defaults"),
            F.coalesce(F.sum("loan_amount"), F.lit(0.0)).alias("total_amount"),
        )
    )


def clean_feed(
    feed: DataFrame,
    fills: Sequence[FillValue],
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate submissions, clean them with the given fill values, and append them to ``table``."""
    cleaned_df = clean_submissions(feed, fills)
    return start_stream(
        cleaned_df,
        warehouse,
        table,
        partial(warehouse.append, table),
        interval=interval,
    )


def score_feed(
    feed: DataFrame,
    scorer_name: str,
    warehouse: Warehouse,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each submission with a saved scorer and append the results to ``table``."""
    scorer = Scorer.load(warehouse, scorer_name)

    def score_batch(cleaned_df: DataFrame, batch: Batch) -> None:
        with cached(cleaned_df):
            warehouse.append(table, scorer.score_cleaned(cleaned_df), batch)

    return start_stream(
        scorer.preparation.clean(feed.drop("defaulted")),
        warehouse,
        table,
        score_batch,
        interval=interval,
    )


def track_first_submissions(
    feed: DataFrame, warehouse: Warehouse, table: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of each loan's first submission (lowest id) and submission count.

    Each micro-batch upserts only the affected loans. Placeholder ids are pre-aggregated before the shuffle to limit skew.
    """
    dated_df = feed.withColumn("submitted_on", F.col("submitted_at").cast("date"))
    submissions_df = deduplicate_by_key(
        dated_df.select("loan_id", "id", *FIRST_SUBMISSION_COLUMNS), "id"
    )
    first_submissions_df = submissions_df.groupBy("loan_id").agg(
        F.min("id").alias("id"),
        *(F.min_by(name, "id").alias(name) for name in FIRST_SUBMISSION_COLUMNS),
        F.count("*").alias("n_submissions"),
    )

    def upsert_batch(updates_df: DataFrame, _: Batch) -> None:
        warehouse.upsert(table, updates_df, ["loan_id"])

    return start_stream(
        first_submissions_df, warehouse, table, upsert_batch, "update", interval
    )
