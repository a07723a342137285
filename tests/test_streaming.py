"""Test stream recovery: input arrives in three batches, and two injected failures must not affect the output table."""

from collections.abc import Callable
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskframe.models.logistic import LogisticLearner
from riskframe.operators.dedup import deduplicate_by_key
from riskframe.plans.cleaning import learn_fills
from riskframe.plans.scoring import Scorer, score_batch
from riskframe.queries.sql import load_statement
from riskframe.schema import ATTRIBUTES, FEED_SCHEMA, SCORE_LOG_SCHEMA
from riskframe.sources.tables import read_table, stream_parquet
from riskframe.sources.warehouse import Warehouse
from riskframe.streaming import intake, monitors
from riskframe.streaming.runner import start_stream
from tests.awkward import make_edge_case_tables, csv_files, write_part
from tests.helpers import assert_same_rows, run_sql


class FailBeforeCommitWarehouse(Warehouse):
    @contextmanager
    def new_version(self, name):
        with super().new_version(name) as version_dir:
            yield version_dir
            raise InterruptedError("stopped on purpose")


class FailAfterCommitWarehouse(Warehouse):
    @contextmanager
    def new_version(self, name):
        with super().new_version(name) as version_dir:
            yield version_dir
        raise InterruptedError("stopped on purpose")


def run_with_injected_failures(
    warehouse: Warehouse, write_input: Callable[[int], None], start_query: Callable
) -> None:
    for batch_index, failing_warehouse_cls in enumerate(
        [None, FailAfterCommitWarehouse, FailBeforeCommitWarehouse]
    ):
        write_input(batch_index)
        if failing_warehouse_cls:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_query(
                    failing_warehouse_cls(warehouse.spark, str(warehouse.root))
                ).awaitTermination()
        start_query(warehouse).awaitTermination()


@pytest.fixture
def stream_through(spark, tmp_path, warehouse):
    def run(job, *args, source="loan_feed", schema=FEED_SCHEMA):
        table = make_edge_case_tables()[source]
        input_dir = tmp_path / "arrivals"
        run_with_injected_failures(
            warehouse,
            lambda batch_index: write_part(table, input_dir, batch_index, 3),
            lambda target: job(
                stream_parquet(spark, str(input_dir), schema), *args, target, "out"
            ),
        )

    return run


def test_clean_feed_matches_sql(spark, awkward_dir, warehouse, stream_through):
    stream_through(
        intake.clean_feed,
        learn_fills(read_table(spark, awkward_dir, "loan_applications")),
    )
    assert_same_rows(
        warehouse.read("out"),
        run_sql(awkward_dir, load_statement("stream_clean_loans")),
    )


def test_first_submissions_match_sql(awkward_dir, warehouse, stream_through):
    stream_through(intake.track_first_submissions)
    expected = run_sql(awkward_dir, load_statement("stream_first_application"))
    assert_same_rows(warehouse.read("out"), expected)


def test_daily_quality_matches_sql(awkward_dir, warehouse, stream_through):
    stream_through(monitors.monitor_quality)
    assert_same_rows(
        warehouse.read("out"),
        run_sql(awkward_dir, load_statement("stream_daily_quality")),
    )


def test_fill_values_match_sql(awkward_dir, warehouse, stream_through):
    stream_through(monitors.track_fill_values)
    expected = run_sql(awkward_dir, load_statement("stream_fill_values"))
    assert_same_rows(warehouse.read("out").select(*expected.column_names), expected)


def test_small_batch_emits_and_stores_only_updated_counts(
    spark, small_dir, warehouse, tmp_path
):
    feed_df = read_table(spark, small_dir, "loan_feed")
    input_dir = str(tmp_path / "arrivals")
    emitted_counts, stored_counts = [], []
    for batch_df in (
        feed_df,
        feed_df.dropna(subset=list(ATTRIBUTES)).limit(1).withColumn("id", -F.col("id")),
    ):
        batch_df.write.mode("append").parquet(input_dir)
        query = monitors.track_fill_values(
            stream_parquet(spark, input_dir, FEED_SCHEMA), warehouse, "out"
        )
        query.awaitTermination()
        emitted_counts.append(query.recentProgress[0].stateOperators[0].numRowsUpdated)
        stored_counts.append(warehouse.read("out_numbers").count())
    assert (
        emitted_counts[0] > 200
        and emitted_counts[1] == 18
        and stored_counts[1] == stored_counts[0] + 1
    )


def test_new_checkpoint_does_not_skip_first_batch(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "arrivals"))
    stream_df = stream_parquet(spark, str(tmp_path / "arrivals"), spark.range(0).schema)
    for checkpoint in ("first", "second"):
        start_stream(
            stream_df, warehouse, checkpoint, partial(warehouse.append, "out")
        ).awaitTermination()
    assert warehouse.read("out").count() == 6


def test_csv_ingestion_fails_on_files_spark_would_skip(warehouse, tmp_path):
    (tmp_path / "arrivals").mkdir()
    query = intake.ingest_csv(
        str(tmp_path / "arrivals"), warehouse, "raw", interval="100 milliseconds"
    )
    for name in ("_late.csv", "next.csv"):
        (tmp_path / "arrivals" / name).write_text("header\n")
    with pytest.raises(StreamingQueryException, match="rename _late.csv"):
        query.awaitTermination(60)
    with pytest.raises(OSError, match="rename _late.csv"):
        intake.ingest_csv(str(tmp_path / "arrivals"), warehouse, "raw")


def test_model_monitor_matches_sql(awkward_dir, warehouse, stream_through):
    stream_through(
        monitors.monitor_models, source="holdout_scores", schema=SCORE_LOG_SCHEMA
    )
    assert_same_rows(
        warehouse.read("out"),
        run_sql(awkward_dir, load_statement("stream_model_monitor")),
    )


def test_streaming_scores_match_batch_scores(
    spark, small_dir, awkward_dir, warehouse, stream_through
):
    Scorer.fit(
        read_table(spark, small_dir, "loan_applications"), LogisticLearner()
    ).save(warehouse, "scorer")
    stream_through(intake.score_feed, "scorer")
    batch_scores_df = score_batch(
        warehouse, "scorer", read_table(spark, awkward_dir, "loan_feed"), "batch_scores"
    )
    assert batch_scores_df.filter(
        "score IS NULL OR NOT score BETWEEN 0 AND 1"
    ).isEmpty()
    assert_same_rows(warehouse.read("out"), batch_scores_df.drop("label"))


def test_hot_key_is_deduplicated_before_shuffle(spark, warehouse, tmp_path):
    df = spark.range(3000).select(F.greatest("id", F.lit(2899)).alias("id")).coalesce(1)
    df.write.parquet(str(tmp_path / "arrivals"))
    deduplicated_df = deduplicate_by_key(
        stream_parquet(spark, str(tmp_path / "arrivals"), df.schema), "id"
    )
    query = start_stream(
        deduplicated_df, warehouse, "out", partial(warehouse.append, "out")
    )
    query.awaitTermination()
    assert warehouse.read("out").count() == 101
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_csv_files_are_ingested_exactly_once(awkward_dir, warehouse, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def write_input(batch_index):
        for name, lines in list(csv_files().items())[batch_index::3]:
            (input_dir / name).write_text(
                "".join(f"{line}\n" for line in lines), encoding="utf-8"
            )

    run_with_injected_failures(
        warehouse,
        write_input,
        lambda target: intake.ingest_csv(str(input_dir), target, "raw"),
    )
    select_list = (
        "file_name, n_sound AS n_loaded, n_bad_shape + n_bad_value AS n_quarantined"
    )
    expected_sql = f"SELECT {select_list} FROM ({load_statement('validate_csv_files')}) WHERE n_loaded + n_quarantined > 0"
    ledger_df = intake.ingest_ledger(warehouse, "raw")
    assert_same_rows(
        ledger_df.select("file_name", "n_loaded", "n_quarantined"),
        run_sql(awkward_dir, expected_sql),
    )
    assert ledger_df.filter("file_name = 'outcomes.csv'").select(
        "n_defaults", "total_amount"
    ).first() == (1, 500.0)
