"""Publish cleaned loans to a named table that analysts can query with SQL."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.operators.dedup import deduplicate_by_key
from riskframe.operators.joins import broadcast_if_small
from riskframe.plans.cleaning import clean, learn_fills, normalize, filter_and_impute
from riskframe.schema import LOAN_COLUMNS
from riskframe.sources.scratch import working_tables
from riskframe.sources.tables import create_local_df
from riskframe.sources.warehouse import Warehouse

_TABLE_TOTALS_SQL = """
    SELECT count(*) AS n_rows, count(DISTINCT loan_id) AS n_loan_ids, count(defaulted) AS n_labelled,
        count_if(defaulted = 1) AS n_defaults, coalesce(sum(nanvl(loan_amount, 0)), 0) AS total_amount
    FROM IDENTIFIER(:table)
"""
_LOAD_LOG_SCHEMA = "load_no int, week_start date, n_rows long, n_loan_ids long, n_labelled long, n_defaults long, total_amount double"


def with_week_start(feed: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday of the week in which a submission was received."""
    return feed.withColumn(
        "week_start", F.trunc(F.col("received_at").cast("date"), "week")
    )


def append_new_loans(warehouse: Warehouse, table: str, loans: DataFrame) -> None:
    """Idempotently append the materialized ``loans`` whose ids are not in the table. Only the table's ids are read."""
    existing_ids = (
        warehouse.read(table)
        .select("id")
        .join(broadcast_if_small(loans.select("id")), "id", "left_semi")
    )
    warehouse.append(table, loans.join(existing_ids, "id", "left_anti"))


def publish_weekly(
    warehouse: Warehouse, table: str, history: DataFrame, feed: DataFrame
) -> DataFrame:
    """Overwrite the table with the cleaned history, then append the cleaned feed in weekly batches.

    Returns one row per load with the table totals, queried through SQL after that load.
    """

    def query_totals() -> Row:
        return warehouse.spark.sql(
            _TABLE_TOTALS_SQL, {"table": warehouse.sql_name(table)}
        ).first()

    fills = learn_fills(history)
    warehouse.replace(table, clean(history, fills=fills))
    load_log = [(0, None, *query_totals())]
    with working_tables(warehouse.spark) as store:
        valid = filter_and_impute(
            with_week_start(feed).select(*LOAN_COLUMNS, "week_start"), fills=fills
        )
        staged = store(
            normalize(deduplicate_by_key(valid, "id")).sortWithinPartitions(
                "week_start"
            )
        )
        for (week,) in sorted(staged.select("week_start").distinct().collect()):
            append_new_loans(
                warehouse,
                table,
                staged.filter(F.col("week_start") == week).drop("week_start"),
            )
            load_log.append((len(load_log), week, *query_totals()))
    return create_local_df(warehouse.spark, load_log, _LOAD_LOG_SCHEMA)
