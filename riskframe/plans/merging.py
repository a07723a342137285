"""Incremental upserts of new submissions into a table of cleaned loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.impute import (
    FillValue,
    fill_values_from_table,
    fill_values_to_table,
)
from riskframe.operators.joins import broadcast_if_small, join_null_safe
from riskframe.plans.cleaning import clean, learn_fills
from riskframe.sources.scratch import materialize
from riskframe.sources.warehouse import Warehouse


def store_cleaned(warehouse: Warehouse, table: str, raw_loans: DataFrame) -> DataFrame:
    """Overwrite ``table`` with the cleaned loans and ``<table>_fill_values`` with the values used for imputation."""
    fills = learn_fills(raw_loans)
    cleaned = clean(raw_loans, fills=fills)
    warehouse.replace(
        f"{table}_fill_values", fill_values_to_table(warehouse.spark, fills)
    )
    return warehouse.replace(table, cleaned)


def load_fill_values(warehouse: Warehouse, table: str) -> list[FillValue]:
    """Load the fill values that :func:`store_cleaned` saved with ``table``."""
    return fill_values_from_table(warehouse.read(f"{table}_fill_values"))


def merge_submissions(warehouse: Warehouse, table: str, feed: DataFrame) -> DataFrame:
    """Clean the feed with the stored fill values and upsert it, keeping the row with the lowest id per loan.

    The merge is atomic, idempotent and independent of how the feed is batched. Returns the
    table with a ``merge_action`` of "inserted", "replaced" or "kept".
    """
    target = warehouse.read(table)
    incoming = clean(
        feed.select(*target.columns), fills=load_fill_values(warehouse, table)
    )
    stored_id = F.col("stored_id")
    upserts = materialize(
        join_null_safe(
            incoming,
            target.select("loan_id", F.col("id").alias("stored_id")),
            ["loan_id"],
            "left",
        )
        .filter(stored_id.isNull() | (F.col("id") < stored_id))
        .select(
            *target.columns,
            F.when(stored_id.isNull(), "inserted")
            .otherwise("replaced")
            .alias("merge_action"),
        )
    )
    actions = broadcast_if_small(upserts.select("loan_id", "merge_action"))
    if not upserts.isEmpty():
        unchanged = join_null_safe(target, actions, ["loan_id"], "left_anti")
        target = warehouse.replace(
            table, unchanged.unionByName(upserts.drop("merge_action"))
        )
    return join_null_safe(target, actions, ["loan_id"], "left").fillna(
        {"merge_action": "kept"}
    )
