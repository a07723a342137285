"""Compute exact fill values for a stream incrementally, so per-batch cost does not grow linearly with history.

The stream counts rows per value and per narrow numeric bucket (``band``), and emits only the counts updated by each
micro-batch. A small summary table stores every bucket count and the most frequent text value so far. Counts of
individual numeric values are stored by bucket, and only the bucket containing the median is read back. Counts never
decrease, so the maximum is always the latest and replaying a batch is idempotent.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskframe.functions.numeric import magnitude_bucket
from riskframe.operators.dedup import keep_first
from riskframe.operators.impute import MEDIANS, FillValue, Statistic
from riskframe.operators.order_statistics import Distribution
from riskframe.operators.reshape import unpivot_records
from riskframe.sources.scratch import cached
from riskframe.sources.warehouse import Batch, Warehouse

_SUMMARY_KEYS = ("column_name", "is_single", "is_filled", "band")


def aggregate_value_stats(df: DataFrame, stats: Mapping[str, Statistic]) -> DataFrame:
    """Aggregate the row count (``weight``) and ``mean`` per column or bucket.

    Rows flagged ``is_single`` hold the per-value aggregates needed for modes and medians.
    """
    records = {
        name: (
            (F.col(name), None)
            if stats[name] == Statistic.MODE
            else (None, F.col(name))
        )
        for name in stats
    }
    uses_median = F.col("column_name").isin(
        [name for name, statistic in stats.items() if statistic in MEDIANS]
    )
    median_input = F.when(uses_median, F.col("number"))
    is_single = F.col("is_single")
    return (
        unpivot_records(df, records, "text string, number double")
        .withColumn("is_single", F.explode(F.lit([False, True])))
        .filter(~is_single | F.isnotnull("text") | median_input.isNotNull())
        .withColumns(
            {
                "is_filled": F.isnotnull("text") | F.isnotnull("number"),
                "band": magnitude_bucket(median_input),
            }
        )
        .withColumns(
            {
                "text": F.when(is_single, F.col("text")),
                "value": F.when(is_single, median_input),
            }
        )
        .groupBy(*_SUMMARY_KEYS, "text", "value")
        .agg(F.count("*").alias("weight"), F.avg("number").alias("mean"))
    )


def update_fill_values(
    warehouse: Warehouse,
    table: str,
    updates_df: DataFrame,
    batch: Batch,
    stats: Mapping[str, Statistic],
) -> list[FillValue]:
    """Write a batch's updated counts to ``<table>_summary`` and ``<table>_numbers`` and return the new fill values."""
    summary_table = f"{table}_summary"
    numbers_table = f"{table}_numbers"
    with cached(updates_df):
        counts_df = updates_df.filter(F.isnotnull("value")).select(
            "column_name", "band", "value", "weight"
        )
        warehouse.append(
            numbers_table, counts_df, batch, sort_by=["column_name", "band"]
        )
        delta_df = updates_df.filter(F.isnull("value"))
        combined_df = (
            warehouse.read(summary_table).unionByName(delta_df)
            if warehouse.has(summary_table)
            else delta_df
        )
        summary_df = warehouse.replace(
            summary_table,
            keep_first(combined_df, _SUMMARY_KEYS, [F.desc("weight"), "text"]),
        )
    summary_rows, counts_df = summary_df.collect(), warehouse.read(numbers_table)
    return [
        _compute_fill_value(
            name,
            statistic,
            [row for row in summary_rows if row.column_name == name],
            counts_df,
        )
        for name, statistic in stats.items()
    ]


def _compute_fill_value(
    name: str, statistic: Statistic, summary: Sequence[Row], counts_df: DataFrame
) -> FillValue:
    non_null_rows = [row for row in summary if row.is_filled and not row.is_single]
    n_null = sum(row.weight for row in summary if not row.is_filled)
    number = None
    text = next((row.text for row in summary if row.is_single), None)
    if non_null_rows and statistic in MEDIANS:
        lower, upper = _middle_values(
            non_null_rows, counts_df.filter(F.col("column_name") == name)
        )
        number = upper if statistic == Statistic.UPPER_MEDIAN else (lower + upper) / 2
    elif non_null_rows:
        number = non_null_rows[0].mean
    return FillValue(
        name,
        str(statistic),
        number,
        text,
        sum(row.weight for row in non_null_rows),
        n_null,
    )


def _middle_values(buckets: Sequence[Row], counts_df: DataFrame) -> list[float]:
    buckets = sorted(buckets, key=lambda row: row.band)
    *starts, n_values = accumulate((row.weight for row in buckets), initial=0)
    ranks = [(n_values + 1) // 2, n_values // 2 + 1]
    median_buckets = [
        max(
            (start, row.band)
            for start, row in zip(starts, buckets, strict=True)
            if start < rank
        )
        for rank in ranks
    ]
    candidates_df = counts_df.filter(
        F.col("band").isin([bucket for _, bucket in median_buckets])
    )
    latest_df = (
        candidates_df.groupBy("value")
        .agg(F.max("weight").alias("weight"))
        .withColumn("column_no", F.lit(0))
    )
    return Distribution(latest_df, [0]).at(
        {0: [rank - median_buckets[0][0] for rank in ranks]}
    )[0]
