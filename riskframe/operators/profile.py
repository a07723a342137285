"""Column profiling operators. Each operator shares its scans across all profiled columns."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, NumericType

from riskframe.functions.numeric import nan_to_null, sample_deviation
from riskframe.operators.dedup import keep_first
from riskframe.operators.order_statistics import Distribution, medians
from riskframe.operators.ranking import add_running_totals
from riskframe.operators.reshape import (
    aggregate_to_rows,
    unpivot_columns,
    unpivot_records,
)
from riskframe.schema import columns_of_type
from riskframe.sources.tables import create_local_df

_SKETCH_GROUPS = 512


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the DataFrame's ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Return each column's null count, NaN count and combined missing fraction, along with the DataFrame's shape."""
    float_columns = columns_of_type(df, DoubleType, FloatType)
    n_rows = F.count("*")
    counts = aggregate_to_rows(
        df,
        (
            {
                "column_name": name,
                "n_rows": n_rows,
                "n_columns": len(df.columns),
                "n_null": n_rows - F.count(name),
                "n_nan": (
                    F.count_if(F.isnan(name))
                    if name in float_columns
                    else F.lit(0).cast("bigint")
                ),
            }
            for name in df.columns
        ),
    )
    return counts.withColumn(
        "missing_share", F.try_divide(F.col("n_null") + F.col("n_nan"), "n_rows")
    )


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's count, mean, sample standard deviation, min and max, ignoring null and NaN."""
    agg_fns = {
        "n_values": F.count,
        "mean_value": F.avg,
        "stddev_value": sample_deviation,
        "min_value": F.min,
        "max_value": F.max,
    }
    numeric_df = df.select(*(nan_to_null(name).alias(name) for name in columns))
    records = (
        {"column_name": name}
        | {alias: agg_fn(name) for alias, agg_fn in agg_fns.items()}
        for name in columns
    )
    return aggregate_to_rows(numeric_df, records)


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`moments` plus the exact median of each column."""
    median_map = F.create_map(
        *(F.lit(item) for pair in medians(df, columns).items() for item in pair)
    )
    median = median_map[F.col("column_name")].cast("double").alias("median_value")
    return moments(df, columns).select(
        "column_name",
        "n_values",
        "mean_value",
        "stddev_value",
        "min_value",
        median,
        "max_value",
    )


def spelling_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, spelling, n_rows)`` for each distinct non-null string in each column."""
    spellings = unpivot_columns(df, columns, value="spelling").filter(
        F.isnotnull("spelling")
    )
    return spellings.groupBy("column_name", "spelling").agg(
        F.count("*").alias("n_rows")
    )


def most_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the :func:`spelling_counts` row for each column's mode, breaking ties by lowest code point."""
    return keep_first(
        spelling_counts(df, columns), ["column_name"], [F.desc("n_rows"), "spelling"]
    )


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`spelling_counts` with each value's relative frequency and frequency rank within its column."""
    counts = spelling_counts(df, columns).withColumn("spellings", F.lit(1))
    ranked = add_running_totals(
        counts, ["column_name"], [F.desc("n_rows"), "spelling"], ["n_rows", "spellings"]
    )
    share = (F.col("n_rows") / F.col("n_rows_total")).alias("share")
    return ranked.select(
        "column_name",
        "spelling",
        "n_rows",
        share,
        F.col("spellings_so_far").alias("frequency_rank"),
    )


def estimated_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.001,
) -> DataFrame:
    """Return approximate percentiles per column, with a rank error of at most ``relative_error`` times the count.

    This usually takes two lightweight scans regardless of data size, which together are cheaper than a single scan
    with ``percentile_approx``.
    """
    distribution = Distribution.of_columns(df, columns)
    estimates = distribution.quantiles(percentiles, 100, relative_error)
    rows = [
        (name, percentile, distribution.counts.get(name, 0), estimate)
        for name in columns
        for percentile, estimate in zip_longest(percentiles, estimates.get(name, []))
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, pct int, n_values bigint, estimate double",
    )


def estimated_distinct_counts(df: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count.

    The default sketch size has a standard error of 0.6%.
    """
    # Hash the values first because HLL sketches support neither doubles nor empty strings.
    hashes = (
        F.when(F.isnotnull(name), F.xxhash64(name)).alias(name) for name in df.columns
    )
    partial_aggs = (
        F.struct(
            F.count(name).alias("n_values"),
            F.hll_sketch_agg(name, log2_registers).alias("sketch"),
        ).alias(name)
        for name in df.columns
    )
    # Merge in two stages so that no single task receives the sketches of every input task.
    group = (F.spark_partition_id() % _SKETCH_GROUPS).alias("_group")
    partials = df.select(group, *hashes).groupBy("_group").agg(*partial_aggs)

    def merge_partials(name: str) -> dict:
        n_values = F.coalesce(F.sum(f"{name}.n_values"), F.lit(0))
        return {
            "column_name": name,
            "n_values": n_values,
            "sketch": F.hll_union_agg(f"{name}.sketch"),
        }

    # The self-union makes the estimate depend only on the registers, not on the input order.
    n_distinct = F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).alias(
        "n_distinct"
    )
    return aggregate_to_rows(partials, map(merge_partials, df.columns)).select(
        "column_name", "n_values", n_distinct
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, type category, and exact row, null, distinct and character counts."""
    kinds = ("whole", "decimal", "text")
    records = {
        field.name: [
            F.col(field.name) if kind == _classify_data_type(field.dataType) else None
            for kind in kinds
        ]
        for field in df.schema
    }
    unpivoted = unpivot_records(
        df, records, "whole bigint, decimal double, text string"
    )
    value_counts = unpivoted.groupBy("column_name", *kinds).count()
    is_null = F.isnull("whole") & F.isnull("decimal") & F.isnull("text")
    count = F.col("count")
    counts = value_counts.groupBy("column_name").agg(
        F.sum(count).alias("n_rows"),
        F.sum(F.when(is_null, count)).alias("n_null"),
        F.count_if(~is_null).alias("n_distinct"),
        F.sum(F.length("text") * count).alias("n_chars"),
    )
    fields = [
        (field.name, ordinal, _classify_data_type(field.dataType))
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    schema_df = create_local_df(
        df.sparkSession, fields, "column_name string, ordinal int, kind string"
    )
    return schema_df.join(F.broadcast(counts), "column_name", "left").fillna(0)


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "decimal" if isinstance(data_type, NumericType) else "text"
