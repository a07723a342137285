"""Missing value imputation.

Fitting and filling are separate steps, so fill values computed from one table can be stored and applied to later
batches or to a stream. Unless noted otherwise, only null counts as missing: NaN and empty strings are regular values.
"""

from collections.abc import Iterable, Mapping, Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import nan_to_null
from riskframe.operators.order_statistics import Distribution
from riskframe.operators.reshape import unpivot_by_index, unpivot_records
from riskframe.session import run_concurrently
from riskframe.sources.tables import create_local_df


class Statistic(StrEnum):
    """Imputation strategy. ``MODE`` applies to string columns, the others to numeric columns."""

    MEDIAN = "median"
    UPPER_MEDIAN = "upper_median"
    MEAN = "mean"
    MODE = "mode"


MEDIANS = (Statistic.MEDIAN, Statistic.UPPER_MEDIAN)


class FillValue(NamedTuple):
    """A statistic computed over a column's ``n_values`` non-null values. Modes are stored in ``text_value``."""

    column_name: str
    statistic: str
    number_value: float | None
    text_value: str | None
    n_values: int
    n_null: int


ImputationSpec = Sequence[tuple[str, Statistic]]

_FILL_VALUE_SCHEMA = "column_name string, statistic string, number_value double, text_value string, n_values bigint, n_null bigint"


def learn_fill_values(df: DataFrame, spec: ImputationSpec) -> list[FillValue]:
    """Compute each ``(column, statistic)`` in ``spec`` exactly. Mode ties resolve to the lowest value by code point."""
    if not spec:
        return []

    def compute_middle_values() -> dict:
        names = list({name: None for name, statistic in spec if statistic in MEDIANS})
        values = [F.col(name).cast("double") for name in names]
        return (
            Distribution(unpivot_by_index(df, values), names).middle_values()
            if names
            else {}
        )

    summaries, middle_values = run_concurrently(
        df.sparkSession, [lambda: _summarize(df, spec), compute_middle_values]
    )
    return [
        _build_fill_value(name, stat, summaries.get(name), middle_values.get(name))
        for name, stat in spec
    ]


def fill_nulls(df: DataFrame, fill_values: Iterable[FillValue]) -> DataFrame:
    """Impute nulls in the columns present in ``df``. Median and mean cast to double; upper median keeps the type."""
    imputed_cols = {}
    for fill in fill_values:
        name = fill.column_name
        if name not in df.columns:
            continue
        value = (
            fill.text_value if fill.statistic == Statistic.MODE else fill.number_value
        )
        data_type = (
            "double"
            if fill.statistic in (Statistic.MEDIAN, Statistic.MEAN)
            else df.schema[name].dataType
        )
        imputed_cols[name] = F.coalesce(
            F.col(name).cast(data_type), F.lit(value).cast(data_type)
        )
    return df.withColumns(imputed_cols)


def fill_missing_numbers(
    df: DataFrame, values: Mapping[str, float | None]
) -> DataFrame:
    """Replace both null and NaN with the given value for each column. The filled columns become doubles."""
    return df.withColumns(
        {
            name: F.coalesce(nan_to_null(name), F.lit(value))
            for name, value in values.items()
        }
    )


def fill_values_to_table(
    spark: SparkSession, fill_values: Iterable[FillValue]
) -> DataFrame:
    """Convert fill values to a DataFrame for storage, with one row per column and statistic."""
    return create_local_df(spark, fill_values, _FILL_VALUE_SCHEMA).coalesce(1)


def fill_values_from_table(table: DataFrame) -> list[FillValue]:
    """Load fill values from a table created by :func:`fill_values_to_table`."""
    return [FillValue(*row) for row in table.select(*FillValue._fields).collect()]


def _summarize(df: DataFrame, spec: ImputationSpec) -> dict[str, Row]:
    """Compute the counts, sum, min, max and mode of every column in ``spec`` in a single scan."""
    names = list(dict(spec))
    is_text = F.isnotnull("text")
    records = {
        name: (
            (F.col(name), None)
            if (name, Statistic.MODE) in spec
            else (None, F.col(name))
        )
        for name in names
    }
    unpivoted_df = unpivot_records(df, records, "text string, number double")
    # Spark's fast aggregation path does not support null keys.
    keys = [
        "column_no",
        is_text.alias("is_text"),
        F.coalesce("text", F.lit("")).alias("text"),
    ]
    per_category_df = unpivoted_df.groupBy(*keys).agg(
        F.count("*").alias("n_cells"),
        F.count_if(is_text | F.isnotnull("number")).alias("n_values"),
        F.sum("number").alias("total"),
        F.min("number").alias("low"),
        F.max("number").alias("high"),
    )
    most_frequent = F.min(
        F.when(F.col("is_text"), F.struct(-F.col("n_values"), "text"))
    )
    per_column_df = per_category_df.groupBy("column_no").agg(
        *(F.sum(name).alias(name) for name in ("n_cells", "n_values", "total")),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        most_frequent["text"].alias("mode"),
    )
    return {names[row.column_no]: row for row in per_column_df.collect()}


def _build_fill_value(
    name: str,
    statistic: Statistic,
    summary: Row | None,
    middle_values: Sequence[float] | None,
) -> FillValue:
    n_rows, n_values = (summary.n_cells, summary.n_values) if summary else (0, 0)
    number = text = None
    if n_values:
        match statistic:
            case Statistic.MEDIAN:
                number = sum(middle_values) / 2
            case Statistic.UPPER_MEDIAN:
                number = middle_values[1]
            case Statistic.MEAN:
                # Floating-point error in the sum must not add a second distinct value to a constant column.
                number = (
                    summary.low
                    if summary.low == summary.high
                    else summary.total / n_values
                )
            case Statistic.MODE:
                text = summary.mode
    return FillValue(name, str(statistic), number, text, n_values, n_rows - n_values)
