"""Default rates of cleaned loans by segment and decile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import count_cuts_below, nan_to_null
from riskframe.operators.order_statistics import quantile_cuts
from riskframe.operators.reshape import unpivot_columns
from riskframe.schema import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from riskframe.sources.scratch import materialize


def default_rate_aggregates(count_alias: str = "n_loans") -> list[Column]:
    """Return aggregate expressions for the row count, ``n_defaults`` and ``default_rate``."""
    n_rows = F.count("*")
    n_defaults = F.count_if(F.col("defaulted") == 1)
    return [
        n_rows.alias(count_alias),
        n_defaults.alias("n_defaults"),
        (n_defaults / n_rows).alias("default_rate"),
    ]


def aggregate_by_segment(
    cleaned: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute the default rate and loan amount totals for each value of each categorical column."""
    stringified = cleaned.withColumns(
        {name: F.col(name).cast("string") for name in columns}
    )
    defaulted_amount = F.when(F.col("defaulted") == 1, F.col("loan_amount")).otherwise(
        0.0
    )
    return (
        unpivot_columns(stringified, columns, ["defaulted", "loan_amount"], "segment")
        .groupBy("column_name", "segment")
        .agg(
            *default_rate_aggregates(),
            F.sum("loan_amount").alias("total_amount"),
            F.sum(defaulted_amount).alias("defaulted_amount"),
        )
    )


def aggregate_by_decile(
    cleaned: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the default rate for each exact decile of each numeric column.

    Ties share a decile, and missing values go in decile 0. A value has at least k tenths of the column strictly below
    it if and only if it exceeds the k-th cut point, so the rows do not need to be ranked.
    """
    materialized = materialize(cleaned.select(*columns, "defaulted"))
    cut_points = quantile_cuts(materialized, columns, 10)

    def assign_decile(name: str) -> Column:
        value = nan_to_null(name)
        decile = F.when(value.isNull(), 0).otherwise(
            count_cuts_below(F.col(name), cut_points[name]) + 1
        )
        return F.struct(decile.alias("decile"), value.alias("number"))

    return (
        unpivot_columns(
            materialized.withColumns({name: assign_decile(name) for name in columns}),
            columns,
            ["defaulted"],
        )
        .groupBy("column_name", "value.decile")
        .agg(
            F.min("value.number").alias("min_value"),
            F.max("value.number").alias("max_value"),
            *default_rate_aggregates(),
        )
    )
