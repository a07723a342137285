"""Ordinal encoding of categorical columns for models that require numeric input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import lookup_join, estimate_row_bytes
from riskframe.operators.ranking import add_row_numbers
from riskframe.operators.reshape import unpivot_columns
from riskframe.sources.tables import create_local_df

NULL_CATEGORY = "None"


class _CodeRange(NamedTuple):
    """Position range and estimated memory size of one column's categories in the code table."""

    first_position: int = 0
    n_codes: int = 0
    n_bytes: int = 0


@dataclass(frozen=True)
class CategoryEncoder:
    """Encode each column's k categories as 0 to k-1, in code point order. Null is treated as the string "None".

    Typos and identifiers make cardinality grow with the data, so categories are kept in a distributed table
    ``(column_name, spelling, position)``. MLlib's ``StringIndexer`` would hold them all in one process.
    """

    table: DataFrame
    spans: Mapping[str, _CodeRange]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        if not columns:
            return cls(
                create_local_df(
                    df.sparkSession,
                    [],
                    "column_name string, spelling string, position bigint",
                ),
                {},
            )
        categories_df = unpivot_columns(
            _cast_categories_to_string(df, columns), columns, value="spelling"
        ).distinct()
        return cls.from_table(
            add_row_numbers(categories_df, ["column_name", "spelling"], "position"),
            columns,
        )

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        stats_df = table.groupBy("column_name").agg(
            F.min("position"), F.count("*"), F.sum(estimate_row_bytes(table))
        )
        spans = {name: _CodeRange(*span) for name, *span in stats_df.collect()}
        return cls(table, {name: spans.get(name, _CodeRange()) for name in columns})

    def unseen_code(self, column: str) -> int:
        """Return k, the code assigned to categories of ``column`` that were not seen during fitting."""
        return self.spans[column].n_codes

    def encode(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Replace categories with their codes in every fitted column. ``salt_cols`` are used to salt skewed joins."""
        for name, span in self.spans.items():
            codes_df = self.table.filter(F.col("column_name") == name).select(
                F.col("spelling").alias(name),
                (F.col("position") - span.first_position).alias("_code"),
            )
            joined_df = lookup_join(
                _cast_categories_to_string(df, [name]),
                codes_df,
                [name],
                salt_cols,
                table_bytes=span.n_bytes,
            )
            df = joined_df.withColumn(
                name, F.coalesce("_code", F.lit(span.n_codes))
            ).drop("_code")
        return df


def _cast_categories_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit(NULL_CATEGORY))
            for name in columns
        }
    )
