"""Row filters built from simple comparisons that support predicate pushdown."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.schema import require_columns


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null. Unlike in ``dropna``, NaN is not missing."""
    return reduce(and_, (F.isnotnull(name) for name in columns), F.lit(True))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, all of which must exist."""
    require_columns(df, columns)
    return df.filter(all_not_null(columns))


def filter_by_range(
    df: DataFrame, column: str, low: float, high: float, keep_nulls: bool = False
) -> DataFrame:
    """Return rows where ``column`` is between ``low`` and ``high``, inclusive."""
    in_range = F.col(column).between(low, high)
    return df.filter(in_range | F.isnull(column) if keep_nulls else in_range)
