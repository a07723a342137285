"""Deduplication by key. Keys are compared exactly, and all rows with a null key form one group."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_NUMBER_COL = "_place"
_REPLACED_AT_COL = "_replaced_at"


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Return the first ``n_rows`` rows per key in the given order, numbered from 1 in ``ROW_NUMBER_COL``.

    Ties are broken arbitrarily. Spark plans the filter as a window group limit on both sides of the shuffle, so even a
    hot key, such as a placeholder on a third of the table, sends its reducer at most ``n_rows`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(ROW_NUMBER_COL, row_number).filter(
        F.col(ROW_NUMBER_COL) <= n_rows
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, using :func:`top_n_per_key`."""
    return top_n_per_key(df, keys, order_by, 1).drop(ROW_NUMBER_COL)


def build_first_row_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    arrival_col: str,
) -> DataFrame:
    """Return every row that ranks first for its key at some point, as rows arrive in ``arrival_col`` order.

    ``arrival_col`` must be non-null. Store the result and query it with :func:`get_first_rows_as_of`. At most one row
    per key and arrival time reaches the window.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order_by, arrival_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates_df = keep_first(df, [*keys, arrival_col], order_by).withColumn(
        _REPLACED_AT_COL, F.min(arrival_col).over(preceding)
    )
    return candidates_df.filter(_is_not_superseded_at(F.col(arrival_col)))


def get_first_rows_as_of(
    history_df: DataFrame, arrival_col: str, as_of: int
) -> DataFrame:
    """Filter :func:`build_first_row_history` output to the :func:`keep_first` result at ``as_of``, inclusive."""
    return history_df.filter(
        (F.col(arrival_col) <= as_of) & _is_not_superseded_at(F.lit(as_of))
    ).drop(arrival_col, _REPLACED_AT_COL)


def _is_not_superseded_at(as_of: Column) -> Column:
    return F.isnull(_REPLACED_AT_COL) | (F.col(_REPLACED_AT_COL) > as_of)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on a non-null ``key``. Rows sharing a key must be identical.

    Streaming keeps state for every key, since duplicates can arrive arbitrarily late. Spark does no map-side
    deduplication before shuffling to the state store, so duplicates are first dropped within each Arrow batch to keep
    a heavily duplicated key from overloading one task.
    """
    if not df.isStreaming:
        return keep_first(df, [key], [key])

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def keep_lowest_ids(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return rows whose ID is the minimum for any key. Unlike :func:`keep_first`, all rows with that ID are kept."""
    min_ids_df = df.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(id_col)
    return df.join(min_ids_df, id_col, "left_semi").select(*df.columns)
