"""Distributed row numbers and running totals.

A window function processes each group in a single task. These operators instead split the data into evenly sized range
partitions, compute within each partition, and add an offset from the preceding ones. ``order_by`` must uniquely order
the rows within a group.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskframe.functions.numeric import number_array
from riskframe.operators.joins import lookup_join
from riskframe.sources.scratch import checkpoint

RANGE_ID_COL = "_range"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add ``RANGE_ID_COL``, a partition ID that is non-decreasing in that order.

    Spark resamples the range boundaries each time the result is evaluated, so use it once or checkpoint it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COL, F.spark_partition_id()
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers ordered by ``order_by``, shuffling the rows once."""
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    sorted_df = checkpoint(
        partition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(name, local_index)
    )
    sizes = dict(sorted_df.groupBy(RANGE_ID_COL).count().collect())
    offsets = accumulate(
        (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))),
        initial=start,
    )
    return sorted_df.withColumn(
        name, number_array(offsets)[F.col(RANGE_ID_COL)] + F.col(name)
    ).drop(RANGE_ID_COL)


def add_running_sums_by_range(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``RANGE_ID_COL`` and ``<column>_so_far``, each value column's running sum per group and range partition.

    Value columns must hold non-null integers. The sums are computed by streaming over the sorted batches, since a
    window function would require an additional, skewed shuffle.
    """

    def compute_running_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_group, last_sums = None, 0
        for batch in batches:
            group_ids = batch["_group"].to_numpy()
            values = np.array(
                [batch[name].to_numpy() for name in value_columns], np.int64
            )
            values[:, 0] += last_sums if group_ids[0] == last_group else 0
            group_starts = np.maximum.accumulate(
                np.arange(len(group_ids))
                * np.append(False, group_ids[1:] != group_ids[:-1])
            )
            sums = values.cumsum(axis=1)
            sums -= (sums - values)[:, group_starts]
            last_group, last_sums = group_ids[-1], sums[:, -1]
            yield pa.record_batch(
                [*batch.drop_columns("_group").columns, *sums], schema.names
            )

    sorted_df = partition_by_range(df, [*group_by, *order_by]).sortWithinPartitions(
        *group_by, *order_by
    )
    schema = StructType(
        [
            *sorted_df.schema,
            *(StructField(f"{name}_so_far", LongType()) for name in value_columns),
        ]
    )
    return sorted_df.withColumn(
        "_group", F.xxhash64(RANGE_ID_COL, *group_by, *map(F.isnull, group_by))
    ).mapInArrow(compute_running_sums, schema)


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add each value column's inclusive running sum (``<column>_so_far``) and total (``<column>_total``) per group."""
    local_sums = checkpoint(
        add_running_sums_by_range(df, group_by, order_by, value_columns)
    )
    window = Window.partitionBy(*group_by)
    subtotals = local_sums.groupBy(*group_by, RANGE_ID_COL).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )
    offsets = subtotals.select(
        *group_by,
        RANGE_ID_COL,
        *(
            (F.sum(name).over(window.orderBy(RANGE_ID_COL)) - F.col(name)).alias(
                f"_{name}_before"
            )
            for name in value_columns
        ),
        *(F.sum(name).over(window).alias(f"{name}_total") for name in value_columns),
    )
    joined = lookup_join(
        local_sums, checkpoint(offsets), [*group_by, RANGE_ID_COL], spread_by=df.columns
    )
    totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.col(f"_{name}_before")
        for name in value_columns
    }
    return joined.withColumns(totals).drop(
        RANGE_ID_COL, *(f"_{name}_before" for name in value_columns)
    )


def add_row_numbers_by_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group ordered by ``order_by``, and ``group_size``."""
    counted = add_running_totals(
        df.withColumn("_row", F.lit(1)), group_by, order_by, ["_row"]
    )
    return counted.withColumnsRenamed(
        {"_row_so_far": "row_no", "_row_total": "group_size"}
    ).drop("_row")
