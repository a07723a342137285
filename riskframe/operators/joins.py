"""Skew-aware joins against lookup tables with one or a few rows per join key."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from riskframe.operators.frequency import bucket_counts, key_bucket
from riskframe.sources.tables import create_local_df

BROADCAST_LIMIT_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32
_VALUE_OVERHEAD_BYTES = 16


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the memory a row occupies in a hash table, including nested values."""
    field_sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return reduce(add, field_sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("bigint"))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    overhead = F.lit(_VALUE_OVERHEAD_BYTES).cast("bigint")
    match dtype:
        case StringType() | BinaryType():
            return F.coalesce(overhead + F.octet_length(value), overhead)
        case StructType():
            return reduce(
                add,
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in dtype
                ),
                overhead,
            )
        case ArrayType(elementType=element_type):
            return F.coalesce(
                F.aggregate(
                    value,
                    overhead,
                    lambda acc, x: acc + _estimate_value_bytes(x, element_type),
                ),
                overhead,
            )
        case MapType():
            entry_type = (
                StructType().add("key", dtype.keyType).add("value", dtype.valueType)
            )
            return _estimate_value_bytes(F.map_entries(value), ArrayType(entry_type))
        case _:
            return overhead


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the table size by summing :func:`estimate_row_bytes`. Triggers a Spark job."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed table if it is small enough; otherwise its join will shuffle."""
    return F.broadcast(df) if estimate_table_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's copy of the join keys."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one or a few rows per key, using null-safe equality.

    The table is broadcast if its estimated size is small enough. Otherwise both sides are shuffled, and hot keys are
    salted using the ``spread_by`` columns. The table is scanned twice unless ``table_bytes`` is given.
    """
    size_bytes = estimate_table_bytes(table) if table_bytes is None else table_bytes
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return join_null_safe(df, F.broadcast(table), join_keys, how)
    return salted_join(df, table, join_keys, spread_by, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Perform an inner or left shuffle join, salting hot keys into splits of up to 1/4 of the mean partition size."""
    spark = df.sparkSession
    counts = bucket_counts(df, join_keys)
    rows_per_salt = max(
        sum(counts.values())
        // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))),
        1,
    )
    hot_buckets = [
        (bucket, -(-count // rows_per_salt))
        for bucket, count in counts.items()
        if count > rows_per_salt
    ]
    if not hot_buckets:
        return join_null_safe(df, table, join_keys, how)
    salt_counts_df = F.broadcast(
        create_local_df(spark, hot_buckets, "_bucket long, _pieces long")
    )
    n_salts = F.coalesce("_pieces", F.lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = input_df.withColumn("_bucket", key_bucket(join_keys)).join(
            salt_counts_df, "_bucket", "left"
        )
        return bucketed_df.withColumn("_salt", salt).drop("_bucket", "_pieces")

    salted_df = with_salt(df, F.pmod(F.xxhash64(*spread_by), n_salts))
    replicated_df = with_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return join_null_safe(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
