"""Hot key (heavy hitter) detection without shuffling every distinct key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BUCKETS = 16_384


def key_bucket(keys: Sequence[str]) -> Column:
    """Hash ``keys`` into one of ``KEY_BUCKETS`` buckets. Rows with the same key share a bucket."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))


def bucket_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the row count of each hash bucket, which is an upper bound on the row count of any key in it."""
    return dict(df.groupBy(key_bucket(keys)).count().collect())


def frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return ``(column, n_rows, n_total)`` for each value found in at least ``min_fraction`` of the non-null rows.

    Counts are exact. A first pass prunes hash buckets with too few rows to contain such a value.
    """
    non_null_df = df.select(column).filter(F.isnotnull(column))
    counts = bucket_counts(non_null_df, [column])
    total = sum(counts.values())
    candidate_buckets = [
        bucket for bucket, count in counts.items() if count / total >= min_fraction
    ]
    return (
        non_null_df.filter(key_bucket([column]).isin(candidate_buckets))
        .groupBy(column)
        .agg(F.count("*").alias("n_rows"), F.lit(total).cast("bigint").alias("n_total"))
        .filter(F.try_divide("n_rows", "n_total") >= min_fraction)
    )
