"""Medians and quantiles without a global sort.

Spark's exact ``percentile`` holds every distinct value in one task. This module builds a histogram instead, then
iteratively subdivides only the buckets that contain a requested rank. Each pass is a small aggregation regardless of
skew; an exact median takes two passes for a million values and about four for a trillion.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import magnitude_bucket, nan_to_null
from riskframe.operators.reshape import unpivot_by_index
from riskframe.sources.tables import create_local_df

# Approximate total number of sub-buckets per pass, which bounds the rows collected to the driver.
PARTS_PER_PASS = 1 << 16


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values in ``[low, high]``. ``origin`` is the enclosing first-pass bucket's ID."""

    origin: int
    low: float
    high: float
    size: int


class Distribution:
    """Order statistics for multiple columns, given ``(column_no, value)`` rows and a name for each column number.

    An optional ``weight`` column gives each value's frequency. Nulls are ignored, and NaN sorts last.
    ``counts`` holds the number of values in each non-empty column.
    """

    def __init__(self, df: DataFrame, names: Sequence[Hashable]):
        # The coalesce avoids a null check in later joins, which would make Spark evaluate the bucket expression twice.
        origin = F.coalesce(
            magnitude_bucket(F.col("value")) * len(names) + F.col("column_no"), F.lit(0)
        )
        self._values = df.filter(F.isnotnull("value")).withColumn("origin", origin)
        self._size = F.sum("weight") if "weight" in df.columns else F.count("*")
        histograms = self._count(self._values, F.col("column_no"), F.col("origin"))
        self._bands = {
            names[column_no]: buckets for column_no, buckets in histograms.items()
        }
        self.counts = {
            name: sum(bucket.size for bucket in buckets)
            for name, buckets in self._bands.items()
        }

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> Distribution:
        """Build a distribution from numeric columns, ignoring both null and NaN."""
        return cls(
            unpivot_by_index(df, [nan_to_null(name) for name in columns]), columns
        )

    def at(
        self, column_ranks: Mapping[Hashable, Sequence[int]], rank_error: float = 0.0
    ) -> dict[Hashable, list]:
        """Return each column's values at the given ranks, where rank 1 is the smallest value.

        A nonzero ``rank_error`` saves passes by allowing each rank to be off by that fraction of the column's count.
        """

        def needs_split(name: Hashable, bucket: _Bucket) -> bool:
            return (
                bucket.low < bucket.high
                and bucket.size > rank_error * self.counts[name]
            )

        locations = {
            (name, rank): _locate_bucket(self._bands[name], rank)
            for name, ranks in column_ranks.items()
            for rank in ranks
        }
        while unresolved := list(
            {
                bucket
                for (name, _), (bucket, _) in locations.items()
                if needs_split(name, bucket)
            }
        ):
            children = self._subdivide(unresolved)
            locations |= {
                key: _locate_bucket(children[bucket], offset)
                for key, (bucket, offset) in locations.items()
                if bucket in children
            }
        return {
            name: [locations[name, rank][0].low for rank in ranks]
            for name, ranks in column_ranks.items()
        }

    def middle_values(self) -> dict[Hashable, list]:
        """Return the lower and upper median of each column. They are equal when the count is odd."""
        return self.at(
            {name: [(n + 1) // 2, n // 2 + 1] for name, n in self.counts.items()}
        )

    def quantiles(
        self, steps: Sequence[int], n_steps: int, rank_error: float = 0.0
    ) -> dict[Hashable, list]:
        """Return each column's value at rank ``ceil(step * n / n_steps)`` for every step in ``steps``."""
        column_ranks = {
            name: [max(-(-step * n // n_steps), 1) for step in steps]
            for name, n in self.counts.items()
        }
        return self.at(column_ranks, rank_error)

    def _subdivide(self, buckets: Sequence[_Bucket]) -> dict[_Bucket, list[_Bucket]]:
        n_splits = max(PARTS_PER_PASS // len(buckets), 2)
        dtype = dict(self._values.dtypes)["value"]
        # A small bucket yields few non-empty sub-buckets at any resolution, so split it into individual values.
        parents_df = create_local_df(
            self._values.sparkSession,
            [
                (index, *bucket, n_splits if bucket.size > n_splits else 2**60)
                for index, bucket in enumerate(buckets)
            ],
            f"parent int, origin long, low {dtype}, high {dtype}, size long, n_parts long",
        )
        origins, lows, highs, _ = zip(*buckets, strict=True)
        value = F.col("value")
        low = F.col("low")
        high = F.col("high")
        candidates_df = self._values.filter(
            value.between(min(lows), max(highs)) & F.col("origin").isin(set(origins))
        )
        matched_df = candidates_df.join(F.broadcast(parents_df), "origin").filter(
            value.between(low, high)
        )
        children = self._count(
            matched_df,
            F.col("parent"),
            F.floor((value - low) / (high - low) * F.col("n_parts")),
        )
        return {bucket: children[index] for index, bucket in enumerate(buckets)}

    def _count(
        self, df: DataFrame, parent_id: Column, bucket_id: Column
    ) -> dict[int, list[_Bucket]]:
        keys = [parent_id.alias("parent"), bucket_id.alias("part"), "origin"]
        buckets = defaultdict(list)
        for key, _, *fields in sorted(
            df.groupBy(*keys).agg(F.min("value"), F.max("value"), self._size).collect()
        ):
            buckets[key].append(_Bucket(*fields))
        return buckets


def _locate_bucket(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing ``rank`` and the relative rank within that bucket."""
    cumulative_counts = list(accumulate(bucket.size for bucket in buckets))
    index = bisect_left(cumulative_counts, rank)
    return buckets[index], rank - (cumulative_counts[index] - buckets[index].size)


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, ignoring null and NaN, or ``None`` if no values remain."""
    middle_values = (
        Distribution.of_columns(df, columns).middle_values() if columns else {}
    )
    return {
        name: sum(middle_values[name]) / 2 if name in middle_values else None
        for name in columns
    }


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return each column's exact cut points for ``n_bins`` quantile bins, ignoring null and NaN; ``[]`` if empty."""
    cuts = Distribution.of_columns(df, columns).quantiles(range(1, n_bins), n_bins)
    return {name: cuts.get(name, []) for name in columns}
