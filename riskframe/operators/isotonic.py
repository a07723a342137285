"""Isotonic calibration: the non-decreasing step function of the scores that best fits their 0/1 labels.

The pool adjacent violators algorithm (PAVA) merges adjacent scores with non-increasing positive rates into steps. The
result is independent of merge order, so each range partition is pooled separately and only its steps are merged across
partitions. A partition of ``n`` rows has at most about ``n ** (2 / 3)`` steps, since their rates are distinct
fractions, and typically about ``n ** (1 / 3)``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import broadcast_if_small
from riskframe.operators.ranking import RANGE_ID_COL, partition_by_range
from riskframe.session import ship_package
from riskframe.sources.scratch import materialize

_N_BINS = 1024


def calibrate(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``calibrated_score`` to rows with a ``label`` and a ``score`` in [0, 1]. Null scores yield null."""
    ship_package(df.sparkSession)
    by_score = df.filter(F.isnotnull("score")).groupBy(
        *group_cols, F.col("score").alias("low")
    )
    steps_df = by_score.agg(
        F.max("score").alias("high"),
        F.sum("label").alias("positives"),
        F.count("*").alias("n_rows"),
    )
    by_range = partition_by_range(steps_df, [*group_cols, "low"]).groupBy(
        *group_cols, RANGE_ID_COL
    )
    pooled_df = by_range.applyInArrow(
        lambda steps: _pool_adjacent_violators(steps.drop_columns(RANGE_ID_COL)),
        steps_df.schema,
    )
    pooled_df = pooled_df.groupBy(*group_cols).applyInArrow(
        _pool_adjacent_violators, steps_df.schema
    )

    # Explode each step into the score bins it overlaps, so the range join runs as an equi-join.
    bins = F.explode(
        F.sequence(_score_bin(F.col("low")), _score_bin(F.col("high")))
    ).alias("_cell")
    positive_rate = (F.col("positives") / F.col("n_rows")).alias("calibrated_score")
    lookup_df = materialize(
        pooled_df.select(
            F.struct(*group_cols).alias("_group"), bins, "low", "high", positive_rate
        )
    )
    same_bin = (F.struct(*group_cols) == F.col("_group")) & (
        _score_bin(F.col("score")) == F.col("_cell")
    )
    joined_df = df.join(
        broadcast_if_small(lookup_df),
        same_bin & F.col("score").between(lookup_df.low, lookup_df.high),
        "left",
    )
    return joined_df.select(*(df[name] for name in df.columns), "calibrated_score")


def _score_bin(score: Column) -> Column:
    return F.floor(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * _N_BINS)


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps with non-increasing positive rates until the rates are strictly increasing."""
    steps = steps.sort_by("low")
    positives, n_rows, starts = (
        steps["positives"].to_numpy(),
        steps["n_rows"].to_numpy(),
        np.arange(len(steps)),
    )
    while len(
        bounds := np.flatnonzero(np.diff(positives / n_rows, prepend=-1) > 0)
    ) < len(starts):
        positives, n_rows, starts = (
            np.add.reduceat(positives, bounds),
            np.add.reduceat(n_rows, bounds),
            starts[bounds],
        )
    ends = np.append(starts[1:], len(steps)) - 1
    merged = {
        "high": steps["high"].take(ends),
        "positives": positives,
        "n_rows": n_rows,
    }
    return pa.table(
        {
            name: merged.get(name, steps[name].take(starts))
            for name in steps.column_names
        }
    )
