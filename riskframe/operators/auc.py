"""Area under the ROC curve (AUC) for rows with a binary ``label`` (0 or 1) and a ``score``.

AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as half. The
pairs are never materialized. Instead, each run of consecutive scores is summarized by its ``positives``, ``negatives``
and ``points`` (two per concordant pair and one per tie, i.e. twice the Mann-Whitney U statistic). Runs are merged
within each range partition of the sorted scores, then across partitions.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.array_draws import bootstrap_counts
from riskframe.functions.draws import DEFAULT_SEED, row_hash
from riskframe.functions.numeric import WIDE_INTEGER
from riskframe.operators.joins import broadcast_if_small, join_null_safe
from riskframe.operators.ranking import RANGE_ID_COL, add_running_sums_by_range
from riskframe.session import ship_package
from riskframe.sources.scratch import checkpoint

_BINS_PER_LOG_ODDS = 128
_RUN_SUMS = ("positives", "negatives", "points")
# Approximate number of scores a task sorts at once, and the number of rows sampled per range boundary.
RANGE_ROWS = 1 << 18
_SAMPLES_PER_RANGE = 32


def label_counts() -> list[Column]:
    """Return aggregate expressions counting ``positives`` and ``negatives`` among rows with a non-null score."""
    label = F.when(F.isnotnull("score"), F.col("label"))
    return [
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    ]


def n_pairs() -> Column:
    return F.col("positives").cast(WIDE_INTEGER) * F.col("negatives")


def exact_auc(
    scores_df: DataFrame, group_cols: Sequence[str], **conditions: Column
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``points`` and the exact ``auc`` for each group.

    Null scores are ignored, and ``auc`` is null unless both classes have scores. Each keyword argument adds a column
    counting the rows that match its condition.
    """
    extra_counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    counts_df = scores_df.groupBy(*group_cols, "score").agg(
        *label_counts(), *extra_counts
    )
    return _merge_runs(counts_df, group_cols, list(conditions))


def exact_auc_by_index(df: DataFrame, scores: Column) -> DataFrame:
    """Compute :func:`exact_auc` for each zero-based index (``place``) of an array column of scores.

    All arrays must have the same length and contain no nulls or NaNs.

    Scores are shuffled once, as arrays of pre-aggregated counts; exploding them would shuffle one row per score twice.
    Sampling only picks the range boundaries: every score is counted, and the boundaries do not affect the result.
    """
    ship_package(df.sparkSession)
    sample = (
        df.sample(min(_SAMPLES_PER_RANGE / RANGE_ROWS, 1.0), DEFAULT_SEED)
        .select(scores)
        .toArrow()
        .column(0)
    )
    cuts = np.sort(list(sample.to_numpy()), axis=0)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]
    counts_schema = "place int, range int, score array<double>, positives array<int>, negatives array<int>"
    runs_df = (
        df.select("label", scores.alias("scores"))
        .mapInArrow(partial(_count_labels_by_score, cuts=cuts), counts_schema)
        .groupBy("place", "range")
        .applyInArrow(
            _summarize_label_counts,
            "place int, score double, positives long, negatives long, points long",
        )
    )
    # Checkpoint because the merge scans its input an extra time to sample range boundaries.
    return _merge_runs(checkpoint(runs_df), ["place"])


def _count_labels_by_score(
    batches: Iterator[pa.RecordBatch], cuts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count each batch's labels by array index, range and distinct score, so tied scores do not cause skew."""
    for batch in filter(len, batches):
        is_positive = batch["label"].to_numpy() == 1
        for idx, raw_scores in enumerate(
            batch["scores"].flatten().to_numpy().reshape(len(batch), -1).T
        ):
            scores, inverse, counts = np.unique(
                raw_scores, return_inverse=True, return_counts=True
            )
            positives = np.bincount(inverse[is_positive], minlength=len(scores))
            ranges, starts = np.unique(
                np.searchsorted(cuts[:, idx] if len(cuts) else [], scores),
                return_index=True,
            )
            offsets = np.append(starts, len(scores)).astype(np.int32)
            arrays = {
                "score": scores,
                "positives": np.int32(positives),
                "negatives": np.int32(counts - positives),
            }
            keys = {
                "place": np.full(len(ranges), idx, np.int32),
                "range": ranges.astype(np.int32),
            }
            yield pa.record_batch(
                keys
                | {
                    name: pa.ListArray.from_arrays(offsets, arr)
                    for name, arr in arrays.items()
                }
            )


def _summarize_label_counts(tallies: pa.Table) -> pa.Table:
    scores, *counts = (
        pc.list_flatten(tallies[name]).to_numpy()
        for name in ("score", "positives", "negatives")
    )
    distinct, inverse = np.unique(scores, return_inverse=True)
    positives, negatives = (
        np.bincount(inverse, weights).astype(np.int64) for weights in counts
    )
    sums = (
        [positives.sum()],
        [negatives.sum()],
        [positives @ (2 * negatives.cumsum() - negatives)],
    )
    return pa.table(
        {
            "place": tallies["place"][:1],
            "score": distinct[:1],
            **dict(zip(_RUN_SUMS, sums, strict=True)),
        }
    )


def _merge_runs(
    runs_df: DataFrame, group_cols: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each group's runs in ``score`` order. Without a ``points`` column, each run is a set of tied rows."""
    ranged_df = add_running_sums_by_range(runs_df, group_cols, ["score"], ["negatives"])
    if "points" not in runs_df.columns:
        ranged_df = ranged_df.withColumn("points", n_pairs())
    running_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy(RANGE_ID_COL)
    )
    merged_df = _aggregate_runs(
        _aggregate_runs(ranged_df, [*group_cols, RANGE_ID_COL], extra_cols).withColumn(
            "negatives_so_far", running_negatives
        ),
        group_cols,
        extra_cols,
    )
    return merged_df.withColumn(
        "auc",
        F.try_divide(F.col("points").cast("double"), n_pairs().cast("double") * 2),
    )


def _aggregate_runs(
    runs_df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    preceding_negatives = F.col("negatives_so_far") - F.col("negatives")
    points = F.col("points") + F.col("positives").cast(WIDE_INTEGER) * (
        preceding_negatives * 2
    )
    return runs_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives", *extra_cols)),
        F.sum(F.when(F.col("positives") > 0, points)).alias("points"),
    )


def estimated_auc(
    scores_df: DataFrame, group_cols: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Approximate :func:`exact_auc` within ``tolerance`` for probability scores, usually with one small aggregation.

    Scores are binned by log odds, and pairs within a bin count as ties. The number of such pairs bounds the error.
    Groups whose error bound exceeds ``tolerance`` fall back to the exact computation.
    """
    score = F.col("score")
    score_bin = F.rint(
        F.log((score + 1e-12) / (1 + 1e-12 - score)) * _BINS_PER_LOG_ODDS
    )
    bins_df = scores_df.groupBy(*group_cols, score_bin.alias("bin")).agg(
        *label_counts(),
        F.min(score).alias("score"),
        (F.min(score) < F.max(score)).alias("is_mixed"),
    )
    ambiguous_pairs = F.when(F.col("is_mixed"), n_pairs().cast("double")).otherwise(0.0)
    binned_auc_df = checkpoint(
        _merge_runs(
            bins_df.withColumn("unsure", ambiguous_pairs), group_cols, ["unsure"]
        )
    )

    exceeds_tolerance = F.col("unsure") / 2 > n_pairs().cast("double") * tolerance
    estimates_df = binned_auc_df.filter(~exceeds_tolerance).drop("unsure")
    fallback_groups_df = binned_auc_df.filter(exceeds_tolerance).select(*group_cols)
    if fallback_groups_df.isEmpty():
        return estimates_df
    fallback_scores_df = join_null_safe(
        scores_df, broadcast_if_small(fallback_groups_df), group_cols, "left_semi"
    )
    return estimates_df.unionByName(exact_auc(fallback_scores_df, group_cols))


def bootstrap_interval(
    scores_df: DataFrame,
    group_col: str,
    keys: Sequence[str],
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each group's exact ``auc`` and its Poisson bootstrap percentile interval (``auc_low``, ``auc_high``).

    Rows are sorted once, and each task weights its partition for every resample, so the shuffle of the input does not
    grow with ``n_resamples``. ``keys`` uniquely identify a row within its group.
    """
    ship_package(scores_df.sparkSession)
    hash_col = row_hash(keys, seed, "bootstrap").alias("lot")
    hashed_df = scores_df.filter(F.isnotnull("score")).select(
        F.col(group_col).alias("group"), "score", hash_col, "label"
    )
    sort_cols = ["group", "score", "lot"]
    array_fields = ", ".join(f"{name} array<bigint>" for name in _RUN_SUMS)
    run_schema = (
        f"group {dict(hashed_df.dtypes)['group']}, score double, {array_fields}"
    )
    runs_df = (
        hashed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_compute_bootstrap_runs, n_resamples=n_resamples), run_schema
        )
        .select(
            F.col("group").alias(group_col),
            "score",
            F.posexplode(F.arrays_zip(*_RUN_SUMS)).alias("resample", "run"),
        )
        .groupBy(group_col, "resample", "score")
        .agg(*(F.sum(f"run.{name}").alias(name) for name in _RUN_SUMS))
    )
    auc_df = _merge_runs(
        runs_df.withColumn("points", F.coalesce("points", n_pairs())),
        [group_col, "resample"],
    )

    is_original = F.col("resample") == 0
    resampled_auc = F.when(~is_original, F.col("auc"))
    tail_prob = (1 - confidence) / 2
    return auc_df.groupBy(group_col).agg(
        F.max(F.when(is_original, F.col("auc"))).alias("auc"),
        F.percentile(resampled_auc, tail_prob).alias("auc_low"),
        F.percentile(resampled_auc, 1 - tail_prob).alias("auc_high"),
    )


def _compute_bootstrap_runs(
    batches: Iterator[pa.RecordBatch], n_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted rows into runs, with one array element for the original sample and one per resample.

    Ties at a group's minimum or maximum score in a batch may span batch boundaries. They are emitted as separate runs,
    whose points stay null until the partial counts from all batches have been summed.
    """
    for batch in batches:
        groups, scores, hashes, labels = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        for run in _iter_run_slices(groups, scores):
            sums = dict(
                zip(
                    _RUN_SUMS,
                    _compute_bootstrap_sums(
                        scores[run], hashes[run], labels[run], n_resamples
                    ),
                    strict=True,
                )
            )
            if scores[run.start] == scores[run.stop - 1]:
                sums["points"] = []
            first_row = {
                name: batch[name].slice(run.start, 1) for name in ("group", "score")
            }
            arrays = {
                name: pa.array([values], pa.list_(pa.int64()))
                for name, values in sums.items()
            }
            yield pa.record_batch(first_row | arrays)


def _iter_run_slices(groups: np.ndarray, scores: np.ndarray) -> Iterator[slice]:
    """Yield up to three slices per group: rows at the minimum score, rows in between, and rows at the maximum."""
    group_starts = np.flatnonzero(groups[1:] != groups[:-1]) + 1
    for start, end in pairwise([0, *group_starts, len(groups)]):
        values = scores[start:end]
        bounds = {
            0,
            values.searchsorted(values[0], "right"),
            values.searchsorted(values[-1], "left"),
            len(values),
        }
        yield from (
            slice(start + low, start + high) for low, high in pairwise(sorted(bounds))
        )


def _compute_bootstrap_sums(
    scores: np.ndarray, hashes: np.ndarray, labels: np.ndarray, n_resamples: int
) -> np.ndarray:
    """Sum positives, negatives and points over sorted rows. Column 0 is the original sample; the rest are resamples."""
    tie_starts = np.unique(scores, return_index=True)[1]
    totals = np.empty((3, n_resamples + 1), np.int64)
    for resample in range(n_resamples + 1):
        weights = (
            bootstrap_counts(hashes, resample).astype(np.int64)
            if resample
            else np.ones(len(hashes), np.int64)
        )
        positives = np.add.reduceat(weights * labels, tie_starts)
        negatives = np.add.reduceat(weights, tie_starts) - positives
        totals[:, resample] = (
            positives.sum(),
            negatives.sum(),
            positives @ (2 * negatives.cumsum() - negatives),
        )
    return totals
