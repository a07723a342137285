"""Hamming-distance search over 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are partitioned into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, some segment
starts a chain whose first ``l`` segments differ in at most ``l * d / m`` bits, for every ``l``. The segments that must
match exactly form the bucket key, and longer chain prefixes prune candidate pairs before the full distance is computed.

All members of a bucket share its key, so their remaining bits form a smaller ring with the same distance threshold.
Oversized buckets are split recursively in this way until they are small enough, without losing any edges.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import slice_by_size, offsets_to_row_indices
from riskframe.llm.components import EDGE_SCHEMA, find_local_roots
from riskframe.operators.joins import broadcast_if_small
from riskframe.session import ship_package
from riskframe.sources.scratch import Store
from riskframe.sources.tables import create_local_df

BUCKET_ROWS = 512
MAX_DISTANCE = 15
_N_BITS = 64
_MEMBERS_PER_SLICE = 1 << 15


class Chain(NamedTuple):
    """A bucket's exact-match bit mask, plus ``(mask, max differing bits)`` for successively longer chain prefixes."""

    exact: int
    steps: tuple[tuple[int, int], ...]


@cache
def ring_chains(agreed: int, max_distance: int) -> list[Chain]:
    """Build one chain per segment of the ring of bits not in ``agreed``. Masks are signed, like Spark's longs."""
    free_bits = [
        1 << bit if bit < _N_BITS - 1 else -(1 << bit)
        for bit in range(_N_BITS)
        if not agreed >> bit & 1
    ]
    # The minimum segment count for which the first two segments of a chain must match exactly.
    m = 2 * max_distance + 1
    segments = [
        sum(free_bits[len(free_bits) * i // m : len(free_bits) * (i + 1) // m])
        for i in range(m)
    ]
    chains = []
    for start in range(m):
        masks = accumulate(segments[start:] + segments[:start], or_)
        mask_by_threshold = {
            length * max_distance // m: mask for length, mask in enumerate(masks, 1)
        }
        steps = tuple(
            (mask_by_threshold[threshold], threshold)
            for threshold in range(1, max_distance)
        )
        chains.append(Chain(agreed | mask_by_threshold[0], steps))
    return chains


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    store: Store,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges with the same connected components as all ``fingerprint`` pairs within ``max_distance`` bits.

    Each bucket emits at most one edge per member, not every pair. ``store`` materializes the result and its inputs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    spark = fingerprints.sparkSession
    bucket_cols = ["agreed", "start", "key"]
    ship_package(spark)
    pending, rings = store(
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("agreed", F.lit(0).cast("bigint"))
    ), [0]
    edges = create_local_df(spark, [], EDGE_SCHEMA)
    while rings:
        chain_rows = [
            (ring, i, chain.exact)
            for ring in rings
            for i, chain in enumerate(ring_chains(ring, max_distance))
        ]
        chains = broadcast_if_small(
            create_local_df(spark, chain_rows, "agreed long, start int, exact long")
        )
        members = pending.join(chains, "agreed").withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("exact"))
        )
        # A bucket with fewer free bits than segments cannot be split, but the number of free bits bounds its size.
        can_split = _N_BITS - F.bit_count("exact") > 2 * max_distance
        bucket_sizes = members.filter(can_split).groupBy(*bucket_cols, "exact").count()
        oversized = broadcast_if_small(
            store(bucket_sizes.filter(F.col("count") > bucket_rows))
        )

        buckets = members.join(oversized, bucket_cols, "left_anti").groupBy(
            *bucket_cols
        )
        candidate_buckets = buckets.agg(
            F.collect_list("fingerprint").alias("members")
        ).filter(F.size("members") > 1)
        edges = edges.union(
            candidate_buckets.mapInArrow(
                partial(_link_buckets, max_distance), EDGE_SCHEMA
            )
        )
        rings = [row[0] for row in oversized.select("exact").distinct().collect()]
        if rings:
            to_split = members.join(oversized, bucket_cols, "left_semi").select(
                "fingerprint", F.col("exact").alias("agreed")
            )
            pending = store(to_split.distinct())
    return store(edges.distinct())


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_SLICE
        ):
            buckets = batch[row_slice]
            chain_keys = zip(
                buckets["agreed"].to_pylist(), buckets["start"].to_pylist(), strict=True
            )
            steps = [
                ring_chains(agreed, max_distance)[start].steps
                for agreed, start in chain_keys
            ]
            nodes, roots = find_local_roots(
                *find_close_pairs(buckets["members"], steps, max_distance)
            )
            yield pa.record_batch(
                {"left": roots[nodes != roots], "right": nodes[nodes != roots]}
            )


def find_close_pairs(
    buckets: pa.ListArray, steps: list[tuple], max_distance: int
) -> np.ndarray:
    """Return a ``(2, n)`` array of the pairs in each bucket that satisfy its chain thresholds and ``max_distance``."""
    members = buckets.flatten().to_numpy()
    offsets = np.append(0, buckets.value_lengths().to_numpy().cumsum())
    steps = np.array(steps, np.int64).reshape(len(buckets), max(max_distance - 1, 0), 2)
    bucket_ids = offsets_to_row_indices(offsets)
    left_idx = np.arange(len(members))
    gap = 1
    pairs = [np.empty((2, 0), np.int64)]
    while len(left_idx := left_idx[left_idx + gap < offsets[bucket_ids[left_idx] + 1]]):
        candidates = left_idx
        diff_bits = (members[left_idx] ^ members[left_idx + gap]).view(np.uint64)
        for masks, thresholds in steps.transpose(1, 2, 0):
            in_range = (
                np.bitwise_count(
                    diff_bits & masks[bucket_ids[candidates]].view(np.uint64)
                )
                <= thresholds[bucket_ids[candidates]]
            )
            candidates = candidates[in_range]
            diff_bits = diff_bits[in_range]
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        pairs.append(members[[matches, matches + gap]])
        gap += 1
    return np.concatenate(pairs, axis=1)
