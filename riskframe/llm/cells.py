"""Partition the unit sphere into Voronoi cells so that every pair of similar vectors shares a cell.

A vector's home cell is that of its nearest pivot (centroid). If two vectors in different cells are at most ``r`` apart,
one of them is within ``r / 2`` of the hyperplane midway between the two pivots. Each vector is therefore also assigned
to every cell whose hyperplane is within that distance. Pivot quality affects run time but not recall.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions.draws import DEFAULT_SEED, uniform
from riskframe.llm.quantised import as_matrix, l2_normalize_rows
from riskframe.session import broadcast_model

_SAMPLE_ROWS_PER_CELL = 4
_KMEANS_ITERATIONS = 4
_PRODUCTS_PER_SLICE = 1 << 21
_ROUNDING_TOLERANCE = 1e-6


def fit_centroids(
    vectors_df: DataFrame, cell_rows: int, sample_values: int
) -> np.ndarray:
    """Fit one unit-norm pivot per ``cell_rows`` rows of a materialized ``vector`` column using k-means.

    The training sample holds at most ``sample_values`` scalar values, which also limits the number of pivots. The
    pivots have the most common dimension among the input vectors.
    """
    most_common_dim = (
        vectors_df.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if most_common_dim is None:
        return np.empty((0, 0))
    dim, n_rows = most_common_dim
    n_sampled = max(sample_values // dim, 1)
    random_df = vectors_df.select(
        "vector", uniform(["vector"], DEFAULT_SEED, "pivots").alias("draw")
    )
    sample_df = (
        random_df.filter(F.col("draw") * n_rows < 2 * n_sampled + 64)
        .orderBy("draw")
        .limit(n_sampled)
    )
    sample = l2_normalize_rows(
        as_matrix(sample_df.toArrow()["vector"].combine_chunks())
    )

    pivots = sample[
        : min(n_rows // cell_rows, len(sample) // _SAMPLE_ROWS_PER_CELL) + 1
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        for chunk in np.array_split(
            sample, len(sample) * len(pivots) // _PRODUCTS_PER_SLICE + 1
        ):
            np.add.at(sums, (chunk @ pivots.T).argmax(axis=1), chunk)
        pivots = l2_normalize_rows(
            np.where(
                np.linalg.norm(sums, axis=1, keepdims=True) > _ROUNDING_TOLERANCE,
                sums,
                pivots,
            )
        )
    return pivots


def assign_cells(
    vectors_df: DataFrame, pivots: np.ndarray, threshold: float
) -> DataFrame:
    """Add the nearest cell (``home``) and the neighbouring cells to probe (``visits``) for each ``vector``.

    Vectors whose dimension does not match the pivots get a separate cell per dimension.
    """
    schema = StructType(
        [*vectors_df.schema, *StructType.fromDDL("home long, visits array<long>")]
    )
    broadcast_func = broadcast_model(
        vectors_df.sparkSession,
        partial(_assign_cells_in_batches, pivots, np.sqrt(2 - 2 * threshold) / 2),
    )
    return vectors_df.mapInArrow(lambda batches: broadcast_func.value(batches), schema)


def _assign_cells_in_batches(
    pivots: np.ndarray, reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = _PRODUCTS_PER_SLICE // (sum(pivots.shape) + 1) + 1
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        home_cells = -chunk["vector"].value_lengths().to_numpy().astype(np.int64)
        dim_matches = home_cells == -pivots.shape[1]
        probe_mask = np.zeros((len(chunk), len(pivots)), bool)
        if dim_matches.any():
            similarities = (
                l2_normalize_rows(as_matrix(chunk["vector"].filter(dim_matches)))
                @ pivots.T
            )
            home_cells[dim_matches] = similarities.argmax(axis=1)
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * pivots[home_cells[dim_matches]] @ pivots.T, 0)
            )
            probe_mask[dim_matches] = (
                similarities.max(axis=1, keepdims=True) - similarities
                <= reach * pivot_distances + _ROUNDING_TOLERANCE
            )
            probe_mask[dim_matches, home_cells[dim_matches]] = False
        offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
        probe_cells = pa.ListArray.from_arrays(offsets, probe_mask.nonzero()[1])
        yield chunk.append_column("home", pa.array(home_cells)).append_column(
            "visits", probe_cells
        )
