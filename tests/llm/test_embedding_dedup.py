import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskframe.llm import queries
from riskframe.llm.cells import fit_centroids, assign_cells
from riskframe.llm.embedding_dedup import cluster_embeddings
from riskframe.llm.quantised import (
    QuantisedVectors,
    cosine_upper_bounds,
    l2_normalize_rows,
)
from riskframe.sources.tables import create_local_df
from tests.llm.corpus import sort_rows, collect_sorted_rows, with_conflicting_columns
from tests.llm.test_components import naive_components


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def naive_groups(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = l2_normalize_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    groups = naive_components(range(len(unit_vectors)), np.argwhere(adjacency).tolist())
    return sort_rows(
        (i, int(adjacency[i].sum()), min(group), i == min(group))
        for i, group in groups.items()
    )


@pytest.mark.parametrize("size", [2, 64, 1536])
def test_int8_cosine_upper_bound_is_valid_and_tight(size):
    rng = np.random.default_rng(size)
    vectors = np.vstack(
        [
            rng.normal(size=(400, size)),
            rng.standard_cauchy((400, size)),
            np.ones((2, size)),
        ]
    )
    quantised = QuantisedVectors.of(vectors)
    upper_bounds = np.vstack(
        [block for _, block in cosine_upper_bounds(quantised, quantised)]
    )
    slack = upper_bounds - l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T
    assert (
        quantised.codes.dtype == np.int8
        and slack.min() >= 0
        and slack[:400, :400].max() < 0.03
    )


@pytest.mark.parametrize("tile_rows", [40, 2048])
def test_neighbour_counts_and_clusters_match_brute_force(
    spark, many_partitions, tile_rows
):
    rng = np.random.default_rng(0)
    background = rng.normal(size=(500, 5))
    cluster = np.ones(5) + rng.normal(0, 0.2, (300, 5))
    angles = [0, math.acos(0.95) - 1e-9, -math.acos(0.95) - 1e-9]
    borderline = [[math.cos(angle), math.sin(angle), 0, 0, 0] for angle in angles]
    vectors = rng.permutation(
        np.vstack(
            [background, cluster, borderline, background[:20] * 3, cluster[[0] * 99]]
        )
    )
    clusters_df = cluster_embeddings(
        embeddings(spark, list(enumerate(vectors.tolist()))), tile_rows=tile_rows
    )
    assert collect_sorted_rows(clusters_df) == naive_groups(vectors, 0.95)


def test_cell_assignment_prunes_most_pairs_for_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 64)).repeat(50, axis=0) + rng.normal(
        0, 0.5, (2000, 64)
    )
    vectors_df = create_local_df(
        spark, [(row,) for row in vectors.tolist()], "vector array<double>"
    )
    centroids = fit_centroids(vectors_df, cell_rows=50, sample_values=64_000)
    avg_probed_cells = (
        assign_cells(vectors_df, centroids, 0.95)
        .selectExpr("avg(size(visits))")
        .first()[0]
    )
    assert len(centroids) == 41 and avg_probed_cells < 4


def test_invalid_vectors_are_singletons_and_null_or_duplicate_ids_are_preserved(spark):
    invalid = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid = [
        (20, [1e300, 1e300]),
        (20, [1e300, 1e300]),
        (None, [1e-310, 1e-310]),
        (None, [-1.0, 1.0]),
    ]
    mixed_dimensions = [
        (30, [1.0, 1.0, 0.0]),
        (31, [2.0, 2.0, 0.1]),
        (32, [1.0]),
        (33, [1.0] * 20_000),
    ]
    clusters_df = cluster_embeddings(
        embeddings(spark, [*enumerate(invalid), *valid, *mixed_dimensions])
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), 32, 33, None)
    ]
    clustered = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (None, 2, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert collect_sorted_rows(clusters_df) == sort_rows(singletons + clustered)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(embeddings(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_dir):
    vectors = np.array(
        pq.read_table(f"{medium_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, medium_dir)
    ) == naive_groups(vectors, 0.95)
