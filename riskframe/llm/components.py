"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.array_draws import splitmix64
from riskframe.operators.joins import lookup_join, estimate_table_bytes
from riskframe.session import ship_package
from riskframe.sources.scratch import materialize, working_tables

EDGE_SCHEMA = "left long, right long"
_BATCHES_PER_BLOCK = 64


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the smallest node in its connected component."""
    nodes, inverse_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    edges = inverse_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parents]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node of the materialized ``(left, right)`` edges, with one root per component.

    Each iteration contracts the nodes connected within a block of edges into a randomly chosen one of them, which
    shrinks the graph by a constant factor in expectation regardless of topology. The edge count never grows, and the
    edges of high-degree nodes stay distributed across partitions.
    """
    spark = edges_df.sparkSession
    ship_package(spark)
    with working_tables(spark) as store:
        root_mappings = []
        while not root_mappings or not edges_df.isEmpty():
            candidates_df = edges_df.mapInArrow(
                partial(_propose_roots, len(root_mappings)),
                "node long, root long, rank long",
            )
            root_mappings.append(
                store(
                    candidates_df.groupBy("node").agg(
                        F.min_by("root", "rank").alias("root")
                    )
                )
            )
            edges_df = store(_contract_edges(edges_df, root_mappings[-1]))
        roots_df = root_mappings.pop()
        for mapping_df in reversed(root_mappings):
            joined_df = lookup_join(
                mapping_df, roots_df.toDF("root", "final"), ["root"], spread_by=["node"]
            )
            roots_df = store(
                joined_df.select("node", F.coalesce("final", "root").alias("root"))
            )
        return materialize(roots_df)


def _propose_roots(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
        endpoints = np.concatenate(
            [block["left"].to_numpy(), block["right"].to_numpy()]
        )
        ranks, first_indices, inverse_indices = np.unique(
            splitmix64(endpoints, step).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        _, roots = find_local_roots(*inverse_indices.reshape(2, -1))
        yield pa.record_batch(
            {
                "node": endpoints[first_indices],
                "root": endpoints[first_indices[roots]],
                "rank": ranks[roots],
            }
        )


def _contract_edges(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
    roots_bytes = estimate_table_bytes(roots_df)
    for side, other_side in (("left", "right"), ("right", "left")):
        edges_df = lookup_join(
            edges_df,
            roots_df.toDF(side, f"{side}_root"),
            [side],
            [other_side],
            "inner",
            roots_bytes,
        )
    remaining_df = edges_df.filter(F.col("left_root") != F.col("right_root"))
    root_cols = ("left_root", "right_root")
    return remaining_df.select(
        F.least(*root_cols).alias("left"), F.greatest(*root_cols).alias("right")
    ).distinct()


def with_component_ids(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``, the smallest ``id`` among rows whose ``node`` is in the same component.

    Both inputs must be materialized. A row with a null node is its own component. Null ids are ignored unless the
    component has no non-null id.
    """
    rooted_df = lookup_join(
        df, connected_components(edges_df), ["node"], spread_by=["id"]
    )
    rooted_df = rooted_df.withColumn("root", F.coalesce("root", "node"))
    components_df = (
        rooted_df.filter(F.isnotnull("root"))
        .groupBy("root")
        .agg(F.min("id").alias("lowest"), F.count("*").alias("n"))
    )
    joined_df = lookup_join(
        rooted_df,
        materialize(components_df.filter("n > 1").drop("n")),
        ["root"],
        spread_by=["id"],
    )
    return joined_df.withColumn("component_id", F.coalesce("lowest", "id")).drop(
        "lowest"
    )
