"""Near-duplicate embedding detection by tiled int8 matrix products, with the same results as an all-pairs comparison.

Identical vectors are deduplicated first. The rest are partitioned into cells, which prune most pairs geometrically, and
each cell is split into tiles of bounded size regardless of skew. Each tile multiplies int8 codes, recomputes in double
precision only the pairs that the error bounds cannot rule out, and emits a neighbour count and a component root per
vector instead of the pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.cells import fit_centroids, assign_cells
from riskframe.llm.components import find_local_roots, with_component_ids
from riskframe.llm.quantised import as_matrix, find_similar_pairs
from riskframe.operators.joins import lookup_join
from riskframe.sources.scratch import Store, materialize, working_tables

_DIGEST_COLUMNS = ["high", "low"]
# Cells are smaller than blocks, so a vector replicated from another cell rarely has to be copied to several home blocks.
_CELLS_PER_BLOCK = 4
_MAX_BLOCK_VALUES = 1 << 21


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    tile_rows: int = 8192,
    sample_values: int = 1 << 21,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster embeddings by linking rows whose cosine similarity is at least ``threshold``.

    Returns ``(vec_id, n_links, component_id, kept)`` per row. ``n_links`` is the number of other rows linked directly,
    ``component_id`` is the minimum id in the connected component, and ``kept`` flags the rows with that id. Each side
    of a tile has about ``tile_rows`` vectors, or fewer if they are high-dimensional, and cell centroids are fitted on
    a sample of ``sample_values`` scalar values. Both parameters affect performance only.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, and neither are
    vectors of different dimensions. Duplicate rows are treated like any other identical vectors. ``component_id`` is
    null only if all ids in the component are null. An empty input yields an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold must be from -1 to 1")
    is_finite = F.forall(
        vector_col, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & F.exists(vector_col, lambda value: value != 0)
    digest = (
        F.when(is_valid, F.xxhash64(F.lit(name), vector_col)).alias(name)
        for name in _DIGEST_COLUMNS
    )
    hashed = embeddings.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), *digest
    )

    with working_tables(embeddings.sparkSession) as store:
        by_digest = hashed.filter(F.isnotnull("high")).groupBy(_DIGEST_COLUMNS)
        deduplicated = by_digest.agg(
            F.first("vector").alias("vector"), F.count("*").alias("copies")
        )
        nodes = store(deduplicated.withColumn("node", F.monotonically_increasing_id()))
        centroids = fit_centroids(
            nodes, math.ceil(tile_rows / _CELLS_PER_BLOCK), sample_values
        )
        assignments = store(
            assign_cells(nodes.drop(*_DIGEST_COLUMNS), centroids, threshold)
        )
        tiles = _build_tiles(assignments, tile_rows, store).groupBy(
            "cell", "first", "second"
        )
        matches = store(
            tiles.applyInArrow(
                lambda tile: _link_similar_vectors(tile, threshold),
                "node long, others long, root long",
            )
        )

        totals = nodes.join(
            matches.groupBy("node").agg(F.sum("others").alias("others")), "node", "left"
        )
        n_links = F.col("copies") - 1 + F.coalesce("others", F.lit(0))
        linked = store(
            totals.select(*_DIGEST_COLUMNS, "node", n_links.alias("n_links")).filter(
                "n_links > 0"
            )
        )
        members = materialize(
            lookup_join(
                store(hashed.drop("vector")), linked, _DIGEST_COLUMNS, spread_by=["id"]
            ).drop(*_DIGEST_COLUMNS)
        )
        edges = matches.filter("node != root").select(
            F.col("root").alias("left"), F.col("node").alias("right")
        )
        return with_component_ids(members, store(edges.distinct())).select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )


def _build_tiles(assignments: DataFrame, tile_rows: int, store: Store) -> DataFrame:
    """Split each cell into blocks and emit one row per vector and tile.

    A cell's home vectors fill its first blocks, followed by the vectors replicated from other cells. A tile compares
    the ``first`` block, always a home block, with itself or with a later ``second`` block.
    """
    cell_members = assignments.withColumn(
        "cell", F.explode(F.array_append("visits", F.col("home")))
    )
    is_home = F.col("cell") == F.col("home")
    block_rows = F.least(
        F.lit(tile_rows), F.ceil(_MAX_BLOCK_VALUES / F.max(F.size("vector")))
    )
    block_counts = cell_members.groupBy("cell").agg(
        F.ceil(F.count_if(is_home) / block_rows).alias("resident_blocks"),
        F.ceil(F.count_if(~is_home) / block_rows).alias("visitor_blocks"),
    )
    home_blocks = F.col("resident_blocks")
    replica_blocks = F.col("visitor_blocks")
    node_hash = F.xxhash64("node")
    return (
        lookup_join(
            cell_members,
            store(block_counts.filter(home_blocks > 0)),
            ["cell"],
            ["node"],
            "inner",
        )
        .withColumn(
            "block",
            F.when(is_home, F.pmod(node_hash, home_blocks)).otherwise(
                home_blocks + F.pmod(node_hash, replica_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    home_blocks + F.when(is_home, replica_blocks).otherwise(0) - 1,
                )
            ),
        )
        .select(
            "cell",
            F.least("block", "partner").alias("first"),
            F.greatest("block", "partner").alias("second"),
            (F.col("block") <= F.col("partner")).alias("in_first"),
            "node",
            "copies",
            "vector",
            "home",
            F.filter("visits", lambda cell: is_home & (cell < F.col("home"))).alias(
                "earlier_visits"
            ),
        )
    )


def _link_similar_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the neighbouring row count (``others``) and local component ``root`` of each linked vector in the tile."""
    batch = tile.combine_chunks().to_batches()[0]
    in_first = batch["in_first"].to_numpy(zero_copy_only=False)
    home_cells = batch["home"].to_numpy()
    is_diagonal = batch["first"][0] == batch["second"][0]
    first = np.flatnonzero(in_first)
    second = np.flatnonzero(in_first if is_diagonal else ~in_first)
    matrix = as_matrix(batch["vector"])
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    # Vectors replicated to each other's cells are compared twice, so count the pair only in the lower-numbered cell.
    earlier_cells = batch["earlier_visits"]
    compared_keys = (
        earlier_cells.flatten().to_numpy() * len(batch)
        + earlier_cells.value_parent_indices().to_numpy()
    )

    row_indices = np.arange(len(batch))
    neighbour_counts = np.zeros(len(batch), np.int64)
    roots = row_indices
    if len(first) and len(second):
        for pairs in find_similar_pairs(
            matrix[first], None if is_diagonal else matrix[second], threshold
        ):
            if pairs.size:
                edges = np.array([first[pairs[0]], second[pairs[1]]])
                edges = edges[
                    :,
                    ~np.isin(
                        home_cells[edges[1]] * len(batch) + edges[0], compared_keys
                    ),
                ]
                np.add.at(neighbour_counts, edges.ravel(), copies[edges[::-1].ravel()])
                _, roots = find_local_roots(
                    np.append(edges[0], row_indices), np.append(edges[1], roots)
                )
    return pa.table(
        {"node": nodes, "others": neighbour_counts, "root": nodes[roots]}
    ).filter(neighbour_counts > 0)
