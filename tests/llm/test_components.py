import numpy as np
import pytest

from riskframe.llm import components
from riskframe.llm.components import EDGE_SCHEMA, connected_components, find_local_roots
from riskframe.operators import joins
from riskframe.sources.tables import create_local_df


def naive_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.fixture(scope="module")
def links():
    path = [(node, node + 1) for node in range(300)]
    star = [(-1, -leaf) for leaf in range(2, 400)]
    random_edges = np.random.default_rng(0).integers(1000, 1400, (200, 2)).tolist()
    return np.random.default_rng(1).permutation(
        [*path, *star, *random_edges, (5000, 5000), (2**63 - 1, -(2**63))]
    )


def test_local_root_is_minimum_node_in_component(links):
    nodes, roots = find_local_roots(*links.T)
    component_by_node = naive_components(nodes.tolist(), links.tolist())
    assert roots.tolist() == [min(component_by_node[node]) for node in nodes.tolist()]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_finds_components_across_small_edge_blocks(
    spark, links, monkeypatch, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    monkeypatch.setattr(components, "_BATCHES_PER_BLOCK", 1)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    roots = dict(
        connected_components(
            create_local_df(session, links.tolist(), EDGE_SCHEMA)
        ).collect()
    )
    actual = {
        node: {other for other in roots if roots[other] == root}
        for node, root in roots.items()
    }
    assert actual == naive_components(links.ravel().tolist(), links.tolist())
