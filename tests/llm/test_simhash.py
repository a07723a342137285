from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from riskframe.llm import queries
from riskframe.llm.pigeonring import find_close_pairs, find_hamming_edges, ring_chains
from riskframe.llm.simhash import drop_near_duplicates, cluster_by_simhash
from riskframe.sources.scratch import working_tables
from riskframe.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.test_components import naive_components


def naive_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def naive_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [naive_fingerprint(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = naive_components(range(len(rows)), edges)
    member_ids = {
        i: [rows[j][0] for j in members if rows[j][0] is not None]
        for i, members in components.items()
    }
    return [
        (row[0], fingerprints[i], min(member_ids[i], default=None))
        for i, row in enumerate(rows)
    ]


def make_corpus() -> list[tuple]:
    words = generate_text(0, 600).split()
    sliding_window_rows = [
        (offset, " ".join(words[offset : offset + 500])) for offset in range(60)
    ]
    short_rows = [
        (100, "One"),
        (101, "one\n"),
        (102, "one two"),
        (103, "a b c d"),
        (104, "É"),
        (105, "é"),
    ]
    return sliding_window_rows + short_rows + edge_case_rows()


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_every_close_pair_passes_at_least_one_chain(max_distance):
    chains = ring_chains(0, max_distance)
    for bits in combinations(range(64), max_distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all(
                (diff_mask & mask).bit_count() <= threshold
                for mask, threshold in [(chain.exact, 0), *chain.steps]
            )
            for chain in chains
        )


def test_chain_prunes_pair_exceeding_distance_threshold():
    chain = ring_chains(0, 2)[0]
    adjacent_bits = 0b11 << 30
    assert find_close_pairs(pa.array([[0, adjacent_bits]]), [chain.steps], 2).size == 0
    assert (
        find_close_pairs(pa.array([[0, 1 << 30 | 1 << 60]]), [chain.steps], 2).size == 2
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(2, 512), (2, 8), (3, 40), (1, 4), (0, 4)]
)
def test_dense_fingerprint_components_match_brute_force(
    spark, max_distance, bucket_rows
):
    rng = np.random.default_rng(0)
    bit_flips = (
        rng.random((1500, 64)) < np.where(np.arange(64) % 9 == 0, 0.3, 0.03)
    ).astype(np.uint8)
    fingerprints = np.unique(
        np.packbits(bit_flips, axis=1).view(np.uint64) ^ np.uint64(0xF00DFACE12345678)
    )
    close_pairs = np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )
    nodes = fingerprints.view(np.int64)
    with working_tables(spark) as store:
        fingerprints_df = create_local_df(
            spark, nodes[:, None].tolist(), "fingerprint long"
        )
        edges = collect_sorted_rows(
            find_hamming_edges(fingerprints_df, max_distance, store, bucket_rows)
        )
    assert naive_components(nodes.tolist(), edges) == naive_components(
        nodes.tolist(), nodes[close_pairs].tolist()
    )


def test_fingerprints_and_clusters_match_reference(spark, many_partitions):
    actual = collect_sorted_rows(
        cluster_by_simhash(make_documents_df(spark, make_corpus()))
    )
    assert sort_rows(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ) == sort_rows(naive_groups(make_corpus()))


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = make_documents_df(spark, make_corpus())
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row[:2]
        for row, (doc_id, _, cluster_id) in zip(
            make_corpus(), naive_groups(make_corpus())
        )
        if doc_id == cluster_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_simhash_duplicates_query_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    expected = naive_groups(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    expected_hex = sort_rows(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    )
    assert (
        collect_sorted_rows(queries.simhash_duplicates(spark, medium_dir))
        == expected_hex
    )
