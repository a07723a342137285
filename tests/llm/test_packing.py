import random
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from riskframe.llm import queries, tokenizing
from riskframe.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from riskframe.llm.patterns import best_fit_decreasing, nnls, plan_sequences
from riskframe.llm.queries import default_tokenizer
from riskframe.llm.tokenizing import TextEncoder
from riskframe.sources.tables import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def naive_token_ids(texts: list, tokenizer_path: str) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def naive_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for row, ids in zip(
        rows, naive_token_ids([row[1] for row in rows], default_tokenizer())
    ):
        ids = np.array([*ids, 2], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (row[0], piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def assert_contiguous(packed_rows: list[tuple], capacity: int) -> int:
    """Assert ``(sequence_id, offset, length)`` rows are contiguous and fit ``capacity``; return the sequence count."""
    for _, pieces in groupby(sorted(packed_rows), lambda row: row[0]):
        _, offsets, lengths = zip(*pieces)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len({row[0] for row in packed_rows})


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 50_000)
    path = Path(default_tokenizer()).with_name(vocabulary)
    rng = random.Random(0)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\x00'.,!-_7éª×ж日😀\u0301sdt",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(6000)]
    encoder = TextEncoder(path.read_text("utf-8"))
    for start, stop in ((0, 0), (0, 3000), (3000, 6000)):
        ids, bounds = encoder.encode(pa.array(texts)[start:stop])
        assert [
            ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])
        ] == naive_token_ids(texts[start:stop], str(path))


def test_nnls_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 30, (3, 40))
    weights = rng.uniform(0.2, 1, 30)
    target = rng.integers(0, 10**6, 30)
    matrix = (
        weights[:, None]
        * np.array([np.bincount(column, minlength=30) for column in patterns.T]).T
    )
    selected, repeats = nnls(patterns, weights, target)
    neg_gradient = matrix.T @ (weights * target - matrix[:, selected] @ repeats)
    assert (
        (repeats > 0).all()
        and np.abs(neg_gradient[selected]).max() < 1e-3
        and neg_gradient.max() < 0.5
    )


def test_pattern_packing_outperforms_best_fit_decreasing():
    histogram = {
        51: 6 * 10**9,
        27: 6 * 10**9,
        26: 6 * 10**9,
        24: 6 * 10**9,
        22: 6 * 10**9,
        50: 6 * 10**9,
    }
    assert (
        sum(pattern.repeats for pattern in plan_sequences(histogram, 100)) == 12 * 10**9
    )
    hard_case = {40: 1000, 30: 2000}
    assert (
        sum(p.repeats for p in plan_sequences(hard_case, 100))
        == 1000
        < sum(p[1] for p in best_fit_decreasing(hard_case, 100))
    )


@pytest.mark.parametrize(
    ("capacity", "typical"),
    [(1, 1), (2, 1), (256, 4), (256, 90), (256, 400), (8192, 3000)],
)
def test_plan_allocates_one_slot_per_piece_with_low_padding(capacity, typical):
    lengths = np.random.default_rng(0).geometric(1 / typical, 3000).clip(max=capacity)
    histogram = Counter(lengths.tolist())
    slot_counts = Counter()
    plan = plan_sequences(histogram, capacity)
    for runs, repeats in plan:
        assert sum(length * count for length, count in runs) <= capacity
        for length, count in runs:
            slot_counts[length] += count * repeats
    assert slot_counts == histogram
    assert (
        sum(pattern.repeats for pattern in plan) <= 1.02 * lengths.sum() / capacity + 1
    )


@pytest.mark.parametrize("shape", [1, 3, 10])
def test_plan_is_within_two_sequences_of_lower_bound(shape):
    lengths = (
        np.random.default_rng(0).gamma(shape, 100 / shape, 50_000).astype(int) % 256 + 1
    )
    plan = plan_sequences(Counter(lengths.tolist()), 256)
    assert sum(pattern.repeats for pattern in plan) <= np.ceil(lengths.sum() / 256) + 2


def test_packing_preserves_all_tokens_for_edge_case_rows(spark, many_partitions):
    rows = (
        [(n, generate_text(n, n)) for n in range(60)]
        + [(100 + n, " a" * n) for n in (62, 63, 64, 127)]
        + edge_case_rows()
    )
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, rows), default_tokenizer(), 64, end_id=2
        ),
        64,
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(naive_chunks(rows, 64))
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert sorted(sequences) == list(
        range(
            assert_contiguous(
                collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 64
            )
        )
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 5), (4, 0, 5)]
    packed_df = pack_pieces(
        with_conflicting_columns(
            create_local_df(spark, rows, "doc_id long, piece int, length long")
        ),
        10,
    )
    expected = [(1, None, None), (2, None, None), (3, None, None), (4, 0, 0), (4, 0, 5)]
    assert collect_sorted_rows(packed_df, "doc_id", "sequence_id", "offset") == expected
    assert set(collect_sorted_rows(packed_df, "row", "rank")) == {("extra", "extra")}


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                make_documents_df(spark, []), default_tokenizer(), 64, end_id=2
            ),
            64,
        ).count()
        == 0
    )


def test_packed_pieces_query_packs_all_tokens_with_low_padding(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    pieces = naive_chunks(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())), 1024
    )
    packed_df = queries.packed_pieces(spark, medium_dir)
    assert collect_sorted_rows(packed_df, *packed_df.columns[:5]) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    n_sequences = assert_contiguous(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 1024
    )
    assert n_sequences <= 1.01 * sum(piece[3] for piece in pieces) / 1024
