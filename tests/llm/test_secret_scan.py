"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import random
import re

import pytest

from riskframe.llm import queries
from riskframe.llm.secret_scan import scan_secrets
from riskframe.operators import joins
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

# Fake credentials.
COPIED = "k3J9x0Qp7Lm2Zt"
OWNED = "Vb81nWq4Ys6Hd0"
SHARED = "Tz5Rk2Gm9Xc7Pw"
OPAQUE = "zq_7Hn2Kx9Lw4Mv8Rt1Ys6Pj3Gu5"


def naive_spans(text: str) -> list[tuple]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_regex, text, re.A | re.I)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_ownership_separates_examples_from_live_credentials(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rows = [
        (doc_id, f"token = '{COPIED}'", None, f"owner{doc_id % 30}")
        for doc_id in range(100, 400)
    ]
    rows += [(doc_id, f"😀 Password: {OWNED}", None, "ann") for doc_id in (1, 2, 3, 3)]
    rows += [(4, f"api_key={SHARED}", None, "ann"), (5, f"apikey={SHARED}", None, None)]
    rows += [
        (6, "secret=your_secret_here_123", None, "bob"),
        (None, f"{generate_text(1, 300_000)} {OPAQUE}", None, "bob"),
    ]
    rows += [
        (doc_id, f"see {OPAQUE[::-1]}", None, f"owner{doc_id}") for doc_id in (7, 8)
    ]
    findings_df = scan_secrets(
        make_documents_df(spark, rows + edge_case_rows()),
        repo_col="doc_id",
        owner_col="source",
    )

    assert set(
        collect_sorted_rows(
            findings_df.filter("doc_id >= 100"), "n_repos", "n_owners", "verdict"
        )
    ) == {(300, 30, "example")}
    start = len(generate_text(1, 300_000)) + 1
    assert collect_sorted_rows(
        findings_df.filter("doc_id < 100 OR doc_id IS NULL").drop("value_hash")
    ) == [
        *((doc_id, "assign", 12, 26, 3, 1, "live") for doc_id in (1, 2, 3, 3)),
        (4, "assign", 8, 22, 2, 2, "shared"),
        (5, "assign", 7, 21, 2, 2, "shared"),
        (6, "assign", 7, 27, 1, 1, "unlikely"),
        (None, "opaque", start, start + len(OPAQUE), 1, 1, "live"),
    ]


def test_secret_findings_query_matches_reference_regex_spans(spark, tmp_path):
    parts = [
        "token",
        "PASSWD",
        "toKen",
        "ſecret",
        "Api_Key",
        "=",
        ":",
        " ",
        '"',
        "é",
        "\n",
    ]
    parts += ["AKIA", "Z9Q", "0a1b2c3d4"]
    rng = random.Random(0)
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, [1] * 11 + [3] * 3, k=200)) for _ in range(200)),
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.secret_findings(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and all(
        sum(row[col_index] for row in rows) > 20 for col_index in (1, 2, 3, 6)
    )
    for row in rows:
        spans = naive_spans(texts[row.doc_id] or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("live")
            )
            == serialized_spans
        )


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    # Fake token that also matches the hex pattern.
    make_documents_df(spark, [(1, "😀 Token = '0123456789abcdef'")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    assert row.spans == "assign:2:27,hex:11:27,live:11:27"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:27,hex:11:27").hexdigest()


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(make_documents_df(spark, []), "doc_id", "source").count() == 0
