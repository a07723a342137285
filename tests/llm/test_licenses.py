import random
import re

import pytest

from riskframe.llm import queries
from riskframe.llm.license_templates import NOTICES, LicenseTemplate
from riskframe.llm.licenses import find_licenses
from tests.helpers import physical_plan
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, word_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (word_a != word_b))
            )
    return row[-1]


def test_detects_edited_notices_with_exact_similarity(spark):
    rows, expected = [], []
    for doc_id, notice in enumerate(NOTICES):
        words = split_words(notice.text)
        edited = [
            *words[:5],
            "inserted",
            "words",
            *words[5:14],
            *words[15:22],
            "changed",
            *words[23:],
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 10)} {' * '.join(edited).upper()} {generate_text(doc_id, 5)}",
            )
        )
        similarity = pytest.approx(1 - edit_distance(edited, words) / len(edited))
        expected.append((doc_id, notice.label, 10, 10 + len(edited), similarity))
    matches_df = find_licenses(
        make_documents_df(spark, rows + edge_case_rows()), NOTICES
    )
    assert (
        collect_sorted_rows(
            matches_df, "doc_id", "label", "first_word", "end_word", "similarity"
        )
        == expected
    )


def test_fragments_and_reordered_notices_fail_verification(spark):
    words = split_words(NOTICES[4].text)
    swapped = [
        word
        for start in range(0, len(words), 6)
        for word in words[start + 3 : start + 6] + words[start:][:3]
    ]
    middle_replaced = words[:4] + generate_text(1, len(words) - 8).split() + words[-4:]
    rows = [
        (doc_id, " ".join(variant))
        for doc_id, variant in enumerate([words[:20], swapped, middle_replaced])
    ]
    assert find_licenses(make_documents_df(spark, rows), NOTICES).count() == 0


def test_returns_one_span_per_occurrence_and_ignores_duplicate_rows(spark):
    notice = NOTICES[4].text
    n_words = len(split_words(NOTICES[4].text))
    rows = [
        (1, f"{notice} {notice}"),
        (1, f"{notice} {notice}"),
        (1, "x"),
        (None, f"{generate_text(1, 200_000)} {notice}"),
    ]
    matches_df = find_licenses(make_documents_df(spark, rows), NOTICES)
    assert collect_sorted_rows(matches_df, "doc_id", "first_word", "similarity") == [
        (1, 0, 1.0),
        (1, n_words, 1.0),
        (None, 200_000, 1.0),
    ]


def test_license_mentions_query_counts_all_phrase_occurrences(spark, tmp_path):
    parts = "GNU General Public License|gnu general|public|License|MIT|mİt|cc|BY|by-nc|apache|é|_|\u00a0|7".split(
        "|"
    )
    rng = random.Random(0)
    texts = [
        None,
        "",
        "cc",
        "cc by",
        *(" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)),
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.license_mentions(spark, str(tmp_path))
    rows = result_df.collect()
    assert len(rows) == len(texts) and not any(
        node in physical_plan(result_df) for node in ("Python", "Arrow", "Pandas")
    )
    assert any("cc-by-nc" in row.labels for row in rows)
    for row in rows:
        words = split_words(texts[row.doc_id])
        matches = [
            (start, label)
            for label, phrase in PHRASES.items()
            for start in range(len(words))
            if words[start:][: len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert row[1:6] == (len(words), len(matches), first, last, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )


def test_handles_empty_input_and_rejects_templates_without_words(spark):
    assert find_licenses(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="a word each"):
        find_licenses(make_documents_df(spark, []), [LicenseTemplate("none", "...")])
