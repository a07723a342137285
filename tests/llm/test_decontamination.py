"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from riskframe.llm import bloom, queries
from riskframe.llm.decontamination import decontaminate, find_leaks
from riskframe.sources.tables import create_local_df
from tests.helpers import stored_plans
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

QUESTION_TEMPLATE = "{a} walks {x} {u} while {b} walks {y} {u} and then {a} walks {x} {u} more than {b} does, so {b} trails {a}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(a="Maria", b="Tom", x=5, y=12, u="miles")
PERTURBED_QUESTION = QUESTION_TEMPLATE.format(
    a="Émile", b="Noor", x="1,250.5", y="three", u="km"
)
PASSAGE = generate_text(1, 40)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (7, PASSAGE),
    (3, "name the largest moon of saturn"),
    (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (5, "too short"),
    (6, None),
    (None, generate_text(2, 20)),
]


def surround_with_filler(text: str) -> str:
    return f"{generate_text(3, 25)} {text} {generate_text(4, 25)}"


CONTAMINATED_CASES = {
    "verbatim": (surround_with_filler(ORIGINAL_QUESTION), 1),
    "other values": (surround_with_filler(PERTURBED_QUESTION), 1),
    "upper case": (surround_with_filler(ORIGINAL_QUESTION).upper(), 1),
    "title case": (surround_with_filler(ORIGINAL_QUESTION).title(), 1),
    "twice with different values": (
        f"{PERTURBED_QUESTION} {QUESTION_TEMPLATE.format(a='Bo', b='Al', x=2, y=2, u='feet')}",
        1,
    ),
    "other punctuation": (surround_with_filler(PASSAGE.replace(" ", ",\n")), 2),
    "inserted words": (
        " ".join(PASSAGE.split()[:11] + ["zzz"] + PASSAGE.split()[11:22]),
        2,
    ),
    "short item": (surround_with_filler("Name the largest moon of Saturn!"), 3),
    "item without id": (generate_text(2, 20), None),
    "end of a very long text": (f"{generate_text(5, 300_000)} {PERTURBED_QUESTION}", 1),
}
CLEAN_CASES = {
    "unrelated": generate_text(6, 500),
    "one name for two": QUESTION_TEMPLATE.format(a="Noor", b="Noor", x=7, y=9, u="km"),
    "two numbers for one": PERTURBED_QUESTION.replace("1,250.5", "4", 1),
    "two units for one": PERTURBED_QUESTION.replace("km", "meters", 1),
    "a few shared words": surround_with_filler(" ".join(PASSAGE.split()[:9])),
    "a list of numbers": " ".join(map(str, range(100, 140))),
    "a tiny item": surround_with_filler("too short"),
}
CASES = [*CONTAMINATED_CASES, *CLEAN_CASES]
ROWS = list(
    enumerate(
        [*(text for text, _ in CONTAMINATED_CASES.values()), *CLEAN_CASES.values()]
    )
)


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def leaks(spark, benchmark):
    return find_leaks(
        make_documents_df(spark, ROWS + edge_case_rows()), benchmark
    ).collect()


def test_finds_exactly_the_contaminated_documents(leaks):
    expected = [(case, item_id) for case, (_, item_id) in CONTAMINATED_CASES.items()]
    assert sort_rows(
        (CASES[leak.document.id], leak.item_id) for leak in leaks
    ) == sort_rows(expected)


def test_leak_reports_span_and_reparameterised_flag(leaks):
    leaks_by_case = {CASES[leak.document.id]: leak for leak in leaks}
    for case, question in (
        ("verbatim", ORIGINAL_QUESTION),
        ("other values", PERTURBED_QUESTION),
        ("end of a very long text", PERTURBED_QUESTION),
    ):
        leak = leaks_by_case[case]
        assert CONTAMINATED_CASES[case][0][
            leak.start : leak.end
        ] == question.removesuffix("?")
        assert (leak.share, leak.reparameterised) == (
            1.0,
            question == PERTURBED_QUESTION,
        )


def test_drops_rows_by_text_even_with_saturated_bloom_filter(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    docs_df = make_documents_df(
        spark,
        [
            *edge_case_rows(),
            (9007, PERTURBED_QUESTION),
            (9007, PERTURBED_QUESTION),
            (None, ORIGINAL_QUESTION),
        ],
    )
    clean_df = decontaminate(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row[:2] for row in edge_case_rows()
    )


def test_salts_skewed_item_when_benchmark_is_too_large_to_broadcast(
    spark, benchmark, leaks, nothing_is_small
):
    skewed_rows = [
        (n, f"{generate_text(n, 20)} name the largest moon of saturn")
        for n in range(100, 1100)
    ]
    with stored_plans(spark) as plans:
        leaks_df = find_leaks(
            make_documents_df(spark, ROWS + edge_case_rows() + skewed_rows), benchmark
        )
    assert "_salt" in plans[None]
    assert sort_rows(leaks_df.filter("document.id < 100").collect()) == sort_rows(leaks)
    assert collect_sorted_rows(
        leaks_df.filter("document.id >= 100"), "document.id", "item_id"
    ) == sort_rows((n, 3) for n, _ in skewed_rows)


def test_empty_inputs_produce_no_leaks(spark, benchmark):
    assert find_leaks(make_documents_df(spark, []), benchmark).count() == 0
    assert (
        decontaminate(make_documents_df(spark, ROWS[:2]), benchmark.limit(0)).count()
        == 2
    )


def test_query_flags_full_matches_but_not_documents_without_ngram_overlap(
    spark, medium_dir
):
    def read_tokens(table: str, id_column: str) -> dict:
        rows = pq.read_table(f"{medium_dir}/{table}.parquet").to_pylist()
        return {row[id_column]: re.findall(r"\w+", row["text"].lower()) for row in rows}

    def extract_ngrams(tokens: list) -> set:
        return set(zip(*(tokens[start:] for start in range(7))))

    docs = read_tokens("documents", "doc_id")
    items = read_tokens("benchmark", "item_id").values()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    full_match_ids = {
        key
        for key, tokens in docs.items()
        if any(" ".join(item) in " ".join(tokens) for item in items)
    }
    overlap_ids = {
        key for key, tokens in docs.items() if extract_ngrams(tokens) & benchmark_ngrams
    }
    flags = dict(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated"
        )
    )
    assert flags.keys() == docs.keys()
    assert (
        set()
        < full_match_ids
        <= {key for key, contaminated in flags.items() if contaminated}
        <= overlap_ids
    )
