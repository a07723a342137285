import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm import ppm, queries
from riskframe.llm.language import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from riskframe.llm.ppm import iter_byte_ngrams
from riskframe.llm.sampling import balanced_sample
from riskframe.sources.tables import create_local_df, read_table
from tests.helpers import physical_plan
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

ORDER = 3
TRAINING_ROWS = [
    (seed, generate_text(seed, 80, lang), lang)
    for lang in SYLLABLES
    for seed in range(6)
]


def naive_code_length(training_texts: list[str], text: str) -> float:
    """Compute the code length of ``text`` in bits with a reference PPM implementation.

    For each byte, back off from the longest context, excluding symbols already seen in longer contexts.
    """

    def get_context_symbol_pairs(doc: str):
        symbols = (None,) * ORDER + tuple(doc.encode())
        return [
            (symbols[i - ORDER : i], symbols[i]) for i in range(ORDER, len(symbols))
        ]

    counts = defaultdict(Counter)
    for context, symbol in (
        pair for doc in training_texts for pair in get_context_symbol_pairs(doc)
    ):
        for start in range(ORDER + 1):
            counts[context[start:]][symbol] += 1
    bits = 0.0
    for context, symbol in get_context_symbol_pairs(text):
        excluded = set()
        for symbol_counts in filter(
            None, (counts.get(context[start:]) for start in range(ORDER + 1))
        ):
            total = len(symbol_counts) + sum(
                count for other, count in symbol_counts.items() if other not in excluded
            )
            bits -= math.log2((symbol_counts[symbol] or len(symbol_counts)) / total)
            if symbol in symbol_counts:
                break
            excluded |= symbol_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "dd"), (2, "", "dd"), (3, "no language", None)]
    return fit_language_model(
        make_documents_df(spark, TRAINING_ROWS + invalid_rows), order=ORDER
    )


@pytest.mark.parametrize("block_bytes", [2, 7, 1 << 20])
def test_code_lengths_match_reference_ppm(model, monkeypatch, block_bytes):
    monkeypatch.setattr(ppm, "_BYTES_PER_BLOCK", block_bytes)
    texts = [
        generate_text(50, 40, "bb"),
        "",
        "k",
        "",
        "xyz 日本 kati" * 3,
        generate_text(51, 9, "cc"),
        "",
    ]
    training_texts = {
        lang: [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in SYLLABLES
    }
    expected = [
        [naive_code_length(training_texts[lang], text) for lang in SYLLABLES]
        for text in texts
    ]
    assert list(model.trees) == list(SYLLABLES)
    np.testing.assert_allclose(
        model.code_lengths(pa.array(["skipped", *texts])[1:]), expected, rtol=1e-12
    )


def test_code_lengths_satisfy_kraft_inequality(model):
    for context in (b"", b"ka", b"kati", b"\xff\xfe"):
        ((ngrams, offsets),) = iter_byte_ngrams(
            pa.array([context + bytes([byte]) for byte in range(256)]), ORDER
        )
        assert (
            0.5
            < np.exp2(-model.trees["aa"].code_lengths(ngrams[offsets[1:] - 1])).sum()
            <= 1 + 1e-12
        )


def test_returns_one_prediction_per_edge_case_row(spark, model):
    mixed_language_row = (
        1,
        generate_text(1, 2_000) + " " + generate_text(2, 200_000, "cc"),
    )
    predictions = identify_languages(
        make_documents_df(spark, [*edge_case_rows(), mixed_language_row]), model
    ).collect()
    undetermined = Counter(
        row.doc_id for row in predictions if row[1:] == ("und", 0.0, None)
    )
    assert undetermined == Counter([9001, 9002, 9003, 9004, None])
    high_confidence = Counter(
        row[:2] for row in predictions if row.score > 0.99 and row.doc_id != 9006
    )
    assert high_confidence == {
        (1, "cc"): 1,
        (9005, "aa"): 1,
        (9007, "aa"): 2,
        (9007, "bb"): 1,
        (None, "aa"): 1,
    }
    assert len(predictions) == len(edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    docs_df = make_documents_df(spark, edge_case_rows())
    filtered_df = filter_known_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (9005,),
        (9007,),
        (9007,),
        (9007,),
        (None,),
    ]
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = make_documents_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, fit_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("yy", 0.5)] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "words"), (2, "42")])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    assert (
        collect_sorted_rows(identify_languages(docs_df, model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_rows(filter_known_languages(docs_df, model), "doc_id") == [
        (1,)
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [("common", generate_text(seed, 20)) for seed in range(2000)] + [
        ("common", generate_text(0, 20))
    ] * 1000
    labelled_df = create_local_df(
        spark,
        [*rows, ("rare", "x"), ("rare", "y" * 50_000)],
        "label string, text string",
    )
    sample = collect_sorted_rows(balanced_sample(labelled_df, 20_000))
    assert (
        7_000 < sum(len(text) for label, text in sample if label == "common") <= 10_000
    )
    assert [text for label, text in sample if label == "rare"] == ["x"]
    assert (
        collect_sorted_rows(balanced_sample(labelled_df.repartition(5), 20_000))
        == sample
    )


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    assert predictions_df.filter("held_out").agg(F.avg(is_correct)).first()[0] > 0.97
