"""Tests for toxicity classification. The toxic words are nonsense placeholders."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import queries, text_cnn
from riskframe.llm.text_cnn import CnnSettings, compute_gradients
from riskframe.llm.toxicity import fit_toxicity, flag_toxic, score_toxicity
from riskframe.sources.tables import create_local_df, read_table
from tests.helpers import pairwise_auc
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

SETTINGS = CnnSettings(buckets=1 << 18, steps=150)
TRAINING_ROWS = [
    (
        n,
        f"{generate_text(n, 30)} {('grrblat', 'zonkface', '', '')[n % 4]} {generate_text(-n, 30)}",
    )
    for n in range(200)
]
LABELS = [(n, int(n % 4 < 2)) for n in range(200)] + [
    (0, 0),
    (2, None),
    (None, 1),
    (9001, 0),
    (9007, 0),
    (777, 1),
]


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        make_documents_df(spark, TRAINING_ROWS + edge_case_rows()),
        make_labels_df(spark, LABELS),
        settings=SETTINGS,
    )


def test_detects_toxic_word_at_any_position_without_flagging_edge_cases(spark, model):
    toxic_rows = [
        (1, "GRRBLAT!"),
        (2, f"{generate_text(1, 300_000)} zonkface"),
        (3, "ka grrblatting ti"),
    ]
    scores = collect_sorted_rows(
        score_toxicity(make_documents_df(spark, toxic_rows + edge_case_rows()), model),
        "doc_id",
        "score",
    )
    assert len(scores) == len(toxic_rows + edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [1, 2, 3]
    assert dict(scores)[9001] == dict(scores)[9002]


def test_blockwise_scores_match_naive_convolution(model, monkeypatch):
    texts = [
        "",
        "zonkface",
        generate_text(1, 50),
        "ka grrblat",
        "",
        generate_text(2, 9) + " zonkface",
    ]

    def naive_predict(text: str) -> float:
        embedded = model.embeddings[
            np.pad(SETTINGS.encode(pa.array([text]))[0], [(0, 2), (0, 0)])
        ]
        conv_outputs = [
            model.filters @ embedded[start : start + 3].ravel()
            for start in range(len(embedded) - 2)
        ]
        features = np.maximum(np.array(conv_outputs) + model.filter_biases, 0).max(
            axis=0
        )
        return 1 / (1 + np.exp(-features @ model.weights - model.bias[0]))

    monkeypatch.setattr(text_cnn, "_WINDOWS_PER_BLOCK", 7)
    np.testing.assert_allclose(
        model.predict(pa.array(texts)), list(map(naive_predict, texts)), rtol=1e-5
    )
    assert sorted(
        set((model.filters != 0).sum(axis=1) // (2 * SETTINGS.dimensions))
    ) == [1, 2, 3]


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    param_names = ("filters", "filter_biases", "weights", "bias")
    random_model = replace(
        model,
        **{
            name: rng.normal(0, 0.2, getattr(model, name).shape) for name in param_names
        },
    )
    embedded = rng.normal(size=(30, 2, 4))
    bounds = np.array([0, 12, 27])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        conv_outputs = random_model.filters @ random_model.windows(embedded).T
        _, probabilities = random_model.head(
            np.maximum.reduceat(conv_outputs[:, :27], bounds[:-1], axis=1).T
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    param_grads, word_indices, word_grads = compute_gradients(
        random_model, embedded, bounds, labels
    )
    embedding_grads = np.zeros_like(embedded)
    np.add.at(embedding_grads, word_indices, word_grads)
    for param, grad in zip(
        [*(getattr(random_model, name) for name in param_names), embedded],
        [*param_grads, embedding_grads],
    ):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, param.shape)
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (grad * perturbation).sum(), rel=1e-3
        )


def test_thresholds_are_calibrated_per_language(spark):
    cases = {"low": (0.1, 0.3, 30), None: (0.8, 0.9, 30), "rare": (0.1, 0.3, 2)}
    rows = [
        (lang, scores[label], label)
        for lang, (*scores, n) in cases.items()
        for label in (0, 1)
        for _ in range(n)
    ]
    scores = create_local_df(
        spark,
        [(n, *row[:2]) for n, row in enumerate(rows)],
        "doc_id long, lang string, score double",
    )
    flagged_df = flag_toxic(
        with_conflicting_columns(scores),
        make_labels_df(spark, [(n, r[2]) for n, r in enumerate(rows)]),
    )
    assert dict(collect_sorted_rows(flagged_df, "lang", "threshold")) == pytest.approx(
        {"low": 0.2, None: 0.85, "rare": 0.7}, abs=1e-3
    )
    assert set(collect_sorted_rows(flagged_df.where("flagged"), "lang", "score")) == {
        ("low", 0.3),
        (None, 0.9),
    }


def test_scores_default_to_half_without_training_data(spark):
    empty_docs_df = make_documents_df(spark, [])
    empty_labels_df = make_labels_df(spark, [])
    model = fit_toxicity(empty_docs_df, empty_labels_df, settings=SETTINGS)
    assert (
        collect_sorted_rows(
            score_toxicity(make_documents_df(spark, TRAINING_ROWS[:2]), model), "score"
        )
        == [(0.5,)] * 2
    )
    assert (
        flag_toxic(score_toxicity(empty_docs_df, model), empty_labels_df).count() == 0
    )


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    predictions_df = queries.document_toxicity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_pdf = predictions_df.where("held_out").toPandas()
    false_positive_rate, recall = held_out_pdf.groupby("toxic")["predicted"].mean()
    assert (
        pairwise_auc(held_out_pdf["toxic"], held_out_pdf["score"]) > 0.95
        and recall > 0.9
        and false_positive_rate < 0.03
    )
