"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import flat_map_texts, offsets_to_row_indices, make_text_udf
from riskframe.llm.documents import text_or_empty
from riskframe.llm.ppm import MAX_ORDER, ContextTree, iter_byte_ngrams
from riskframe.llm.sampling import balanced_sample

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double, has_letter: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in iter_byte_ngrams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            indices = encoded.indices.to_numpy().astype(np.intp)
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                bits_per_byte = tree.code_lengths(encoded.dictionary.to_numpy()).take(
                    indices
                )
                bits[nonempty_rows, column] += np.add.reduceat(
                    bits_per_byte, offsets[nonempty_rows]
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letter & bool(self.trees)
        languages, scores, bits_per_byte = np.full(
            len(texts), UNDETERMINED, object
        ), *np.zeros((2, len(texts)))
        if is_scorable.any():
            bits = self.code_lengths(texts)[is_scorable]
            min_bits = bits.min(axis=1)
            languages[is_scorable] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[is_scorable] = (
                min_bits / pc.binary_length(texts).to_numpy()[is_scorable]
            )
        columns = [
            pa.array(languages, pa.string()),
            scores,
            pa.array(bits_per_byte, mask=~is_scorable),
            has_letter,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte", "has_letter"]
        )


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 << 20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit one PPM model per language, with contexts of up to ``order`` bytes.

    Training uses a sample of whole texts totalling at most ``sample_bytes``, balanced across languages. Rows with a
    null language or a null or empty text are ignored. If no rows remain, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    sample = balanced_sample(
        labelled.filter("label IS NOT NULL AND text != ''"), sample_bytes
    )
    ngrams = flat_map_texts(
        sample, partial(_count_ngrams, order), "gram long, count long"
    )
    counts = (
        ngrams.groupBy("label", "gram").agg(F.sum("count").alias("count")).toArrow()
    )
    trees = {}
    for language in sorted(counts["label"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("label") == language)
        trees[language] = ContextTree.from_counts(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def _count_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, list]:
    blocks = (
        pa.table({"row": offsets_to_row_indices(offsets), "gram": ngrams})
        for ngrams, offsets in iter_byte_ngrams(texts, order)
    )
    counts = (
        pa.concat_tables(blocks)
        .group_by(["row", "gram"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    return counts["row"].to_numpy(), [
        counts["gram"].to_numpy(),
        counts["count_all"].to_numpy(),
    ]


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    return make_text_udf(docs.sparkSession, model.predict, _PREDICTION_SCHEMA)(
        text_or_empty(text_col)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, bits_per_byte)`` per row, scoring the full text without a shuffle.

    ``score`` is the predicted language's posterior probability under uniform priors, with ties broken by language name.
    Texts that are null or contain no letters get ``und``, a score of 0 and a null ``bits_per_byte``, as do all texts if
    the model has no languages. Ids pass through unchanged, including nulls and duplicates. An empty input yields an
    empty result.
    """
    predictions = F.inline(F.array(_predict_language(docs, model, text_col)))
    return docs.select(F.col(id_col).alias("doc_id"), predictions).drop("has_letter")


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows written in one of the model's languages, preserving all columns.

    Drops texts that contain no letters, are ambiguous between languages, or compress poorly in every language.
    If the model has no languages, only texts without letters are dropped.
    """
    prediction = _predict_language(docs, model, text_col)
    is_recognised = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return docs.filter(is_recognised if model.trees else prediction["has_letter"])
