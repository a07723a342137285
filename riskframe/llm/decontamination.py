"""Benchmark decontamination by template canonicalisation.

Numbers, names and units are replaced with typed placeholders, so a question is detected even when its values change.
Sliding windows over the templates are joined on their hashes. Document windows are prefiltered map-side with a Bloom
filter built from the benchmark. A window with changed values matches only if the substitutions are consistent across
the whole passage.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import flat_map_texts
from riskframe.llm.bloom import BloomFilter
from riskframe.llm.documents import document_key, text_or_empty, unique_column_name
from riskframe.llm.templates import LITERAL, NUMBER, WINDOW_SCHEMA, TemplateBatch
from riskframe.operators.joins import broadcast_if_small, lookup_join
from riskframe.sources.scratch import materialize, working_tables


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting a leaked benchmark item.

    A document leaks an item if matching windows cover at least ``min_words`` or ``min_share`` of the item's words.
    Each window has ``window`` words. Shorter items must match in full, and items with fewer than ``shortest_item``
    words are ignored because they are too common to indicate a leak.
    """

    window: int = 8
    shortest_item: int = 5
    min_words: int = 13
    min_share: float = 0.6

    def __post_init__(self):
        if not 1 <= self.shortest_item <= self.window:
            raise ValueError(
                "the shortest item must have from one word up to a window's words"
            )


DEFAULT_RULES = LeakRules()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item, given a benchmark of ``(item_id, text)`` rows.

    The output columns are ``document`` (the document key), ``item_id``, ``matched_words``, ``share`` (the fraction of
    the item's words matched), ``reparameterised`` (whether any value differs), and ``start`` and ``end`` (code point
    offsets spanning the first to the last matched word).

    Null and empty texts never match on either side, and an empty input yields an empty result. Texts are never
    truncated. Rows with duplicate or null ids are evaluated by their own text, and duplicate rows count once. Items
    with identical text are reported under their minimum id.
    """
    items = benchmark.groupBy(text_or_empty("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = items.select(document_key("item_id", "text").alias("item"), "text")
    texts = docs.select(
        document_key(id_col, text_col).alias("document"),
        text_or_empty(text_col).alias("text"),
    )
    with working_tables(docs.sparkSession) as store:
        item_windows = store(
            flat_map_texts(items, partial(_extract_item_windows, rules), WINDOW_SCHEMA)
        )
        widths = [
            row[0] for row in item_windows.select(F.size("kinds")).distinct().collect()
        ] or [rules.window]
        doc_windows = store(
            flat_map_texts(
                texts,
                partial(
                    _extract_candidate_windows, widths, BloomFilter.of(item_windows)
                ),
                WINDOW_SCHEMA,
            )
        )
        meets_threshold = (F.col("matched_words") >= rules.min_words) | (
            F.col("share") >= rules.min_share
        )
        return materialize(
            _compute_coverage(_match_passages(doc_windows, item_windows)).filter(
                meets_threshold
            )
        )


def _extract_item_windows(rules: LeakRules, texts: pa.Array) -> tuple[np.ndarray, list]:
    templates = TemplateBatch(texts)
    return _concat_windows(
        templates.describe(*windows, width)
        for width in range(rules.shortest_item, rules.window + 1)
        for windows in templates.windows(
            templates.starts(width, whole_texts=width < rules.window), width
        )
    )


def _extract_candidate_windows(
    widths: Sequence[int], known: BloomFilter, texts: pa.Array
) -> tuple[np.ndarray, list]:
    templates, chunks = TemplateBatch(texts), []
    for width in widths:
        for kinds, starts, hashes in templates.windows(templates.starts(width), width):
            candidates = known.candidates(hashes)
            chunks.append(
                templates.describe(kinds, starts[candidates], hashes[candidates], width)
            )
    return _concat_windows(chunks)


def _concat_windows(chunks: Iterable[list[pa.Array]]) -> tuple[np.ndarray, list]:
    row_indices, *columns = map(pa.concat_arrays, zip(*chunks, strict=True))
    return row_indices.to_numpy(), columns


def _match_passages(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the valid matching ``windows`` per item-document alignment. Row size is bounded by the item's length.

    Benchmark windows are broadcast only if their measured size is small. Otherwise, skewed join keys are salted.
    """
    doc_side = doc_windows.selectExpr(
        "hash", "document", "position", "start", "end", "values AS now"
    )
    item_side = item_windows.selectExpr(
        "hash", "item", "n_words", "position AS first", "kinds AS kind", "values AS was"
    )
    words = F.arrays_zip("kind", "was", "now")
    last = F.col("first") + F.size("kind") - 1
    window = F.struct(
        "first",
        last.alias("last"),
        (F.col("was") != F.col("now")).alias("changed"),
        "start",
        "end",
    )
    aligned = (
        lookup_join(doc_side, item_side, ["hash"], ["document", "position"], "inner")
        .groupBy(
            "document",
            "item",
            "n_words",
            (F.col("position") - F.col("first")).alias("diagonal"),
        )
        .agg(
            F.collect_set(window).alias("windows"),
            F.flatten(
                F.collect_set(F.filter(words, lambda word: word["kind"] != LITERAL))
            ).alias("slots"),
        )
    )
    unchanged = F.filter("windows", lambda w: ~w["changed"])
    return aligned.withColumn(
        "windows",
        F.when(
            _has_consistent_substitutions(F.col("slots")), F.col("windows")
        ).otherwise(unchanged),
    )


def _has_consistent_substitutions(slots: Column) -> Column:
    """Check that each original value has a single replacement, and that names and units map one-to-one."""

    def n_distinct(slot_array: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(
                    slot_array,
                    lambda slot: F.xxhash64(*(slot[name] for name in fields)),
                )
            )
        )

    non_numeric = F.filter(slots, lambda slot: slot["kind"] != NUMBER)
    is_single_valued = n_distinct(slots, "kind", "was", "now") == n_distinct(
        slots, "kind", "was"
    )
    return is_single_valued & (
        n_distinct(non_numeric, "kind", "was", "now")
        == n_distinct(non_numeric, "kind", "now")
    )


def _compute_coverage(passages: DataFrame) -> DataFrame:
    """Aggregate word coverage over all alignments of an item and a document, to tolerate insertions and deletions."""
    matched_words = F.size(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    )
    return (
        passages.select("document", "item", "n_words", F.inline("windows"))
        .groupBy("document", "item", "n_words")
        .agg(
            F.col("item.id").alias("item_id"),
            matched_words.alias("matched_words"),
            (matched_words / F.col("n_words")).alias("share"),
            F.bool_or("changed").alias("reparameterised"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .drop("item", "n_words")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    key_col = unique_column_name(docs, "document")
    leaked_keys = find_leaks(docs, benchmark, rules, id_col, text_col).select(
        F.col("document").alias(key_col)
    )
    return docs.join(
        broadcast_if_small(leaked_keys),
        document_key(id_col, text_col) == F.col(key_col),
        "left_anti",
    )
