"""Predefined queries that apply each corpus operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import find_leaks
from riskframe.llm.documents import document_key
from riskframe.llm.embedding_dedup import cluster_embeddings
from riskframe.llm.language import fit_language_model, identify_languages
from riskframe.llm.license_templates import COMMON_NAMES
from riskframe.llm.licenses import find_licenses, word_count
from riskframe.llm.packing import tokenize_and_split, pack_pieces
from riskframe.llm.secret_scan import scan_secrets
from riskframe.llm.simhash import cluster_by_simhash
from riskframe.llm.toxicity import (
    DEFAULT_THRESHOLD,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, verbatim or with substituted values, and report the top overlap."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    per_document = leaks.groupBy("document").agg(
        F.count("*").alias("n_items"), F.max("share").alias("max_share")
    )
    keys = docs.select(document_key("doc_id", "text").alias("document"))
    leak_stats = keys.join(per_document, "document", "left").fillna(0)
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return leak_stats.select(
        F.col("document.id").alias("doc_id"), contaminated, "n_items", "max_share"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the three quarters that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and cluster at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of possible secrets, treating each document as a repository and its source as the owner.

    ``spans`` lists the full matches of the three base patterns, plus a ``live`` entry for each likely secret that has
    a single owner.
    """
    docs = read_table(spark, data_dir, "documents")
    base_kinds = ["assign", "access", "hex"]
    findings = scan_secrets(
        docs, repo_col="doc_id", owner_col="source", with_match_start=True
    )
    kinds = F.array_compact(F.array("kind", F.when(F.col("verdict") == "live", "live")))
    order = F.array_position(F.lit([*base_kinds, "live"]), F.col("kind")).alias("order")
    start = (
        F.when(F.col("kind") == "live", F.col("start"))
        .otherwise(F.col("match_start"))
        .alias("start")
    )
    spans = F.sort_array(
        F.collect_set(F.struct(start, order, "kind", "end", "verdict"))
    ).alias("found")
    per_document = (
        findings.withColumn("kind", F.explode(kinds)).groupBy("doc_id").agg(spans)
    )

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter(
            F.coalesce("found", F.array()), lambda span: span[field].isin(*values)
        )

    def format_spans(*kinds: str) -> Column:
        formatted = F.transform(
            filter_spans("kind", *kinds),
            lambda span: F.concat_ws(":", span.kind, span.start, span.end),
        )
        return F.array_join(formatted, ",")

    return (
        docs.select("doc_id")
        .join(per_document, "doc_id", "left")
        .select(
            "doc_id",
            *(
                F.size(filter_spans("kind", kind)).cast("bigint").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(format_spans(*base_kinds), 256).alias("base_sha256"),
            format_spans(*base_kinds, "live").alias("spans"),
            F.size(filter_spans("kind", "live")).alias("n_live"),
            F.size(filter_spans("verdict", "example")).alias("n_example"),
        )
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its cluster at a maximum Hamming distance of 2."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the two thirds of the labels that are not held out.

    ``predicted`` uses a single global threshold, while ``flagged`` uses a threshold calibrated per language.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = flag_toxic(
        materialize(score_toxicity(docs, fit_toxicity(docs, labels))), labels
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, "threshold", "flagged")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        default_tokenizer(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes. The base columns cover only the four most common names."""
    docs = read_table(spark, data_dir, "documents")
    is_base = F.col("template_no") < len(COMMON_NAMES)
    word_counts = docs.select("doc_id", word_count("text").alias("n_words"))
    per_document = word_counts.join(find_licenses(docs), "doc_id", "left").groupBy(
        "doc_id", "n_words"
    )
    return per_document.agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
        F.array_join(
            F.sort_array(F.collect_set(F.when(is_base, F.col("label")))), ","
        ).alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max("similarity"), F.lit(0.0)).alias("score"),
    )
