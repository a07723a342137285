"""Toxicity scores from a convolutional classifier, with a decision threshold for each language."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.draws import row_hash
from riskframe.llm.batches import make_text_udf
from riskframe.llm.documents import text_or_empty
from riskframe.llm.sampling import balanced_sample
from riskframe.llm.text_cnn import CnnSettings, TextCnn, train_cnn
from riskframe.operators.joins import lookup_join
from riskframe.sources.scratch import materialize, working_tables

DEFAULT_SETTINGS = CnnSettings()
DEFAULT_THRESHOLD = 0.7
_SCORE_STEPS = 1000


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 32 << 20,
    settings: CnnSettings = DEFAULT_SETTINGS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TextCnn:
    """Train a toxicity classifier on a sample of untruncated texts, using ``(doc_id, toxic)`` labels.

    The sample is limited to ``sample_rows`` ids and ``sample_bytes``, both split evenly between the classes. Null
    labels and null ids are ignored, an id with conflicting labels is toxic, and texts are deduplicated within each
    class. If a class is missing, the model scores every text 0.5.
    """
    with working_tables(docs.sparkSession) as store:
        deduped = store(_deduplicate_labels(labels))
        sort_key = row_hash(["doc_id"], settings.seed, "toxicity")
        clean, toxic = (
            deduped.filter(F.col("label") == label)
            .orderBy(sort_key)
            .limit(sample_rows // 2)
            for label in (0, 1)
        )
        texts = docs.select(
            F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
        )
        labelled = store(
            texts.join(F.broadcast(clean.union(toxic)), "doc_id")
            .select("label", "text")
            .distinct()
        )
        sample = balanced_sample(labelled, sample_bytes, settings.seed).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    return train_cnn(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), settings
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    non_null = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return non_null.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).cast("int").alias("label")
    )


def score_toxicity(
    docs: DataFrame,
    model: TextCnn,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return ``(doc_id, lang, score)`` for each row, without a shuffle. Scores depend only on the untruncated text.

    Null and empty texts are scored as texts with no words. Ids and languages pass through unchanged, including nulls
    and duplicates. Empty input returns an empty DataFrame.
    """
    score = make_text_udf(docs.sparkSession, model.predict, "double")(
        text_or_empty(text_col)
    )
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(lang_col).alias("lang"),
        score.alias("score"),
    )


def flag_toxic(
    scores: DataFrame,
    labels: DataFrame,
    min_rows: int = 20,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add a per-language ``threshold`` and ``flagged`` (``score >= threshold``) to materialized scores.

    Each threshold maximises F1 over its language's labelled rows, with scores binned in steps of 0.001. It is the
    midpoint of the gap below the lowest flagged score, and ties go to the highest threshold. Languages with fewer than
    ``min_rows`` rows of either class use the default. A null language is treated as its own group.
    """
    score_bin = F.floor(F.col("score") * _SCORE_STEPS).alias("step")
    bins = (
        scores.select("doc_id", "lang", score_bin)
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "step")
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    n_toxic = F.sum("toxic").over(lang_window)
    n_rows = F.sum("rows").over(lang_window)
    candidates = bins.agg(
        F.sum("label").alias("toxic"), F.count("*").alias("rows")
    ).select(
        "lang",
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("rows").over(desc_window) + n_toxic)
        ).alias("f1"),
        (
            (F.col("step") + F.lead("step", 1, -1).over(desc_window) + 1)
            / (2 * _SCORE_STEPS)
        ).alias("threshold"),
        (F.least(n_toxic, n_rows - n_toxic) >= min_rows).alias("is_measurable"),
    )
    best_threshold = F.max_by("threshold", F.struct("f1", "threshold")).alias(
        "threshold"
    )
    thresholds = materialize(
        candidates.filter("is_measurable").groupBy("lang").agg(best_threshold)
    )
    joined = lookup_join(
        scores.select("doc_id", "lang", "score"),
        thresholds,
        ["lang"],
        spread_by=["doc_id"],
    )
    threshold = F.coalesce("threshold", F.lit(default_threshold))
    return joined.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )
