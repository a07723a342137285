"""License scanning by diagonal voting, using built-in Spark functions.

Each word n-gram of a text is joined to its occurrences in the templates. A hit votes for a diagonal: its position in
the text minus its position in the template. Insertions and deletions shift the diagonal slightly, so nearby diagonals
are merged into one span, which is then verified by edit distance. Each hit includes its context words, so the full
texts are scanned once and never shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.documents import ascii_lower, document_key, text_or_empty
from riskframe.llm.license_templates import TEMPLATES, LicenseTemplate
from riskframe.sources.tables import create_local_df

# All non-alphanumeric ASCII characters, listed individually because the JVM matches that three times as fast as ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
MAX_TEMPLATE_WORDS = 1_000_000
# For word-level edit distance, each distinct template word is encoded as one character, starting at this code point.
_FIRST_SYMBOL = 0x10000
_UNKNOWN_WORD_SYMBOL = "?"


def word_count(text: Column | str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per verified span: ``doc_id, template_no, label, first_word, end_word, votes, similarity``.

    Words are ASCII-lowercased, positions are zero-based, and ``end_word`` is exclusive. A template shorter than
    ``ngram_size`` words forms a single n-gram. Diagonals are merged if they are at most ``max_drift`` words apart,
    capped at the number of edits that the template allows.

    Texts are never truncated, and null or empty texts yield no spans. Spans from different templates may overlap and
    are all reported. Rows with duplicate or null ids are evaluated by their own text, and duplicate rows count once.
    An empty input yields an empty result.
    """
    spark = docs.sparkSession
    template_words = [_words(template.text) for template in templates]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each, and at most {MAX_TEMPLATE_WORDS:,} words in all"
        )
    widths = sorted({min(ngram_size, len(words)) for words in template_words})

    template_ngrams = _explode_ngrams(
        create_local_df(
            spark, enumerate(template_words), "template_no int, words array<string>"
        ),
        widths,
    )
    template_ngrams = template_ngrams.filter(
        f"width = least(size(words), {ngram_size}) AND position + width <= size(words)"
    )
    words = F.regexp_extract_all(
        ascii_lower(text_or_empty(text_col)), F.lit(WORD_PATTERN), 0
    )
    doc_ngrams = _explode_ngrams(
        docs.select(
            document_key(id_col, text_col).alias("document"), words.alias("words")
        ),
        widths,
    )
    hit = F.struct(
        "position",
        "width",
        F.slice("words", F.col("position") + 1, ngram_size + max_drift).alias("words"),
    )
    diagonals = (
        doc_ngrams.join(
            F.broadcast(
                template_ngrams.select(
                    "hash", "template_no", F.col("position").alias("place")
                )
            ),
            "hash",
        )
        .groupBy(
            "document",
            "template_no",
            (F.col("position") - F.col("place")).alias("diagonal"),
        )
        .agg(F.collect_set(hit).alias("hits"))
    )

    template_rows = [
        _build_template_row(index, *pair, max_drift)
        for index, pair in enumerate(zip(templates, template_words, strict=True))
    ]
    schema = "template_no int, label string, min_similarity double, drift int, symbols map<string,string>, spelt string"
    template_lookup = F.broadcast(create_local_df(spark, template_rows, schema))
    spans = _merge_diagonals(
        diagonals.join(template_lookup.select("template_no", "drift"), "template_no")
    )
    return _verify_spans(spans.join(template_lookup, "template_no"))


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_template_row(
    template_no: int, template: LicenseTemplate, words: list[str], max_drift: int
) -> tuple:
    symbols = {
        word: chr(_FIRST_SYMBOL + index)
        for index, word in enumerate(dict.fromkeys(words))
    }
    drift = min(max_drift, int(len(words) - len(words) * template.min_similarity))
    return (
        template_no,
        template.label,
        template.min_similarity,
        drift,
        symbols,
        "".join(map(symbols.get, words)),
    )


def _explode_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode to one row per word and width, adding ``position``, ``width`` and ``hash``.

    N-grams that run past the end of the text are truncated.
    """
    position = F.col("position")

    def build_ngram(width: int) -> Column:
        words = (F.get("words", position + offset) for offset in range(width))
        return F.struct(
            F.lit(width).alias("width"), F.xxhash64(F.lit(width), *words).alias("hash")
        )

    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
    return texts.withColumn("position", F.explode(positions)).select(
        "*", F.inline(F.array(*map(build_ngram, widths)))
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge runs of nearby diagonals into spans, with ``hits`` sorted by position in the text."""
    window = Window.partitionBy("document", "template_no").orderBy("diagonal")
    is_new_span = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    numbered = diagonals.withColumn("is_apart", is_new_span).withColumn(
        "span", F.count_if("is_apart").over(window)
    )
    return (
        numbered.withColumn("hit", F.explode("hits"))
        .groupBy("document", "template_no", "span")
        .agg(F.sort_array(F.collect_set("hit")).alias("hits"))
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Keep the spans whose edit similarity to their template is at least ``min_similarity``.

    Each span is reconstructed from the context words of its hits. Words outside any hit's context count as mismatches.
    """
    hits = F.col("hits")
    encoded_template = F.col("spelt")

    def encode_hit(hit: Column, index: Column) -> Column:
        segment_length = F.coalesce(
            F.get(hits, index + 1)["position"] - hit["position"], hit["width"]
        )
        symbols = F.transform(
            hit["words"], lambda word: F.try_element_at("symbols", word)
        )
        return F.rpad(
            F.array_join(symbols, "", _UNKNOWN_WORD_SYMBOL),
            segment_length,
            _UNKNOWN_WORD_SYMBOL,
        )

    last_hit = F.element_at(hits, -1)
    first_word = hits[0]["position"]
    end_word = last_hit["position"] + last_hit["width"]
    meets_min_length = (end_word - first_word) / F.length(encoded_template) >= F.col(
        "min_similarity"
    )
    max_length = F.greatest(F.length(encoded_template), end_word - first_word)
    similarity = (
        max_length
        - F.levenshtein(
            F.array_join(F.transform(hits, encode_hit), ""), encoded_template
        )
    ) / max_length
    scored = spans.filter(meets_min_length).withColumn("similarity", similarity)
    return scored.filter(F.col("similarity") >= F.col("min_similarity")).select(
        F.col("document.id").alias("doc_id"),
        "template_no",
        "label",
        first_word.cast("bigint").alias("first_word"),
        end_word.cast("bigint").alias("end_word"),
        F.size(hits).alias("votes"),
        "similarity",
    )
