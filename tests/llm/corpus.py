"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = """
    id key node root words hash position score label document _document line_nos fingerprint component_id high low
    shard length piece start end offset sequence_id row rank ids kind band threshold vector copies n_turns body
""".split()
SYLLABLES = {
    "aa": "ka ti mu lo ra ne si po",
    "bb": "sch ung ei ber zu ä keit ach",
    "cc": "eau è ment oi qu ré ç ier",
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return document rows that cover edge cases.

    Includes nulls in every column; empty, blank and very long texts; non-Latin scripts; and duplicate rows and IDs.
    """
    return [
        (9001, None, "aa", "s"),
        (9002, "", None, None),
        (9003, " \t\n\x0b\x0c\r", "aa", "s"),
        (9004, "12 345 ... !", "bb", "s"),
        (9005, generate_text(9005, 200_000), "aa", "s"),
        (9006, "İstanbul ǅ K ſ 日本語 😀\u00a0x\u2003\u0085 y\x00z", None, "s"),
        (9007, generate_text(9007, 30), "aa", "s"),
        (9007, generate_text(9007, 30), "aa", "s"),
        (9007, generate_text(9008, 30, "bb"), "bb", None),
        (None, generate_text(9009, 30), "aa", "s"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add the conflicting columns."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or None) for row in rows
    ]
    return with_conflicting_columns(
        create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
