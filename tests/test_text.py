"""Test text normalisation and spelling correction. All misspellings are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from riskframe.functions.text import (
    repair_by_pattern,
    repair_by_substring,
    title_case,
    yes_to_flag,
)
from riskframe.operators import spelling
from riskframe.plans.cleaning import EDUCATION_FRAGMENTS, EDUCATION_PATTERNS
from riskframe.queries import cleaning
from riskframe.queries.sql import load_statement
from riskframe.sources.tables import create_local_df
from tests.helpers import assert_same_rows, column, physical_plan, run_sql

# (input text, expected output from substring rules, expected output from pattern rules)
EDUCATION_CASES = [
    ("BACHELOR", "Bachelor's", "Bachelor's"),
    ("xachelor's", "Bachelor's", "Bachelor's"),
    ("Bachelxr's", "Bachelor's", "Bachelxr's"),
    ("Baxhelor's", "Baxhelor'S", "Baxhelor's"),
    ("bachalor", "Bachelor's", "Bachelor's"),
    ("mastor", "Master's", "Master's"),
    ("masster", "Masster", "Master's"),
    ("m\nster", "M\nSter", "Master's"),
    ("master bachelor", "Bachelor's", "Bachelor's"),
    ("high scool", "High School", "High School"),
    ("hig school", "Hig School", "High School"),
    ("Higher Diploma", "High School", "Higher Diploma"),
    ("post-grad", "Post-Grad", "post-grad"),
    ("PhD", "Phd", "PhD"),
    ("", "", ""),
    (None, None, None),
]


def apply_to_texts(spark, transform, texts):
    df = create_local_df(spark, enumerate(texts), "id int, text string")
    return column(df.withColumn("text", transform(F.col("text"))), "text")


def test_yes_to_flag_matches_only_yes_ignoring_case(spark):
    assert apply_to_texts(
        spark, yes_to_flag, ["Yes", "YES", "No", "Y", "true", " yes", "", None]
    ) == [1, 1, 0, 0, 0, 0, 0, 0]


def test_title_case_matches_python_for_cased_scripts(spark):
    texts = [
        "associate's",
        "  two  spaces ",
        "a1b_c",
        "ÉCOLE d'état",
        "бакалавр\tнаук",
        "$1 \\x",
        "ßa",
        "ǆem",
        "🚗car",
    ]
    assert apply_to_texts(spark, title_case, texts) == [text.title() for text in texts]


def test_title_case_does_not_treat_uncased_letters_as_word_boundaries(spark):
    assert apply_to_texts(spark, title_case, ["修士abc def"]) == ["修士abc Def"]


def test_repairs_education_by_substring_and_pattern(spark):
    texts, expected_by_substring, expected_by_pattern = map(list, zip(*EDUCATION_CASES))
    assert (
        apply_to_texts(
            spark, lambda text: repair_by_substring(text, EDUCATION_FRAGMENTS), texts
        )
        == expected_by_substring
    )
    assert (
        apply_to_texts(
            spark, lambda text: repair_by_pattern(text, EDUCATION_PATTERNS), texts
        )
        == expected_by_pattern
    )


@pytest.mark.parametrize(
    "query", [cleaning.apply_spelling_rules, cleaning.repair_to_allowed_values]
)
class TestRepairTables:
    def test_small_lookup_table_avoids_shuffle(self, spark, small_dir, query):
        assert "Exchange" not in physical_plan(query(spark, small_dir))

    def test_large_lookup_table_uses_join_and_matches_sql(
        self, spark, awkward_dir, monkeypatch, query
    ):
        monkeypatch.setattr(spelling, "MAX_INLINED_ENTRIES", 2)
        result_df = query(spark, awkward_dir)
        assert "Join" in physical_plan(result_df)
        assert_same_rows(
            result_df, run_sql(awkward_dir, load_statement(query.__name__))
        )
