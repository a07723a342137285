import math

import pytest
from pyspark.sql import functions as F

from riskframe.operators.dedup import keep_first, keep_lowest_ids
from riskframe.operators.filters import filter_by_range
from riskframe.operators.impute import Statistic, fill_nulls, learn_fill_values
from riskframe.plans.cleaning import (
    IN_PLACE_RULES,
    STANDARD_RULES,
    clean,
    clean_in_place,
)
from riskframe.plans.merging import merge_submissions, store_cleaned
from riskframe.queries.sql import load_statement
from riskframe.sources.tables import create_local_df, read_table
from riskframe.sources.warehouse import Batch
from riskframe.streaming.tallies import aggregate_value_stats, update_fill_values
from tests.helpers import assert_same_rows, column, physical_plan, run_sql


@pytest.fixture
def loans(spark):
    # Synthetic rows with deliberate typos. Row 3 is dropped before fill values are computed; rows 2, 4, 7 and 9 after.
    rows = [
        (1, "A", 30, 50, 10, 300, 10, 4.0, "Bachelor's", "Yes", "kept"),
        (2, "A", 31, 51, 11, 700, 20, 6.0, "Bachelor's", "Yes", None),
        (3, "B", None, 52, 12, 700, 999, 99.0, "PhD", "No", None),
        (4, "C", 33, 53, 13, 851, 40, 14.0, "Bachelor's", "Yes", None),
        (5, "C", 34, 54, 14, 850, None, None, None, None, None),
        (6, None, 35, 55, 15, 600, 31, 8.0, "PhD", "Yxs", " as is "),
        (7, None, 36, 56, 16, 610, None, None, "Master's", "No", None),
        (8, "D", 37, 57, 17, 620, None, None, "Mxster's", "YES", None),
        (9, "E", 38, 58, 18, 299, None, None, "High School", "Yes", None),
        (10, "F", 39, 59, 19, 640, None, None, "High Schxol", "No", None),
    ]
    schema = (
        "id long, loan_id string, age long, income long, loan_amount long, credit_score long, months_employed long, "
        "interest_rate double, education string, has_mortgage string, note string"
    )
    return create_local_df(spark, rows, schema)


def test_standard_rules(loans):
    cleaned_df = clean(loans)
    assert cleaned_df.columns == loans.columns
    actual_df = cleaned_df.select(
        "id", "months_employed", "interest_rate", "education", "has_mortgage", "note"
    )
    assert sorted(actual_df.collect()) == [
        (1, 10.0, 4.0, "Bachelor's", 1, "kept"),
        (5, 25.5, 8.0, "Bachelor's", 1, None),
        (6, 31.0, 8.0, "Phd", 0, " as is "),
        (8, 25.5, 8.0, "Mxster'S", 1, None),
        (10, 25.5, 8.0, "High School", 0, None),
    ]


def test_in_place_rules_preserve_integer_months_and_unknown_spellings(loans):
    cleaned_df = clean(loans, IN_PLACE_RULES)
    assert dict(cleaned_df.dtypes)["months_employed"] == "bigint"
    assert column(cleaned_df, "months_employed") == [10, 31, 31, 31, 31]
    assert column(cleaned_df, "education") == [
        "Bachelor's",
        "Bachelor's",
        "PhD",
        "Master's",
        "High Schxol",
    ]


def test_skips_deduplication_without_id_column(loans):
    assert clean(loans.drop("id")).count() == 7


def test_cleans_input_with_only_critical_columns(loans):
    assert (
        clean(loans.select("age", "income", "loan_amount", "credit_score")).count() == 7
    )


def test_missing_critical_column_raises(loans):
    with pytest.raises(ValueError, match="age, income"):
        clean(loans.drop("age", "income"))


def test_empty_input_returns_no_rows(loans):
    assert clean(loans.filter("id < 0")).count() == 0


def test_range_filter_can_keep_nulls(spark):
    scores_df = create_local_df(
        spark, enumerate([299.0, 300.0, None, math.nan]), "id int, score double"
    )
    assert column(filter_by_range(scores_df, "score", 300, 850), "id") == [1]
    assert column(
        filter_by_range(scores_df, "score", 300, 850, keep_nulls=True), "id"
    ) == [1, 2]


def test_keep_first_and_keep_lowest_ids_differ_on_duplicate_ids(spark):
    df = create_local_df(
        spark,
        [(1, "A"), (1, "A"), (2, "A"), (4, None), (3, None)],
        "id int, key string",
    )
    assert column(keep_first(df, ["key"], ["id"]), "id") == [1, 3]
    assert column(keep_lowest_ids(df, ["key"], "id"), "id") == [1, 1, 3]


def test_cleaning_shuffles_once_with_map_side_deduplication(spark, small_dir):
    plan = physical_plan(clean(read_table(spark, small_dir, "loan_applications")))
    assert plan.count("Exchange") == 1
    before_shuffle = plan.split("Exchange")[1]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle
    assert "PushedFilters: [IsNotNull(" in before_shuffle


class TestFillValues:
    def test_mode_breaks_ties_lexicographically(self, spark):
        df = create_local_df(
            spark,
            enumerate(["b", "a", "b", "a", None, None, None]),
            "id int, text string",
        )
        filled_df = fill_nulls(df, learn_fill_values(df, [("text", Statistic.MODE)]))
        assert column(filled_df, "text") == list("babaaaa")

    def test_all_null_columns_stay_null(self, spark):
        df = create_local_df(spark, [(None, None, None)], "a double, b int, c string")
        strategies = [
            ("a", Statistic.MEAN),
            ("b", Statistic.MEDIAN),
            ("c", Statistic.MODE),
        ]
        assert fill_nulls(df, learn_fill_values(df, strategies)).collect() == [
            (None, None, None)
        ]

    def test_constant_column_stays_constant(self, spark):
        df = create_local_df(spark, [(0.1,), (0.1,), (0.1,), (None,)], "x double")
        assert fill_nulls(
            df, learn_fill_values(df, [("x", Statistic.MEAN)])
        ).distinct().collect() == [(0.1,)]

    def test_nan_counts_as_non_null_and_sorts_highest(self, spark):
        df = create_local_df(spark, [(1.0,), (2.0,), (math.nan,), (None,)], "x double")
        median, mean = learn_fill_values(
            df, [("x", Statistic.MEDIAN), ("x", Statistic.MEAN)]
        )
        assert (median.number_value, median.n_values, median.n_null) == (2.0, 3, 1)
        assert math.isnan(mean.number_value)

    def test_non_nullable_column_does_not_affect_other_null_counts(self, spark):
        df = spark.range(4).withColumn("text", F.when(F.col("id") == 0, "a"))
        _, mode = learn_fill_values(
            df, [("id", Statistic.MEAN), ("text", Statistic.MODE)]
        )
        assert (mode.text_value, mode.n_values, mode.n_null) == ("a", 1, 3)

    @pytest.mark.parametrize("rules", [STANDARD_RULES, IN_PLACE_RULES])
    def test_incremental_fill_values_match_batch(self, loans, warehouse, rules):
        strategies = {
            name: statistic
            for name, statistic in rules.fills.items()
            if name in loans.columns
        }
        incremental_fills = update_fill_values(
            warehouse,
            "fills",
            aggregate_value_stats(loans, strategies),
            Batch("test", 0),
            strategies,
        )
        assert incremental_fills == learn_fill_values(loans, list(strategies.items()))


class TestCleaningInPlace:
    def test_replaces_table_and_rejects_second_run(self, spark, awkward_dir, warehouse):
        warehouse.replace("loans", read_table(spark, awkward_dir, "loan_applications"))
        clean_in_place(warehouse, "loans")
        with pytest.raises(ValueError, match="cleaned already"):
            clean_in_place(warehouse, "loans")
        assert_same_rows(
            warehouse.read("loans"),
            run_sql(awkward_dir, load_statement("preview_in_place_cleaning")),
        )

    def test_every_loan_column_is_required(self, loans, warehouse):
        warehouse.replace("loans", loans)
        with pytest.raises(ValueError, match="num_credit_lines"):
            clean_in_place(warehouse, "loans")


def test_merge_is_idempotent_and_independent_of_batching(spark, awkward_dir, warehouse):
    store_cleaned(
        warehouse, "loans", read_table(spark, awkward_dir, "loan_applications")
    )
    feed_df = read_table(spark, awkward_dir, "loan_feed")
    is_high_id = F.col("id") > 2**40 + 450
    merge_submissions(warehouse, "loans", feed_df.filter(is_high_id))
    merge_submissions(warehouse, "loans", feed_df.filter(~is_high_id))
    merged_version = warehouse.current_folder("loans")

    replay_df = merge_submissions(warehouse, "loans", feed_df)
    assert warehouse.current_folder("loans") == merged_version
    assert replay_df.select("merge_action").distinct().collect() == [("kept",)]
    expected = run_sql(
        awkward_dir, load_statement("merge_feed_into_loans")
    ).drop_columns("merge_action")
    assert_same_rows(warehouse.read("loans"), expected)
