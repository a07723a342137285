"""Queries that clean the loan history, correct misspellings and audit the changes."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.impute import fill_values_to_table
from riskframe.operators.spelling import apply_rules, fuzzy_match_to_allowed
from riskframe.plans import audit
from riskframe.plans.cleaning import IN_PLACE_RULES, clean
from riskframe.plans.merging import merge_submissions, store_cleaned
from riskframe.plans.publishing import publish_weekly
from riskframe.queries.inputs import feed, history
from riskframe.schema import CATEGORY_COLUMNS
from riskframe.sources.tables import read_table
from riskframe.sources.warehouse import Warehouse


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the history with the standard rules, write it to a table, and return that table."""
    return Warehouse.temporary(spark).replace("loans", clean(history(spark, data_dir)))


def publish_loan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned history into a SQL table, append the feed by week, and return the totals after each load."""
    warehouse = Warehouse.temporary(spark)
    return publish_weekly(
        warehouse, "published_loans", history(spark, data_dir), feed(spark, data_dir)
    )


def preview_in_place_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the in-place cleaning rules on the history and return the resulting rows."""
    return clean(history(spark, data_dir), IN_PLACE_RULES)


def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the medians, means and modes that the two rule sets use for imputation."""
    fills = audit.learn_fills_for_both_rule_sets(history(spark, data_dir))
    return Warehouse.temporary(spark).replace(
        "fill_values", fill_values_to_table(spark, fills)
    )


def merge_feed_into_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned history, upsert the feed into it, and return the table with each loan's merge action."""
    warehouse = Warehouse.temporary(spark)
    store_cleaned(warehouse, "loans", history(spark, data_dir))
    return merge_submissions(warehouse, "loans", feed(spark, data_dir))


def apply_spelling_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the history's categorical columns with the user-maintained substring rules."""
    categories = history(spark, data_dir).select("id", *CATEGORY_COLUMNS)
    return apply_rules(
        categories,
        read_table(spark, data_dir, "spelling_rules"),
        CATEGORY_COLUMNS,
        ["id"],
    )


def repair_to_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the history's categories to allowed values, fixing single-character typos, case and padding."""
    categories = history(spark, data_dir).select("id", *CATEGORY_COLUMNS)
    return fuzzy_match_to_allowed(
        categories,
        read_table(spark, data_dir, "allowed_values"),
        CATEGORY_COLUMNS,
        ["id"],
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and defaults removed by each cleaning step."""
    return audit.funnel(history(spark, data_dir))


def rejected_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the submissions that cleaning drops, and list each with its reason and the row kept instead."""
    rejected = audit.get_rejected_rows(history(spark, data_dir))
    quarantine = Warehouse.temporary(spark).replace("rejected_loans", rejected)
    return quarantine.select("id", "loan_id", "reason", "missing_columns", "kept_id")


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that cleaning imputes or modifies in the retained loans."""
    return audit.build_change_log(history(spark, data_dir))


def cleaner_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans whose cleaning results differ between the two rule sets."""
    return audit.compare_rule_sets(history(spark, data_dir))


def cleaning_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift that cleaning causes in each numeric column."""
    return audit.distribution_shift(history(spark, data_dir))
