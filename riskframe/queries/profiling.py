"""Read-only profiling and data quality queries for the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import csv_checks, profile
from riskframe.operators.frequency import frequent_values
from riskframe.operators.ranking import add_row_numbers
from riskframe.plans import quality
from riskframe.plans.intake import REQUIRED_FIELDS
from riskframe.queries.inputs import read_loan_book, feed, history
from riskframe.schema import (
    CATEGORY_COLUMNS,
    LOAN_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_LOAN_SCHEMA,
)
from riskframe.sources.tables import read_table

REPORTED_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
SUSPICIOUS_KEY_SHARE = 0.001


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input CSV file can be fully parsed, and any errors found."""
    return csv_checks.summarize_file_quality(
        read_table(spark, data_dir, "loan_csv_lines"), RAW_LOAN_SCHEMA, REQUIRED_FIELDS
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input CSV file to detect schema mismatches."""
    return csv_checks.infer_column_types(
        read_table(spark, data_dir, "loan_csv_lines"), LOAN_COLUMNS
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the loan history."""
    return profile.shape(history(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and NaNs in each column of the loan history."""
    return profile.missing_values(history(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which attributes are missing together, and whether those rows default more often."""
    return quality.count_missing_patterns(history(spark, data_dir))


def numeric_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric column."""
    return profile.numeric_summary(history(spark, data_dir), NUMERIC_COLUMNS)


def column_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each numeric loan book column, used to scale added noise."""
    return profile.moments(read_loan_book(spark, data_dir), NUMERIC_COLUMNS).select(
        "column_name", "stddev_value"
    )


def rank_months_employed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the non-null ``months_employed`` values in ascending order."""
    non_null_df = (
        history(spark, data_dir)
        .select("id", "months_employed")
        .filter(F.isnotnull("months_employed"))
    )
    return add_row_numbers(non_null_df, ["months_employed", "id"], "row_no")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each numeric column, usually in two scans."""
    return profile.estimated_quantiles(
        history(spark, data_dir), NUMERIC_COLUMNS, REPORTED_PERCENTILES
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw value in each categorical column."""
    return profile.spelling_counts(history(spark, data_dir), CATEGORY_COLUMNS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent raw value in each categorical column."""
    return profile.most_frequent_values(history(spark, data_dir), CATEGORY_COLUMNS)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw value in each categorical column, with its share and frequency rank."""
    return profile.ranked_value_counts(history(spark, data_dir), CATEGORY_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return profile.estimated_distinct_counts(history(spark, data_dir))


def education_repair_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw ``education`` value to its canonical value under each rule set."""
    return quality.education_repairs(history(spark, data_dir))


def frequent_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan ids on at least 0.1% of rows. These are placeholders that deduplication would collapse."""
    frequent_ids_df = frequent_values(
        history(spark, data_dir), "loan_id", SUSPICIOUS_KEY_SHARE
    )
    return frequent_ids_df.withColumnRenamed("n_rows", "n_estimate")


def duplicate_loan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loans that were submitted more than once, and whether their submissions conflict."""
    return quality.find_duplicate_loan_ids(history(spark, data_dir))


def hidden_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical applications with different loan ids, which survive deduplication and can leak into a test set."""
    return quality.find_duplicate_applications(history(spark, data_dir))


def validate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each required-value, range, uniqueness and allowed-value rule."""
    return quality.count_violations(
        history(spark, data_dir), read_table(spark, data_dir, "allowed_values")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of each feed attribute relative to the loan history."""
    allowed_values_df = read_table(spark, data_dir, "allowed_values")
    return quality.weekly_drift(
        history(spark, data_dir), feed(spark, data_dir), allowed_values_df
    )
