"""Readers for the input tables shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.tables import read_table


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw loan history, one row per submission."""
    return read_table(spark, data_dir, "loan_applications")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new submissions. Rows with the same id are duplicate deliveries."""
    return read_table(spark, data_dir, "loan_feed")


def read_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the curated loans, one row per loan id."""
    return read_table(spark, data_dir, "loan_book")
