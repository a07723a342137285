"""Queries that apply a single cleaning step to the raw loan history, to inspect its effect in isolation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.text import title_case, yes_to_flag
from riskframe.operators.dedup import keep_lowest_ids
from riskframe.operators.filters import drop_null_rows, filter_by_range
from riskframe.operators.impute import (
    Statistic,
    fill_missing_numbers,
    fill_nulls,
    learn_fill_values,
)
from riskframe.operators.order_statistics import medians
from riskframe.plans.cleaning import (
    IN_PLACE_RULES,
    STANDARD_RULES,
    CleaningRules,
    first_submissions,
)
from riskframe.queries.inputs import history
from riskframe.schema import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    SEGMENT_COLUMNS,
)


def _impute_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str], statistic: Statistic
) -> DataFrame:
    loans_df = history(spark, data_dir).select("id", *columns)
    return fill_nulls(
        loans_df, learn_fill_values(loans_df, [(name, statistic) for name in columns])
    )


def _repair_education(
    spark: SparkSession, data_dir: str, rules: CleaningRules
) -> DataFrame:
    return history(spark, data_dir).select(
        "id", rules.repairs["education"](F.col("education")).alias("education")
    )


def drop_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop submissions with a null age, income, loan amount or credit score."""
    return drop_null_rows(history(spark, data_dir), STANDARD_RULES.critical)


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep submissions whose credit score is within the valid range."""
    return filter_by_range(
        history(spark, data_dir),
        "credit_score",
        *STANDARD_RULES.valid_ranges["credit_score"],
    )


def attach_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's imputable numeric columns alongside their global median or mean."""
    fill_specs = [
        (name, statistic)
        for name, statistic in STANDARD_RULES.fills.items()
        if statistic != Statistic.MODE
    ]
    loans_df = history(spark, data_dir).select("id", *dict(fill_specs))
    statistic_columns = {
        f"{fill.statistic}_{fill.column_name}": F.lit(fill.number_value).cast("double")
        for fill in learn_fill_values(loans_df, fill_specs)
    }
    return loans_df.withColumns(statistic_columns)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in ``months_employed`` with the exact median."""
    return _impute_columns(spark, data_dir, ["months_employed"], Statistic.MEDIAN)


def impute_upper_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in ``months_employed`` with the upper median (the higher of the two middle values)."""
    return _impute_columns(spark, data_dir, ["months_employed"], Statistic.UPPER_MEDIAN)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in ``interest_rate`` and ``dti_ratio`` with the column mean."""
    return _impute_columns(
        spark, data_dir, ["interest_rate", "dti_ratio"], Statistic.MEAN
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in each categorical column with its most frequent raw value."""
    return _impute_columns(spark, data_dir, CATEGORY_COLUMNS, Statistic.MODE)


def impute_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls and NaNs in every numeric column with its exact median, as is done before training."""
    loans_df = history(spark, data_dir).select("id", *NUMERIC_COLUMNS)
    return fill_missing_numbers(loans_df, medians(loans_df, NUMERIC_COLUMNS))


def normalize_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the yes/no columns to 1/0 flags."""
    return history(spark, data_dir).select(
        "id", *(yes_to_flag(F.col(name)).alias(name) for name in FLAG_COLUMNS)
    )


def canonicalize_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize ``education`` using the standard substring rules."""
    return _repair_education(spark, data_dir, STANDARD_RULES)


def canonicalize_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize ``education`` using the wildcard patterns of the in-place rules."""
    return _repair_education(spark, data_dir, IN_PLACE_RULES)


def title_case_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the non-flag categorical columns to title case."""
    loans_df = history(spark, data_dir).select("id", *SEGMENT_COLUMNS)
    return loans_df.withColumns(
        {name: title_case(F.col(name)) for name in SEGMENT_COLUMNS}
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate loans, keeping the first submission of each."""
    return first_submissions(history(spark, data_dir))


def dedup_min_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep submissions whose id is the minimum id of any loan."""
    return keep_lowest_ids(history(spark, data_dir), ["loan_id"], "id")
