"""Read-only data quality checks on raw loans: rule violations, missing values, duplicates and drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import count_true, nan_to_null
from riskframe.functions.text import concat_matching_names, title_case
from riskframe.operators.association import population_stability
from riskframe.operators.dedup import ROW_NUMBER_COL, deduplicate_by_key, top_n_per_key
from riskframe.operators.duplicates import find_cross_key_duplicates
from riskframe.operators.filters import drop_null_rows
from riskframe.operators.profile import spelling_counts
from riskframe.operators.reshape import aggregate_to_rows, unpivot_columns
from riskframe.plans.audit import is_credit_score_in_range
from riskframe.plans.cleaning import IN_PLACE_RULES, STANDARD_RULES
from riskframe.plans.portfolio import default_rate_aggregates
from riskframe.schema import ATTRIBUTES, CATEGORY_COLUMNS, NUMERIC_COLUMNS
from riskframe.sources.tables import create_local_df

REQUIRED_COLUMNS = ("loan_id", *STANDARD_RULES.critical)


def count_violations(loans: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Return the checked row count, violation count and lowest violating id for each rule and column."""
    return (
        _count_row_violations(loans)
        .unionByName(_count_duplicate_keys(loans))
        .unionByName(_count_disallowed_values(loans, allowed_values))
    )


def _count_row_violations(loans: DataFrame) -> DataFrame:
    def build_check(
        rule: str, column: str, count_column: str, is_violation: Column
    ) -> dict:
        return {
            "rule_name": rule,
            "column_name": column,
            "n_checked": F.count(count_column),
            "n_violations": F.count_if(is_violation),
            "first_id": F.min(F.when(is_violation, F.col("id"))),
        }

    null_checks = [
        build_check("required", name, "*", F.isnull(name)) for name in REQUIRED_COLUMNS
    ]
    return aggregate_to_rows(
        loans,
        [
            *null_checks,
            build_check(
                "in_range", "credit_score", "credit_score", ~is_credit_score_in_range()
            ),
        ],
    )


def _count_duplicate_keys(loans: DataFrame) -> DataFrame:
    non_null_keys = loans.filter(F.isnotnull("loan_id")).select("loan_id", "id")
    # Only each loan's two lowest ids are needed: the first to count distinct loans, the second as its first duplicate.
    lowest_ids = top_n_per_key(non_null_keys, ["loan_id"], ["id"], 2)
    is_first = F.col(ROW_NUMBER_COL) == 1
    totals = non_null_keys.agg(F.count("*").alias("n_rows")).unionByName(
        lowest_ids.agg(
            F.count_if(is_first).alias("n_loans"),
            F.min(F.when(~is_first, F.col("id"))).alias("first_id"),
        ),
        allowMissingColumns=True,
    )
    return totals.agg(
        F.lit("unique").alias("rule_name"),
        F.lit("loan_id").alias("column_name"),
        F.sum("n_rows").alias("n_checked"),
        (F.sum("n_rows") - F.sum("n_loans")).alias("n_violations"),
        F.min("first_id").alias("first_id"),
    )


def _count_disallowed_values(loans: DataFrame, allowed_values: DataFrame) -> DataFrame:
    values = unpivot_columns(loans, CATEGORY_COLUMNS, ["id"], "allowed_value").filter(
        F.isnotnull("allowed_value")
    )
    value_counts = values.groupBy("column_name", "allowed_value").agg(
        F.count("*").alias("n_rows"), F.min("id").alias("id")
    )
    is_disallowed = F.isnull("listed")
    counts = (
        value_counts.join(
            allowed_values.withColumn("listed", F.lit(True)),
            ["column_name", "allowed_value"],
            "left",
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_checked"),
            F.sum(F.when(is_disallowed, F.col("n_rows"))).alias("n_violations"),
            F.min(F.when(is_disallowed, F.col("id"))).alias("first_id"),
        )
    )
    rules = [("allowed", name) for name in CATEGORY_COLUMNS]
    rules_df = create_local_df(
        loans.sparkSession, rules, "rule_name string, column_name string"
    )
    return rules_df.join(F.broadcast(counts), "column_name", "left").fillna(
        0, ["n_checked", "n_violations"]
    )


def count_missing_patterns(loans: DataFrame) -> DataFrame:
    """Count rows and defaults for each combination of missing (null or NaN) attributes."""
    is_missing = {
        name: F.isnull(nan_to_null(name) if name in NUMERIC_COLUMNS else name)
        for name in ATTRIBUTES
    }
    patterns = loans.groupBy(
        *(flag.alias(name) for name, flag in is_missing.items())
    ).agg(*default_rate_aggregates("n_rows"))
    flags = {name: F.col(name) for name in ATTRIBUTES}
    return patterns.select(
        F.coalesce(
            F.nullif(concat_matching_names(flags), F.lit("")), F.lit("none")
        ).alias("missing_columns"),
        count_true(flags.values()).alias("n_missing"),
        "n_rows",
        "n_defaults",
        "default_rate",
    )


def find_duplicate_loan_ids(loans: DataFrame) -> DataFrame:
    """Return duplicated loan ids with their number of distinct versions and whether their labels conflict."""
    versions = loans.groupBy("loan_id", *ATTRIBUTES).agg(
        F.count("*").alias("n_rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.bool_or(F.col("defaulted") == 0).alias("performs"),
        F.bool_or(F.col("defaulted") == 1).alias("defaults"),
    )
    per_loan = versions.groupBy("loan_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.count("*").alias("n_versions"),
        F.min_by("loan_amount", "first_id").alias("first_amount"),
        (F.bool_or("performs") & F.bool_or("defaults"))
        .eqNullSafe(True)
        .alias("label_conflict"),
    )
    return per_loan.filter(F.col("n_rows") > 1)


def find_duplicate_applications(loans: DataFrame) -> DataFrame:
    """Find applications with identical attributes but different loan ids, skipping rows with null critical columns."""
    duplicates = find_cross_key_duplicates(
        drop_null_rows(loans, STANDARD_RULES.critical), ATTRIBUTES, "loan_id", "id"
    )
    return duplicates.select(
        "id", "loan_id", "first_id", "n_rows", F.col("n_keys").alias("n_loan_ids")
    )


def education_repairs(loans: DataFrame) -> DataFrame:
    """Return each raw ``education`` value with its row count and its corrected value under each rule set."""
    spelling = F.col("spelling")
    return spelling_counts(loans, ["education"]).select(
        spelling.alias("education"),
        "n_rows",
        title_case(spelling).alias("title_cased"),
        STANDARD_RULES.repairs["education"](spelling).alias("by_substring"),
        IN_PLACE_RULES.repairs["education"](spelling).alias("by_pattern"),
    )


def weekly_drift(
    history: DataFrame, feed: DataFrame, allowed_values: DataFrame
) -> DataFrame:
    """Compute each attribute's weekly population stability index against the history, deduplicating the feed by id."""
    week_start = F.trunc(F.col("submitted_at").cast("date"), "week")
    submissions = deduplicate_by_key(feed, "id").withColumn("week_start", week_start)
    return population_stability(
        history,
        submissions,
        "week_start",
        NUMERIC_COLUMNS,
        CATEGORY_COLUMNS,
        allowed_values,
    )
