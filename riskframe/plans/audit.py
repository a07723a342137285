"""Audit reports for loan cleaning: rejected rows, changed values and distribution shift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import concat_matching_names
from riskframe.operators.filters import all_not_null, drop_null_rows
from riskframe.operators.impute import FillValue, fill_nulls, learn_fill_values
from riskframe.operators.joins import lookup_join
from riskframe.operators.profile import moments
from riskframe.operators.reshape import aggregate_to_rows, unpivot_records
from riskframe.plans.cleaning import (
    IN_PLACE_RULES,
    STANDARD_RULES,
    CleaningRules,
    clean,
    first_submissions,
    learn_fills,
    normalize,
    filter_and_impute,
)
from riskframe.schema import FLAG_COLUMNS, NUMERIC_COLUMNS, SEGMENT_COLUMNS
from riskframe.sources.scratch import checkpoint


def is_complete() -> Column:
    return all_not_null(STANDARD_RULES.critical)


def is_credit_score_in_range() -> Column:
    return F.col("credit_score").between(*STANDARD_RULES.valid_ranges["credit_score"])


def learn_fills_for_both_rule_sets(loans: DataFrame) -> list[FillValue]:
    """Compute the imputation values required by the standard and in-place rule sets."""
    fill_specs = dict.fromkeys(
        [*STANDARD_RULES.fills.items(), *IN_PLACE_RULES.fills.items()]
    )
    return learn_fill_values(
        drop_null_rows(loans, STANDARD_RULES.critical), list(fill_specs)
    )


def funnel(loans: DataFrame) -> DataFrame:
    """Count the rows and defaults remaining after each step that drops rows, in a single scan."""
    passed = F.col("passed")
    n_rows = F.col("n_rows")
    n_defaults = F.col("n_defaults")
    checks_passed = (
        F.when(~is_complete(), 0).when(~is_credit_score_in_range(), 1).otherwise(2)
    )
    group_counts = (
        loans.withColumn("passed", checks_passed)
        .groupBy(passed, F.when(passed == 2, F.col("loan_id")))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("defaulted").alias("n_defaults"),
            F.min_by("defaulted", "id").alias("first_outcome"),
        )
    )

    def sum_passing(value: Column, n_checks: int) -> Column:
        return F.coalesce(F.sum(F.when(passed >= n_checks, value)), F.lit(0))

    stages = ["input", "complete", "in_range", "deduplicated"]
    row_counts = [
        *(sum_passing(n_rows, n_checks) for n_checks in range(3)),
        sum_passing(F.lit(1), 2),
    ]
    default_counts = [
        *(sum_passing(n_defaults, n_checks) for n_checks in range(3)),
        sum_passing(F.col("first_outcome"), 2),
    ]
    records = (
        {
            "stage_no": stage_no,
            "stage": stage,
            "n_rows": row_counts[stage_no],
            "n_removed": row_counts[max(stage_no - 1, 0)] - row_counts[stage_no],
            "n_defaults": default_counts[stage_no],
        }
        for stage_no, stage in enumerate(stages)
    )
    return aggregate_to_rows(group_counts, records).withColumn(
        "default_rate", F.try_divide(n_defaults, n_rows)
    )


def get_rejected_rows(loans: DataFrame) -> DataFrame:
    """Return the raw rows dropped by cleaning, with ``reason``, ``missing_columns`` and the loan's ``kept_id``."""
    valid_id = F.when(is_complete() & is_credit_score_in_range(), F.col("id"))
    per_loan = loans.groupBy("loan_id").agg(
        F.min(valid_id).alias("kept_id"), F.count("*").alias("n")
    )
    # Single-row loans have no duplicates, so most loans can be excluded from the lookup table.
    resubmitted = checkpoint(
        per_loan.filter((F.col("n") > 1) & F.isnotnull("kept_id")).drop("n")
    )
    reason = (
        F.when(~is_complete(), "missing_critical")
        .when(~is_credit_score_in_range(), "score_out_of_range")
        .when(F.col("kept_id") < F.col("id"), "duplicate")
    )
    missing = F.when(
        ~is_complete(),
        concat_matching_names(
            {name: F.isnull(name) for name in STANDARD_RULES.critical}
        ),
    )
    return (
        lookup_join(loans, resubmitted, ["loan_id"], ["id"])
        .select(
            *loans.columns,
            reason.alias("reason"),
            missing.alias("missing_columns"),
            "kept_id",
        )
        .filter(F.isnotnull("reason"))
    )


def build_change_log(loans: DataFrame) -> DataFrame:
    """Return one row for each value in a retained loan that cleaning imputes, repairs or coerces to zero.

    The raw values are carried through cleaning in a struct column to avoid a join.
    """
    audited_columns = list(STANDARD_RULES.fills)
    deduplicated = first_submissions(filter_and_impute(loans)).withColumn(
        "raw", F.struct(*audited_columns)
    )
    cleaned = normalize(fill_nulls(deduplicated, learn_fills(loans)))

    def build_change_record(name: str) -> tuple:
        old, new = F.col("raw")[name], F.col(name)
        action = F.when(old.isNull() & new.isNotNull(), "filled")
        if name in STANDARD_RULES.repairs:
            action = action.when(old != new, "repaired")
        if name in FLAG_COLUMNS:
            action = action.when(~F.lower(old).isin("yes", "no"), "forced_to_zero")
        old_text = None if name in NUMERIC_COLUMNS else old
        return (
            (action, old_text, new, None)
            if name in SEGMENT_COLUMNS
            else (action, old_text, None, new)
        )

    schema = "action string, old_text string, new_text string, new_number double"
    changes = unpivot_records(
        cleaned,
        {name: build_change_record(name) for name in audited_columns},
        schema,
        ["id"],
    )
    return changes.filter(F.isnotnull("action")).drop("column_no")


def compare_rule_sets(loans: DataFrame) -> DataFrame:
    """Return the retained loans whose ``months_employed`` or ``education`` differs between the two rule sets."""
    fills = learn_fills_for_both_rule_sets(loans)
    deduplicated = first_submissions(filter_and_impute(loans)).select(
        "id", "months_employed", "education"
    )

    def apply_rule_set(df: DataFrame, rules: CleaningRules, suffix: str) -> DataFrame:
        aliases = {
            "months_employed": f"months_{suffix}",
            "education": f"education_{suffix}",
        }
        rule_fills = [
            fill._replace(column_name=aliases[fill.column_name])
            for fill in fills
            if fill.column_name in aliases
            and fill.statistic == rules.fills[fill.column_name]
        ]
        imputed = fill_nulls(
            df.withColumns({alias: F.col(name) for name, alias in aliases.items()}),
            rule_fills,
        )
        return imputed.withColumn(
            aliases["education"],
            rules.repairs["education"](F.col(aliases["education"])),
        )

    def differs(prefix: str) -> Column:
        return ~F.col(f"{prefix}_standard").eqNullSafe(F.col(f"{prefix}_in_place"))

    comparison = apply_rule_set(
        apply_rule_set(deduplicated, STANDARD_RULES, "standard"),
        IN_PLACE_RULES,
        "in_place",
    )
    return comparison.select(
        "id",
        *(
            f"{prefix}_{suffix}"
            for prefix in ("months", "education")
            for suffix in ("standard", "in_place")
        ),
        differs("months").alias("months_differ"),
        differs("education").alias("education_differs"),
    ).filter(F.col("months_differ") | F.col("education_differs"))


def distribution_shift(loans: DataFrame) -> DataFrame:
    """Compare each numeric column's count, mean and standard deviation before and after cleaning.

    ``mean_shift`` is the change in the mean, in units of the pre-cleaning standard deviation.
    """

    def summarize(df: DataFrame, suffix: str) -> DataFrame:
        stats = moments(df, NUMERIC_COLUMNS).select(
            "column_name", "n_values", "mean_value", "stddev_value"
        )
        return stats.toDF(
            "column_name", f"n_{suffix}", f"mean_{suffix}", f"stddev_{suffix}"
        )

    shift = F.try_divide(
        F.col("mean_after") - F.col("mean_before"), "stddev_before"
    ).alias("mean_shift")
    stat_columns = (
        f"{stat}_{suffix}"
        for stat in ("n", "mean", "stddev")
        for suffix in ("before", "after")
    )
    comparison = summarize(loans, "before").join(
        summarize(clean(loans), "after"), "column_name"
    )
    return comparison.select("column_name", *stat_columns, shift)
