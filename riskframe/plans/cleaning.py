"""The loan cleaning pipeline and its two rule sets.

Logically, the pipeline (1) drops incomplete rows, (2) imputes missing values from the remaining rows, (3) converts
yes/no flags to 1/0, (4) repairs misspellings, (5) drops out-of-range credit scores and (6) deduplicates to each loan's
first submission. Rows dropped in steps 5 and 6 still contribute to the imputation values. Rules for absent columns are
skipped, except in step 1, and columns without a rule pass through unchanged.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.functions.text import repair_by_pattern, repair_by_substring, yes_to_flag
from riskframe.operators.dedup import (
    deduplicate_by_key,
    build_first_row_history,
    get_first_rows_as_of,
    keep_first,
)
from riskframe.operators.filters import drop_null_rows, filter_by_range
from riskframe.operators.impute import (
    FillValue,
    Statistic,
    fill_nulls,
    learn_fill_values,
)
from riskframe.schema import (
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    KEY_COLUMNS,
    LOAN_COLUMNS,
    columns_of_type,
    present_columns,
    require_columns,
)
from riskframe.sources.scratch import Store
from riskframe.sources.warehouse import Warehouse

# Canonical education levels mapped to the substrings and LIKE patterns that match their misspellings.
EDUCATION_FRAGMENTS = {
    "Bachelor's": ("chelor", "bach"),
    "Master's": ("mast",),
    "High School": ("high", "scool"),
}
EDUCATION_PATTERNS = {
    "Bachelor's": ("%chelor%", "bach%lor%"),
    "Master's": ("m%ster%", "mastor%"),
    "High School": ("h%gh school%", "high scool%", "hig school%"),
}


@dataclass(frozen=True)
class CleaningRules:
    """Column-level configuration for each cleaning step."""

    critical: Sequence[str]
    fills: Mapping[str, Statistic]
    flags: Sequence[str]
    repairs: Mapping[str, Callable[[Column], Column]]
    valid_ranges: Mapping[str, tuple[float, float]]


STANDARD_RULES = CleaningRules(
    critical=("age", "income", "loan_amount", "credit_score"),
    fills={
        "months_employed": Statistic.MEDIAN,
        "interest_rate": Statistic.MEAN,
        "dti_ratio": Statistic.MEAN,
        **dict.fromkeys(CATEGORY_COLUMNS, Statistic.MODE),
    },
    flags=FLAG_COLUMNS,
    repairs={"education": partial(repair_by_substring, rules=EDUCATION_FRAGMENTS)},
    valid_ranges={"credit_score": (300, 850)},
)

# Rules for stored tables: impute months_employed with an observed value and leave unknown education levels unchanged.
IN_PLACE_RULES = replace(
    STANDARD_RULES,
    fills={**STANDARD_RULES.fills, "months_employed": Statistic.UPPER_MEDIAN},
    repairs={"education": partial(repair_by_pattern, rules=EDUCATION_PATTERNS)},
)


def learn_fills(
    loans: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> list[FillValue]:
    """Compute the imputation values used in step 2."""
    fill_specs = [
        (name, rules.fills[name]) for name in present_columns(loans, rules.fills)
    ]
    return learn_fill_values(drop_null_rows(loans, rules.critical), fill_specs)


def clean(
    loans: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
    fills: Sequence[FillValue] | None = None,
) -> DataFrame:
    """Run all six steps, computing ``fills`` from ``loans`` if not provided. The rows are shuffled once."""
    fills = learn_fills(loans, rules) if fills is None else fills
    return normalize(first_submissions(filter_and_impute(loans, rules, fills)), rules)


def build_point_in_time_cleaner(
    loans: DataFrame,
    arrival_column: str,
    store: Store,
    rules: CleaningRules = STANDARD_RULES,
) -> Callable[[int], tuple[list[FillValue], DataFrame]]:
    """Return a function that computes :func:`learn_fills` and :func:`clean` for loans that arrived by a given time.

    Deduplication (step 6) is shuffled and stored once, then reused for every as-of time. This is only valid as long as
    imputed values do not affect which rows are retained.
    """
    if set(rules.fills) & {*rules.valid_ranges, *KEY_COLUMNS}:
        raise ValueError(
            "a key or a column with a valid range cannot be filled when cleaning over time"
        )
    has_keys = set(KEY_COLUMNS) <= set(loans.columns)
    first_row_history = (
        store(
            build_first_row_history(
                filter_and_impute(loans, rules), ["loan_id"], ["id"], arrival_column
            )
        )
        if has_keys
        else None
    )

    def clean_as_of(as_of: int) -> tuple[list[FillValue], DataFrame]:
        snapshot = loans.filter(F.col(arrival_column) <= as_of).drop(arrival_column)
        fills = learn_fills(snapshot, rules)
        deduplicated = (
            get_first_rows_as_of(first_row_history, arrival_column, as_of)
            if has_keys
            else snapshot
        )
        return fills, normalize(filter_and_impute(deduplicated, rules, fills), rules)

    return clean_as_of


def clean_submissions(
    feed: DataFrame, fills: Sequence[FillValue], rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Run steps 1 to 5 on a batch or stream of new submissions, deduplicating redelivered rows by ``id``."""
    loans = feed.select(*present_columns(feed, LOAN_COLUMNS))
    return normalize(
        deduplicate_by_key(filter_and_impute(loans, rules, fills), "id"), rules
    )


def filter_and_impute(
    loans: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
    fills: Sequence[FillValue] = (),
) -> DataFrame:
    """Drop incomplete rows, impute nulls with ``fills`` and drop out-of-range rows (steps 1, 2 and 5)."""
    valid_loans = fill_nulls(drop_null_rows(loans, rules.critical), fills)
    for name in present_columns(loans, rules.valid_ranges):
        valid_loans = filter_by_range(valid_loans, name, *rules.valid_ranges[name])
    return valid_loans


def normalize(loans: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Convert yes/no flags to 1/0 and repair misspellings (steps 3 and 4).

    Raises ``ValueError`` for non-string flag columns, since cleaning a table twice would turn every 1 into 0.
    """
    flags = present_columns(loans, rules.flags)
    non_string_flags = [
        name for name in flags if name not in columns_of_type(loans, StringType)
    ]
    if non_string_flags:
        raise ValueError(
            f"the table seems to be cleaned already: {', '.join(non_string_flags)} must hold yes/no text"
        )
    repaired = {
        name: rules.repairs[name](F.col(name))
        for name in present_columns(loans, rules.repairs)
    }
    return loans.withColumns(
        {name: yes_to_flag(F.col(name)) for name in flags} | repaired
    )


def first_submissions(loans: DataFrame) -> DataFrame:
    """Deduplicate by ``loan_id``, keeping the lowest ``id``, if both columns exist (step 6).

    All rows with a null ``loan_id`` are treated as a single loan.
    """
    if set(KEY_COLUMNS) <= set(loans.columns):
        return keep_first(loans, ["loan_id"], ["id"])
    return loans


def clean_in_place(
    warehouse: Warehouse, table: str, rules: CleaningRules = IN_PLACE_RULES
) -> DataFrame:
    """Atomically replace a stored loan table with its cleaned rows. An interruption leaves the old or new table."""
    loans = warehouse.read(table)
    require_columns(loans, LOAN_COLUMNS)
    return warehouse.replace(table, clean(loans, rules))
