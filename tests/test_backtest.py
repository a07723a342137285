"""Tests for point-in-time cleaning, computed once and reused across backtest weeks. All loan data is synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskframe.models.logistic import LogisticLearner
from riskframe.plans import cleaning
from riskframe.plans.backtest import backtest
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import create_local_df
from tests.helpers import assert_same_rows, stored_plans


@pytest.fixture(scope="module")
def loans(spark):
    """Return loans with IDs out of arrival order, duplicate or null loan IDs, and missing or out-of-range values."""
    rng, rows = random.Random(0), []
    for row_id in range(150):
        loan_id = rng.choice([None] * 5 + [f"L{i}" for i in range(50)])
        week = rng.randrange(3)
        critical_values = (
            rng.choice([None, 20, 30, 40, 50]),
            rng.random(),
            rng.random(),
            rng.randint(200, 900),
        )
        received_at = datetime(2024, 1, 3, tzinfo=UTC) + timedelta(weeks=week)
        rows.append(
            (
                row_id,
                loan_id,
                *critical_values,
                rng.choice([None, rng.random()]),
                row_id % 2,
                week,
                received_at,
            )
        )
    numeric_fields = "age int, income double, loan_amount double, credit_score int, interest_rate double"
    schema = f"id long, loan_id string, {numeric_fields}, defaulted int, week int, received_at timestamp"
    return materialize(create_local_df(spark, rows + rows[:10], schema).coalesce(2))


@pytest.mark.parametrize("absent", [(), ("loan_id",)])
def test_point_in_time_cleaning_matches_cleaning_each_snapshot(loans, absent):
    loans = loans.drop("received_at", *absent)
    clean_as_of = cleaning.build_point_in_time_cleaner(loans, "week", materialize)
    for week in range(3):
        _, cleaned_df = clean_as_of(week)
        assert_same_rows(
            cleaned_df, cleaning.clean(loans.filter(F.col("week") <= week).drop("week"))
        )


def test_history_shuffle_count_is_independent_of_week_count(spark, loans):
    history_df = loans.filter("week = 0").drop("week", "received_at")
    shuffle_counts = []
    for n_weeks in (1, 2):
        with stored_plans(spark) as plans:
            backtest(
                history_df,
                loans.filter(F.col("week").between(1, n_weeks)).drop("week"),
                LogisticLearner(),
            )
        shuffle_counts.append(
            [
                plans[None].count(f"hashpartitioning({key}")
                for key in ("loan_id", "_lot")
            ]
        )
    assert shuffle_counts[0] == shuffle_counts[1] and shuffle_counts[0][0] > 0
