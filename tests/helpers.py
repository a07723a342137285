"""Table comparison helpers and brute-force reference implementations."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

TEST_CASE_KEY = "riskframe.test.case"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names match in order and rows match in any order. Floats are compared with a tolerance."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert (
        tables[0].column_names == tables[1].column_names
    ), f"{tables[0].column_names} != {tables[1].column_names}"
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key) for table in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def column(df: DataFrame, name: str, order: str = "id") -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [
        row[1]
        for row in sorted(df.select(order, name).collect(), key=lambda row: row[0])
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[dict[str | None, str]]:
    """Capture the physical plan of every Parquet write and checkpoint.

    Plans are keyed by the calling thread's ``TEST_CASE_KEY`` local property.
    """
    plans = defaultdict(str)

    def capture_plan(method: Callable, get_df: Callable) -> Callable:
        def wrapper(self, *args, **kwargs):
            plans[spark.sparkContext.getLocalProperty(TEST_CASE_KEY)] += physical_plan(
                get_df(self).select("*")
            )
            return method(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", capture_plan(df_class.checkpoint, lambda df: df)
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            capture_plan(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        yield plans


def pairwise_auc(
    labels: Sequence[int], scores: Sequence[float], weights: Sequence[int] | None = None
) -> float:
    """Compute the AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    weights = np.ones(len(labels)) if weights is None else np.asarray(weights, float)
    outcomes = (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    return float(
        np.average(
            outcomes, weights=np.outer(weights[labels == 1], weights[labels == 0])
        )
    )


def optimal_logistic(
    features: np.ndarray, labels: np.ndarray, c: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression with Newton's method.

    Return the optimal weights (intercept last) and the objective value.
    """
    design = np.column_stack([features, np.ones(len(labels))])
    penalty_mask = np.append(np.ones(features.shape[1]), 0.0)
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probability = logistic_scores(features, weights)
        gradient = penalty_mask * weights + c * design.T @ (probability - labels)
        hessian = (
            np.diag(penalty_mask)
            + c * (design.T * probability * (1 - probability)) @ design
        )
        weights -= np.linalg.solve(hessian, gradient)
    loss = np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
    return weights, float(penalty_mask @ weights**2 / 2 + c * loss)


def logistic_scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features @ weights[:-1] + weights[-1])))
