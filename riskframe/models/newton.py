"""A damped Newton solver for logistic regression that verifies convergence.

Quasi-Newton solvers stop when progress is slow, which can be far from the minimum if a feature nearly separates the
classes. One aggregation computes the exact loss, gradient and Hessian of every fit, which give its optimality gap.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import ship_package

MAX_PASSES = 200
# Maximum relative gap between the objective and its minimum at convergence.
TOLERANCE = 1e-9


class LogisticProblem(NamedTuple):
    """Minimise half the squared ``weights`` plus ``c`` times the log loss. The intercept is last and unpenalised."""

    c: float
    left_out: int | None
    weights: np.ndarray


def minimise(df: DataFrame, problems: Sequence[LogisticProblem]) -> list[np.ndarray]:
    """Return each problem's optimal weights over ``(features, label, fold)`` rows. Raise if any fails to converge.

    ``features`` is an array of doubles or an MLlib vector.
    """
    if isinstance(df.schema["features"].dataType, VectorUDT):
        df = df.withColumn("features", vector_to_array("features"))
    pending = dict(enumerate(problems))
    accepted = {}
    solutions = {}
    for _ in range(MAX_PASSES):
        for index, (objective, gradient, hessian) in _compute_derivatives(
            df, pending
        ).items():
            problem = pending.pop(index)
            best_objective, best_weights = accepted.get(
                index, (np.inf, np.zeros_like(problem.weights))
            )
            if not objective <= best_objective:
                pending[index] = problem._replace(
                    weights=(problem.weights + best_weights) / 2
                )
                continue
            scale = np.sqrt(hessian.diagonal())
            step = (
                np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
                / scale
            )
            accepted[index] = objective, problem.weights
            if gradient @ step <= TOLERANCE * objective:
                solutions[index] = problem.weights - step
            else:
                pending[index] = problem._replace(weights=problem.weights - step)
        if not pending:
            return [solutions[index] for index in range(len(problems))]
    unconverged = sorted({problem.c for problem in pending.values()})
    raise ArithmeticError(
        f"the logistic fit did not converge in {MAX_PASSES} passes for c in {unconverged}"
    )


def _compute_derivatives(
    df: DataFrame, problems: Mapping[int, LogisticProblem]
) -> dict[int, tuple]:
    ship_package(df.sparkSession)
    partials = df.mapInArrow(
        partial(_sum_partition_derivatives, list(problems.values())),
        "entry long, total double",
    )
    totals = (
        partials.groupBy("entry")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("entry")["total"]
        .to_numpy()
    )
    derivatives = {}
    for (index, (c, _, weights)), sums in zip(
        problems.items(), totals.reshape(len(problems), -1), strict=True
    ):
        (loss,), gradient, hessian = np.split(c * sums, [1, 1 + len(weights)])
        penalty_mask = np.append(np.ones(len(weights) - 1), 0)
        penalised_hessian = hessian.reshape(len(weights), -1) + np.diag(penalty_mask)
        derivatives[index] = (
            loss + penalty_mask @ weights**2 / 2,
            gradient + penalty_mask * weights,
            penalised_hessian,
        )
    return derivatives


def _sum_partition_derivatives(
    problems: Sequence[LogisticProblem], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each problem's log loss, gradient and Hessian over a partition, flattened to ``(entry, total)`` rows."""
    n_weights = len(problems[0].weights)
    holdouts = {problem.left_out for problem in problems}
    sums = np.zeros((len(problems), 1 + n_weights + n_weights**2))
    for batch in batches:
        values = batch["features"].flatten().to_numpy().reshape(-1, n_weights - 1)
        if not np.isfinite(values).all():
            raise ValueError(
                "a logistic model cannot use features with infinite values"
            )
        signed = (
            np.column_stack([values, np.ones(len(batch))])
            * (1 - 2 * batch["label"].to_numpy())[:, None]
        )
        train_rows = {
            fold: signed if fold is None else signed[batch["fold"].to_numpy() != fold]
            for fold in holdouts
        }
        for acc, (_, holdout, weights) in zip(sums, problems, strict=True):
            rows = train_rows[holdout]
            losses = np.logaddexp(0, rows @ weights)
            errors = -np.expm1(-losses)
            acc += np.hstack(
                [
                    losses.sum(),
                    errors @ rows,
                    ((rows.T * (errors * np.exp(-losses))) @ rows).ravel(),
                ]
            )
    yield pa.record_batch({"entry": np.arange(sums.size), "total": sums.ravel()})
