"""Test the tree learners against naive recursive implementations that use exhaustive split search."""

import math
import time
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from riskframe.functions.array_draws import bootstrap_counts
from riskframe.functions.draws import row_hash
from riskframe.models import base
from riskframe.models.base import TrainingSet, partition_count
from tests.helpers import column

FEATURES = ["a", "b", "c", "constant"]


@pytest.fixture(scope="module")
def arrays():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 40, 600)
    b = rng.integers(-9, 9, 600) / 4
    c = rng.integers(0, 2, 600)
    x = np.column_stack([a, b, c, np.ones(600)])
    y = rng.random(600) < 1 / (1 + np.exp(2 - a / 12 + b * c))
    return x, y.astype(np.int32)


@pytest.fixture(scope="module")
def data(spark, arrays):
    x, y = arrays
    columns = {
        "id": np.arange(600),
        **dict(zip(FEATURES, x.T)),
        "label": y,
        "fold": np.arange(600, dtype=np.int32) % 3,
    }
    return TrainingSet(spark.createDataFrame(pa.table(columns)), ["id"], FEATURES)


@pytest.fixture(scope="module")
def lots(data):
    return np.array(
        column(data.rows.withColumn("lot", row_hash(["id"], 42, "trees")), "lot")
    )


def collect_scores(model, data):
    return np.array(column(model.score(data.rows), "score"))


def naive_tree_predictions(x, target, depth, min_leaf_rows=1):
    """Fit a regression tree that greedily minimises squared error and return each row's prediction."""

    def node_score(mask):
        return target[mask].sum() * target[mask].mean()

    splits = (
        [
            x[:, feature] <= threshold
            for feature in range(x.shape[1])
            for threshold in np.unique(x[:, feature])
        ]
        if depth
        else []
    )
    splits = [
        left_mask
        for left_mask in splits
        if min(left_mask.sum(), (~left_mask).sum()) >= min_leaf_rows
    ]
    gains = [
        node_score(left_mask) + node_score(~left_mask) - node_score(slice(None))
        for left_mask in splits
    ]
    predictions = np.full(len(x), target.mean())
    if gains and max(gains) > 1e-9:
        left_mask = splits[np.argmax(gains)]
        for mask in (left_mask, ~left_mask):
            predictions[mask] = naive_tree_predictions(
                x[mask], target[mask], depth - 1, min_leaf_rows
            )
    return predictions


@pytest.mark.parametrize("n_rows", [1, 5_000, 80_000, 2_300_000, 10**12])
def test_partition_count_respects_max_partition_rows(n_rows):
    assert 1 <= n_rows / partition_count(n_rows) <= base.MAX_PARTITION_ROWS


def test_bootstrap_counts_are_poisson_and_independent(lots):
    counts = np.array([bootstrap_counts(lots, stream) for stream in range(100)])
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), abs=0.03
    )
    assert np.abs(np.corrcoef(counts) - np.eye(100)).max() < 5 / np.sqrt(600)
