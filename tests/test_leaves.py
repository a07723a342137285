import tracemalloc

import numpy as np

from riskframe.models.leaves import BoosterLeaves, Leaf


def test_shapley_skips_rows_that_cannot_reach_leaf():
    leaves = BoosterLeaves(
        list("abcdef"),
        [Leaf(0, 3.0, list(range(6)), np.full(6, 0.5), np.full(6, np.inf))],
    )
    features = np.random.default_rng(0).random((6, 100_000)).T
    tracemalloc.start()
    try:
        shapley_values = leaves._shapley(features, baseline=np.zeros(6))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        shapley_values, np.outer((features > 0.5).all(axis=1), np.full(6, 0.5))
    )
    assert peak_bytes < 3 * features.nbytes
