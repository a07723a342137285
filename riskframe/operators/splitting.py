"""Stratified train/test splits and cross-validation folds with exact sizes.

Within each label, rows are assigned to splits of the requested sizes in the order of a seeded hash of their keys. Only
the hashes at the split boundaries are looked up, so the rows themselves are never sorted or shuffled. ``keys`` must
uniquely identify a row; rows with duplicate keys are assigned to the same split.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import DEFAULT_SEED, row_hash
from riskframe.functions.numeric import count_cuts_below
from riskframe.operators.order_statistics import Distribution

TEST_SHARE = 0.2
N_FOLDS = 5
TEST_FOLD = -1

SplitSizeFn = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


def allocate_test_counts(
    label_counts: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate ceil(``test_share`` * n) test rows proportionally across labels using the largest remainder method."""
    n_rows = sum(label_counts.values())
    n_test = math.ceil(Fraction(str(test_share)) * n_rows)
    quotas = {
        label: Fraction(n_test * count, n_rows) for label, count in label_counts.items()
    }
    n_unallocated = n_test - sum(math.floor(quota) for quota in quotas.values())
    rounded_up_labels = sorted(quotas, key=lambda label: (-(quotas[label] % 1), label))[
        :n_unallocated
    ]
    return {
        label: math.floor(quota) + (label in rounded_up_labels)
        for label, quota in quotas.items()
    }


def assign_folds(
    df: DataFrame,
    keys: Sequence[str],
    n_folds: int = N_FOLDS,
    test_share: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` column: ``TEST_FOLD`` for the holdout set, and 0 to ``n_folds`` - 1 for the remaining rows.

    ``label`` must be 0 or 1. Within each label, fold sizes differ by at most one.
    """
    if n_folds < 1 or not 0 <= test_share < 1:
        raise ValueError(
            "n_folds must be at least 1, and test_share at least 0 and below 1"
        )

    def get_split_sizes(label_counts: Mapping[int, int]) -> dict[int, list[int]]:
        test_counts = allocate_test_counts(label_counts, test_share)
        return {
            label: [
                test_counts[label],
                *(
                    len(range(fold, count - test_counts[label], n_folds))
                    for fold in range(n_folds)
                ),
            ]
            for label, count in label_counts.items()
        }

    return df.withColumn(
        "fold",
        _assign_split_index(df, row_hash(keys, seed, "split"), get_split_sizes)
        + TEST_FOLD,
    )


def subset_column() -> Column:
    """Return a ``subset`` column that marks each row as "test" or "train" based on its fold."""
    return F.when(F.col("fold") == TEST_FOLD, "test").otherwise("train").alias("subset")


def _assign_split_index(
    df: DataFrame, key_hash: Column, get_split_sizes: SplitSizeFn
) -> Column:
    distribution = Distribution(
        df.select(F.col("label").alias("column_no"), key_hash.alias("value")),
        names=(0, 1),
    )
    end_ranks = {
        label: list(accumulate(sizes[:-1]))
        for label, sizes in get_split_sizes(distribution.counts).items()
    }
    boundaries = distribution.at(
        {label: [rank for rank in ranks if rank] for label, ranks in end_ranks.items()}
    )
    split_index = F.lit(None).cast("int")
    for label, ranks in end_ranks.items():
        n_leading_empty = ranks.count(0)
        split_index = F.when(
            F.col("label") == label,
            count_cuts_below(key_hash, boundaries[label]) + n_leading_empty,
        ).otherwise(split_index)
    return split_index
