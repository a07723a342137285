"""Pairwise column correlations and distribution drift metrics."""

from collections.abc import Iterator, Sequence
from itertools import combinations
from string import digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import count_cuts_below, nan_to_null
from riskframe.operators.order_statistics import quantile_cuts
from riskframe.operators.reshape import unpivot_columns
from riskframe.session import ship_package
from riskframe.sources.tables import create_local_df

MIN_BIN_FRACTION = 0.0001
_MOMENTS = ("n", "x", "y", "xx", "yy", "xy", "x_low", "y_low", "x_high", "y_high")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where neither value is null or NaN.

    Each partition aggregates all pairs in a few matrix products, so only the partial aggregates are shuffled.
    """
    ship_package(df.sparkSession)
    names = sorted(columns)
    n = F.col("n")
    pair_window = Window.partitionBy("pair")
    numeric_df = df.select(*(nan_to_null(name).alias(name) for name in names))
    partials = numeric_df.mapInArrow(
        _pair_moments,
        ", ".join(["pair long", *(f"{name} double" for name in _MOMENTS)]),
    )
    global_means = {
        side: F.sum(n * F.col(side)).over(pair_window) / F.sum(n).over(pair_window)
        for side in "xy"
    }
    centred = partials.withColumns(
        {side: F.col(side) - mean for side, mean in global_means.items()}
    )

    def sum_products(a: str, b: str) -> Column:
        return F.sum(F.col(a + b) + n * F.col(a) * F.col(b))

    both_vary = (F.min("x_low") < F.max("x_high")) & (F.min("y_low") < F.max("y_high"))
    coefficient = F.try_divide(
        sum_products("x", "y"),
        F.sqrt(sum_products("x", "x")) * F.sqrt(sum_products("y", "y")),
    )
    coefficients = centred.groupBy("pair").agg(
        F.sum(n).cast("bigint").alias("n_rows"),
        F.when(both_vary, coefficient).alias("correlation"),
    )
    pairs = [(index, *pair) for index, pair in enumerate(combinations(names, 2))]
    pairs_df = create_local_df(
        df.sparkSession, pairs, "pair long, column_a string, column_b string"
    )
    return (
        pairs_df.join(F.broadcast(coefficients), "pair", "left")
        .fillna({"n_rows": 0})
        .drop("pair")
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each column pair's count, means, centred product sums, minima and maxima within a partition.

    Matrix entry (a, b) describes column a over the rows where column b is not missing.
    """
    origin = None
    totals = 0
    mins = np.nan
    maxes = np.nan
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        # Centre on the first batch's median to avoid catastrophic cancellation when subtracting sums.
        origin = (
            np.ma.median(np.ma.masked_array(values, ~is_valid), axis=0).filled(0)
            if origin is None
            else origin
        )
        mask = is_valid.astype(float)
        offsets = np.where(is_valid, values - origin, 0)
        totals += np.array(
            [mask.T @ mask, offsets.T @ mask, offsets.T**2 @ mask, offsets.T @ offsets]
        )
        mins = np.fmin(
            mins,
            np.transpose(
                [np.fmin.reduce(values[rows], initial=np.nan) for rows in is_valid.T]
            ),
        )
        maxes = np.fmax(
            maxes,
            np.transpose(
                [np.fmax.reduce(values[rows], initial=np.nan) for rows in is_valid.T]
            ),
        )
    if origin is not None:
        n, sums, squares, products = totals
        shifts = sums / np.maximum(n, 1)
        means = origin[:, None] + shifts
        squares = squares - sums * shifts
        matrices = (
            n,
            means,
            means.T,
            squares,
            squares.T,
            products - sums * shifts.T,
            mins,
            mins.T,
            maxes,
            maxes.T,
        )
        moments = np.array(matrices)[:, *np.triu_indices(len(n), 1)]
        yield pa.record_batch(
            [np.arange(moments.shape[1]), *moments], ["pair", *_MOMENTS]
        ).filter(moments[0] > 0)


def population_stability(
    baseline: DataFrame,
    recent: DataFrame,
    period_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    allowed_values: DataFrame,
) -> DataFrame:
    """Compute the population stability index ``psi`` of ``recent`` against ``baseline``, per column and period.

    Numeric columns are binned by the baseline's deciles. Each ``(column_name, allowed_value)`` in ``allowed_values``
    gets its own bin, and all other categories share one. Missing values go in a separate bin.
    """
    deciles = {
        name: F.when(
            nan_to_null(name).isNotNull(),
            F.lit(list(digits))[count_cuts_below(F.col(name), cuts)],
        )
        for name, cuts in quantile_cuts(baseline, numeric_cols, 10).items()
    }
    lookup = allowed_values.select(
        "column_name",
        F.col("allowed_value").alias("value"),
        F.lit(True).alias("listed"),
    )
    has_own_bin = F.col("column_name").isin(list(numeric_cols)) | F.col("listed")
    bin_name = (
        F.when(F.isnull("value"), "missing")
        .when(has_own_bin, F.concat(F.lit("="), "value"))
        .otherwise("other")
    )

    def build_histograms(df: DataFrame, keys: list[str]) -> DataFrame:
        values = unpivot_columns(
            df.withColumns(deciles), [*numeric_cols, *categorical_cols], keys
        )
        counts = (
            values.groupBy(*keys, "column_name", "value")
            .count()
            .join(lookup, ["column_name", "value"], "left")
        )
        bins = counts.groupBy(*keys, "column_name", bin_name.alias("bin")).agg(
            F.sum("count").alias("count")
        )
        return bins.groupBy(*keys, "column_name").agg(
            F.sum("count").alias("n_rows"),
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins"),
        )

    def compute_psi_term(_: Column, count: Column, expected_count: Column) -> Column:
        actual = F.greatest(count / F.col("n_rows"), F.lit(MIN_BIN_FRACTION))
        expected = F.greatest(
            expected_count / F.col("expected_rows"), F.lit(MIN_BIN_FRACTION)
        )
        return (actual - expected) * F.log(actual / expected)

    expected_bins = build_histograms(baseline, []).toDF(
        "column_name", "expected_rows", "expected_bins"
    )
    terms = F.map_values(F.map_zip_with("bins", "expected_bins", compute_psi_term))
    psi = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term).alias("psi")
    joined = build_histograms(recent, [period_col]).join(
        expected_bins, "column_name", "left"
    )
    return joined.select(period_col, "column_name", "n_rows", psi)
