"""Numeric column expressions for missing values, ratios and binning."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Products of row counts overflow 64 bits at a few billion rows.
WIDE_INTEGER = "decimal(38,0)"
# Upper bound on abs(ln(x)) for any positive, finite double.
_LOG_RANGE = 750.0


def nan_to_null(number: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null."""
    return F.nanvl(number, F.lit(None).cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the ratio of two counts rounded half up, or null if the denominator is 0.

    Rounding uses integer arithmetic because floating-point error can push an exact half in either direction.
    """
    scale = 10**digits
    dividend = numerator.cast(WIDE_INTEGER)
    divisor = denominator.cast(WIDE_INTEGER)
    return F.when(
        divisor != 0,
        F.call_function("div", dividend * (2 * scale) + divisor, divisor * 2) / scale,
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must be non-null."""
    return reduce(add, (condition.cast("int") for condition in conditions), F.lit(0))


def number_array(numbers: Iterable[int | float]) -> Column:
    """Build an array literal of longs or finite doubles. Unlike ``lit``, this takes one JVM call for any length."""
    literals = (
        f"{number!r}{'D' if isinstance(number, float) else 'L'}" for number in numbers
    )
    return F.expr(f"array({', '.join(literals)})")


def magnitude_bucket(number: Column) -> Column:
    """Assign values to log-scale buckets about 1% wide, numbered in ascending order. Zero and NaN get their own.

    The bucket count is bounded by the range of a double; a typical column spans a few hundred buckets.
    """
    number = number.cast("double")
    magnitude = F.least(F.log(F.abs(number)), F.lit(_LOG_RANGE)) + _LOG_RANGE
    return F.floor(F.nanvl(F.signum(number), F.lit(2.0)) * magnitude * 100)


def count_cuts_below(value: Column, cuts: Sequence[float]) -> Column:
    """Count the cut points strictly below a non-null value. ``cuts`` must be sorted in ascending order."""
    if not cuts:
        return F.lit(0)
    case_expr = F.when(value <= cuts[0], 0)
    for index, cut in enumerate(cuts[1:], start=1):
        case_expr = case_expr.when(value <= cut, index)
    return case_expr.otherwise(len(cuts))


def sample_deviation(number: Column | str) -> Column:
    """Aggregate a column to its sample standard deviation.

    Returns exactly 0 for a constant column, where merging partial aggregates can otherwise leave floating-point error.
    """
    return F.stddev_samp(number) * (F.min(number) < F.max(number)).cast("double")


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate two non-null columns to their Pearson correlation, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
