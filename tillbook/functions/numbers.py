"""Exact monetary sums, safe division and baseline statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(28, 2)
HIGH_PRECISION_MONEY = DecimalType(28, 4)

# Rounding error can put a score a few ULPs above a threshold that it mathematically equals.
_FLOAT_TOLERANCE = 1e-12


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def sum_or_zero(amount: Column | str) -> Column:
    return zero_if_null(F.sum(amount)).cast(MONEY)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def mean(value: Column) -> Column:
    """Compute the mean as a double from the exact sum. ``avg`` would round a decimal mean to six places."""
    return safe_divide(F.sum(value), F.count(value))


def deviation(value: Column) -> Column:
    """Return the sample standard deviation: null for a single value, and exactly 0 if all values are equal."""
    value = value.cast("double")
    return F.stddev_samp(value) * (F.min(value) != F.max(value)).cast("int")


def z_score(value: Column, baseline_mean: Column, baseline_stddev: Column) -> Column:
    return safe_divide(value.cast("double") - baseline_mean, baseline_stddev)


def exceeds_threshold(score: Column, threshold: Column | float) -> Column:
    """Check whether the score exceeds the threshold by more than floating-point error; false if either is null."""
    threshold = F.lit(threshold)
    return F.coalesce(
        score > threshold + F.abs(threshold) * _FLOAT_TOLERANCE, F.lit(False)
    )
