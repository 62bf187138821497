"""Numeric column expressions that return null instead of raising an error when a result is undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    isnan,
    lit,
    log,
    rint,
    stddev_pop,
    try_divide,
    when,
)

# Relative tolerance below which differences are treated as floating-point noise.
EPSILON = 1e-12


def is_present(value: Column) -> Column:
    """Check that a double is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def is_finite_positive(value: Column) -> Column:
    """Check that a double is finite and positive. Both comparisons can be pushed down to a Parquet scan."""
    return (value > 0) & (value < math.inf)


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round half to even as NumPy does: scale, round to an integer and unscale, all in double precision.

    `bround` uses the decimal representation instead, so it gives different results for values such as 1.015.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def in_thousands(dollars: Column) -> Column:
    """Convert dollars to thousands of dollars, rounded to one decimal place."""
    return round_half_even(dollars / 1000, 1)


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Interpolate linearly from `start` to `end` by `fraction`; `end` may be null when `fraction` is 0."""
    return when((fraction == 0) | (start == end), start).otherwise(
        start + (end - start) * fraction
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the log of the ratio of two positive numbers, even if the ratio overflows or underflows a double."""
    ratio = numerator / denominator
    return when(ratio.between(1e-300, 1e300), log(ratio)).otherwise(
        log(numerator) - log(denominator)
    )


def finite_mean(value: Column) -> Column:
    """Aggregate function: return the mean of finite values, even if their sum overflows a double."""
    return when(is_finite(avg(value)), avg(value)).otherwise(
        avg(value / 2.0**64) * 2.0**64
    )


def has_variance(value: Column) -> Column:
    """Aggregate function: check whether a group's values differ by more than floating-point noise."""
    low, high = F.min(value), F.max(value)
    return high - low > EPSILON * greatest(F.abs(low), F.abs(high), lit(1.0))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either column is constant."""
    return when(
        has_variance(x) & has_variance(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
