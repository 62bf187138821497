"""Decompose each region's home values into trend and cycle with the HP filter (Hodrick and Prescott, 1997)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from hearthline.functions.dates import month_start
from hearthline.operators.histories import map_histories

# The standard smoothing parameter (curvature penalty) for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHING = 129_600.0


def decompose_trend_cycle(
    values: DataFrame, smoothing: float = MONTHLY_SMOOTHING
) -> DataFrame:
    """Return the trend for every month in a region's date range, including gaps, and each value's ratio to the trend.

    Regions with fewer than two monthly values are omitted.
    """
    trends = map_histories(
        values,
        "region_id",
        "month",
        "zhvi",
        partial(_fit_trends, smoothing),
        "trend_value",
    )
    return trends.filter(col("trend_value").isNotNull()).select(
        "region_id",
        month_start(col("month")).alias("month_start"),
        "trend_value",
        try_divide("zhvi", "trend_value").alias("cycle_factor"),
    )


def _fit_trends(
    smoothing: float, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    log_values = np.log(values)
    steps = np.arange(len(log_values))[:, None]
    # The filter preserves linear trends, so detrend first to limit numerical error in the ill-conditioned system.
    total_change = log_values[lengths - 1, np.arange(len(lengths))] - log_values[0]
    linear_trend = log_values[0] + total_change * np.minimum(
        steps / np.maximum(lengths - 1, 1), 1
    )
    # Each second difference couples a month to the next two, with coefficients 1, -2 and 1.
    penalty = smoothing * (steps < lengths - 2)
    penalty_lag1 = np.roll(penalty, 1, axis=0)
    penalty_lag2 = np.roll(penalty, 2, axis=0)
    is_observed_or_padding = ~np.isnan(log_values) | (steps >= lengths)
    diagonal = is_observed_or_padding + penalty + 4 * penalty_lag1 + penalty_lag2
    nonlinear_trend = _solve_banded(
        diagonal,
        -2 * (penalty + penalty_lag1),
        penalty,
        np.nan_to_num(log_values - linear_trend),
    )
    return np.where(lengths > 1, np.exp(linear_trend + nonlinear_trend), np.nan)


def _solve_banded(
    diagonal: np.ndarray, upper1: np.ndarray, upper2: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve one symmetric positive definite system per column, given its diagonal and two superdiagonals."""
    size = len(rhs)
    diagonal, upper1, upper2, rhs = (
        np.pad(band, ((0, 2), (0, 0))) for band in (diagonal, upper1, upper2, rhs)
    )
    for row in range(size):
        multiplier1 = upper1[row] / diagonal[row]
        multiplier2 = upper2[row] / diagonal[row]
        diagonal[row + 1] -= multiplier1 * upper1[row]
        upper1[row + 1] -= multiplier1 * upper2[row]
        rhs[row + 1] -= multiplier1 * rhs[row]
        diagonal[row + 2] -= multiplier2 * upper2[row]
        rhs[row + 2] -= multiplier2 * rhs[row]
    solution = np.zeros_like(rhs)
    for row in reversed(range(size)):
        solution[row] = (
            rhs[row] - upper1[row] * solution[row + 1] - upper2[row] * solution[row + 2]
        ) / diagonal[row]
    return solution[:size]
