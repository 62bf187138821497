"""Detect boom, bust and calm regimes per region with a jump model (Bemporad et al., 2018).

Each region's seasonally adjusted monthly growth is modelled by three states with region-specific growth rates.
Fitting alternates between assigning a state to every month, with a penalty for each transition, and updating each
state's rate to the mean of its months. The penalty prevents noise from being classified as a regime change.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lag,
    lit,
    when,
)

from hearthline.analytics.monthly import (
    SPIKE_FACTOR,
    region_history_window,
    compute_growth_without_spikes,
)
from hearthline.functions.dates import month_start
from hearthline.operators.histories import map_histories
from hearthline.operators.partitioning import spread

# Annual log growth thresholds: a bust declines faster than BUST_DECLINE; a boom exceeds the baseline by BOOM_MARGIN.
BUST_DECLINE = 0.01
BOOM_MARGIN = 0.025

_INITIAL_QUANTILES = (0.1, 0.5, 0.9)
_MIN_SEASONAL_YEARS = 3
_MIN_VARIANCE = 1e-8


def detect_market_phases(
    values: DataFrame, jump_penalty: float = 4.0, slip_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return each region's consecutive phases with their `regime` and annualized growth (`yearly_factor`).

    A state transition costs `jump_penalty` times the region's growth variance; higher values give longer phases.
    """
    growth = compute_growth_without_spikes(values, slip_factor)
    fitted_df = map_histories(
        growth,
        "region_id",
        "month",
        "growth",
        partial(_fit_growth_rates, jump_penalty),
        "pace",
    )
    annual_rate = 12 * col("pace")
    baseline = greatest(
        12 * avg("growth").over(Window.partitionBy("region_id")), lit(0.0)
    )
    is_bust = annual_rate < -BUST_DECLINE
    is_boom = annual_rate > baseline + BOOM_MARGIN
    regime = when(is_bust, "bust").when(is_boom, "boom").otherwise("calm")
    starts_phase = (
        ~lag("regime").over(region_history_window()).eqNullSafe(col("regime"))
    )
    months = (
        spread(fitted_df, "region_id")
        .withColumn("regime", regime)
        .withColumn("starts_phase", starts_phase)
    )
    phases = months.withColumn(
        "phase_no", count_if("starts_phase").over(region_history_window()).cast("int")
    )
    return phases.groupBy("region_id", "phase_no", "regime").agg(
        month_start(F.min("month")).alias("first_month"),
        month_start(F.max("month")).alias("last_month"),
        count("*").cast("int").alias("month_count"),
        exp(12 * coalesce(avg("growth"), avg("pace"))).alias("yearly_factor"),
    )


def _fit_growth_rates(
    jump_penalty: float, growth: np.ndarray, _lengths: np.ndarray
) -> np.ndarray:
    """Return each month's fitted growth rate. Gaps and padding have zero cost in every state, so never start a phase.

    A region is refitted until its cost stops decreasing. This terminates because the state sequences are finite in number.
    """
    growth = _remove_seasonality(growth)
    is_observed, filled = ~np.isnan(growth), np.nan_to_num(growth)
    penalty = jump_penalty * np.maximum(np.nanvar(growth, axis=0), _MIN_VARIANCE)
    ranks = np.outer(_INITIAL_QUANTILES, is_observed.sum(axis=0)).astype(int)
    rates = np.take_along_axis(np.sort(growth, axis=0), ranks, axis=0)
    fitted, active_regions, prev_cost = (
        np.empty_like(growth),
        np.arange(len(penalty)),
        np.inf,
    )
    while len(active_regions):
        costs = is_observed[:, None] * (filled[:, None] - rates) ** 2
        states = _find_viterbi_path(costs, penalty)
        state_mask = (states[:, None] == np.arange(len(rates))[:, None]) & is_observed[
            :, None
        ]
        month_counts = state_mask.sum(axis=0)
        rates = np.where(
            month_counts > 0,
            (state_mask * filled[:, None]).sum(axis=0) / np.maximum(month_counts, 1),
            rates,
        )
        fitted[:, active_regions] = np.take_along_axis(rates, states, axis=0)
        cost = costs[-1].min(axis=0)
        unconverged = [
            array[..., cost < prev_cost]
            for array in (active_regions, cost, rates, penalty, is_observed, filled)
        ]
        active_regions, prev_cost, rates, penalty, is_observed, filled = unconverged
    return fitted


def _remove_seasonality(growth: np.ndarray) -> np.ndarray:
    """Subtract the month-of-year seasonal component from growth. Short series are left unchanged."""
    padded = np.pad(growth, ((0, -len(growth) % 12), (0, 0)), constant_values=np.nan)
    by_year = padded.reshape(-1, 12, growth.shape[1])
    year_counts = (~np.isnan(by_year)).sum(axis=0)
    monthly_means = np.nansum(by_year, axis=0) / np.maximum(year_counts, 1)
    seasonal = (monthly_means - monthly_means.mean(axis=0)) * (
        year_counts.min(axis=0) >= _MIN_SEASONAL_YEARS
    )
    return growth - seasonal[np.arange(len(growth)) % 12]


def _find_viterbi_path(costs: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Return the minimum-cost state sequence. `costs`, shaped (months, states, regions), is accumulated in place."""
    for month in range(1, len(costs)):
        costs[month] += np.minimum(
            costs[month - 1], costs[month - 1].min(axis=0) + penalty
        )
    states = costs.argmin(axis=1)
    jump_costs = costs.min(axis=1) + penalty
    regions = np.arange(costs.shape[2])
    for month in reversed(range(len(costs) - 1)):
        keeps_state = costs[month, states[month + 1], regions] <= jump_costs[month]
        states[month, keeps_state] = states[month + 1, keeps_state]
    return states
