"""Estimate an event's effect on each region's home values relative to a counterfactual trend.

A national event leaves no control regions, so this uses an interrupted time series design. The counterfactual
extrapolates from a region's last pre-event value, using its growth rate in an earlier baseline period and the pooled
response of all regions to mortgage rates in that period. The gap to the actual value is the estimated effect, which
is confounded by anything else that happened in the same years.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lit,
    max_by,
    regr_sxx,
    regr_sxy,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from hearthline.analytics.monthly import SPIKE_FACTOR, flag_spikes, year_of_month
from hearthline.analytics.series import (
    compute_monthly_mortgage_rates,
    compute_mortgage_rate_changes,
)
from hearthline.operators.joins import skew_join
from hearthline.session import materialize, create_small_table


@dataclass(frozen=True)
class Event:
    """An event's affected `years`, and the earlier baseline period (`ordinary_years`) used to estimate trend growth."""

    name: str
    years: range
    ordinary_years: range


# The pre-crash boom is not representative of normal growth, so the crash's baseline period ends before the boom.
EVENTS = (
    Event("crash_2008", years=range(2007, 2012), ordinary_years=range(2000, 2004)),
    Event("surge_2020", years=range(2020, 2025), ordinary_years=range(2012, 2020)),
)

# Weight, in years, of the state-level prior that each region's growth rate and variance are shrunk towards.
_STATE_PRIOR_YEARS = 1.0

# z-score for a two-sided 95% confidence interval.
_CONFIDENCE_Z_SCORE = 1.96


def estimate_event_effects(
    values: DataFrame,
    series: DataFrame,
    region_codes: DataFrame,
    events: Sequence[Event] = EVENTS,
    slip_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Return the year's last actual value, the expected value and the `effect` per region, event and affected year.

    The effect is `actual_value / expected_value - 1`, with a confidence interval from `effect_low` to `effect_high`.
    A region needs growth data in the baseline period and a value in the year before the event. Spikes are excluded.
    """
    roles_df = broadcast(_build_year_roles(values, events))
    annual_df = materialize(
        _build_annual_features(flag_spikes(values, slip_factor), series).join(
            roles_df, "year"
        )
    )
    anchors_df = annual_df.filter(col("role") == "anchor").select(
        "event", "region_id", col("closing").alias("anchor")
    )
    baseline_df = annual_df.filter((col("role") == "ordinary") & (col("coverage") > 0))
    affected_df = (
        annual_df.filter(col("role") == "affected")
        .select("event", "region_id", "year", "closing")
        .join(anchors_df, ["event", "region_id"])
        .join(
            _estimate_baseline_growth(baseline_df, region_codes), ["event", "region_id"]
        )
    )
    elapsed_years = (col("closing.month") - col("anchor.month")) / 12
    rate_response = coalesce(
        col("rate_slope") * (col("closing.rate") - col("anchor.rate")), lit(0.0)
    )
    expected = col("anchor.zhvi") * exp(col("pace") * elapsed_years + rate_response)
    # Variance grows linearly with time from annual shocks, and quadratically from error in the estimated growth rate.
    margin = _CONFIDENCE_Z_SCORE * sqrt(
        col("variance") * (elapsed_years + elapsed_years**2 / col("evidence"))
    )
    ratio = try_divide("closing.zhvi", expected)
    return affected_df.select(
        "region_id",
        "event",
        "year",
        col("anchor.zhvi").alias("value_before"),
        col("closing.zhvi").alias("actual_value"),
        expected.alias("expected_value"),
        (ratio - 1).alias("effect"),
        (ratio * exp(-margin) - 1).alias("effect_low"),
        (ratio * exp(margin) - 1).alias("effect_high"),
    )


def _build_year_roles(values: DataFrame, events: Sequence[Event]) -> DataFrame:
    roles = [
        (event.name, year, role)
        for event in events
        for role, years in (
            ("ordinary", event.ordinary_years),
            ("anchor", [event.years[0] - 1]),
            ("affected", event.years),
        )
        for year in years
    ]
    return create_small_table(
        values.sparkSession, roles, {"event": "string", "year": "int", "role": "string"}
    )


def _build_annual_features(flagged_df: DataFrame, series: DataFrame) -> DataFrame:
    """Aggregate per region and year: annualised growth, its covariation with rate changes, and the `closing` month."""
    # One row per calendar month, so small enough to broadcast.
    rates_df = compute_monthly_mortgage_rates(series).join(
        compute_mortgage_rate_changes(series), "month", "left"
    )
    return (
        flagged_df.filter(~col("is_slip"))
        .join(broadcast(rates_df), "month", "left")
        .groupBy("region_id", year_of_month().alias("year"))
        .agg(
            (count("growth") / 12).alias("coverage"),
            (12 * avg("growth")).alias("pace"),
            coalesce(12 * avg("rate_change"), lit(0.0)).alias("rate_pace"),
            regr_sxy("growth", "rate_change").alias("covariation"),
            regr_sxx("growth", "rate_change").alias("rate_variation"),
            struct(
                [
                    max_by(name, "month").alias(name)
                    for name in ("month", "zhvi", "rate")
                ]
            ).alias("closing"),
        )
    )


def _estimate_baseline_growth(
    baseline_df: DataFrame, region_codes: DataFrame
) -> DataFrame:
    """Estimate annual growth net of mortgage rate effects (`pace`) and its `variance` per event and region.

    `evidence` is the effective sample size in years, including the state prior.
    """
    slope = coalesce(
        try_divide(F.sum("covariation"), F.sum("rate_variation")), lit(0.0)
    )
    slopes_df = broadcast(baseline_df.groupBy("event").agg(slope.alias("rate_slope")))
    states_df = region_codes.groupBy("region_id").agg(
        F.min("state_fips").alias("state")
    )
    net_growth = col("pace") - col("rate_slope") * col("rate_pace")
    region_stats_df = (
        baseline_df.join(slopes_df, "event")
        .groupBy("event", "region_id", "rate_slope")
        .agg(
            F.sum("coverage").alias("years"),
            F.sum(net_growth * col("coverage")).alias("growth"),
            (var_pop(net_growth) * count("*")).alias("squares"),
            (count("*") - 1).alias("freedom"),
        )
        .join(states_df, "region_id", "left")
        .fillna("unlisted", "state")
    )
    priors_df = region_stats_df.groupBy("event", "state").agg(
        (F.sum("growth") / F.sum("years")).alias("state_pace"),
        try_divide(F.sum("squares"), F.sum("freedom")).alias("state_variance"),
    )
    effective_years = col("years") + _STATE_PRIOR_YEARS
    sum_squares = col("squares") + _STATE_PRIOR_YEARS * col("state_variance")
    return skew_join(region_stats_df, priors_df, ["event", "state"]).select(
        "event",
        "region_id",
        "rate_slope",
        effective_years.alias("evidence"),
        (
            (col("growth") + _STATE_PRIOR_YEARS * col("state_pace")) / effective_years
        ).alias("pace"),
        (sum_squares / (col("freedom") + _STATE_PRIOR_YEARS)).alias("variance"),
    )
