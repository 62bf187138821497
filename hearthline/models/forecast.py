"""Forecast each region's home values twelve months ahead from a December origin.

Growth is decomposed into a per-region seasonal component and a seasonally adjusted component with decaying momentum.
The decay is estimated by pooling all regions and all earlier Decembers, with one regression per forecast horizon.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    lit,
    log,
    pmod,
    posexplode,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from hearthline.analytics.monthly import (
    MONTH_KEY,
    SPIKE_FACTOR,
    monthly_values,
    flag_spikes,
    year_of_month,
)
from hearthline.functions.dates import month_start, within_years
from hearthline.functions.numeric import clamp
from hearthline.models.regression import LOG_LIMIT, fit_least_squares, linear_score
from hearthline.session import materialize

_MONTHS = range(12)
_MOMENTUM_FEATURES = ("last_quarter", "last_year", "year_before")


def forecast_year(
    index: DataFrame,
    year: int = 2024,
    min_observations: int = 36,
    slip_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Forecast every month of `year` from earlier staged index data; `actual_value` is included only for comparison.

    A region is included if it has a value for the previous December and at least `min_observations` values up to then.
    """
    history_df = monthly_values(index.filter(within_years("obs_date", range(year))))
    annual_df = materialize(
        _build_annual_features(flag_spikes(history_df, slip_factor))
    )
    train_df = annual_df.select(
        *_MOMENTUM_FEATURES, posexplode("growth_ahead").alias("ahead", "growth")
    )
    coefficients = fit_least_squares(
        train_df, _MOMENTUM_FEATURES, "growth", model=col("ahead")
    )

    is_origin = (
        (col("year") == year - 1)
        & col("december").isNotNull()
        & (col("value_count") >= min_observations)
    )
    growth = [
        linear_score(coefficients.get(horizon, [0.0]), _MOMENTUM_FEATURES)
        + col("season_ahead")[horizon]
        for horizon in _MONTHS
    ]
    origins_df = annual_df.filter(is_origin)
    forecast_df = origins_df.select(
        "region_id", "december", posexplode(array(growth)).alias("ahead", "growth")
    )
    actual_df = monthly_values(index.filter(within_years("obs_date", [year])))
    joined_df = forecast_df.withColumn("month", 12 * year + col("ahead")).join(
        actual_df, MONTH_KEY, "left"
    )
    return joined_df.select(
        "region_id",
        month_start(col("month")).alias("month_start"),
        col("december").alias("origin_value"),
        col("zhvi").alias("actual_value"),
        exp(clamp(log("december") + col("growth"), -LOG_LIMIT, LOG_LIMIT)).alias(
            "forecast_value"
        ),
    )


def _build_annual_features(flagged_df: DataFrame) -> DataFrame:
    """Compute December momentum features, and next year's cumulative growth and seasonality, per region and year."""
    month_of_year = pmod("month", lit(12))
    annual_df = flagged_df.groupBy("region_id", year_of_month().alias("year")).agg(
        count("*").alias("value_count"),
        F.max(when(month_of_year == 11, col("zhvi"))).alias("december"),
        array(
            [F.max(when(month_of_year == month, col("growth"))) for month in _MONTHS]
        ).alias("growth"),
    )
    region_window = Window.partitionBy("region_id").orderBy("year")
    full_window = region_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    adjusted_df = (
        annual_df.withColumn(
            "usual",
            array([avg(col("growth")[month]).over(full_window) for month in _MONTHS]),
        )
        .withColumn("drift", _array_mean(col("usual")))
        .withColumn(
            "season",
            transform(
                "usual",
                lambda month_mean: coalesce(month_mean - col("drift"), lit(0.0)),
            ),
        )
        .withColumn(
            "growth",
            zip_with("growth", "season", lambda growth, season: growth - season),
        )
        .withColumn("last_year", coalesce(_array_mean(col("growth")), lit(0.0)))
        .withColumn("next_year", first("growth").over(region_window.rangeBetween(1, 1)))
    )
    return adjusted_df.select(
        "region_id",
        "year",
        "december",
        F.sum("value_count").over(region_window).alias("value_count"),
        coalesce(_array_mean(F.slice("growth", 10, 3)), "last_year").alias(
            "last_quarter"
        ),
        "last_year",
        coalesce(
            first("last_year").over(region_window.rangeBetween(-1, -1)), "last_year"
        ).alias("year_before"),
        _array_cumsum("next_year").alias("growth_ahead"),
        _array_cumsum("season").alias("season_ahead"),
    )


def _array_mean(array_col: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = array_compact(array_col)
    return try_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), size(non_null)
    )


def _array_cumsum(col_name: str) -> Column:
    """Return the cumulative sums of a twelve-month array. Sums are null from the first null element onwards."""
    return array(list(accumulate(col(col_name)[month] for month in _MONTHS)))
