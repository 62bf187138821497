"""Pivot, resample and aggregate mixed-frequency economic series, and track their revisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    first,
    lead,
    lit,
    map_from_arrays,
    row_number,
    try_divide,
    try_element_at,
    when,
    year,
)

from hearthline.catalog import NATIONAL_SERIES, OBSERVATIONS_PER_YEAR
from hearthline.functions.dates import month_number, month_start, quarter_number
from hearthline.functions.numeric import correlation
from hearthline.operators.timeseries import align_outer, fill_periods
from hearthline.session import create_small_table
from hearthline.sources.series import FETCH_ORDER

OBSERVATION_KEY = ["series_id", "obs_date"]

_MIN_CORRELATION_PAIRS = 3


def pivot_series(
    observations: DataFrame, series_ids: Sequence[str] = NATIONAL_SERIES
) -> DataFrame:
    """Pivot to one row per date and one lower-case column per series, taking the maximum for duplicate dates."""
    columns = [
        F.max(when(col("series_id") == series_id, col("obs_value"))).alias(
            series_id.lower()
        )
        for series_id in series_ids
    ]
    return (
        observations.filter(col("series_id").isin(*series_ids))
        .groupBy("obs_date")
        .agg(*columns)
    )


def align_series(
    observations: DataFrame, series_ids: Sequence[str] = NATIONAL_SERIES
) -> DataFrame:
    """Pivot like `pivot_series`, but keep all observations for duplicate dates, as chained outer joins would."""
    columns = {series_id: series_id.lower() for series_id in series_ids}
    return align_outer(observations, "obs_date", "series_id", "obs_value", columns)


def compute_yearly_means(observations: DataFrame) -> DataFrame:
    """Compute the row count, non-null value count and mean per series and calendar year."""
    return observations.groupBy("series_id", year("obs_date").alias("year")).agg(
        count("*").alias("date_count"),
        count("obs_value").alias("value_count"),
        avg("obs_value").alias("mean_value"),
    )


def compute_yearly_coverage(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extend `compute_yearly_means` with a flag for years that have enough values for the series' catalog frequency."""
    expected_counts = map_from_arrays(
        lit(list(OBSERVATIONS_PER_YEAR)), lit(list(OBSERVATIONS_PER_YEAR.values()))
    )
    is_complete = col("value_count") >= try_element_at(expected_counts, "frequency")
    with_frequency = compute_yearly_means(observations).join(
        catalog.select("series_id", "frequency"), "series_id", "left"
    )
    return with_frequency.select(
        "series_id",
        "year",
        "frequency",
        "date_count",
        "value_count",
        "mean_value",
        is_complete.alias("is_complete"),
    )


def resample_monthly(observations: DataFrame) -> DataFrame:
    """Resample each series to monthly means, forward-filling missing months and recording their staleness."""
    non_null = observations.filter(col("obs_value").isNotNull())
    month = month_number("obs_date").alias("month")
    means = non_null.groupBy("series_id", month).agg(
        avg("obs_value").alias("obs_value")
    )
    return fill_periods(means, ["series_id"], "month").select(
        "series_id",
        month_start(col("month")).alias("month_start"),
        "obs_value",
        col("periods_since").alias("months_stale"),
    )


def build_revision_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every version of each observation, with its validity interval in fetch time.

    Nearly all fetches repeat the previous value. These consecutive duplicates are first dropped within each fetch day,
    so a continuously polled series is partitioned by observation date and fetch day, and the final window only has
    to sort its changes.
    """
    versions = observations.groupBy(*OBSERVATION_KEY, *FETCH_ORDER).agg(
        F.max("obs_value").alias("obs_value")
    )
    daily_window = Window.partitionBy(
        *OBSERVATION_KEY, col("fetched_at").cast("date")
    ).orderBy(*FETCH_ORDER)
    history_window = Window.partitionBy(OBSERVATION_KEY).orderBy(*FETCH_ORDER)
    for window in (daily_window, history_window):
        is_repeat = (row_number().over(window) > 1) & F.lag("obs_value").over(
            window
        ).eqNullSafe(col("obs_value"))
        versions = versions.withColumn("is_repeat", is_repeat).filter(~col("is_repeat"))
    return versions.select(
        *OBSERVATION_KEY,
        row_number().over(history_window).alias("version_no"),
        "obs_value",
        "payload_id",
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(history_window).alias("valid_to"),
    )


def compute_monthly_mortgage_rates(series: DataFrame) -> DataFrame:
    """Compute the mean mortgage `rate` per `month` from the cleaned national series; at most one row per month."""
    valid_rates = series.dropna(subset=["obs_date", "mortgage30us"])
    return valid_rates.groupBy(month_number("obs_date").alias("month")).agg(
        avg("mortgage30us").alias("rate")
    )


def compute_mortgage_rate_changes(series: DataFrame) -> DataFrame:
    """Compute each `month`'s `rate_change` from the previous calendar month, where both have a rate."""
    rates = compute_monthly_mortgage_rates(series)
    previous_rates = rates.select(
        (col("month") + 1).alias("month"), col("rate").alias("rate_before")
    )
    return rates.join(previous_rates, "month").select(
        "month", (col("rate") - col("rate_before")).alias("rate_change")
    )


def compute_rate_price_correlation(
    series: DataFrame, longest_lag: int = 8
) -> DataFrame:
    """Correlate national sale prices with mortgage rates lagged by up to `longest_lag` quarters.

    Basis 'level' uses the quarterly means themselves. Both series trend over decades, so basis 'change' uses their
    year-over-year changes.
    """
    dated_series = series.filter(col("obs_date").isNotNull())
    levels = dated_series.groupBy(quarter_number("obs_date").alias("quarter")).agg(
        avg("mortgage30us").alias("rate"), avg("mspus").alias("price")
    )
    prior_year_window = (
        Window.partitionBy(col("quarter") % 4).orderBy("quarter").rangeBetween(-4, -4)
    )
    changes = levels.select(
        "quarter",
        (col("rate") - first("rate").over(prior_year_window)).alias("rate"),
        try_divide("price", first("price").over(prior_year_window)).alias("price"),
    )
    quarterly = levels.withColumn("basis", lit("level")).unionByName(
        changes.withColumn("basis", lit("change"))
    )

    lags = list(range(longest_lag + 1))
    lagged_rates = quarterly.select(
        "basis", "quarter", "rate", explode(lit(lags)).alias("lag_quarters")
    )
    lagged_rates = lagged_rates.withColumn(
        "quarter", col("quarter") + col("lag_quarters")
    )
    pairs = lagged_rates.join(quarterly.drop("rate"), ["basis", "quarter"]).dropna(
        subset=["rate", "price"]
    )
    correlations = pairs.groupBy("basis", "lag_quarters").agg(
        count("*").alias("pair_count"),
        when(
            count("*") >= _MIN_CORRELATION_PAIRS, correlation(col("rate"), col("price"))
        ).alias("correlation"),
    )
    # Safe to broadcast: both sides have at most one row per basis and lag.
    combinations = [(basis, lag) for basis in ("level", "change") for lag in lags]
    grid = create_small_table(
        series.sparkSession, combinations, {"basis": "string", "lag_quarters": "int"}
    )
    return grid.join(broadcast(correlations), ["basis", "lag_quarters"], "left").fillna(
        0, "pair_count"
    )
