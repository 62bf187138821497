"""Queries on national and regional economic series and on user-defined price scenarios."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.analytics import scenarios, series
from hearthline.analytics.cleaning import clean_series
from hearthline.catalog import NATIONAL_SERIES, START_DATE
from hearthline.session import resolve_output_dir
from hearthline.sources.quarantine import quarantine
from hearthline.sources.series import (
    get_all_observations,
    get_current_observations,
    explode_observations,
    get_latest_responses,
)
from hearthline.sources.stored import overwrite_table
from hearthline.sources.tables import read_downloads, read_table


def series_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all observations from readable responses as one long table, and quarantine the other responses."""
    payloads_df = read_downloads(spark, data_dir, "series")
    quarantine(payloads_df, "series", resolve_output_dir(spark, output_dir))
    return get_all_observations(payloads_df).select(
        "payload_id", "series_id", "obs_date", "obs_value"
    )


def align_series_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the six national series on date, without dropping or merging any observations."""
    latest_df = get_latest_responses(
        read_downloads(spark, data_dir, "series"), NATIONAL_SERIES
    )
    return series.align_series(explode_observations(latest_df, START_DATE))


def annual_series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual means of every series, regardless of frequency, and flag incomplete years."""
    observations_df = get_current_observations(
        read_downloads(spark, data_dir, "series")
    )
    return series.compute_yearly_coverage(
        observations_df, read_table(spark, data_dir, "series_catalog")
    )


def series_monthly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample weekly, monthly, quarterly and annual series to a common monthly frequency."""
    return series.resample_monthly(
        get_current_observations(read_downloads(spark, data_dir, "series"))
    )


def series_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every published version of each observation with its validity interval (SCD Type 2)."""
    versions_df = series.build_revision_history(
        get_all_observations(read_downloads(spark, data_dir, "series"))
    )
    return overwrite_table(
        versions_df, f"{resolve_output_dir(spark, output_dir)}/series_revisions.parquet"
    )


def rate_price_correlation(
    spark: SparkSession, data_dir: str, longest_lag: int = 8
) -> DataFrame:
    """Correlate national sale prices with mortgage rates at lags of 0 to `longest_lag` quarters."""
    return series.compute_rate_price_correlation(
        clean_series(read_table(spark, data_dir, "series_staged")), longest_lag
    )


def compound_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each scenario's home values by compounding its monthly growth rates from its base value."""
    bases_df = read_table(spark, data_dir, "growth_bases")
    rates_df = read_table(spark, data_dir, "growth_rates")
    return scenarios.compound_growth(bases_df, rates_df)


def regime_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scenario's growth rate by date, before and after adjusting for boom, bust and surge years."""
    return scenarios.adjust_rates_for_regimes(
        read_table(spark, data_dir, "growth_rates")
    )


def regime_compound_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each scenario's home values using growth rates adjusted for boom, bust and surge years."""
    bases_df = read_table(spark, data_dir, "growth_bases")
    rates_df = read_table(spark, data_dir, "growth_rates")
    return scenarios.compound_growth_with_regimes(bases_df, rates_df)
