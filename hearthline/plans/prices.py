"""Queries that analyse the monthly home-value index."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.analytics import comovement, markets, price_history
from hearthline.analytics.cleaning import clean_index, clean_series
from hearthline.analytics.monthly import SPIKE_FACTOR, monthly_values
from hearthline.sources.tables import read_table


def index_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly growth, a twelve-month moving average and a rebased index for each region."""
    return price_history.growth_rates(_read_monthly_values(spark, data_dir))


def index_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing months to give each region a continuous monthly history."""
    return price_history.interpolate_gaps(_read_monthly_values(spark, data_dir))


def index_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly values that deviate sharply from neighbouring months, such as misplaced decimal points."""
    return price_history.find_outliers(_read_monthly_values(spark, data_dir))


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal factors of each region's home values."""
    return price_history.compute_seasonal_factors(_read_monthly_values(spark, data_dir))


def price_decline_spells(
    spark: SparkSession, data_dir: str, fewest_months: int = 6
) -> DataFrame:
    """Find each region's streaks of at least `fewest_months` consecutive monthly declines in home value."""
    return price_history.find_decline_streaks(
        _read_monthly_values(spark, data_dir), fewest_months
    )


def drawdown_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's maximum drawdown in home values and the time taken to recover to the prior peak."""
    return price_history.compute_max_drawdowns(_read_monthly_values(spark, data_dir))


def era_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's growth during the boom, bust, recovery and surge with that of the median region."""
    return markets.era_growth(read_table(spark, data_dir, "index_staged"))


def state_chained_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chained monthly price index per state that is unaffected by regions entering or leaving the data."""
    return markets.build_state_chained_index(
        _read_monthly_values(spark, data_dir),
        read_table(spark, data_dir, "region_codes"),
    )


def rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each region's growth to changes in the national mortgage rate."""
    series_df = clean_series(read_table(spark, data_dir, "series_staged"))
    return markets.compute_rate_sensitivity(
        _read_monthly_values(spark, data_dir), series_df
    )


def metro_sensitivity(
    spark: SparkSession, data_dir: str, slip_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Estimate how closely each region tracks the rest of its metro area, and whether it amplifies the area's moves."""
    monthly_df = _read_monthly_values(spark, data_dir)
    codes_df = read_table(spark, data_dir, "region_codes")
    return markets.compute_metro_sensitivity(
        monthly_df, codes_df, slip_factor=slip_factor
    )


def metro_peers(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """For each region, find the regions in the same metro area with the most similar home value movements."""
    return comovement.metro_peers(
        _read_monthly_values(spark, data_dir),
        read_table(spark, data_dir, "region_codes"),
        count,
    )


def comovement_clusters(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster regions into submarkets whose home values move together, directly or transitively."""
    return comovement.cluster_regions(
        _read_monthly_values(spark, data_dir),
        read_table(spark, data_dir, "region_codes"),
        threshold,
    )


def approx_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 35th, 50th and 65th percentiles of home values by state and year, and nationwide."""
    # Co-locate rows by state: a task with only a few rows of every state would never fill its sketches,
    # so every value would be shuffled.
    return markets.value_bands(
        clean_index(read_table(spark, data_dir, "index_staged"), within="state_name")
    )


def approx_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct regions in the index by state, both per year and cumulatively."""
    return markets.estimate_region_counts(read_table(spark, data_dir, "index_staged"))


def _read_monthly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_values(read_table(spark, data_dir, "index_staged"))
