"""Queries that fit price and affordability models."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.analytics.cleaning import clean_index, clean_series
from hearthline.analytics.monthly import SPIKE_FACTOR, monthly_values
from hearthline.jobs.panel_build import load_panel
from hearthline.models import (
    downturn,
    events,
    forecast,
    market_types,
    panel_effects,
    regimes,
    survey_estimates,
    trend_cycle,
)
from hearthline.plans.panel import clean_survey
from hearthline.sources.tables import read_table


def region_year_effects(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Decompose affordability into region and year fixed effects."""
    return panel_effects.fit_region_year_effects(load_panel(spark, data_dir, panel_dir))


def home_value_model(
    spark: SparkSession,
    data_dir: str,
    first_unpublished_year: int = 2022,
    panel_dir: str | None = None,
) -> DataFrame:
    """Predict the survey's median home value from the index for the latest years."""
    panel_df = load_panel(spark, data_dir, panel_dir)
    index_df = read_table(spark, data_dir, "index_staged")
    return survey_estimates.predict_home_values(
        panel_df, clean_index(index_df), first_unpublished_year
    )


def suppressed_rent_imputation(
    spark: SparkSession, data_dir: str, test_year: int = 2018
) -> DataFrame:
    """Impute the rents that the survey suppresses, evaluating the model on a holdout year."""
    return survey_estimates.impute_rents(clean_survey(spark, data_dir), test_year)


def index_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's home values into a long-run trend and a cycle, to identify overheated markets."""
    return trend_cycle.decompose_trend_cycle(
        monthly_values(read_table(spark, data_dir, "index_staged"))
    )


def market_regime_detection(
    spark: SparkSession, data_dir: str, slip_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Detect boom, bust and calm phases separately for each region."""
    return regimes.detect_market_phases(
        monthly_values(read_table(spark, data_dir, "index_staged")),
        slip_factor=slip_factor,
    )


def index_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    slip_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Forecast each region's home values twelve months ahead and return them alongside the actual values."""
    return forecast.forecast_year(
        read_table(spark, data_dir, "index_staged"), year, slip_factor=slip_factor
    )


def downturn_risk_model(
    spark: SparkSession,
    data_dir: str,
    last_training_year: int = 2016,
    slip_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Predict the probability that a region's home values will be lower next year."""
    monthly_df = monthly_values(read_table(spark, data_dir, "index_staged"))
    return downturn.predict_downturn_risk(monthly_df, last_training_year, slip_factor)


def event_effect_estimates(
    spark: SparkSession, data_dir: str, slip_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Estimate how far the 2008 crash and the post-2020 surge moved each region's home values from the prior trend."""
    monthly_df = monthly_values(read_table(spark, data_dir, "index_staged"))
    series_df = clean_series(read_table(spark, data_dir, "series_staged"))
    return events.estimate_event_effects(
        monthly_df,
        series_df,
        read_table(spark, data_dir, "region_codes"),
        slip_factor=slip_factor,
    )


def market_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Cluster regions into market segments by their price movements during the boom, bust, recovery and surge."""
    return market_types.cluster_markets(
        read_table(spark, data_dir, "index_staged"), segments
    )


def price_factors(spark: SparkSession, data_dir: str, components: int = 3) -> DataFrame:
    """Compute the principal components that explain most of the variance in yearly growth across regions."""
    return market_types.compute_price_factors(
        read_table(spark, data_dir, "index_staged"), components=components
    )


def approx_similar_markets(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each region's approximate nearest neighbours nationwide by price history over the last ten years."""
    return market_types.find_similar_markets(
        read_table(spark, data_dir, "index_staged"), count=count
    )
