"""Affordability queries across regions and over time."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.analytics import affordability, cleaning, mortgages
from hearthline.jobs.panel_build import load_panel
from hearthline.sources.series import get_current_observations
from hearthline.sources.tables import read_downloads, read_staged, read_table


def affordability_change(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Compute each region's affordability change between survey years, and whether home values or incomes drive it."""
    return affordability.compute_affordability_change(
        load_panel(spark, data_dir, panel_dir)
    )


def state_rollup(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Roll up household-weighted affordability and ownership to state, division and national level."""
    panel_df = load_panel(spark, data_dir, panel_dir)
    return affordability.rollup_by_state(
        panel_df, read_table(spark, data_dir, "state_codes")
    )


def metric_distribution(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Compute each metric's yearly distribution across regions, including its household-weighted median."""
    return affordability.compute_metric_distribution(
        load_panel(spark, data_dir, panel_dir)
    )


def affordability_inequality(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Compute the Theil index of regional affordability, split into between-state and within-state components."""
    return affordability.compute_theil_index(load_panel(spark, data_dir, panel_dir))


def affordability_mobility(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Count regions' transitions between affordability quintiles from one survey year to the next."""
    return affordability.count_quintile_transitions(
        load_panel(spark, data_dir, panel_dir)
    )


def annual_panel_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an annual affordability panel, interpolating the years between surveys."""
    survey_df = read_table(spark, data_dir, "survey_staged")
    index_df = read_table(spark, data_dir, "index_staged")
    return affordability.build_interpolated_panel(
        cleaning.clean_survey(survey_df), cleaning.clean_index(index_df)
    )


def panel_regional_context(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Join regional economic indicators to the panel's regions and years."""
    observations_df = get_current_observations(
        read_downloads(spark, data_dir, "series")
    )
    catalog_df = read_table(spark, data_dir, "series_catalog")
    return affordability.join_regional_indicators(
        load_panel(spark, data_dir, panel_dir), observations_df, catalog_df
    )


def mortgage_burden_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment-to-income ratio of a new 30-year mortgage on a typical home, by region and month."""
    series_df, survey_df, index_df = read_staged(spark, data_dir)
    return mortgages.compute_monthly_burden(
        cleaning.clean_series(series_df), cleaning.clean_survey(survey_df), index_df
    )


def mortgage_burden_changes(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Decompose the change in each region's mortgage burden into home value, rate and income effects."""
    return mortgages.decompose_burden_changes(load_panel(spark, data_dir, panel_dir))


def rent_versus_own(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Compare the monthly cost of renting with that of buying a typical home, by region and year."""
    return mortgages.compare_rent_to_own(load_panel(spark, data_dir, panel_dir))


def breakeven_mortgage_rate(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Compute the highest mortgage rate at which the median household can afford the median home."""
    return mortgages.compute_breakeven_rates(load_panel(spark, data_dir, panel_dir))
