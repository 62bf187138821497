"""Queries that back the dashboard views.

Each query builds only the part of the panel that it needs, unless `panel_dir` points to a stored panel.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.analytics import views
from hearthline.catalog import DEFAULT_METRIC, DEFAULT_REGION, DEFAULT_YEAR
from hearthline.functions.housing import has_positive_income_and_value
from hearthline.jobs.panel_build import load_panel, write_panel
from hearthline.jobs.view_export import export_views
from hearthline.session import resolve_output_dir
from hearthline.sources.tables import read_postal_codes, read_staged


def year_summary(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (DEFAULT_YEAR, 2011),
    panel_dir: str | None = None,
) -> DataFrame:
    """Return five summary metrics for each requested year."""
    return views.year_summary(load_panel(spark, data_dir, panel_dir, years), years)


def national_trend(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Return the national mortgage rate and sale price for each panel year."""
    return views.national_trend(load_panel(spark, data_dir, panel_dir))


def panel_with_postal_codes(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Return the full panel with each region's postal code (null if it has none), for use in mapping tools."""
    return views.with_postal_codes(
        load_panel(spark, data_dir, panel_dir), read_postal_codes(spark, data_dir)
    )


def metric_by_region(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    metric: str = DEFAULT_METRIC,
    panel_dir: str | None = None,
) -> DataFrame:
    """Return map data: one metric in one year for every region that has a postal code."""
    panel_df = load_panel(spark, data_dir, panel_dir, [year])
    codes_df = read_postal_codes(spark, data_dir)
    return views.metric_by_region(panel_df, codes_df, [year], [metric]).drop(
        "year", "metric"
    )


def top_regions(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    metric: str = DEFAULT_METRIC,
    places: int = 10,
    lowest_first: bool = False,
    panel_dir: str | None = None,
) -> DataFrame:
    """Return a year's highest or lowest regions by a metric; by default, the least affordable regions."""
    ranked_df = views.top_regions(
        load_panel(spark, data_dir, panel_dir, [year]),
        [year],
        [metric],
        places,
        lowest_first,
    )
    return ranked_df.drop("year", "metric").orderBy("place").limit(places)


def most_affordable_regions(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    places: int = 10,
    panel_dir: str | None = None,
) -> DataFrame:
    """Return the regions with the lowest price-to-income ratio, excluding non-positive figures as data errors."""
    panel_df = load_panel(spark, data_dir, panel_dir, [year]).filter(
        has_positive_income_and_value()
    )
    ranked_df = views.top_regions(
        panel_df, [year], ["price_to_income_ratio"], places, lowest_first=True
    )
    return ranked_df.drop("year", "metric").orderBy("place").limit(places)


def region_history(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[str] = ("Outlying Area", "Nowhere"),
    default_region: str = DEFAULT_REGION,
    panel_dir: str | None = None,
) -> DataFrame:
    """Return yearly home value, income and their ratio per requested region; unknown names use `default_region`."""
    return views.get_region_history(
        load_panel(spark, data_dir, panel_dir), requests, default_region
    )


def region_mean_values(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """Return each region's mean and maximum annual home value across all panel years."""
    return views.compute_region_means(load_panel(spark, data_dir, panel_dir))


def dearest_regions(
    spark: SparkSession, data_dir: str, count: int = 15, panel_dir: str | None = None
) -> DataFrame:
    """Return the most expensive regions by mean home value across all panel years."""
    return views.get_most_expensive_regions(
        load_panel(spark, data_dir, panel_dir), count
    )


def top_regions_over_time(
    spark: SparkSession, data_dir: str, count: int = 15, panel_dir: str | None = None
) -> DataFrame:
    """Return the yearly home values of the regions that are most expensive on average."""
    return views.get_top_regions_over_time(
        load_panel(spark, data_dir, panel_dir), count
    )


def panel_region_list(
    spark: SparkSession, data_dir: str, panel_dir: str | None = None
) -> DataFrame:
    """List the selectable regions, numbered in name order, with the years that each covers."""
    return views.list_regions(load_panel(spark, data_dir, panel_dir))


def leaderboards_all_years(
    spark: SparkSession, data_dir: str, places: int = 10, panel_dir: str | None = None
) -> DataFrame:
    """Return the top and bottom regions for every year and metric."""
    return views.build_leaderboards(load_panel(spark, data_dir, panel_dir), places)


def view_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel, export all six views from it for every year, metric and region, and return the manifest."""
    target_dir = resolve_output_dir(spark, output_dir)
    panel_df = write_panel(spark, partial(read_staged, spark, data_dir), target_dir)
    return export_views(panel_df, read_postal_codes(spark, data_dir), target_dir)
