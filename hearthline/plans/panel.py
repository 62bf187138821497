"""Queries that build the panel from staged tables, and jobs that maintain the stored panel."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from hearthline.analytics import cleaning, panel, quality
from hearthline.catalog import SOURCES
from hearthline.jobs import backfill, panel_build, panel_refresh
from hearthline.session import resolve_output_dir
from hearthline.sources.files import Marker, utc_now
from hearthline.sources.tables import read_downloads, read_staged, read_table


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged national series, typed, deduplicated and sorted by ascending date with nulls last."""
    return cleaning.clean_series(read_table(spark, data_dir, "series_staged")).orderBy(
        asc_nulls_last("obs_date")
    )


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged survey rows that have an income and a home value, without sentinel values or duplicates."""
    return cleaning.clean_survey(read_table(spark, data_dir, "survey_staged"))


def clean_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated staged index rows that have a home value."""
    return cleaning.sort_for_storage(
        cleaning.clean_index(read_table(spark, data_dir, "index_staged"))
    )


def annual_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean home value per region name and year, including years without a survey."""
    return panel.annual_index(
        cleaning.clean_index(read_table(spark, data_dir, "index_staged"))
    )


def affordability_panel(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """The region-by-year table of survey figures, annual home values and national context."""
    return panel.build_panel(*read_staged(spark, data_dir), years)


def reconciled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel after mapping survey region names to the index's spelling where the match is unambiguous."""
    series_df, survey_df, index_df = read_staged(spark, data_dir)
    reconciled_survey_df = quality.with_index_spelling(
        survey_df, index_df, read_table(spark, data_dir, "state_codes")
    )
    return panel.build_panel(series_df, reconciled_survey_df, index_df)


def raw_to_panel_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh from raw downloads to the stored panel. Completed stages are skipped on restart."""
    downloads = {source: read_downloads(spark, data_dir, source) for source in SOURCES}
    return panel_build.build_from_downloads(
        spark, downloads, resolve_output_dir(spark, output_dir)
    )


def panel_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Apply rows loaded at or after `since` to the stored panel. The first run builds a baseline from earlier rows."""
    started_at = utc_now()
    target_dir = resolve_output_dir(spark, output_dir)
    staged_dfs = read_staged(spark, data_dir)
    write_baseline = partial(
        panel_refresh.store_panel_before, *staged_dfs, target_dir, since
    )
    Marker(spark, f"{target_dir}/progress/earlier_panel").run_once(write_baseline)
    refreshed_df = panel_refresh.apply_increment(*staged_dfs, target_dir, since)
    panel_build.get_panel_table(spark, target_dir).mark_complete(started_at)
    return refreshed_df


def panel_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after_year: int = 2016,
) -> DataFrame:
    """Backfill the stored panel in two runs, the second resuming where the first stopped, and report on each year."""
    target_dir = resolve_output_dir(spark, output_dir)
    staged_dfs = read_staged(spark, data_dir)
    backfill.backfill(*staged_dfs, target_dir, through_year=pause_after_year)
    backfill.backfill(*staged_dfs, target_dir)
    return backfill.build_backfill_report(spark, target_dir)
