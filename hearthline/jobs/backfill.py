"""Backfill the stored panel year by year, resuming with the missing years after an interruption."""

import logging
from datetime import MAXYEAR, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, count_distinct

from hearthline.analytics.cleaning import normalize_year_column
from hearthline.analytics.panel import build_panel
from hearthline.jobs.panel_build import get_panel_table
from hearthline.operators.timeseries import collect_distinct_years
from hearthline.session import materialize, create_small_table
from hearthline.sources.files import Marker, list_file_names, utc_now

log = logging.getLogger(__name__)


def backfill(
    series: DataFrame,
    survey: DataFrame,
    index: DataFrame,
    output_dir: str,
    through_year: int = MAXYEAR,
) -> list[int]:
    """Write the incomplete survey years up to `through_year` in ascending order, and return the years written.

    The sources are read once for all missing years. A year is marked complete only after it is written, and each
    write overwrites that year, so an interrupted year is retried without creating duplicates. Once no years are
    missing, the panel is marked complete as of the first run's start, since later runs skip completed years.
    """
    spark, started_at = index.sparkSession, utc_now()
    completed_years = get_completed_years(spark, output_dir)
    run_number = max(completed_years.values(), default=0) + 1
    missing_years = [
        year
        for year in collect_distinct_years(normalize_year_column(survey))
        if year not in completed_years
    ]
    years_to_write = [year for year in missing_years if year <= through_year]
    table = get_panel_table(spark, output_dir)
    start_marker = Marker(spark, f"{output_dir}/completed_years/started")
    if not completed_years or not start_marker.read():
        start_marker.write(started_at.isoformat())
    if years_to_write:
        panel = materialize(build_panel(series, survey, index, years_to_write))
        for year in years_to_write:
            table.overwrite_years(panel.filter(col("year") == year))
            _get_completion_marker(spark, output_dir, year).write(str(run_number))
            log.info("run %d stored the year %d", run_number, year)
    if years_to_write == missing_years and not table.complete_as_of():
        table.mark_complete(datetime.fromisoformat(start_marker.read()))
    return years_to_write


def get_completed_years(spark: SparkSession, output_dir: str) -> dict[int, int]:
    """Return a mapping from each completed year to the number of the run that wrote it."""
    years = [
        int(name)
        for name in list_file_names(spark, f"{output_dir}/completed_years/[0-9]*")
    ]
    runs_by_year = {
        year: _get_completion_marker(spark, output_dir, year).read() for year in years
    }
    return {
        year: int(run_number) for year, run_number in runs_by_year.items() if run_number
    }


def build_backfill_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return summary statistics for each completed year of the stored panel, with the run that wrote it."""
    runs_df = create_small_table(
        spark,
        get_completed_years(spark, output_dir).items(),
        {"year": "int", "written_in_run": "int"},
    )
    panel = get_panel_table(spark, output_dir).read()
    yearly_stats_df = panel.groupBy("year").agg(
        count("*").alias("row_count"),
        count_distinct("region_name").alias("region_count"),
        avg("zhvi").alias("mean_zhvi"),
        avg("price_to_income_ratio").alias("mean_ratio"),
    )
    return yearly_stats_df.join(broadcast(runs_df), "year")


def _get_completion_marker(spark: SparkSession, output_dir: str, year: int) -> Marker:
    return Marker(spark, f"{output_dir}/completed_years/{year}")
