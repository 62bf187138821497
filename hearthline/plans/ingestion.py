"""Queries that ingest raw downloads into staged tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthline.catalog import NATIONAL_SERIES, SOURCES, START_DATE
from hearthline.jobs import staging, upserts
from hearthline.session import resolve_output_dir, run_together
from hearthline.sources import index, survey
from hearthline.sources.quarantine import quarantine, read_quarantine
from hearthline.sources.tables import read_downloads, read_table


def ingest_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series_ids: Sequence[str] = NATIONAL_SERIES,
    since: date = START_DATE,
) -> DataFrame:
    """Stage the given series (by default, the six national series) as a wide table with one row per date."""
    payloads_df = read_downloads(spark, data_dir, "series")
    return staging.stage_series(
        payloads_df, resolve_output_dir(spark, output_dir), series_ids, since
    ).rows


def ingest_survey(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    survey_years: Sequence[int] | None = None,
) -> DataFrame:
    """Stage the given survey years (by default, all) as one typed table with the two derived rates."""
    payloads_df = read_downloads(spark, data_dir, "survey")
    return staging.stage_survey(
        payloads_df, resolve_output_dir(spark, output_dir), survey_years
    ).rows


def ingest_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = START_DATE,
) -> DataFrame:
    """Unpivot the wide home-value files and stage them as one long table with a row per region and month."""
    return staging.stage_index(
        read_downloads(spark, data_dir, "index"),
        resolve_output_dir(spark, output_dir),
        since,
    ).rows


def acquire_all_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Sequence[str] = SOURCES,
    since: date = START_DATE,
    series_ids: Sequence[str] = NATIONAL_SERIES,
    survey_years: Sequence[int] | None = None,
) -> DataFrame:
    """Stage the given sources (by default, all), continuing if one fails, and report the result for each."""
    read_source = partial(read_downloads, spark, data_dir)
    filters = staging.StagingFilter(since, series_ids, survey_years)
    return staging.acquire(
        spark, read_source, resolve_output_dir(spark, output_dir), sources, filters
    )


def payload_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine all unreadable downloads and list them with their rejection reasons."""
    target_dir = resolve_output_dir(spark, output_dir)
    run_together(
        spark,
        [
            partial(quarantine, read_downloads(spark, data_dir, name), name, target_dir)
            for name in SOURCES
        ],
    )
    return read_quarantine(spark, target_dir).select(
        "source_name", "download_id", "http_status", "reason"
    )


def delivered_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every downloaded survey row with its source response, for lineage tracing."""
    return survey.parse_survey_rows(read_downloads(spark, data_dir, "survey"))


def index_sample(
    spark: SparkSession, data_dir: str, count: int = staging.SAMPLE_ROWS
) -> DataFrame:
    """Preview the first rows of the staged index, ordered by region name and date."""
    return staging.get_first_rows(
        read_table(spark, data_dir, "index_staged"), ["region_name", "obs_date"], count
    )


def index_source_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which download was selected for each index extract, and which extracts have none."""
    return index.summarize_source_selection(read_downloads(spark, data_dir, "index"))


def index_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Upsert downloaded home values into the stored table of current monthly values."""
    staged_df = read_table(spark, data_dir, "index_staged")
    files_df = read_downloads(spark, data_dir, "index")
    return upserts.upsert_index(
        staged_df, files_df, resolve_output_dir(spark, output_dir), label
    )


def survey_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Upsert downloaded survey rows into the stored table, which has one current row per region and year."""
    staged_df = read_table(spark, data_dir, "survey_staged")
    payloads_df = read_downloads(spark, data_dir, "survey")
    return upserts.upsert_survey(
        staged_df, payloads_df, resolve_output_dir(spark, output_dir), label
    )
