"""Stage each source's landed downloads as a CSV table, along with a sample and a report.

For example, the 'index' source writes `index_staged.csv`, `index_sample.csv` and `index_report.json`.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, struct

from hearthline.analytics.series import pivot_series
from hearthline.catalog import NATIONAL_SERIES, SOURCES, START_DATE
from hearthline.session import materialize, run_together, create_small_table
from hearthline.sources import index, series, survey
from hearthline.sources.csv_files import write_csv
from hearthline.sources.downloads import SourceUnavailableError
from hearthline.sources.files import Marker
from hearthline.sources.quarantine import quarantine
from hearthline.sources.staged_csv import staged_csv_path
from hearthline.sources.stored import overwrite_table
from hearthline.sources.wide_csv import read_first_available

log = logging.getLogger(__name__)

SAMPLE_ROWS = 100

_ACQUISITION_REPORT_SCHEMA = {
    "source_name": "string",
    "status": "string",
    "row_count": "bigint",
    "region_count": "bigint",
    "year_count": "bigint",
    "first_date": "date",
    "last_date": "date",
}


@dataclass(frozen=True)
class StagingReport:
    """Summary statistics for a staged source. Fields that do not apply to the source are None."""

    row_count: int = 0
    region_count: int | None = None
    first_date: date | None = None
    last_date: date | None = None
    rows_per_year: dict[int, int] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedSource:
    """The staged rows and staging report for a source."""

    rows: DataFrame
    report: StagingReport


@dataclass(frozen=True)
class StagingFilter:
    """Filters applied when staging: the series and index start date, series IDs, and survey years (None for all)."""

    since: date = START_DATE
    series_ids: Sequence[str] = NATIONAL_SERIES
    survey_years: Sequence[int] | None = None


def get_first_rows(
    rows: DataFrame, order: Sequence[str], count: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first `count` rows by `order`, nulls last. Other columns break ties to keep the sample deterministic."""
    sort_columns = [*order, *[name for name in rows.columns if name not in order]]
    return rows.orderBy([asc_nulls_last(name) for name in sort_columns]).limit(count)


def stage_series(
    payloads: DataFrame,
    output_dir: str,
    series_ids: Sequence[str] = NATIONAL_SERIES,
    since: date = START_DATE,
) -> StagedSource:
    """Stage each series' latest readable response as one column. Fail before writing if any series has none."""
    latest_df = materialize(series.get_latest_responses(payloads, series_ids))
    missing_ids = set(series_ids) - {
        row.series_id for row in latest_df.select("series_id").collect()
    }
    if missing_ids:
        raise SourceUnavailableError(
            f"no readable response for the series {', '.join(sorted(missing_ids))}"
        )
    rows = materialize(
        pivot_series(series.explode_observations(latest_df, since), series_ids)
    )
    return _write_staged_source(rows, "series", output_dir, ["obs_date"])


def stage_survey(
    payloads: DataFrame, output_dir: str, years: Sequence[int] | None = None
) -> StagedSource:
    """Stage the readable survey responses and quarantine the unreadable ones, optionally limited to `years`."""
    if years is not None:
        payloads = payloads.filter(col("survey_year").isin(list(years)))
    # Materialize before writing so that a failure to read the downloads leaves the existing output intact.
    rows = materialize(survey.build_survey_table(payloads))
    write_staged = partial(
        _write_staged_source,
        rows,
        "survey",
        output_dir,
        ["year", "state_fips"],
        sort_all=False,
    )
    staged, _ = run_together(
        payloads.sparkSession,
        [write_staged, partial(quarantine, payloads, "survey", output_dir)],
    )
    return staged


def stage_index(
    files: DataFrame, output_dir: str, since: date = START_DATE
) -> StagedSource:
    """Stage each extract's first readable file in long form, and keep the chosen files in `index_raw.parquet`.

    If no file at all is readable, nothing is written.
    """
    if index.filter_valid_files(files).isEmpty():
        raise SourceUnavailableError("no readable index file")
    selected_files = overwrite_table(
        index.select_preferred_files(files), f"{output_dir}/index_raw.parquet"
    )
    return _stage_long_index(index.unpivot_files(selected_files, since), output_dir)


def stage_wide_index(
    spark: SparkSession, paths: Sequence[str], output_dir: str, since: date = START_DATE
) -> StagedSource:
    """Stage the index from the first readable wide-format CSV file in `paths`. Files may be of any size."""
    return _stage_long_index(read_first_available(spark, paths, since), output_dir)


def stage_source(
    source: str,
    downloads: DataFrame,
    output_dir: str,
    chosen: StagingFilter = StagingFilter(),
) -> StagedSource:
    """Stage the 'series', 'survey' or 'index' source, applying the `chosen` filter."""
    staging_functions = {
        "series": partial(
            stage_series, series_ids=chosen.series_ids, since=chosen.since
        ),
        "survey": partial(stage_survey, years=chosen.survey_years),
        "index": partial(stage_index, since=chosen.since),
    }
    return staging_functions[source](downloads, output_dir)


def stage_and_quarantine(
    source: str, downloads: DataFrame, output_dir: str
) -> StagedSource:
    """Stage a source and quarantine its unreadable downloads, even those with a readable fallback."""
    tasks = [partial(stage_source, source, downloads, output_dir)]
    # `stage_survey` already quarantines its unreadable responses, since survey responses have no fallbacks.
    if source != "survey":
        tasks.append(partial(quarantine, downloads, source, output_dir))
    return run_together(downloads.sparkSession, tasks)[0]


def acquire(
    spark: SparkSession,
    downloads_of: Callable[[str], DataFrame],
    output_dir: str,
    sources: Sequence[str] = SOURCES,
    chosen: StagingFilter = StagingFilter(),
) -> DataFrame:
    """Stage the given sources concurrently, and return one summary row per source.

    A source that fails is logged and reported as 'failed'. It does not stop the others.
    """
    unknown_sources = [source for source in sources if source not in SOURCES]
    if unknown_sources:
        raise ValueError(
            f"unknown source {unknown_sources[0]!r}; choose from {', '.join(SOURCES)}"
        )

    def try_stage(source: str) -> tuple:
        try:
            report = stage_source(
                source, downloads_of(source), output_dir, chosen
            ).report
        except Exception:
            log.exception("could not stage the %s", source)
            return source, "failed", None, None, None, None, None
        counts = report.row_count, report.region_count, len(report.rows_per_year)
        return source, "ok", *counts, report.first_date, report.last_date

    tasks = [partial(try_stage, source) for source in dict.fromkeys(sources)]
    return create_small_table(
        spark, run_together(spark, tasks), _ACQUISITION_REPORT_SCHEMA
    )


def _stage_long_index(rows: DataFrame, output_dir: str) -> StagedSource:
    # Sorting by `region_id` too lets Spark split a name shared by many regions across partitions, avoiding skew.
    return _write_staged_source(
        materialize(rows), "index", output_dir, ["region_name", "obs_date", "region_id"]
    )


def _write_staged_source(
    staged: DataFrame,
    source: str,
    output_dir: str,
    order: Sequence[str],
    sort_all: bool = True,
) -> StagedSource:
    """Write the table and its sample while computing its report. `staged` must already be parsed and materialized."""
    spark = staged.sparkSession
    output_df = (
        staged.orderBy([asc_nulls_last(name) for name in order]) if sort_all else staged
    )
    write_table = partial(write_csv, output_df, staged_csv_path(output_dir, source))
    write_sample = partial(
        write_csv, get_first_rows(staged, order), f"{output_dir}/{source}_sample.csv"
    )
    _, _, report = run_together(
        spark, [write_table, write_sample, partial(_report, staged)]
    )
    report_json = json.dumps(asdict(report), default=str)
    Marker(spark, f"{output_dir}/{source}_report.json").write(report_json)
    log.info("staged the %s: %s", source, report_json)
    return StagedSource(staged, report)


def _report(staged: DataFrame) -> StagingReport:
    has_regions = "region_name" in staged.columns
    has_dates = "obs_date" in staged.columns
    agg_exprs = [F.count("*").alias("row_count")]
    if has_regions:
        agg_exprs.append(count_distinct("region_name").alias("region_count"))
    if has_dates:
        staged = staged.withColumn("year", F.year("obs_date"))
        agg_exprs += [
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        ]
    # Staged rows never have a null year, so the rollup row with a null year is the grand total.
    stats_by_year = dict(staged.rollup("year").agg(struct(agg_exprs)).collect())
    if not stats_by_year:
        return StagingReport(region_count=0 if has_regions else None)
    total = stats_by_year.pop(None)
    return StagingReport(
        **total.asDict(),
        rows_per_year={
            year: stats_by_year[year].row_count for year in sorted(stats_by_year)
        },
    )
