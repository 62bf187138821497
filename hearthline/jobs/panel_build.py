"""Build the panel, store it as `panel.parquet` with an export in `panel.csv`, and check it."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from hearthline import schemas
from hearthline.analytics.panel import PANEL_KEY, build_panel
from hearthline.analytics.quality import panel_report
from hearthline.catalog import SOURCES
from hearthline.jobs.staging import stage_and_quarantine
from hearthline.session import materialize, run_together
from hearthline.sources.csv_files import write_csv
from hearthline.sources.files import Marker, utc_now
from hearthline.sources.staged_csv import read_staged_csv, staged_csv_path
from hearthline.sources.stored import YearlyTable, overwrite_table
from hearthline.sources.tables import read_staged, staged_tables_modified_since


class UnusablePanelError(RuntimeError):
    """Raised when a stored panel is missing, incomplete, or older than the staged tables."""


def get_panel_table(spark: SparkSession, output_dir: str) -> YearlyTable:
    """Return the panel table in `output_dir`, with any additional series columns it was built with."""
    table = YearlyTable(spark, f"{output_dir}/panel.parquet", schemas.PANEL, PANEL_KEY)
    series_schema = {
        name: dtype for name, dtype in table.stored_types().items() if dtype == "double"
    }
    return replace(table, schema={**schemas.PANEL, **series_schema})


def write_panel(
    spark: SparkSession,
    read_sources: Callable[[], Sequence[DataFrame]],
    output_dir: str,
    from_text: bool = False,
) -> DataFrame:
    """Overwrite the stored panel from the staged series, survey and index, mark it complete, and return it."""
    started_at = utc_now()
    panel = build_panel(*read_sources(), from_text=from_text)
    table = YearlyTable(
        spark, f"{output_dir}/panel.parquet", dict(panel.dtypes), PANEL_KEY
    )
    table.overwrite(panel)
    table.mark_complete(started_at)
    return table.read()


def load_panel(
    spark: SparkSession,
    data_dir: str,
    panel_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Read the panel from `panel_dir` if given, or build it from the staged tables in `data_dir`; filter to any `years`.

    Raises `UnusablePanelError` unless the job that wrote the stored panel has finished, and started after the last
    change to any staged table in `data_dir`.
    """
    if panel_dir is None:
        return build_panel(*read_staged(spark, data_dir), years)
    table = get_panel_table(spark, panel_dir)
    if (as_of := table.complete_as_of()) is None:
        raise UnusablePanelError(
            f"{panel_dir} holds no finished panel; build it, or resume the job that was stopped"
        )
    if staged_tables_modified_since(spark, data_dir, as_of):
        raise UnusablePanelError(
            f"rows were staged in {data_dir} after the panel in {panel_dir} was made; refresh it"
        )
    return (
        table.read()
        if years is None
        else table.read().filter(col("year").isin(list(years)))
    )


def build_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    splittable: bool = False,
    date_format: str | None = None,
    just_staged: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Clean and join the three staged CSV tables in `input_dir`, overwrite both outputs, and return the stored panel.

    Series beyond the six national ones become additional columns. A missing column fails the job before anything is
    written. Set `splittable` for large single files with no multiline fields; tables staged by this library are
    already split across many files. Dates are yyyy-MM-dd unless `date_format` specifies another Spark pattern.

    `just_staged` maps a source to the materialized DataFrame its table was written from, to avoid reparsing the CSV.
    """
    just_staged = just_staged or {}

    def read_source(source: str) -> DataFrame:
        staged_df = read_staged_csv(
            spark, staged_csv_path(input_dir, source), source, splittable, date_format
        )
        return (
            _substitute_source_rows(staged_df, just_staged[source])
            if source in just_staged
            else staged_df
        )

    def read_sources() -> list[DataFrame]:
        series, survey, index = run_together(
            spark, [partial(read_source, source) for source in SOURCES]
        )
        # Materialize the survey because the panel build reads it twice: first for its years, then for its rows.
        return [
            series,
            survey if "survey" in just_staged else materialize(survey),
            index,
        ]

    panel = write_panel(
        spark, read_sources, output_dir, from_text="index" not in just_staged
    )
    write_csv(panel, f"{output_dir}/panel.csv")
    return panel


def build_from_downloads(
    spark: SparkSession, downloads: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Stage every source, quarantine unreadable downloads, and build the panel.

    Each completed step records a fingerprint of its downloads in `progress/`. A later run skips the step if the
    fingerprint matches, and reruns it if it was interrupted or new downloads have landed. The panel build reads
    skipped sources from their staged tables and reuses the already parsed rows for the others.
    """
    just_staged = {}

    def stage_if_needed(source: str) -> str:
        def run_staging() -> None:
            just_staged[source] = stage_and_quarantine(
                source, downloads[source], output_dir
            ).rows

        fingerprint = _fingerprint_downloads(downloads[source])
        Marker(spark, f"{output_dir}/progress/{source}").run_once(
            run_staging, fingerprint
        )
        return fingerprint

    fingerprints = run_together(
        spark, [partial(stage_if_needed, source) for source in SOURCES]
    )
    run_build = partial(
        build_from_csv, spark, output_dir, output_dir, just_staged=just_staged
    )
    Marker(spark, f"{output_dir}/progress/panel").run_once(
        run_build, " ".join(fingerprints)
    )
    return get_panel_table(spark, output_dir).read()


def check_stored_panel(spark: SparkSession, output_dir: str) -> DataFrame:
    """Run quality checks on the stored panel using its actual file schema, and write the report alongside it."""
    table = get_panel_table(spark, output_dir)
    panel = replace(table, schema=table.stored_types() or table.schema).read()
    return overwrite_table(panel_report(panel), f"{output_dir}/panel_quality.parquet")


def _substitute_source_rows(staged_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the `rows` that `staged_df` was written from, cast to the schema of `staged_df`.

    Spark has no reliable size estimate for materialized rows. The staged table stays in the query plan without being
    scanned, so that `spread` can still size shuffles from its files.
    """
    return staged_df.limit(0).unionByName(
        rows.select([col(name).cast(dtype) for name, dtype in staged_df.dtypes])
    )


def _fingerprint_downloads(downloads: DataFrame) -> str:
    """Fingerprint a set of downloads without reading their bodies, which are immutable once landed."""
    count, digest = downloads.agg(
        F.count("*"), bit_xor(xxhash64(*downloads.drop("body").columns))
    ).first()
    return f"{count}:{digest}"
