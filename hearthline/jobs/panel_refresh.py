"""Incrementally refresh a stored panel by recomputing only the regions and years affected by new rows."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, bool_and, bool_or, col, when, year

from hearthline import schemas
from hearthline.analytics.cleaning import (
    clean_series,
    filter_valid_index_rows,
    filter_valid_survey_rows,
)
from hearthline.analytics.panel import (
    PANEL_KEY,
    build_panel,
    merge_sources,
    compute_national_means,
)
from hearthline.functions.dates import timestamp_ntz_literal, within_years
from hearthline.functions.housing import published_rate_columns
from hearthline.jobs.panel_build import get_panel_table
from hearthline.operators.joins import skew_join
from hearthline.operators.selection import stack
from hearthline.operators.timeseries import collect_distinct_years
from hearthline.session import materialize
from hearthline.sources.stored import YearlyTable

# Extra panel columns: the last increment that changed a row, and the change type. A full build leaves both null.
_CHANGE_TRACKING_COLUMNS = {"changed_since": "timestamp_ntz", "change": "string"}


def store_panel_before(
    series: DataFrame,
    survey: DataFrame,
    index: DataFrame,
    output_dir: str,
    moment: datetime,
) -> None:
    """Overwrite the stored panel with one built from the survey and index rows loaded before `moment`."""
    is_before_cutoff = col("loaded_at") < timestamp_ntz_literal(moment)
    panel = build_panel(
        series, survey.filter(is_before_cutoff), index.filter(is_before_cutoff)
    )
    replace(
        get_panel_table(index.sparkSession, output_dir), schema=dict(panel.dtypes)
    ).overwrite(panel)


def apply_increment(
    series: DataFrame,
    survey: DataFrame,
    index: DataFrame,
    output_dir: str,
    since: datetime,
) -> DataFrame:
    """Apply the staged rows loaded at or after `since`, and return the stored panel with each row's `outcome`.

    A (region, year) key is 'inserted' if it had no panel row before, 'updated' if the increment adds a cleaned row
    to it, and 'unchanged' otherwise; duplicates do not count as new rows. Changed keys are recomputed from all their
    source rows rather than adjusted in place, so applying an increment is idempotent. The series have no load
    timestamp, so revising them requires a full build.
    """
    survey = filter_valid_survey_rows(survey)
    index = filter_valid_index_rows(index).filter(
        within_years("obs_date", collect_distinct_years(survey))
    )
    index = index.withColumn("year", year("obs_date"))
    is_new = col("loaded_at") >= timestamp_ntz_literal(since)
    affected_keys_df = materialize(
        stack(df.filter(is_new).select(PANEL_KEY) for df in (survey, index)).distinct()
    )
    index = index.filter(
        within_years("obs_date", collect_distinct_years(affected_keys_df))
    )

    def deduplicate_affected(df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Deduplicate the rows of the affected keys. A row is new only if all of its duplicates are new."""
        affected_df = skew_join(df, affected_keys_df, PANEL_KEY, "left_semi")
        return affected_df.groupBy(*columns).agg(bool_and(is_new).alias("is_new"))

    def build_change_flags(source: str) -> list[Column]:
        return [
            bool_or("is_new").alias(f"{source}_grew"),
            bool_and("is_new").alias(f"{source}_began"),
        ]

    survey_df = deduplicate_affected(survey, schemas.SURVEY_FACTS)
    index_df = deduplicate_affected(index, [*schemas.INDEX, "year"])
    region_years_df = index_df.groupBy(PANEL_KEY).agg(
        avg("zhvi").alias("zhvi"), *build_change_flags("index")
    )
    region_years_df = region_years_df.join(
        survey_df.groupBy(PANEL_KEY).agg(*build_change_flags("survey")), PANEL_KEY
    )
    changed_df = region_years_df.filter(col("index_grew") | col("survey_grew")).select(
        *PANEL_KEY,
        "zhvi",
        timestamp_ntz_literal(since).alias("changed_since"),
        when(col("index_began") | col("survey_began"), "inserted")
        .otherwise("updated")
        .alias("change"),
    )
    updates_df = merge_sources(
        compute_national_means(clean_series(series)),
        survey_df.withColumns(published_rate_columns()),
        changed_df,
    )

    table = _get_tracked_table(index.sparkSession, output_dir)
    table.upsert(updates_df)
    outcome = when(
        col("changed_since") == timestamp_ntz_literal(since), col("change")
    ).otherwise("unchanged")
    return table.read().select(*schemas.PANEL, outcome.alias("outcome"))


def _get_tracked_table(spark: SparkSession, output_dir: str) -> YearlyTable:
    """Return the panel table with the change-tracking columns added to its schema."""
    table = get_panel_table(spark, output_dir)
    return replace(table, schema={**table.schema, **_CHANGE_TRACKING_COLUMNS})
