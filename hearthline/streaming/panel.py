"""Streaming versions of the panel build steps, reusing the batch cleaning and aggregation functions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    month,
    year,
)

from hearthline import schemas
from hearthline.analytics.cleaning import clean_series, clean_survey
from hearthline.analytics.panel import (
    PANEL_KEY,
    annual_index,
    merge_sources,
    compute_national_means,
)
from hearthline.operators.selection import stack
from hearthline.session import materialize, run_together
from hearthline.sources.files import utc_now
from hearthline.sources.stored import YearlyTable
from hearthline.streaming.index_log import IndexLog
from hearthline.streaming.runner import RunningStream, StreamOutput


def stream_cleaned_index(index: DataFrame, output: StreamOutput) -> RunningStream:
    """Append each distinct index row exactly once, dropping rows without a value."""
    index_log = output.index_log("index_clean", schemas.INDEX)
    writer = index.select(*schemas.INDEX).writeStream.foreachBatch(
        index_log.add_cleaned
    )
    return RunningStream([output.start(writer, "index_clean")], index_log.read)


def stream_annual_home_values(index: DataFrame, output: StreamOutput) -> RunningStream:
    """Maintain the mean home value, row count and distinct month count per region name and year."""
    index = index.dropna(subset=["region_name", "obs_date"]).select(*schemas.INDEX)
    index_log = output.index_log("checkpoints/annual_index_seen", schemas.INDEX)
    table = output.table(
        "annual_index", dict(_aggregate_annual_values(index).dtypes), PANEL_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            _aggregate_annual_values(
                _get_affected_year_rows(
                    index_log, index_log.add_cleaned(batch_df, batch_id), batch_id
                )
            )
        )

    query = output.start(index.writeStream.foreachBatch(process_batch), "annual_index")
    return RunningStream([query], table.read)


def live_panel(
    series: DataFrame, survey: DataFrame, index: DataFrame, output: StreamOutput
) -> RunningStream:
    """Incrementally update the panel from the survey and index streams and a static series table.

    One query reads both streams, so the panel has a single writer. Either side of a region-year can arrive
    arbitrarily late, so both are stored, and each batch re-merges only the region-years it affects. The panel is
    marked complete once a run has processed all available input, which never happens with a processing-time trigger.
    """
    started_at = utc_now()
    national_means = compute_national_means(clean_series(series))
    survey = survey.dropna(subset=["region_name", "survey_year"]).drop("loaded_at")
    index = index.dropna(subset=["region_name", "obs_date"]).select(*schemas.INDEX)
    index_log = output.index_log("checkpoints/panel_seen", schemas.INDEX)
    survey_table = output.table(
        "panel_survey", schemas.SURVEY, list(schemas.SURVEY_FACTS)
    )
    means_table = output.table(
        "panel_annual_index", dict(annual_index(index).dtypes), PANEL_KEY
    )
    panel_table = output.table("panel", schemas.PANEL, PANEL_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_index = col("obs_date").isNotNull()
        new_index = index_log.add_cleaned(batch_df.filter(is_index), batch_id)
        new_survey = output.keep(clean_survey(batch_df.filter(~is_index)), "panel")
        changed_means = annual_index(
            _get_affected_year_rows(index_log, new_index, batch_id)
        )
        new_rows = stack([new_index.withColumn("year", year("obs_date")), new_survey])
        affected_keys = materialize(new_rows.select(PANEL_KEY).distinct())

        def upsert_and_lookup(table: YearlyTable, changes: DataFrame) -> DataFrame:
            table.upsert(changes)
            return table.lookup(affected_keys)

        upsert_tasks = [
            partial(upsert_and_lookup, survey_table, new_survey),
            partial(upsert_and_lookup, means_table, changed_means),
        ]
        panel_table.upsert(
            merge_sources(national_means, *run_together(output.spark, upsert_tasks))
        )

    query = output.start(
        stack([survey, index]).writeStream.foreachBatch(process_batch), "panel"
    )
    on_complete = (
        None if output.every else partial(panel_table.mark_complete, started_at)
    )
    return RunningStream([query], panel_table.read, on_complete)


def _get_affected_year_rows(
    index_log: IndexLog, new_df: DataFrame, batch_id: int
) -> DataFrame:
    """Union `new_df` with the cleaned rows from earlier batches for the same region names and years."""
    return stack([new_df, index_log.earlier(new_df, batch_id)])


def _aggregate_annual_values(index: DataFrame) -> DataFrame:
    # Count months with a bitmask, since a distinct count would shuffle one row per month.
    month_bit = call_function("shiftleft", lit(1), month("obs_date"))
    return index.groupBy("region_name", year("obs_date").alias("year")).agg(
        avg("zhvi").alias("zhvi"),
        count("*").alias("value_count"),
        bit_count(bit_or(month_bit)).alias("month_count"),
    )
