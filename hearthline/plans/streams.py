"""Streaming job entry points. Rerunning a job with the same `output_dir` resumes from its checkpoint.

Each job processes the available data and stops, unless `every` sets a trigger interval such as '10 minutes'.
A backlog is processed in micro-batches of at most `batch_bytes` of files, each committed before the next starts.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthline.session import resolve_output_dir
from hearthline.sources.tables import BATCH_BYTES, read_table, stream_table
from hearthline.streaming import alerts, downloads, monthly_close, panel
from hearthline.streaming.runner import StreamOutput


def stream_clean_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Clean and deduplicate incoming home-value rows, appending each distinct row exactly once."""
    index = stream_table(spark, data_dir, "index_staged", batch_bytes)
    return panel.stream_cleaned_index(
        index, _create_stream_output(spark, output_dir, every)
    ).finish()


def stream_annual_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each region's annual mean home value."""
    index = stream_table(spark, data_dir, "index_staged", batch_bytes)
    return panel.stream_annual_home_values(
        index, _create_stream_output(spark, output_dir, every)
    ).finish()


def stream_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update the panel from independent survey and index streams."""
    series = read_table(spark, data_dir, "series_staged")
    survey = stream_table(spark, data_dir, "survey_staged", batch_bytes)
    index = stream_table(spark, data_dir, "index_staged", batch_bytes)
    return panel.live_panel(
        series, survey, index, _create_stream_output(spark, output_dir, every)
    ).finish()


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit one alert each time a region's home values fall 10% below their previous peak."""
    index = stream_table(spark, data_dir, "index_staged", batch_bytes)
    return alerts.stream_drawdown_alerts(
        index, _create_stream_output(spark, output_dir, every)
    ).finish()


def stream_monthly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Publish each state's monthly mean home value from on-time rows, and store late-arriving rows separately."""
    index = stream_table(spark, data_dir, "index_staged", batch_bytes)
    return monthly_close.monthly_close(
        index, _create_stream_output(spark, output_dir, every)
    ).finish()


def stream_series_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the latest published value of each series observation, even if responses arrive out of order."""
    payloads = stream_table(spark, data_dir, "series_payloads", batch_bytes)
    return downloads.stream_latest_observations(
        payloads, _create_stream_output(spark, output_dir, every)
    ).finish()


def stream_survey_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Parse and clean incoming survey responses, and quarantine the invalid ones."""
    payloads = stream_table(spark, data_dir, "survey_payloads", batch_bytes)
    return downloads.stream_cleaned_survey(
        payloads, _create_stream_output(spark, output_dir, every)
    ).finish()


def stream_fetch_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Monitor series downloads per minute for failures and violations of the provider's rate limit."""
    payloads = stream_table(spark, data_dir, "series_payloads", batch_bytes)
    return downloads.fetch_rate(
        payloads, _create_stream_output(spark, output_dir, every)
    ).finish()


def _create_stream_output(
    spark: SparkSession, output_dir: str | None, every: str | None
) -> StreamOutput:
    return StreamOutput(spark, resolve_output_dir(spark, output_dir), every)
