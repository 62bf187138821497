"""Streaming jobs over raw download payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window, year
from pyspark.sql.streaming import StreamingQuery

from hearthline.analytics.cleaning import clean_survey
from hearthline.analytics.series import OBSERVATION_KEY
from hearthline.operators.selection import keep_last
from hearthline.sources import series, survey
from hearthline.sources.downloads import HTTP_OK, HTTP_TOO_MANY_REQUESTS
from hearthline.sources.quarantine import quarantine
from hearthline.streaming.runner import RunningStream, StreamOutput

# The series provider's rate limit.
REQUESTS_PER_MINUTE = 120


def stream_latest_observations(
    payloads: DataFrame, output: StreamOutput
) -> RunningStream:
    """Upsert each observation from the latest response that contains it, and quarantine unparseable responses."""
    payloads = _repartition_payloads(payloads)
    latest_df = keep_last(
        series.get_all_observations(payloads),
        OBSERVATION_KEY,
        [*series.FETCH_ORDER, "obs_value"],
    )
    result_df = latest_df.select(
        *OBSERVATION_KEY, "obs_value", "payload_id", year("obs_date").alias("year")
    )
    table = output.table("series_latest", dict(result_df.dtypes), OBSERVATION_KEY)
    query = output.on_changes(
        result_df, "series_latest", lambda changes, _: table.upsert(changes)
    )
    return RunningStream(
        [query, _start_quarantine_query(payloads, "series", output)],
        lambda: table.read().drop("year"),
    )


def stream_cleaned_survey(payloads: DataFrame, output: StreamOutput) -> RunningStream:
    """Append cleaned, deduplicated survey rows, and quarantine unparseable responses."""
    payloads = _repartition_payloads(payloads)
    cleaned_stream = output.append(
        clean_survey(survey.parse_survey_rows(payloads)), "survey_clean"
    )
    return RunningStream(
        [*cleaned_stream.queries, _start_quarantine_query(payloads, "survey", output)],
        cleaned_stream.read,
    )


def fetch_rate(
    payloads: DataFrame, output: StreamOutput, limit: int = REQUESTS_PER_MINUTE
) -> RunningStream:
    """Count total, failed and throttled requests per one-minute tumbling window, and flag windows over `limit`."""
    status = col("http_status")
    minute_counts = payloads.groupBy(
        window("fetched_at", "1 minute")["start"].alias("minute_start")
    ).agg(
        count("*").alias("requests"),
        count_if(~status.eqNullSafe(HTTP_OK)).alias("failures"),
        count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
    )
    result_df = minute_counts.withColumns(
        {"over_limit": col("requests") > limit, "year": year("minute_start")}
    )
    table = output.table("fetch_rate", dict(result_df.dtypes), ["minute_start"])
    query = output.on_changes(
        result_df, "fetch_rate", lambda changes, _: table.upsert(changes)
    )
    return RunningStream([query], lambda: table.read().drop("year"))


def _repartition_payloads(payloads: DataFrame) -> DataFrame:
    """Repartition for parallel parsing. A micro-batch is often a single file, which one task would otherwise parse."""
    return payloads.repartition(
        payloads.sparkSession.sparkContext.defaultParallelism, "payload_id"
    )


def _start_quarantine_query(
    payloads: DataFrame, source: str, output: StreamOutput
) -> StreamingQuery:
    writer = payloads.writeStream.foreachBatch(
        lambda batch_df, _: quarantine(batch_df, source, output.folder)
    )
    return output.start(writer, f"{source}_rejects")
