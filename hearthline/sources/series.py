"""Parser for economic series: JSON responses of the form {"observations": [{"date": ..., "value": ...}, ...]}."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, inline

from hearthline.catalog import START_DATE
from hearthline.functions.parsing import iso_date, parse_json_strict, number
from hearthline.operators.selection import keep_last
from hearthline.sources.downloads import (
    successful_response_body,
    filter_valid_downloads,
    filter_rejected_downloads,
    with_column_evaluated_once,
    with_reject_reason,
)

_RESPONSE_SCHEMA = "struct<observations: array<struct<date: string, value: string>>>"

# Sort columns that order responses from oldest to newest.
FETCH_ORDER = ("fetched_at", "payload_id")


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add each response's `observations` and rejection `reason`. A single invalid date rejects the whole response."""
    parsed = with_column_evaluated_once(
        payloads,
        "response",
        parse_json_strict(successful_response_body(), _RESPONSE_SCHEMA),
    )
    observations = col("response.observations")
    all_dates_valid = observations.isNull() | forall(
        observations, lambda obs: iso_date(obs["date"]).isNotNull()
    )
    return with_reject_reason(
        parsed, col("response").isNotNull() & all_dates_valid
    ).withColumn("observations", observations)


def rejects(payloads: DataFrame) -> DataFrame:
    """Return the responses that fail validation."""
    return filter_rejected_downloads(validate_payloads(payloads), "payload_id")


def parse_valid_responses(payloads: DataFrame) -> DataFrame:
    """Return the valid responses, each with its parsed array of observations."""
    return filter_valid_downloads(validate_payloads(payloads)).select(
        "series_id", *FETCH_ORDER, "observations"
    )


def get_latest_responses(
    payloads: DataFrame, series_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest valid response for each series, optionally filtered to `series_ids`."""
    if series_ids is not None:
        payloads = payloads.filter(col("series_id").isin(*series_ids))
    return keep_last(parse_valid_responses(payloads), ["series_id"], FETCH_ORDER)


def explode_observations(parsed: DataFrame, since: date | None = None) -> DataFrame:
    """Explode parsed responses into one typed row per observation. Non-numeric values are kept as null."""
    observations = parsed.select(
        "series_id", *FETCH_ORDER, inline("observations")
    ).select(
        "series_id",
        *FETCH_ORDER,
        col("date").try_cast("date").alias("obs_date"),
        number(col("value")).alias("obs_value"),
    )
    return (
        observations if since is None else observations.filter(col("obs_date") >= since)
    )


def get_all_observations(payloads: DataFrame) -> DataFrame:
    """Return all observations from all valid responses, including duplicates."""
    return explode_observations(parse_valid_responses(payloads))


def get_current_observations(
    payloads: DataFrame, since: date = START_DATE
) -> DataFrame:
    """Return the observations from each series' latest valid response, keeping the maximum value per date."""
    observations = explode_observations(get_latest_responses(payloads), since)
    return observations.groupBy("series_id", "obs_date").agg(
        F.max("obs_value").alias("obs_value")
    )
