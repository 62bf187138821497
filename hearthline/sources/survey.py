"""Parser for the household survey: JSON responses containing an array of rows, the first of which is the header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    forall,
    get,
    lit,
    posexplode,
    size,
    when,
)

from hearthline.catalog import MEASURE_CODES, MEASURES, SURVEY_COLUMN_MAPPING
from hearthline.functions.housing import published_rate_columns
from hearthline.functions.parsing import parse_json_strict, whole_number
from hearthline.sources.downloads import (
    successful_response_body,
    find_header_positions,
    get_cell_by_name,
    filter_valid_downloads,
    filter_rejected_downloads,
    with_column_evaluated_once,
    with_reject_reason,
)


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add each response's `records`, `header` (if any) and rejection `reason`.

    A response is valid if all rows have the same length and its header has every measure and no duplicate names.
    """
    parsed = with_column_evaluated_once(
        payloads,
        "records",
        parse_json_strict(successful_response_body(), "array<array<string>>"),
    )
    has_no_null_records = forall("records", lambda record: record.isNotNull())
    parsed = with_column_evaluated_once(
        parsed, "header", when(has_no_null_records, get("records", 0))
    )
    num_columns = size("header")
    is_valid = (
        col("header").isNotNull()
        & (size(array_distinct("header")) == num_columns)
        & (size(array_except(lit(list(MEASURE_CODES)), "header")) == 0)
        & forall("records", lambda record: size(record) == num_columns)
    )
    return with_reject_reason(parsed, is_valid)


def rejects(payloads: DataFrame) -> DataFrame:
    """Return the responses that fail validation."""
    return filter_rejected_downloads(validate_payloads(payloads), "payload_id")


def parse_survey_rows(payloads: DataFrame) -> DataFrame:
    """Parse valid responses into one typed row per data row, keeping the source `fetched_at` and `payload_id`."""
    valid_df = filter_valid_downloads(validate_payloads(payloads)).withColumn(
        "positions", find_header_positions(SURVEY_COLUMN_MAPPING)
    )
    data_rows = valid_df.select(
        "*", posexplode("records").alias("row_number", "cells")
    ).filter(col("row_number") > 0)
    return data_rows.select(
        get_cell_by_name("region_name").alias("region_name"),
        get_cell_by_name("state_fips").alias("state_fips"),
        col("survey_year").alias("year"),
        *[
            whole_number(get_cell_by_name(measure)).alias(measure)
            for measure in MEASURES
        ],
        "fetched_at",
        "payload_id",
    )


def build_survey_table(payloads: DataFrame) -> DataFrame:
    """Combine all survey years and add the two derived rates. Duplicates and suppression markers are kept."""
    return (
        parse_survey_rows(payloads)
        .drop("fetched_at", "payload_id")
        .withColumns(published_rate_columns())
    )
