"""Shared helpers for validating and parsing raw downloads, each of which has an HTTP status and a response body."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    struct,
    when,
)

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429


class SourceUnavailableError(RuntimeError):
    """Raised when there are no usable downloads to stage a source from."""


def successful_response_body() -> Column:
    """Return the response body if the status is HTTP 200, otherwise null."""
    return when(col("http_status") == HTTP_OK, col("body"))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    With `withColumn`, predicate pushdown inlines the expression into every filter that references the column.
    Wrapping it in a generator prevents this.
    """
    return df.select("*", explode(array(expr)).alias(name))


def with_reject_reason(downloads: DataFrame, is_valid: Column) -> DataFrame:
    """Add a `reason` column with each download's rejection reason, or null if it is valid."""
    status = col("http_status")
    reason = (
        when(status.isNull(), "no_response")
        .when(status != HTTP_OK, "http_error")
        .when(col("body").isNull() | (col("body") == ""), "empty_body")
        .when(~coalesce(is_valid, lit(False)), "bad_content")
    )
    return downloads.withColumn("reason", reason)


def filter_valid_downloads(validated_df: DataFrame) -> DataFrame:
    """Return the downloads that passed validation."""
    return validated_df.filter(col("reason").isNull()).drop("reason")


def filter_rejected_downloads(validated_df: DataFrame, id_column: str) -> DataFrame:
    """Return the downloads that failed validation, with the rejection reason and raw body."""
    rejected_df = validated_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        col(id_column).alias("download_id"),
        "fetched_at",
        "http_status",
        "reason",
        "body",
    )


def find_header_positions(mapping: dict[str, str]) -> Column:
    """Return a `positions` struct with the zero-based index of each mapped column in `header`, or -1 if missing."""
    positions = [
        (array_position("header", name) - 1).cast("int").alias(column)
        for name, column in mapping.items()
    ]
    return struct(positions).alias("positions")


def get_cell_by_name(column: str) -> Column:
    """Return the element of `cells` at the index from `find_header_positions`; null if the header or row lacks it."""
    return get("cells", col("positions")[column])
