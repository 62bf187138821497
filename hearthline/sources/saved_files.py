"""Load responses saved as plain files into the download table schemas that the parsers expect.

The file name encodes the request parameters. Any suffix after the parts shown, such as a date, is ignored:

    series/MSPUS.json     a series id
    survey/2020.json      a survey year
    index/states.1.csv    an extract and, optionally, the preference rank of its URL
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    get,
    lit,
    raise_error,
    split,
    xxhash64,
)

from hearthline.sources.downloads import HTTP_OK


def read_saved_files(spark: SparkSession, directory: str, source: str) -> DataFrame:
    """Read each 'series', 'survey' or 'index' file as one download, with its modification time as `fetched_at`."""
    name_parts = split("_metadata.file_name", r"\.")
    modified_at = col("_metadata.file_modification_time")
    return spark.read.text(directory, wholetext=True).select(
        xxhash64("_metadata.file_name", modified_at).alias(
            "file_id" if source == "index" else "payload_id"
        ),
        *_build_request_columns(source, get(name_parts, 0), get(name_parts, 1)),
        convert_timezone(None, lit("UTC"), modified_at.cast("timestamp_ntz")).alias(
            "fetched_at"
        ),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("body"),
    )


def _build_request_columns(source: str, stem: Column, suffix: Column) -> list[Column]:
    if source == "series":
        return [stem.alias("series_id")]
    if source == "survey":
        invalid_year_error = raise_error(
            concat(lit("a survey file must be named after its year, not "), stem)
        )
        return [coalesce(stem.try_cast("int"), invalid_year_error).alias("survey_year")]
    return [
        xxhash64(stem).alias("extract_id"),
        coalesce(suffix.try_cast("int"), lit(1)).alias("preference"),
    ]
