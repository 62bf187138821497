"""Reader for staged CSV tables written by this library or by external tools."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, try_to_date

from hearthline import schemas
from hearthline.catalog import (
    INDEX_COLUMN_MAPPING,
    NATIONAL_SERIES,
    SURVEY_COLUMN_MAPPING,
)
from hearthline.sources.csv_files import read_csv_text, cast_to_schema

_SCHEMAS = {
    "series": schemas.INPUT_TABLES["series_staged"],
    "survey": schemas.SURVEY_FACTS,
    "index": schemas.INDEX,
}

# Accepted aliases for the canonical column names, such as those used by providers and state-level tables.
_COLUMN_ALIASES = {
    "series": {
        "date": "obs_date",
        **{series_id: series_id.lower() for series_id in NATIONAL_SERIES},
    },
    "survey": {
        "survey_year": "year",
        "state_name": "region_name",
        **SURVEY_COLUMN_MAPPING,
    },
    "index": {"date": "obs_date", **INDEX_COLUMN_MAPPING},
}

_SERIES_ID_PATTERN = re.compile(r"[A-Za-z0-9]\w*")


def staged_csv_path(directory: str, source: str) -> str:
    """Return the path of a source's staged CSV, which the panel build reads."""
    return f"{directory}/{source}_staged.csv"


def read_staged_csv(
    spark: SparkSession,
    path: str,
    source: str,
    splittable: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Read the columns required to clean 'series', 'survey' or 'index', matched by header name in any order.

    A missing column fails fast, before any job writes output. Extra columns are ignored, except that for 'series' any
    column named like a series id is kept as an extra series. Dates use yyyy-MM-dd or the Spark pattern `date_format`.
    """
    raw_df = read_csv_text(spark, path, splittable)
    if source == "index" and "RegionName" in raw_df.columns:
        # In the provider's own files, all region attributes except the name are optional.
        missing = [name for name in INDEX_COLUMN_MAPPING if name not in raw_df.columns]
        raw_df = raw_df.withColumns(dict.fromkeys(missing, lit(None).cast("string")))
    renames = {
        alias: name
        for alias, name in _COLUMN_ALIASES[source].items()
        if name not in raw_df.columns
    }
    raw_df = raw_df.toDF(*[renames.get(name, name) for name in raw_df.columns])
    schemas.require_columns(raw_df, _SCHEMAS[source], path)
    if date_format and "obs_date" in _SCHEMAS[source]:
        # Dates that do not match the pattern are left unchanged for the usual date validation to reject.
        normalized_date = try_to_date("obs_date", date_format).cast("string")
        raw_df = raw_df.withColumn("obs_date", coalesce(normalized_date, "obs_date"))
    extra_columns = (
        _find_extra_series_columns(raw_df.columns) if source == "series" else []
    )
    return cast_to_schema(
        raw_df, {**_SCHEMAS[source], **dict.fromkeys(extra_columns, "string")}
    )


def _find_extra_series_columns(header: list[str]) -> list[str]:
    """Return lowercased series ids, excluding panel, date and load-time columns and placeholders for blank names."""
    reserved = {*schemas.PANEL, "obs_date", "date", "loaded_at"}
    return [
        name.lower()
        for name in header
        if _SERIES_ID_PATTERN.fullmatch(name) and name.lower() not in reserved
    ]
