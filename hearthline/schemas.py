"""Schemas of the library's input and output tables, and schema validation helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from hearthline.catalog import MEASURES, SERIES_COLUMNS

Schema = Mapping[str, str]

MEASURE_TYPES = dict.fromkeys(MEASURES, "bigint")
_SERIES_TYPES = dict.fromkeys(SERIES_COLUMNS, "double")
_RESPONSE_SCHEMA = {
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

SERIES = {"obs_date": "date", **_SERIES_TYPES}
SURVEY_FACTS = {
    "region_name": "string",
    "state_fips": "string",
    "year": "int",
    **MEASURE_TYPES,
}
SURVEY = {
    **SURVEY_FACTS,
    "homeownership_rate": "double",
    "price_to_income_ratio": "double",
}
INDEX = {
    "region_id": "bigint",
    "region_name": "string",
    "state_name": "string",
    "size_rank": "int",
    "region_type": "string",
    "obs_date": "date",
    "zhvi": "double",
}
PANEL = {**SURVEY, "zhvi": "double", **_SERIES_TYPES}

INPUT_TABLES: Mapping[str, Schema] = {
    "series_payloads": {
        "payload_id": "bigint",
        "series_id": "string",
        **_RESPONSE_SCHEMA,
    },
    "survey_payloads": {
        "payload_id": "bigint",
        "survey_year": "int",
        **_RESPONSE_SCHEMA,
    },
    "index_files": {
        "file_id": "bigint",
        "extract_id": "bigint",
        "preference": "int",
        **_RESPONSE_SCHEMA,
    },
    "series_staged": dict.fromkeys(SERIES, "string"),
    "survey_staged": {
        "region_name": "string",
        "state_fips": "string",
        "survey_year": "int",
        **MEASURE_TYPES,
        "loaded_at": "timestamp_ntz",
    },
    "index_staged": {**INDEX, "loaded_at": "timestamp_ntz"},
    "region_codes": {
        "region_name": "string",
        "region_id": "bigint",
        "postal_code": "string",
        "state_fips": "string",
        "metro_id": "bigint",
    },
    "state_codes": dict.fromkeys(
        ("state_fips", "state_name", "state_abbrev", "division"), "string"
    ),
    "series_catalog": dict.fromkeys(
        ("series_id", "indicator_name", "frequency", "region_name"), "string"
    ),
    "growth_bases": {
        "scenario_id": "bigint",
        "region_name": "string",
        "base_value": "double",
    },
    "growth_rates": {"scenario_id": "bigint", "obs_date": "date", "rate": "double"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise `SchemaError` if `df` is missing any of `columns`. Does not read any data."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: Schema, table_name: str) -> None:
    """Raise `SchemaError` unless `df` has every column in `schema` with the expected type. Does not read any data."""
    require_columns(df, schema, table_name)
    dtypes = dict(df.dtypes)
    mismatches = [
        f"{name} is {dtypes[name]}, not {dtype}"
        for name, dtype in schema.items()
        if dtypes[name] != dtype
    ]
    if mismatches:
        raise SchemaError(
            f"{table_name} has columns of the wrong type: {'; '.join(mismatches)}"
        )
