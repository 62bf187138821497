"""Readers and writers for CSV files with a header row, configured for lossless round trips."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.functions.parsing import required_iso_date, whole_number
from hearthline.schemas import Schema, to_ddl

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
ROWS_PER_FILE = 1_000_000

# Standard CSV quoting: the double quote is the only escape character, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is always read as null. A `nullValue` that never occurs keeps a quoted "" an empty string.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": False,
    "multiLine": True,
}

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite the CSV directory at `path`. Sort order is preserved when the part files are read in name order.

    If `compressed` is set, write `.csv.gz` files, which the readers in this module decompress transparently.
    """
    options = {**_CSV_OPTIONS, **(_GZIP_OPTIONS if compressed else {})}
    rows.write.options(**options, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )


def read_written_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read `write_csv` output that has exactly this schema. Mismatched or malformed data fails the job."""
    return spark.read.options(**_READ_OPTIONS).csv(
        path, to_ddl(schema), mode="FAILFAST"
    )


def read_csv_text(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read a CSV file or directory with all columns as strings, preserving leading zeros in codes.

    Inconsistent headers across files fail the job at read time. Set `splittable` only if no field contains a
    line break; it allows a large file to be split across tasks.
    """
    return spark.read.options(**_READ_OPTIONS).csv(path, multiLine=not splittable)


def cast_to_schema(raw_df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast string columns by name to match `schema`. Invalid numbers become null; invalid dates raise."""
    return raw_df.select(
        [_cast_column(col(name), dtype).alias(name) for name, dtype in schema.items()]
    )


def _cast_column(column: Column, dtype: str) -> Column:
    if dtype == "date":
        return required_iso_date(column)
    if dtype in ("int", "bigint"):
        # Tools that store nullable integers as floats write 52035 as 52035.0.
        return whole_number(column).try_cast(dtype)
    return column.try_cast(dtype)
