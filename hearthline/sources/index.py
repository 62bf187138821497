"""Parser for the home-value index: wide CSV files with one row per region and one column per month.

Months and column order vary between files, so the header is treated as data: each line's cells are
zipped with the header's dates. This handles any number of layouts in a single pass.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    col,
    count,
    forall,
    inline_outer,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from hearthline import schemas
from hearthline.catalog import INDEX_COLUMN_MAPPING, START_DATE
from hearthline.functions.parsing import csv_cells, iso_date, number
from hearthline.operators.selection import keep_first
from hearthline.sources.downloads import (
    successful_response_body,
    find_header_positions,
    get_cell_by_name,
    filter_valid_downloads,
    filter_rejected_downloads,
    with_column_evaluated_once,
    with_reject_reason,
)

# Header names that start with a digit are treated as period columns.
PERIOD_COLUMN_PATTERN = r"\A[0-9]"

# For each extract, the first valid file in this sort order is selected.
FILE_PRIORITY_ORDER = ("preference", "file_id")


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's rejection `reason` and its `header`, which is null if the first line has no period column.

    A file is valid if its header has RegionName, no duplicate names, and one or more periods that all parse as dates.
    """
    first_line = regexp_replace(
        substring_index(successful_response_body(), "\n", 1), r"\r\z", ""
    )
    parsed = with_column_evaluated_once(files, "names", csv_cells(first_line))
    parsed = with_column_evaluated_once(
        parsed,
        "periods",
        F.filter("names", lambda name: name.rlike(PERIOD_COLUMN_PATTERN)),
    )
    has_periods = size("periods") > 0
    is_valid = (
        has_periods
        & array_contains("names", "RegionName")
        & (size(array_distinct("names")) == size("names"))
        & forall("periods", lambda name: iso_date(name).isNotNull())
    )
    return (
        with_reject_reason(parsed, is_valid)
        .withColumn("header", when(has_periods, col("names")))
        .drop("names")
    )


def rejects(files: DataFrame) -> DataFrame:
    """Return the files that fail validation."""
    return filter_rejected_downloads(validate_files(files), "file_id")


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return the files that pass validation, with their original columns."""
    return filter_valid_downloads(validate_files(files)).select(files.columns)


def select_preferred_files(files: DataFrame) -> DataFrame:
    """Return each extract's highest-priority valid file, unchanged. Extracts with no valid file are omitted."""
    return keep_first(filter_valid_files(files), ["extract_id"], FILE_PRIORITY_ORDER)


def unpivot_files(files: DataFrame, since: date = START_DATE) -> DataFrame:
    """Unpivot valid files to one row per data line and month. Empty or non-numeric values are kept as null."""
    layouts = filter_valid_downloads(validate_files(files)).select(
        "file_id",
        find_header_positions(INDEX_COLUMN_MAPPING),
        transform("header", iso_date).alias("dates"),
        "body",
    )
    lines = layouts.select(
        "file_id",
        "positions",
        "dates",
        posexplode(_split_data_lines()).alias("line_number", "line"),
    )
    # Each line explodes into hundreds of rows, so repartition first to spread large files with a smaller shuffle.
    lines = lines.repartition("file_id", "line_number")
    regions = with_column_evaluated_once(lines, "cells", csv_cells(col("line"))).select(
        *[
            cast_region_attribute(get_cell_by_name(column), column)
            for column in INDEX_COLUMN_MAPPING.values()
        ],
        arrays_zip(col("dates").alias("obs_date"), col("cells").alias("cell")).alias(
            "months"
        ),
    )
    months = regions.select(
        *INDEX_COLUMN_MAPPING.values(), inline_outer("months")
    ).filter(col("obs_date") >= since)
    return months.withColumn("zhvi", number(col("cell"))).select(*schemas.INDEX)


def cast_region_attribute(cell: Column, column: str) -> Column:
    """Cast a region attribute to the schema type of `column`. Return null if it is empty or the cast fails."""
    return when(cell != "", cell.try_cast(schemas.INDEX[column])).alias(column)


def summarize_source_selection(files: DataFrame) -> DataFrame:
    """Return each extract's counts of download attempts and valid files, with metadata for the selected file."""
    is_valid = col("reason").isNull()
    file_metadata = struct(
        *FILE_PRIORITY_ORDER,
        size(_split_data_lines()).cast("bigint").alias("record_count"),
        iso_date(array_min("periods")).alias("first_date"),
        iso_date(array_max("periods")).alias("last_date"),
    )
    metadata_df = validate_files(files).select(
        "extract_id", when(is_valid, file_metadata).alias("file")
    )
    extracts = metadata_df.groupBy("extract_id").agg(
        count("*").alias("attempts"),
        count("file").alias("readable_files"),
        F.min("file").alias("file"),
    )
    file_fields = ("file_id", "preference", "record_count", "first_date", "last_date")
    return extracts.select(
        "extract_id",
        "attempts",
        "readable_files",
        *[f"file.{name}" for name in file_fields],
    )


def _split_data_lines() -> Column:
    return F.filter(
        split("body", r"\r?\n"), lambda line, position: (position > 0) & (line != "")
    )
