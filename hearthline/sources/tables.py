"""Readers for the input tables in a data directory.

Each table is stored as `<name>.parquet`, either a single file or a directory. If it is missing, downloads fall back
to saved files and staged tables to CSV, so the output directory of the staging jobs is also a valid data directory.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.catalog import SOURCES, STATE_POSTAL_CODES
from hearthline.functions.dates import timestamp_ntz_literal
from hearthline.schemas import INPUT_TABLES, to_ddl, require_columns
from hearthline.session import run_together, create_small_table
from hearthline.sources.files import (
    modified_since,
    path_exists,
    size_in_bytes,
    get_modification_time,
)
from hearthline.sources.saved_files import read_saved_files
from hearthline.sources.staged_csv import read_staged_csv, staged_csv_path

log = logging.getLogger(__name__)

DOWNLOAD_TABLES = {
    "series": "series_payloads",
    "survey": "survey_payloads",
    "index": "index_files",
}
STAGED_TABLES = {f"{source}_staged": source for source in SOURCES}

# Typical input split size per task.
_SPLIT_BYTES = 128 * 2**20

# Default micro-batch size limit, which also bounds how much is reprocessed after a failure.
BATCH_BYTES = 8 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and cast it to its declared schema. Missing columns raise instead of being read as null."""
    if name in STAGED_TABLES and _should_use_fallback(
        spark, data_dir, name, staged_csv_path(data_dir, STAGED_TABLES[name])
    ):
        df = _read_csv_as_single_load(spark, data_dir, STAGED_TABLES[name])
    else:
        df = spark.read.parquet(_parquet_path(data_dir, name))
    schema = INPUT_TABLES[name]
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df, schema, name)
    return df.select([col(column).cast(dtype) for column, dtype in schema.items()])


def read_staged(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the staged series, survey and index tables, in that order. File listing runs concurrently."""
    return run_together(
        spark, [partial(read_table, spark, data_dir, name) for name in STAGED_TABLES]
    )


def staged_tables_modified_since(
    spark: SparkSession, data_dir: str, timestamp: datetime
) -> bool:
    """Return whether any staged table in the directory was modified after `timestamp`."""
    paths = [_parquet_path(data_dir, name) for name in STAGED_TABLES] + [
        staged_csv_path(data_dir, s) for s in SOURCES
    ]
    existing_paths = [path for path in paths if path_exists(spark, path)]
    return bool(existing_paths) and modified_since(spark, existing_paths, timestamp)


def read_downloads(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read the raw downloads for 'series', 'survey' or 'index', partitioned so that parsing uses all cores."""
    name = DOWNLOAD_TABLES[source]
    saved_files_dir = f"{data_dir}/{source}"
    if _should_use_fallback(spark, data_dir, name, saved_files_dir):
        return read_saved_files(spark, saved_files_dir, source)
    downloads = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        size_in_bytes(spark, _parquet_path(data_dir, name))
        >= parallelism * _SPLIT_BYTES
        or len(downloads.inputFiles()) >= parallelism
    ):
        return downloads
    # Response bodies compress so well that a table with fewer splits than cores can still take minutes to parse.
    return downloads.repartition(parallelism, downloads.columns[0])


def read_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each region's postal code from `region_codes`, falling back to U.S. state codes if the table is missing."""
    if path_exists(spark, _parquet_path(data_dir, "region_codes")):
        return read_table(spark, data_dir, "region_codes").select(
            "region_name", "postal_code"
        )
    log.warning(
        "%s has no region_codes table, so only U.S. states get a map code", data_dir
    )
    return create_small_table(
        spark,
        STATE_POSTAL_CODES.items(),
        {"region_name": "string", "postal_code": "string"},
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet input table as a stream that also picks up newly added files.

    Each micro-batch reads up to `batch_bytes` of files, or a single larger file. Any backlog goes to later batches.
    """
    if not path_exists(spark, _parquet_path(data_dir, name)):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    # By default, Spark silently skips a file whose timestamp is a week older than the newest it has seen.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
    )
    # The file source requires a plain path to be a directory; a glob pattern can also match a single file.
    return reader.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def _parquet_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _should_use_fallback(
    spark: SparkSession, data_dir: str, name: str, fallback_path: str
) -> bool:
    return not path_exists(spark, _parquet_path(data_dir, name)) and path_exists(
        spark, fallback_path
    )


def _read_csv_as_single_load(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    """Read a staged CSV table, using its modification time as `loaded_at` for every row."""
    path = staged_csv_path(data_dir, source)
    df = read_staged_csv(spark, path, source).withColumnRenamed("year", "survey_year")
    return df.withColumn(
        "loaded_at", timestamp_ntz_literal(get_modification_time(spark, path))
    )
