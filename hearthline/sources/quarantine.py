"""Quarantine table for invalid downloads, stored with their raw bodies so that they can be refetched."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.schemas import to_ddl
from hearthline.sources import index, series, survey
from hearthline.sources.files import path_exists

_REJECT_FUNCTIONS_BY_SOURCE = {
    "series": series.rejects,
    "survey": survey.rejects,
    "index": index.rejects,
}

_REJECT_SCHEMA = {
    "download_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "reason": "string",
    "body": "string",
}


def quarantine(downloads: DataFrame, source: str, output_dir: str) -> None:
    """Append a source's invalid downloads to `<output_dir>/rejects`, skipping any that are already quarantined."""
    spark = downloads.sparkSession
    path = f"{output_dir}/rejects/source_name={source}"
    rejects = _REJECT_FUNCTIONS_BY_SOURCE[source](downloads)
    if path_exists(spark, path):
        rejects = rejects.join(
            spark.read.schema(to_ddl(_REJECT_SCHEMA)).parquet(path),
            "download_id",
            "left_anti",
        )
    rejects.hint("rebalance").write.parquet(path, mode="append")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the quarantined downloads of all sources."""
    rejects = spark.read.schema(
        to_ddl({**_REJECT_SCHEMA, "source_name": "string"})
    ).parquet(f"{output_dir}/rejects")
    return rejects.select("source_name", *_REJECT_SCHEMA)
