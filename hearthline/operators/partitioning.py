"""Size-based repartitioning that keeps task size constant as the input grows."""

import math

from pyspark.sql import Column, DataFrame

# About a million index rows in Parquet, which a task can group or sort in memory.
TASK_BYTES = 8 * 2**20

# Up to this many partitions, Spark's bypass-merge shuffle writes directly to disk, which is worth doubling task size.
_UNBUFFERED_TASKS = 200

# With more partitions, the sort-based shuffle buffers a whole input split, and splits larger than this would spill.
BUFFERED_PARTITION_BYTES = 3 * TASK_BYTES

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

_MAX_TASKS = 20_000


def spread(
    rows: DataFrame, *keys: Column | str, within: str | None = None
) -> DataFrame:
    """Repartition by `keys`, with one partition per `TASK_BYTES` of source data, rounded up to a multiple of the cores.

    Intended for steps that retain most of their rows. By default, Spark partially aggregates a whole input split
    before the shuffle and sizes post-shuffle tasks by compressed bytes, so both sides spill. An aggregation or window
    whose keys include `keys` needs no further shuffle. If the input size is unknown, the session's setting applies.

    A shuffle with enough partitions to be buffered also needs small input splits. The split size is set on the session
    unless already configured, and is not restored, since Spark plans the splits lazily when an action runs.

    If `within` is given, that column becomes the leading key and the rows are range-partitioned. Each partition then
    holds few values of that column, and a frequent value spans several. Sampling the range bounds takes an extra scan.
    """
    spark = rows.sparkSession
    repartition, keys = (
        (rows.repartitionByRange, (within, *keys))
        if within
        else (rows.repartition, keys)
    )
    source_bytes = _estimate_source_bytes(rows)
    num_cores = spark.sparkContext.defaultParallelism
    if source_bytes is None:
        return repartition(*keys)
    num_partitions = num_cores * max(
        math.ceil(source_bytes / TASK_BYTES / num_cores), 1
    )
    if num_partitions <= 2 * _UNBUFFERED_TASKS:
        num_partitions = min(num_partitions, max(_UNBUFFERED_TASKS, num_cores))
    if (
        num_partitions > _UNBUFFERED_TASKS
        and spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    ):
        spark.conf.set(MAX_PARTITION_BYTES_KEY, BUFFERED_PARTITION_BYTES)
    return repartition(
        min(
            num_partitions,
            max(_MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        ),
        *keys,
    )


def _estimate_source_bytes(rows: DataFrame) -> int | None:
    """Estimate the source size from plan statistics without running a job. Return None if unknown (`Long.MaxValue`)."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return total_bytes if total_bytes < 2**63 - 1 else None
