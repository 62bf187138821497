"""Assign records to shards of near-equal size using sample-based range partitioning.

Keys are sampled in proportion to record size, and the sample quantiles split the key space into ranges much smaller
than a shard. Oversized ranges are resampled and split again. Exact range sizes then give each range's start offset,
so a single sort within each range yields every record's global position.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    floor,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)

from hearthline.llm.arrays import lengths_to_offsets
from hearthline.llm.frames import array_literal, uniform
from hearthline.session import materialize

_RANGES_PER_SHARD = 8
_MAX_RANGE_SIZE_FACTOR = 2  # multiple of the target range size
_SMALL_GROUP_FRACTION = 0.01  # fraction of the mean shard size
_HASH_DIGITS = 16  # hex digits per key component: group hash, id hash and row id


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous key ranges. Every range except the first starts at one of the `splitters`."""

    splitters: list[str]
    sizes: np.ndarray
    counts: np.ndarray


def assign_shards(
    records: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    record_id: Column,
    samples_per_range: int = 32,
) -> DataFrame:
    """Add `shard`, the 0-based shard index, and `slot`, a gapless 0-based row number within the shard.

    Records are ordered by hashes of `group` and `record_id`, then split by cumulative `size` into `num_shards` equal
    parts. A group of at most 1% of a shard is never split; a larger one may span adjacent shards. Each shard is
    therefore within one record, or 1%, of the mean size. A shard can be empty only if there are fewer records than
    shards or a record is larger than a shard.

    A null group or id is treated like any other value, and a size that is null or below 1 counts as 1. Duplicate rows
    each get their own slot. The result does not depend on how `records` is partitioned.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    key_parts = [xxhash64(group), xxhash64(record_id), monotonically_increasing_id()]
    key = concat(*(lpad(F.hex(part), _HASH_DIGITS, "0") for part in key_parts))
    weight = greatest(size.cast("long"), lit(1))
    keyed_df = materialize(
        records.select(
            struct("*").alias("record"), key.alias("key"), weight.alias("size")
        )
    )
    keys_df = materialize(keyed_df.select("key", "size"))

    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = compute_key_ranges(
        keys_df, _RANGES_PER_SHARD * max(num_shards, num_partitions), samples_per_range
    )
    counts = dict(
        _add_row_and_shard(keys_df, ranges, num_shards)
        .groupBy("shard")
        .count()
        .collect()
    )
    shard_offsets = array_literal(
        lengths_to_offsets([counts.get(shard, 0) for shard in range(num_shards)]),
        "long",
    )
    slot = col("row") - shard_offsets[col("shard")]
    record = col("record").withField("shard", col("shard")).withField("slot", slot)
    return (
        _add_row_and_shard(keyed_df, ranges, num_shards)
        .select(record.alias("record"))
        .select("record.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_key_ranges(
    keys_df: DataFrame, wanted: int, samples_per_range: int
) -> KeyRanges:
    """Split a DataFrame of unique `key`s and their `size`s into about `wanted` ranges of near-equal size."""
    ranges = _compute_range_stats(keys_df, [])
    target_size = max(ranges.sizes.sum() / wanted, 1)
    while oversized := np.flatnonzero(
        (ranges.sizes > _MAX_RANGE_SIZE_FACTOR * target_size) & (ranges.counts > 1)
    ).tolist():
        # Each sampled record is weighted by `step`, or by its own size if that is larger.
        step = float(target_size / samples_per_range)
        sampled_df = keys_df.filter(
            uniform("key", lit(len(ranges.splitters))) * step < col("size")
        )
        sample = sorted(
            sampled_df.filter(
                _find_range_index(ranges.splitters).isin(oversized)
            ).collect()
        )
        splitters = _select_quantile_keys(
            [row.key for row in sample],
            [max(row.size, step) / target_size for row in sample],
        )
        if splitters <= set(ranges.splitters):
            break  # the remaining oversized ranges are caused by individual large records
        ranges = _compute_range_stats(
            keys_df, sorted(splitters.union(ranges.splitters))
        )
    return ranges


def _select_quantile_keys(keys: Sequence[str], weights: Sequence[float]) -> set[str]:
    """Select the sorted keys where the cumulative weight crosses an integer, each truncated to its group prefix.

    A group is only split if it contains more than one quantile.
    """
    cum_weights = np.cumsum(weights)
    quantile_keys = [
        keys[idx]
        for idx in np.searchsorted(
            cum_weights, np.arange(1, cum_weights.max(initial=0))
        )
    ]
    groups = [key[:_HASH_DIGITS] for key in quantile_keys]
    return {
        key if group == prev_group else group
        for key, group, prev_group in zip(quantile_keys, groups, [None, *groups])
    }


def _compute_range_stats(keys_df: DataFrame, splitters: list[str]) -> KeyRanges:
    sizes, counts = np.zeros((2, len(splitters) + 1), np.int64)
    for idx, size, count in (
        keys_df.groupBy(_find_range_index(splitters))
        .agg(F.sum("size"), F.count("*"))
        .collect()
    ):
        sizes[idx], counts[idx] = size, count
    return KeyRanges(splitters, sizes, counts)


def _find_range_index(splitters: list[str]) -> Column:
    """Return the index of the range containing each row's `key`, using binary search."""
    if not splitters:
        return lit(0).alias("range")
    boundaries = np.array(splitters, f"S{3 * _HASH_DIGITS}")

    def search(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries, np.asarray(keys).astype(boundaries.dtype), "right"
            ),
            pa.int32(),
        )

    return arrow_udf(search, "int")("key").alias("range")


def _add_row_and_shard(
    keyed_df: DataFrame, ranges: KeyRanges, num_shards: int
) -> DataFrame:
    """Add the global `row` number in key order, and the `shard` containing the record's (or small group's) midpoint."""
    shard_size = max(int(ranges.sizes.sum()), 1) / num_shards
    df = keyed_df.select(
        "*",
        _find_range_index(ranges.splitters),
        substring("key", 1, _HASH_DIGITS).alias("group"),
    )
    range_window = (
        Window.partitionBy("range")
        .orderBy("group", "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = array_literal(lengths_to_offsets(ranges.sizes), "long")[col("range")] + F.sum(
        "size"
    ).over(range_window)
    row = (
        array_literal(lengths_to_offsets(ranges.counts), "long")[col("range")]
        + F.count("*").over(range_window)
        - 1
    )
    df = df.withColumns({"end": end, "row": row})

    group_window = Window.partitionBy("range", "group")
    group_size = F.sum("size").over(group_window)
    split_groups = {
        splitter[:_HASH_DIGITS]
        for splitter in ranges.splitters
        if len(splitter) > _HASH_DIGITS
    }
    is_small_group = (group_size <= _SMALL_GROUP_FRACTION * shard_size) & ~col(
        "group"
    ).isin(split_groups)
    midpoint = when(
        is_small_group, F.max("end").over(group_window) - group_size / 2
    ).otherwise(col("end") - col("size") / 2)
    return df.withColumn(
        "shard", least(floor(midpoint / shard_size), lit(num_shards - 1)).cast("int")
    )
