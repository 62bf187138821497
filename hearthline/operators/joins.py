"""Equi-joins whose skewed keys adaptive query execution (AQE) can split across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

# Size of the key bitmap in bits. Must be a power of two; stored as at most about a million 64-bit words, one per row.
_KEY_BITS = 2**26


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` when `facts` may be heavily skewed.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A side that was just grouped by the join keys prevents this. Adding the key
    hash as an extra join key gives the join its own partitioning without changing the result. Spark still
    broadcasts the lookup if it is small enough.
    """
    key_hash = xxhash64(*keys)
    key_casts = {name: col(name).cast(facts.schema[name].dataType) for name in keys}
    hashed_lookup = lookup.withColumns(key_casts).withColumn("key_hash", key_hash)
    return (
        facts.withColumn("key_hash", key_hash)
        .join(hashed_lookup, [*keys, "key_hash"], how)
        .drop("key_hash")
    )


def shuffle_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select and repartition `keys`, which must not be skewed, for `without_keys`. Other steps can reuse the shuffle."""
    return rows.select(*keys).repartition(struct(*keys))


def without_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], shuffled: bool = False
) -> DataFrame:
    """Return the rows whose keys do not occur in `others`, using a null-safe anti join.

    `others` is deduplicated first to avoid skew. Set `shuffled` to join the output of `shuffle_keys` as is.
    """
    left_keys, right_keys = (
        [col(f"{side}.{name}") for name in keys] for side in ("kept", "unwanted")
    )
    if shuffled:
        join_condition = struct(left_keys) == struct(right_keys)
    else:
        others = others.select(*keys).distinct()
        join_condition = [
            left.eqNullSafe(right) for left, right in zip(left_keys, right_keys)
        ]
    return rows.alias("kept").join(
        others.alias("unwanted"), join_condition, "left_anti"
    )


def split_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible key matches in `others` and definite non-matches, with a null-safe Bloom filter.

    `rows` is not shuffled. Only a fixed-size bitmap is broadcast, regardless of the number of keys in `others`.
    """
    # Modulo is nullable, so Spark would add a null filter to `others` that prevents shuffle reuse. A bitmask is never null.
    position = xxhash64(*keys).bitwiseAND(_KEY_BITS - 1).cast("int")
    word_index = shiftright(position, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), position % 64)
    other_keys = others.select(
        [col(name).cast(rows.schema[name].dataType) for name in keys]
    )
    bitmap = other_keys.groupBy(word_index.alias("key_word")).agg(
        bit_or(bit_mask).alias("key_bits")
    )
    joined_df = rows.withColumn("key_word", word_index).join(
        broadcast(bitmap), "key_word", "left"
    )
    might_match = col("key_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined_df.filter(might_match).select(rows.columns), joined_df.filter(
        ~might_match
    ).select(rows.columns)
