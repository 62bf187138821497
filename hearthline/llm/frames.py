"""DataFrame helpers shared by the text operators."""

import json
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    from_json,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from hearthline.llm.arrays import lengths_to_offsets, run_start_mask

# A kernel uses about 50 times as much memory as its input text, so limit the input size per call.
BATCH_BYTES = 2 * 2**20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Models store weights for every label, so label columns with a higher cardinality are rejected.
_MAX_LABELS = 500


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few times `BATCH_BYTES`, unless a limit is already configured.

    By default Spark sends batches of up to 64 MB, and each task holds several copies off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 4 * BATCH_BYTES)


def iter_text_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of whole texts. Each slice is smaller than `batch_bytes`, excluding its last text."""
    byte_offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)))[
        :-1
    ]
    split_points = np.flatnonzero(run_start_mask(byte_offsets // batch_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*split_points, len(texts)]))


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable:
    """Create an Arrow UDF that calls `kernel` on size-bounded slices of its columns. The first must be the text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(columns[0], batch_bytes):
                yield kernel(*(column[row_slice] for column in columns))
        # The Python worker outlives the task and would otherwise retain freed buffers while idle.
        pa.default_memory_pool().release_unused()

    # Kernels are deterministic, but without this flag Spark would evaluate the UDF twice when filtering on its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "result")
    extended_df = df.withColumn(temp_col, struct_col)
    fields = extended_df.schema[temp_col].dataType.names
    return extended_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def document_key() -> Column:
    """Return a composite key of document ID and text hash that distinguishes documents with null or duplicate IDs."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in `df`, so that adaptive query execution can split the skewed partitions.

    The redundant hash condition changes no results and adds no columns. It forces a separate shuffle for the join,
    without which Spark cannot split partitions when `lookup_df` was just grouped by `join_key`.
    """
    lookup_key = unique_column_name(df, f"{join_key}_found")
    join_condition = (col(join_key) == col(lookup_key)) & (
        F.hash(join_key) == F.hash(lookup_key)
    )
    return df.join(
        lookup_df.withColumnRenamed(join_key, lookup_key), join_condition, how
    ).drop(lookup_key)


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is used repeatedly or in higher-order functions."""
    return transform(array(value), func)[0]


def array_literal(values: np.ndarray, element_type: str) -> Column:
    """Encode a numeric array as a single literal, which keeps the query plan small regardless of array size."""
    return from_json(lit(json.dumps(values.tolist())), f"array<{element_type}>")


def sample_per_label(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Return a stratified sample of distinct (`label`, `text`) rows.

    Each label gets at least one text, and more are added while its total size is below `max_bytes`.
    """
    examples = examples.select(
        "label",
        "text",
        octet_length("text").alias("bytes"),
        uniform("text").alias("draw"),
    )
    examples = examples.filter(col("label").isNotNull() & (col("bytes") > 0))
    sample_rate = greatest(2 * max_bytes / F.sum("bytes"), F.min("draw"))
    label_rates = examples.groupBy("label").agg(sample_rate).take(_MAX_LABELS + 1)
    if len(label_rates) > _MAX_LABELS:
        raise ValueError(f"the examples have more than {_MAX_LABELS} different labels")
    if not label_rates:
        return examples.select("label", "text").limit(0)
    rate_by_label = create_map(*(lit(value) for row in label_rates for value in row))
    sampled_df = examples.filter(col("draw") <= rate_by_label[col("label")]).distinct()
    label_window = Window.partitionBy("label").orderBy("draw", "text")
    cumulative_df = sampled_df.withColumn(
        "before", F.sum("bytes").over(label_window) - col("bytes")
    )
    return cumulative_df.filter(col("before") < max_bytes).select("label", "text")
