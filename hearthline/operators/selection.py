"""Union, deduplication and top-N operators. Selections reduce each input partition before the shuffle."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hearthline.operators.partitioning import spread


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_rows(
    df: DataFrame, cluster_key: Column | None = None, within: str | None = None
) -> DataFrame:
    """Drop duplicate rows from a batch or streaming DataFrame, treating nulls as equal.

    Spark deduplicates batch data map-side, but shuffles every duplicate in a stream to the task that holds its
    state. Streams are therefore deduplicated within each Arrow batch first.

    A large table with few duplicates is better shuffled first. Pass a `cluster_key`, derived only from the row, that
    a few similar rows share: those rows are then co-located in the shuffle and compress well. Clusters with the same
    value in the `within` column go to the same few tasks.
    """
    if df.isStreaming:
        # The state store compares bytes, so -0.0 and 0.0 differ; adding zero normalizes -0.0 to 0.0.
        df = df.withColumns(
            {name: col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"}
        )
        df = df.mapInArrow(_deduplicate_batches, df.schema)
    elif cluster_key is not None:
        return (
            spread(df, cluster_key, within=within)
            .withColumn("bundle", cluster_key)
            .dropDuplicates()
            .drop("bundle")
        )
    return df.dropDuplicates()


def keep_last(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_cols` with nulls first."""
    return _keep_one_per_key(df, keys, order_cols, F.max)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_cols` with nulls first."""
    return _keep_one_per_key(df, keys, order_cols, F.min)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    places: int,
) -> DataFrame:
    """Return the first `places` rows of each group, numbered from 1 in the `place` column. Ties add no extra rows.

    Spark plans this as a window group limit on both sides of the shuffle, so each input partition shuffles at most
    `places` rows per group.
    """
    if places < 1:
        raise ValueError(f"places must be at least 1, not {places}")
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= places)


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Break ties on the remaining columns so that the result is deterministic across task retries.
    tiebreak_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    selected_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_cols, *tiebreak_cols)).alias("picked")
    )
    return selected_df.select(
        [name if name in keys else f"picked.{name}" for name in df.columns]
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.cast(batch.schema).to_batches()
