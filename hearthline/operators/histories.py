"""Apply vectorized recurrences to many time series, for filters that a SQL window cannot express.

Spark collects each key's history, which has one value per period and so is bounded by the date range. Each task
stacks its histories as the columns of a matrix, and a kernel iterates over time for all of them at once.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from hearthline.operators.partitioning import spread

# Takes a (periods, histories) matrix of values, with NaN for gaps and trailing padding, and the history lengths.
HistoryKernel = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MAX_MATRIX_CELLS = 1_000_000


def collect_histories(
    df: DataFrame, key_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Return one row per key, with its `periods` and `values` as aligned arrays in arbitrary order."""
    entries = collect_list(struct(period_col, value_col))
    # Map-side aggregation does not reduce the size of collected lists, so repartition the raw rows first.
    return (
        spread(df, key_col)
        .groupBy(key_col)
        .agg(entries[period_col].alias("periods"), entries[value_col].alias("values"))
    )


def unpack_histories(
    histories: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten collected histories into arrays of row index, period and value. Runs within a task."""
    row_indices = np.repeat(
        np.arange(len(histories)), pc.list_value_length(histories["periods"]).to_numpy()
    )
    return (
        row_indices,
        pc.list_flatten(histories["periods"]).to_numpy(),
        pc.list_flatten(histories["values"]).to_numpy(),
    )


def map_histories(
    df: DataFrame,
    key_col: str,
    period_col: str,
    value_col: str,
    kernel: HistoryKernel,
    result_col: str,
) -> DataFrame:
    """Return one row per key and period in its range, with the kernel output in `result_col`. Gaps have a null `value_col`."""
    dtypes = dict(df.dtypes)
    schema = f"{key_col} {dtypes[key_col]}, {period_col} {dtypes[period_col]}, {value_col} double, {result_col} double"
    histories = collect_histories(df, key_col, period_col, value_col)
    return histories.mapInArrow(
        partial(_apply_kernel, kernel, [key_col, period_col, value_col, result_col]),
        schema,
    )


def _apply_kernel(
    kernel: HistoryKernel, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for histories in _bucket_by_length(batch):
            row_indices, periods, values = unpack_histories(histories)
            starts, lengths = _compute_spans(row_indices, periods)
            matrix = np.full((lengths.max(), len(histories)), np.nan)
            matrix[periods - starts[row_indices], row_indices] = values
            results = kernel(matrix, lengths)
            row_indices, offsets = np.nonzero(np.arange(len(matrix)) < lengths[:, None])
            columns = [
                histories[names[0]].take(row_indices),
                pa.array((starts[row_indices] + offsets).astype(periods.dtype)),
                pa.array(matrix[offsets, row_indices], from_pandas=True),
                pa.array(results[offsets, row_indices], from_pandas=True),
            ]
            yield pa.record_batch(columns, names)


def _compute_spans(
    row_indices: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each history's first period and its length, including gaps."""
    boundaries = np.flatnonzero(np.diff(row_indices, prepend=-1))
    starts = np.minimum.reduceat(periods, boundaries)
    return starts, np.maximum.reduceat(periods, boundaries) - starts + 1


def _bucket_by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Bucket histories by length to bound the matrix size and avoid padding them all to the longest one."""
    if len(batch):
        row_indices, periods, _ = unpack_histories(batch)
        _, lengths = _compute_spans(row_indices, periods)
        remaining = np.argsort(-lengths)
        while len(remaining):
            bucket, remaining = np.split(
                remaining, [max(_MAX_MATRIX_CELLS // lengths[remaining[0]], 1)]
            )
            yield batch.take(bucket)
