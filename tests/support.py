"""Helpers for building small input tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hearthline.schemas import INPUT_TABLES, Schema, to_ddl

DEFAULT_LOAD_TIME = datetime(2020, 6, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULTS = {
    "loaded_at": DEFAULT_LOAD_TIME,
    "fetched_at": DEFAULT_LOAD_TIME,
    "http_status": 200,
    "preference": 1,
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(
    owner: object, step: str, reported_as: type[Exception] = Stopped
) -> Iterator[None]:
    """Patch `step` on `owner` to simulate a job failure, and assert that the block raises `reported_as`."""
    with patch.object(owner, step, side_effect=Stopped), pytest.raises(reported_as):
        yield


def get_data_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor such as 'sf0.01'."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table.

    IDs, load and fetch timestamps, HTTP status and preference get defaults; other omitted columns are null.
    """
    schema: Schema = INPUT_TABLES[name]
    id_columns = ("payload_id", "file_id", "extract_id")
    records = [
        {**_DEFAULTS, **dict.fromkeys(id_columns, row_number), **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}),
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of `make_input_table` as a Spark DataFrame."""
    return spark.createDataFrame(
        make_input_table(name, rows), to_ddl(INPUT_TABLES[name])
    )


def append_input_file(
    data_dir: Path, name: str, rows: pa.Table | Iterable[Mapping]
) -> Path:
    """Append a Parquet file to an input table in `data_dir` and return the file's path."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_input_table(name, rows)
    # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(table, table_dir / ".landing")
    return (table_dir / ".landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
        expected = to_tuples(expected)
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(expected)
    actual_only = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    expected_only = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    for actual_row, expected_row in zip(actual_only, expected_only):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_only) == len(
        expected_only
    ), f"{actual_counts.total()} rows instead of {expected_counts.total()}"


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[i] + (source_char != target_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under `directory`, to check that a job did not rewrite it."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        math.inf if math.isnan(value) else float(f"{value:.10g}")
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], rounded_floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
