"""Parquet tables that support full overwrites and incremental upserts that write only the changed rows."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from hearthline.operators.joins import (
    shuffle_keys,
    skew_join,
    split_by_keys,
    without_keys,
)
from hearthline.operators.selection import stack
from hearthline.schemas import Schema, to_ddl
from hearthline.session import run_together, create_small_table
from hearthline.sources.files import Marker, list_file_names, path_exists, size_in_bytes

_PUBLISHING = "publishing"

# Compact at this many change sets, or when their total size exceeds both the base table and this many bytes.
_MOST_CHANGE_SETS = 500
_SMALL_CHANGE_BYTES = 64 * 2**20

# Above this size, changes may be too large to broadcast, so joining them to the base table requires a shuffle.
_FEW_CHANGE_BYTES = 2**20

# Maximum number of key values that a lookup pushes down as an IN filter, which lets the scan skip files and pages.
_MAX_LISTED_VALUES = 200


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned Parquet table at `path`, and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class YearlyTable:
    """A single-writer, merge-on-read Parquet table partitioned by a non-null `year` and sorted by `keys`.

    An upsert writes only its own rows, as the next numbered change set under `_changes/`, and then commits it.
    `read` takes each key's rows from the latest committed change set containing that key. Other Parquet readers ignore
    that directory and see the table as of the last `compact`. With `one_row_per_key`, `read` can assume no key skew.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    one_row_per_key: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "YearlyTable":
        """Open the existing table at `path`, using the schema and keys of its latest update."""
        table = cls(spark, path, {}, ())
        if table.is_empty():
            raise FileNotFoundError(f"there are no rows partitioned by year in {path}")
        current_path = table._current_path()
        if not (change_set_ids := table._change_sets(current_path)):
            return cls(spark, path, table.stored_types(), ())
        changes = spark.read.parquet(
            f"{current_path}/_changes/{change_set_ids[-1]}"
        ).drop("change_set")
        return cls(
            spark,
            path,
            dict(changes.dtypes),
            json.loads(Marker(spark, f"{current_path}/_changes/keys").read()),
        )

    @property
    def leading_keys(self) -> list[str]:
        """The key columns that lead the file sort order: `year` and the first key."""
        return [name for name in self.keys if name in ("year", self.keys[0])]

    def is_empty(self) -> bool:
        """Return whether the table has no stored rows."""
        return not path_exists(self.spark, f"{self._current_path()}/year=*")

    def read(self) -> DataFrame:
        """Return the base table merged with its committed changes, or an empty DataFrame if nothing is stored."""
        path = self._current_path()
        if self.is_empty():
            return create_small_table(self.spark, [], self.schema)
        base_df = (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(path)
            .select(*self.schema)
        )
        if not (change_set_ids := self._change_sets(path)):
            return base_df
        reader = self.spark.read.schema(to_ddl({**self.schema, "change_set": "int"}))
        changes = reader.parquet(
            *[f"{path}/_changes/{change_set_id}" for change_set_id in change_set_ids]
        )
        latest_changes = changes
        if len(change_set_ids) > 1:
            keyed_changes = changes.withColumn("whole_key", struct(*self.keys))
            latest_set_per_key = keyed_changes.groupBy("whole_key").agg(
                F.max("change_set").alias("change_set")
            )
            latest_changes = skew_join(
                keyed_changes,
                latest_set_per_key,
                ["whole_key", "change_set"],
                "left_semi",
            )
        unchanged_dfs, is_shuffled = [], False
        if size_in_bytes(self.spark, f"{path}/_changes") > _FEW_CHANGE_BYTES:
            # Multiple change sets may contain duplicate keys, which are worth deduplicating in a separate shuffle.
            if self.one_row_per_key and len(change_set_ids) == 1:
                changes = shuffle_keys(changes, self.keys)
                is_shuffled = True
            base_df, *unchanged_dfs = split_by_keys(base_df, changes, self.leading_keys)
        return stack(
            [
                without_keys(base_df, changes, self.keys, is_shuffled),
                latest_changes.select(*self.schema),
                *unchanged_dfs,
            ]
        )

    def near(
        self,
        wanted: DataFrame,
        years: Sequence[int] | None = None,
        first_key_cardinality: int = 0,
    ) -> DataFrame:
        """Return the current rows, pruned where possible to the years and first-key values in `wanted`.

        Collecting either column's distinct values takes a pass over `wanted`. Supplying `years` saves one pass. An
        estimated `first_key_cardinality` saves the other if there are clearly too many values to push down.
        """
        df = self.read()
        if years is not None:
            df, wanted = df.filter(col("year").isin(list(years))), wanted.drop("year")
        if first_key_cardinality > 2 * _MAX_LISTED_VALUES:
            wanted = wanted.drop(self.keys[0])
        filter_columns = (
            []
            if self.is_empty()
            else [name for name in wanted.columns if name in ("year", self.keys[0])]
        )
        actions = [
            partial(wanted.select(name).distinct().take, _MAX_LISTED_VALUES + 1)
            for name in filter_columns
        ]
        for name, distinct_rows in zip(
            filter_columns, run_together(self.spark, actions)
        ):
            if len(distinct_rows) <= _MAX_LISTED_VALUES:
                df = df.filter(col(name).isin([row[0] for row in distinct_rows]))
        return df

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows that match a row of `wanted`, using a semi join on all of its columns."""
        return skew_join(
            self.near(wanted), wanted.distinct(), wanted.columns, "left_semi"
        ).select(*self.schema)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(rows.hint("rebalance", "year"), self.path, "static")
        self._state.clear()

    def overwrite_years(self, rows: DataFrame) -> None:
        """Overwrite only the year partitions present in `rows`, which must not be derived from this table."""
        self.compact()
        self._completion(self.path).clear()
        self._write(rows.hint("rebalance", "year"), self.path, "dynamic")

    def upsert(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Upsert `rows`, replacing all stored rows with the same keys. This operation is idempotent.

        Disable `rebalance` if the input partitions already produce well-sized files.
        """
        if not self.keys:
            raise ValueError(f"updating {self.path} needs its keys")
        self._finish_stopped_compaction()
        if self.is_empty():
            self.overwrite(rows)
            return
        change_set_id = len(self._change_sets(self.path)) + 1
        changes = rows.select(*self.schema, lit(change_set_id).alias("change_set"))
        changes = changes.hint("rebalance") if rebalance else changes
        if overwrite_table(
            changes.sortWithinPartitions(*self.keys),
            f"{self.path}/_changes/{change_set_id}",
        ).isEmpty():
            return
        self._commit(change_set_id)
        change_bytes = size_in_bytes(self.spark, f"{self.path}/_changes")
        exceeds_size_limit = (
            change_bytes > _SMALL_CHANGE_BYTES
            and 2 * change_bytes > size_in_bytes(self.spark, self.path)
        )
        if exceeds_size_limit or change_set_id >= _MOST_CHANGE_SETS:
            self.compact()

    def compact(self) -> None:
        """Merge the change sets into the base table. This invalidates DataFrames previously read from the table.

        Spark cannot overwrite files that it is reading, so the result is first written to a staging directory. `read`
        uses the staged copy while it is being published, or if publishing is interrupted.
        """
        self._finish_stopped_compaction()
        if self._change_sets(self.path):
            self._write(
                self.read().hint("rebalance", "year"), self._pending_path, "static"
            )
            self._completion(self._pending_path).write(
                self._completion(self.path).read()
            )
            self._state.write(_PUBLISHING)
            self._publish()

    def mark_complete(self, as_of: datetime) -> None:
        """Record that the table reflects all input received by `as_of`. Any overwrite clears this marker."""
        self._completion(self._current_path()).write(as_of.isoformat())

    def complete_as_of(self) -> datetime | None:
        """Return the timestamp recorded by `mark_complete`, or None if the table may be incomplete."""
        timestamp = self._completion(self._current_path()).read()
        return datetime.fromisoformat(timestamp) if timestamp else None

    def stored_types(self) -> Schema:
        """Return the actual schema of the table's Parquet files."""
        return (
            {}
            if self.is_empty()
            else dict(self.spark.read.parquet(self._current_path()).dtypes)
        )

    @property
    def _state(self) -> Marker:
        return Marker(self.spark, f"{self.path}.state")

    @property
    def _pending_path(self) -> str:
        return f"{self.path}.pending"

    def _current_path(self) -> str:
        return self._pending_path if self._state.read() == _PUBLISHING else self.path

    def _completion(self, path: str) -> Marker:
        """Return the completion marker, stored in the table directory so that an overwrite deletes it with the data."""
        return Marker(self.spark, f"{path}/_complete")

    def _change_sets(self, path: str) -> list[int]:
        return sorted(
            int(name.removesuffix(".done"))
            for name in list_file_names(self.spark, f"{path}/_changes/*.done")
        )

    def _commit(self, change_set_id: int) -> None:
        if change_set_id == 1:
            Marker(self.spark, f"{self.path}/_changes/keys").write(
                json.dumps(list(self.keys))
            )
        Marker(self.spark, f"{self.path}/_changes/{change_set_id}.done").write("")

    def _finish_stopped_compaction(self) -> None:
        if self._state.read() == _PUBLISHING:
            self._publish()

    def _publish(self) -> None:
        self._write(self.read(), self.path, "static")
        self._completion(self.path).write(self._completion(self._pending_path).read())
        self._state.clear()

    def _write(self, rows: DataFrame, path: str, scope: str) -> None:
        sorted_df = rows.select(*self.schema).sortWithinPartitions("year", *self.keys)
        sorted_df.write.option("partitionOverwriteMode", scope).parquet(
            path, mode="overwrite", partitionBy="year"
        )
