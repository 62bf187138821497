"""Start and manage streaming queries that resume from their checkpoints."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthline.schemas import Schema
from hearthline.session import default_settings
from hearthline.sources.stored import YearlyTable, overwrite_table
from hearthline.streaming.index_log import IndexLog

# State never expires, so keep it on executor disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class RunningStream:
    """A streaming job's queries, a reader for its output, and an optional callback run once all input is processed."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    caught_up: Callable[[], None] | None = None

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the output table. If any query fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
            if self.caught_up:
                self.caught_up()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job with the same output directory resumes from the checkpoint."""
        self.caught_up = None
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamOutput:
    """The output directory for a streaming job's tables and checkpoints, and the job's trigger interval.

    Without `every`, the job processes available input and stops. With an interval like '10 minutes', it keeps running.
    """

    spark: SparkSession
    folder: str
    every: str | None = None

    def table(self, name: str, schema: Schema, keys: Sequence[str]) -> YearlyTable:
        """Return a table in the output directory for upserting batches."""
        return YearlyTable(self.spark, f"{self.folder}/{name}.parquet", schema, keys)

    def index_log(self, name: str, schema: Schema) -> IndexLog:
        """Return a log in the output directory for appending batches of index rows."""
        return IndexLog(self.spark, f"{self.folder}/{name}.parquet", schema)

    def append(self, df: DataFrame, name: str) -> RunningStream:
        """Append each row to a Parquet table exactly once."""
        path = f"{self.folder}/{name}.parquet"
        query = self.start(df.writeStream.format("parquet").option("path", path), name)
        return RunningStream(
            [query], lambda: self.spark.read.schema(df.schema).parquet(path)
        )

    def keep(self, batch_df: DataFrame, name: str) -> DataFrame:
        """Write a query's current micro-batch to Parquet, overwriting the previous one, and read it back."""
        path = f"{self.folder}/checkpoints/{name}_batch.parquet"
        overwrite_table(batch_df, path)
        return self.spark.read.schema(batch_df.schema).parquet(path)

    def on_changes(
        self, df: DataFrame, name: str, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `batch_fn` with each micro-batch of changed rows and its ID. A restart may replay the last batch.

        Each batch is materialized first, so stateful operators run exactly once however often `batch_fn` reads it.
        This also lets `batch_fn` use adaptive query execution, which Spark disables inside a stateful query.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_fn(self.keep(batch_df, name), batch_id)

        return self.start(
            df.writeStream.outputMode("update").foreachBatch(process_batch), name
        )

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query from its checkpoint in the output directory."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with default_settings(self.spark, _STATE_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
            )
