"""A Parquet-backed log of the index rows that a stream has processed.

Nearly every index row is distinct and none can be evicted. A state store would need an entry, a lookup and a write
per row, whereas a table is written in bulk and each batch is compared only with the regions and years it affects.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, count, lit, xxhash64, year

from hearthline import schemas
from hearthline.analytics.cleaning import clean_index, region_year_key
from hearthline.functions.dates import within_years
from hearthline.operators.joins import skew_join
from hearthline.operators.partitioning import spread
from hearthline.operators.selection import stack
from hearthline.operators.timeseries import collect_distinct_years
from hearthline.session import materialize, create_small_table
from hearthline.sources.files import path_exists
from hearthline.sources.stored import overwrite_table


@dataclass(frozen=True)
class IndexLog:
    """Index rows partitioned by `batch_id`. Writes are idempotent: a replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: schemas.Schema

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._batches().select(*self.schema)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and read it back."""
        overwrite_table(df.select(*self.schema), self._folder(batch_id))
        return self.spark.read.schema(schemas.to_ddl(self.schema)).parquet(
            self._folder(batch_id)
        )

    def add_cleaned(self, index: DataFrame, batch_id: int) -> DataFrame:
        """Clean a batch of staged rows, deduplicate it against earlier batches, and `add` the new rows."""
        new_df = clean_index(index)
        if batch_id:
            existing_df = self.earlier(index, batch_id).withColumn(
                "is_known", lit(True)
            )
            new_df = (
                group_by_index_row(stack([existing_df, new_df]))
                .agg(count("is_known").alias("known"))
                .filter(col("known") == 0)
            )
        return self.add(new_df, batch_id)

    def earlier(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from batches before `batch_id` that match `df` on region name and year (null-safe)."""
        if not batch_id:
            return create_small_table(self.spark, [], self.schema)
        if not path_exists(self.spark, self._folder(batch_id - 1)):
            raise FileNotFoundError(
                f"{self.path} lacks the rows of earlier batches; start anew in an empty folder"
            )
        obs_date = col("obs_date")
        join_key = xxhash64("region_name", year(obs_date)).alias("name_year")
        affected_keys = materialize(
            df.select(join_key, year(obs_date).alias("year")).distinct()
        )
        is_null_or_out_of_range = obs_date.isNull() | ~obs_date.between(
            "0001-01-01", "9999-12-31"
        )
        year_filter = (
            within_years("obs_date", collect_distinct_years(affected_keys))
            | is_null_or_out_of_range
        )
        stored_df = (
            self._batches()
            .filter((col("batch_id") < batch_id) & year_filter)
            .select("*", join_key)
        )
        return skew_join(stored_df, affected_keys, ["name_year"], "left_semi").select(
            *self.schema
        )

    def _batches(self) -> DataFrame:
        schema = {**self.schema, "batch_id": "bigint"}
        if not path_exists(self.spark, self.path):
            return create_small_table(self.spark, [], schema)
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self.path)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


def group_by_index_row(index: DataFrame) -> GroupedData:
    """Group duplicate index rows together, ignoring load time."""
    return spread(index, region_year_key()).groupBy(
        *schemas.INDEX, region_year_key().alias("region_year")
    )
