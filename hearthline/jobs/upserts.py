"""Upsert new downloads into tables that hold one current row per key.

Each row stores the label of the merge that last changed it, along with its previous values. Merges are idempotent:
a rerun changes nothing and reports the same outcomes as the first run.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_xor,
    col,
    collect_set,
    count,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from hearthline import schemas
from hearthline.analytics.cleaning import (
    normalize_year_column,
    nullify_suppressed_values,
)
from hearthline.analytics.monthly import MONTH_KEY, monthly_values, year_of_month
from hearthline.analytics.panel import PANEL_KEY
from hearthline.catalog import MEASURES
from hearthline.functions.dates import month_number, month_start
from hearthline.operators.joins import split_by_keys
from hearthline.operators.selection import keep_last
from hearthline.schemas import Schema, to_ddl
from hearthline.session import materialize, run_together
from hearthline.sources import index, survey
from hearthline.sources.files import Marker
from hearthline.sources.stored import YearlyTable

_INITIAL_LABEL = ""


@dataclass(frozen=True)
class UpsertTable:
    """A stored table with key columns `keys`, which must include `year`, and value columns `values`."""

    spark: SparkSession
    path: str
    keys: Schema
    values: Schema

    def merge(
        self, initial_df: DataFrame, incoming_df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Upsert `incoming_df`, which must have one row per key. The first merge seeds the table with `initial_df`.

        Returns the full table, with each row's `outcome` and its pre-merge values in `previous`. `label` defaults to
        a digest of the incoming rows, so different input is treated as a different merge.
        """
        if label == _INITIAL_LABEL:
            raise ValueError("a merge's label cannot be empty")
        tasks = [
            partial(self._start_with, initial_df),
            partial(self._receive, incoming_df, with_digest=label is None),
        ]
        _, (incoming_df, metrics) = run_together(self.spark, tasks)
        if label is None:
            label = "{row_count}:{digest}".format(**metrics)
        candidates_df = self._table.near(
            incoming_df, metrics["years"], metrics["first_keys"]
        )
        self._table.upsert(
            self._changes(incoming_df, candidates_df, label), rebalance=False
        )
        is_unchanged = col("changed_in") != label
        outcome = (
            when(is_unchanged, "unchanged")
            .when(col("previous").isNull(), "inserted")
            .otherwise("updated")
        )
        previous = when(is_unchanged, struct(*self.values)).otherwise(col("previous"))
        return self._table.read().select(
            *self.keys,
            *self.values,
            previous.alias("previous"),
            outcome.alias("outcome"),
        )

    @property
    def _table(self) -> YearlyTable:
        tracking_schema = {
            "previous": f"struct<{to_ddl(self.values)}>",
            "changed_in": "string",
        }
        schema = {**self.keys, **self.values, **tracking_schema}
        return YearlyTable(
            self.spark, self.path, schema, list(self.keys), one_row_per_key=True
        )

    def _start_with(self, rows: DataFrame) -> None:
        tracking_columns = {
            "previous": lit(None).cast(self._table.schema["previous"]),
            "changed_in": lit(_INITIAL_LABEL),
        }
        Marker(self.spark, f"{self.path}.started").run_once(
            lambda: self._table.overwrite(rows.withColumns(tracking_columns))
        )

    def _receive(
        self, incoming_df: DataFrame, with_digest: bool
    ) -> tuple[DataFrame, dict]:
        """Materialize the incoming rows and, in the same pass, collect metrics to label the merge and prune its scan."""
        rows = incoming_df.select(*self.keys, struct(*self.values).alias("new"))
        metric_exprs = [
            collect_set("year").alias("years"),
            approx_count_distinct(rows.columns[0]).alias("first_keys"),
        ]
        if with_digest:
            digest = bit_xor(xxhash64(to_json(struct(*rows.columns))))
            metric_exprs += [count("*").alias("row_count"), digest.alias("digest")]
        observation = Observation()
        rows = materialize(rows.observe(observation, *metric_exprs))
        return rows, observation.get

    def _changes(
        self, incoming_df: DataFrame, candidates_df: DataFrame, label: str
    ) -> DataFrame:
        """Return incoming rows that are new or differ from the stored `candidates_df`, with their previous values."""
        matched_df, _ = split_by_keys(
            candidates_df, incoming_df, self._table.leading_keys
        )
        existing_df = matched_df.select(
            *self.keys, struct(*self.values).alias("previous")
        )
        changed_df = incoming_df.join(existing_df, list(self.keys), "left").filter(
            ~col("new").eqNullSafe(col("previous"))
        )
        return changed_df.select(
            *self.keys, "new.*", "previous", lit(label).alias("changed_in")
        )


def upsert_index(
    staged: DataFrame, files: DataFrame, output_dir: str, label: str | None = None
) -> DataFrame:
    """Upsert downloaded home values into `index_current.parquet`, which is seeded with the staged monthly values.

    Duplicates for a region and month resolve to the largest positive value. Empty cells never overwrite stored values.
    """
    keys = {"region_id": "bigint", "month_start": "date", "year": "int"}
    date_columns = {"month_start": month_start(col("month")), "year": year_of_month()}
    table = UpsertTable(
        staged.sparkSession,
        f"{output_dir}/index_current.parquet",
        keys,
        {"zhvi": "double"},
    )
    valid_df = index.unpivot_files(index.select_preferred_files(files)).filter(
        col("region_id").isNotNull() & (col("zhvi") > 0)
    )
    incoming_df = (
        valid_df.withColumn("month", month_number("obs_date"))
        .groupBy(MONTH_KEY)
        .agg(F.max("zhvi").alias("zhvi"))
    )
    merged_df = table.merge(
        monthly_values(staged).withColumns(date_columns),
        incoming_df.withColumns(date_columns),
        label,
    )
    return merged_df.select(
        "region_id",
        "month_start",
        "zhvi",
        col("previous.zhvi").alias("previous_zhvi"),
        "outcome",
    )


def upsert_survey(
    staged: DataFrame, payloads: DataFrame, output_dir: str, label: str | None = None
) -> DataFrame:
    """Upsert downloaded survey rows into `survey_current.parquet`, which is seeded with the latest staged row per key.

    The most recently fetched row replaces the entire stored row, even where its values are null.
    """
    keys = {name: schemas.SURVEY[name] for name in PANEL_KEY}
    values = {"state_fips": "string", **schemas.MEASURE_TYPES}
    table = UpsertTable(
        staged.sparkSession, f"{output_dir}/survey_current.parquet", keys, values
    )
    initial_df = _get_latest_survey_rows(normalize_year_column(staged), "loaded_at")
    incoming_df = _get_latest_survey_rows(
        survey.parse_survey_rows(payloads), "fetched_at", "payload_id"
    )
    return table.merge(initial_df, incoming_df, label).drop("previous")


def _get_latest_survey_rows(rows: DataFrame, *order_columns: str) -> DataFrame:
    return keep_last(
        nullify_suppressed_values(rows.dropna(subset=PANEL_KEY)),
        PANEL_KEY,
        [*order_columns, *MEASURES, "state_fips"],
    )
