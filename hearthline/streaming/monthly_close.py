"""Monthly mean home value per state, computed from the rows loaded before the month closed."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    lit,
    trunc,
    try_divide,
    when,
    year,
)

from hearthline import schemas
from hearthline.analytics.markets import area_name
from hearthline.functions.numeric import is_finite_positive
from hearthline.operators.selection import stack
from hearthline.session import materialize, run_together
from hearthline.sources.stored import YearlyTable
from hearthline.streaming.index_log import group_by_index_row
from hearthline.streaming.runner import RunningStream, StreamOutput

# A month closes this many calendar months after it starts, e.g. January closes on 1 April.
MONTHS_TO_CLOSE = 3

_MONTH_KEY_SCHEMA = {"area_name": "string", "month_start": "date", "year": "int"}
_TOTALS_SCHEMA = {
    "on_time_rows": "bigint",
    "late_rows": "bigint",
    "on_time_sum": "double",
}
_ARRIVAL_SCHEMA = {**schemas.INPUT_TABLES["index_staged"], "known_at": "timestamp_ntz"}


def monthly_close(
    index: DataFrame, output: StreamOutput, months_to_close: int = MONTHS_TO_CLOSE
) -> RunningStream:
    """Maintain monthly totals per area, and route rows first loaded after their month closed to the late rows table."""
    totals_table = output.table(
        "monthly_close",
        {**_MONTH_KEY_SCHEMA, **_TOTALS_SCHEMA, "batch_id": "bigint"},
        list(_MONTH_KEY_SCHEMA),
    )
    index_log = output.index_log("checkpoints/monthly_close_seen", _ARRIVAL_SCHEMA)
    is_new = col("is_new")
    became_on_time = col("turned_on_time")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = index_log.add(
            _get_earliest_arrivals(batch_df, index_log.earlier(batch_df, batch_id)),
            batch_id,
        )
        changes = _find_status_changes(arrivals, months_to_close)
        deltas = changes.groupBy(
            area_name().alias("area_name"), "month_start", "year"
        ).agg(
            count_if(became_on_time).alias("on_time_rows"),
            (count_if(is_new) - count_if(became_on_time)).alias("late_rows"),
            F.sum(when(became_on_time, col("zhvi"))).alias("on_time_sum"),
            lit(batch_id).cast("bigint").alias("batch_id"),
        )
        late_row_updates = changes.filter(col("is_late") | ~is_new)
        upsert_late_rows = partial(
            _get_late_rows_table(output).upsert, late_row_updates
        )
        run_together(
            output.spark,
            [
                partial(_merge_totals_idempotently, totals_table, deltas),
                upsert_late_rows,
            ],
        )

    def read_result() -> DataFrame:
        mean_zhvi = try_divide("on_time_sum", "on_time_rows").alias("mean_zhvi")
        return totals_table.read().select(
            "area_name", "month_start", "on_time_rows", "late_rows", mean_zhvi
        )

    valid_df = index.filter(
        col("obs_date").isNotNull() & is_finite_positive(col("zhvi"))
    )
    return RunningStream(
        [
            output.start(
                valid_df.writeStream.foreachBatch(process_batch), "monthly_close"
            )
        ],
        read_result,
    )


def read_late_rows(output: StreamOutput) -> DataFrame:
    """Read the rows that `monthly_close` marked as late, each with its earliest load time."""
    return (
        _get_late_rows_table(output)
        .read()
        .filter("is_late")
        .select(*schemas.INDEX, "loaded_at")
    )


def _get_late_rows_table(output: StreamOutput) -> YearlyTable:
    schema = {
        **schemas.INPUT_TABLES["index_staged"],
        "is_late": "boolean",
        "year": "int",
    }
    return output.table("late_rows", schema, list(schemas.INDEX))


def _get_earliest_arrivals(batch_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the batch's distinct rows that are new or predate `known_at`, their earliest load in `previous_df`."""
    existing_df = previous_df.select(*schemas.INDEX, col("loaded_at").alias("known_at"))
    earliest_df = group_by_index_row(stack([existing_df, batch_df])).agg(
        *[F.min(name).alias(name) for name in ("loaded_at", "known_at")]
    )
    return earliest_df.filter(
        col("known_at").isNull() | (col("loaded_at") < col("known_at"))
    )


def _find_status_changes(arrivals: DataFrame, months_to_close: int) -> DataFrame:
    """Return the arrivals that are late or newly classified as on time.

    A late row is reclassified as on time if a later batch has a duplicate that was loaded before the month closed.
    """
    month_start = trunc("obs_date", "month")

    def is_on_time(timestamp_col: str) -> Column:
        return col(timestamp_col).cast("date") < add_months(
            month_start, months_to_close
        )

    is_new = col("known_at").isNull()
    status_cols = {
        "is_late": ~is_on_time("loaded_at"),
        "is_new": is_new,
        "turned_on_time": is_on_time("loaded_at") & (is_new | ~is_on_time("known_at")),
    }
    changes = arrivals.withColumns(status_cols).filter(
        col("is_late") | col("turned_on_time")
    )
    return changes.withColumns({"month_start": month_start, "year": year("obs_date")})


def _merge_totals_idempotently(figures: YearlyTable, additions: DataFrame) -> None:
    """Add a batch's deltas to the stored totals, skipping months to which the batch was already applied."""
    additions = materialize(additions)
    stored_totals = figures.lookup(additions.select(*_MONTH_KEY_SCHEMA))
    pending_deltas = additions.join(
        stored_totals, [*_MONTH_KEY_SCHEMA, "batch_id"], "left_anti"
    )
    sum_exprs = [F.sum(name).alias(name) for name in _TOTALS_SCHEMA]
    figures.upsert(
        stored_totals.unionByName(pending_deltas)
        .groupBy(*_MONTH_KEY_SCHEMA)
        .agg(*sum_exprs, F.max("batch_id").alias("batch_id"))
    )
