"""Home value drawdown alerts. Late data and revisions can add, update or retract an alert."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, year

from hearthline.analytics.monthly import (
    DEDUP_ORDER,
    MONTH_KEY,
    get_latest_records,
    year_of_month,
)
from hearthline.analytics.price_history import find_price_alerts
from hearthline.operators.selection import keep_last, stack
from hearthline.session import materialize
from hearthline.streaming.runner import RunningStream, StreamOutput

_ALERT_KEY = ["region_id", "peak_month"]
_ALERT_SCHEMA = {
    "region_id": "bigint",
    "peak_month": "date",
    "peak_value": "double",
    "alert_month": "date",
    "zhvi": "double",
}
_INDEX_UPDATE_SCHEMA = {
    "region_id": "bigint",
    "month": "int",
    "loaded_at": "timestamp_ntz",
    "zhvi": "double",
    "year": "int",
}


def stream_drawdown_alerts(index: DataFrame, output: StreamOutput) -> RunningStream:
    """Maintain one alert for each peak from which a region's home values have fallen by 10%.

    A revision to any month can change every later peak, so the job stores each region's latest monthly values and
    recomputes the alerts for the regions in each batch. Retracted alerts are soft-deleted by setting `is_standing`
    to false, so consumers who acted on an alert can see that it was retracted.
    """
    values_table = output.table("alert_values", _INDEX_UPDATE_SCHEMA, MONTH_KEY)
    alerts_table = output.table(
        "price_alerts",
        {**_ALERT_SCHEMA, "is_standing": "boolean", "year": "int"},
        _ALERT_KEY,
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates = materialize(
            get_latest_records(batch_df).withColumn("year", year_of_month())
        )
        stored_versions = values_table.near(updates).select(
            *MONTH_KEY, struct(*DEDUP_ORDER).alias("known")
        )
        is_new_version = col("known").isNull() | (struct(*DEDUP_ORDER) > col("known"))
        values_table.upsert(
            updates.join(stored_versions, MONTH_KEY, "left").filter(is_new_version)
        )

        affected_regions = updates.select("region_id")
        previous_alerts = alerts_table.lookup(affected_regions).drop("year")
        current_alerts = find_price_alerts(
            values_table.lookup(affected_regions)
        ).withColumn("is_standing", lit(True))
        retracted_alerts = previous_alerts.withColumn("is_standing", lit(False))
        merged_alerts = keep_last(
            stack([retracted_alerts, current_alerts]), _ALERT_KEY, ["is_standing"]
        )
        alerts_table.upsert(
            merged_alerts.subtract(previous_alerts).withColumn(
                "year", year("peak_month")
            )
        )

    writer = index.select(
        "region_id", "obs_date", *DEDUP_ORDER
    ).writeStream.foreachBatch(process_batch)
    query = output.start(writer, "price_alerts")
    return RunningStream(
        [query],
        lambda: alerts_table.read().filter("is_standing").select(*_ALERT_SCHEMA),
    )
