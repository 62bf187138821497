"""Coverage and revision statistics for the home value index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    struct,
    when,
)

from hearthline.analytics.monthly import (
    DEDUP_ORDER,
    MONTH_KEY,
    region_history_window,
    filter_valid_records,
    year_of_month,
)
from hearthline.functions.dates import month_start


def compute_monthly_coverage(values: DataFrame) -> DataFrame:
    """Compute each region's date range and gaps in monthly values, to identify yearly means based on few months."""
    gaps_df = values.withColumn(
        "gap", col("month") - lag("month").over(region_history_window()) - 1
    )
    return gaps_df.groupBy("region_id").agg(
        month_start(F.min("month")).alias("first_month"),
        month_start(F.max("month")).alias("last_month"),
        count("*").alias("month_count"),
        coalesce(F.sum("gap"), lit(0)).alias("missing_months"),
        count_if(col("gap") > 0).alias("gap_count"),
        coalesce(F.max("gap"), lit(0)).alias("longest_gap"),
    )


def summarize_revisions(index: DataFrame) -> DataFrame:
    """Summarize the count, mean size and mean delay of revisions to each year's monthly values.

    A revision is the relative change from the first loaded value to the latest. Ties on load time are broken by the
    largest value.
    """
    versions_df = (
        filter_valid_records(index)
        .groupBy(MONTH_KEY)
        .agg(
            F.min(struct("loaded_at", (-col("zhvi")).alias("negated"))).alias("first"),
            F.max(struct(*DEDUP_ORDER)).alias("current"),
        )
    )
    first_value = -col("first.negated")
    is_revised = col("current.zhvi") != first_value
    revision = when(is_revised, col("current.zhvi") / first_value - 1)
    return versions_df.groupBy(year_of_month().alias("year")).agg(
        count("*").alias("value_count"),
        count_if(is_revised).alias("revised_count"),
        avg(revision).alias("mean_revision"),
        avg(F.abs(revision)).alias("mean_revision_size"),
        avg(when(is_revised, datediff("current.loaded_at", "first.loaded_at"))).alias(
            "mean_days_later"
        ),
    )
