"""Exact ranks and percentiles for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    when,
)

from hearthline.functions.numeric import interpolate
from hearthline.session import materialize


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weights: Sequence[str]
) -> DataFrame:
    """Add a running total (`<weight>_through`) and a group total (`<weight>_total`) for each weight column.

    Rows that tie on `order_col` get the same totals; `group_cols` must not be null. A plain window would sort each
    group in a single task. Instead, the rows are range-partitioned evenly, each partition is summed independently,
    and only the partition totals are combined. Range boundaries are sampled, so the partitioned data is
    materialized before it is read twice.
    """
    ranged_df = materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "slice", spark_partition_id()
        )
    )
    slice_keys = [*group_cols, "slice"]
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        ranged_df.groupBy(slice_keys)
        .agg(*[F.sum(weight).alias(weight) for weight in weights])
        .select(
            *slice_keys,
            *[
                coalesce(F.sum(name).over(preceding_slices), lit(0)).alias(
                    f"{name}_through"
                )
                for name in weights
            ],
            *[F.sum(name).over(all_slices).alias(f"{name}_total") for name in weights],
        )
    )
    slice_window = Window.partitionBy(slice_keys).orderBy(order_col)
    totals = {
        f"{weight}_through": col(f"{weight}_through") + F.sum(weight).over(slice_window)
        for weight in weights
    }
    return ranged_df.join(offsets_df, slice_keys).withColumns(totals).drop("slice")


def cumulative_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weights: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and distinct non-null value, with running totals of the row count and of `weights`.

    The row count is in the `rows` column; see `add_running_totals` for the added columns. Equal values are
    aggregated before sorting, so heavily repeated values do not cause skew.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(
            count("*").alias("rows"),
            *[F.sum(weight).alias(weight) for weight in weights],
        )
    )
    return add_running_totals(counts_df, group_cols, value_col, ["rows", *weights])


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate a `cumulative_distribution` to the exact percentile, interpolating between adjacent values."""
    position = fraction * (col("rows_total") - 1)

    def value_at(rank: Column) -> Column:
        return F.min(when(col("rows_through") > rank, col(value_col)))

    return interpolate(
        value_at(floor(position)),
        value_at(ceil(position)),
        F.max(position - floor(position)),
    )


def weighted_median(value_col: str, weight: str) -> Column:
    """Aggregate a `cumulative_distribution` to the smallest value whose cumulative weight reaches half the total."""
    reaches_half = (col(weight) > 0) & (
        2 * col(f"{weight}_through") >= col(f"{weight}_total")
    )
    return F.min(when(reaches_half, col(value_col)))
