"""Time series operators.

Windows in this module run over one row per key and period, so their size is bounded by the number of periods
rather than by the input size.
"""

from collections.abc import Mapping, Sequence
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    inline_outer,
    lead,
    lit,
    product,
    sequence,
    struct,
    when,
    year,
)
from pyspark.sql.types import NumericType

from hearthline.functions.numeric import interpolate


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def collect_distinct_years(df: DataFrame) -> list[int]:
    """Collect the distinct values of the `year` column in ascending order, limited to valid years (1 to 9999)."""
    years_df = (
        df.select("year").filter(col("year").between(MINYEAR, MAXYEAR)).distinct()
    )
    return sorted(row.year for row in years_df.collect())


def compute_annual_means(
    df: DataFrame,
    date_col: str,
    keys: Sequence[str] = (),
    value_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Compute unweighted means of `value_cols` (default: all non-key numeric columns) per key and calendar `year`.

    Nulls are ignored per column. Rows with a null date or key are dropped.
    """
    if value_cols is None:
        value_cols = [name for name in get_numeric_columns(df) if name not in keys]
    for name in (date_col, *keys):
        df = df.filter(col(name).isNotNull())
    return df.groupBy(*keys, year(date_col).alias("year")).agg(
        *[avg(name).alias(name) for name in value_cols]
    )


def fill_periods(
    points_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    interpolated: Sequence[str] = (),
) -> DataFrame:
    """Fill in the missing periods between each key's data points; `period_col` must be an integer column.

    The `interpolated` columns are linearly interpolated and all others are forward-filled. `periods_since` is the
    number of periods since the previous data point, and `gap_length` is the number of missing periods after it.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    intervals_df = points_df.select(
        "*",
        coalesce(lead(period_col).over(window) - col(period_col) - 1, lit(0)).alias(
            "gap_length"
        ),
        *[lead(name).over(window).alias(f"next_{name}") for name in interpolated],
    )
    filled_df = intervals_df.withColumn(
        "periods_since", explode(sequence(lit(0), "gap_length"))
    )
    fraction = col("periods_since") / (col("gap_length") + 1)
    fill_exprs = {
        name: interpolate(col(name), col(f"next_{name}"), fraction)
        for name in interpolated
    }
    filled_df = filled_df.withColumns(
        {period_col: col(period_col) + col("periods_since"), **fill_exprs}
    )
    return filled_df.select(*points_df.columns, "periods_since", "gap_length")


def interpolate_at(
    df: DataFrame, points_df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Linearly interpolate the values of `points_df` at the periods in `df`, dropping rows outside the points' range.

    Both inputs must have one row per key and period. `periods_since` is the number of periods since the previous
    data point.
    """
    value_cols = [name for name in points_df.columns if name not in (*keys, period_col)]
    point = struct(col(period_col).cast("bigint").alias("at"), *value_cols)
    window = Window.partitionBy(*keys).orderBy(period_col)
    intervals_df = points_df.select(
        *keys, point.alias("start"), lead(point).over(window).alias("end")
    )
    start, end = col("start"), col("end")
    offset = col(period_col) - start["at"]
    length = coalesce(end["at"] - start["at"], lit(1))
    value_exprs = [
        interpolate(start[name], end[name], offset / length).alias(name)
        for name in value_cols
    ]
    in_range_df = df.join(intervals_df, list(keys)).filter(
        (offset >= 0) & (offset < length)
    )
    return in_range_df.select(*df.columns, *value_exprs, offset.alias("periods_since"))


def align_outer(
    df: DataFrame,
    key: str,
    label_col: str,
    value_col: str,
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Full outer join the series identified by `label_col` on `key`; `output_cols` maps each label to a column name.

    As with chained joins, a key that is duplicated in several series yields the Cartesian product of their values,
    but only one shuffle is needed. A task holds one series' duplicates of one key at a time.
    """
    value_lists = [
        collect_list(
            when(col(label_col) == label, struct(col(value_col).alias(column)))
        ).alias(f"all_{column}")
        for label, column in output_cols.items()
    ]
    aligned_df = (
        df.filter(col(label_col).isin(*output_cols)).groupBy(key).agg(*value_lists)
    )
    for column in output_cols.values():
        aligned_df = aligned_df.select("*", inline_outer(f"all_{column}"))
    return aligned_df.select(key, *output_cols.values())


def running_product(factor: Column, keys: Sequence[str], period_col: str) -> Column:
    """Return the cumulative product of `factor` per key. A zero factor yields zero even after an overflow."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return when(bool_or(factor == 0).over(window), 0.0).otherwise(
        product(factor).over(window)
    )
