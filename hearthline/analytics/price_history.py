"""Time series analysis of regional monthly home values: growth, gaps, outliers, seasonality and drawdowns.

The functions take the output of `monthly.monthly_values`. Each needs one shuffle by region, shared by its windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    col,
    first,
    get,
    greatest,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from hearthline.analytics.monthly import region_history_window, previous_month_value
from hearthline.functions.dates import month_start
from hearthline.operators.timeseries import fill_periods


def growth_rates(monthly_values: DataFrame) -> DataFrame:
    """Compute monthly and yearly growth factors, the trailing 12-month mean, and the value rebased to start at 100."""
    zhvi = col("zhvi")
    trailing_window = region_history_window().rangeBetween(-11, 0)
    return monthly_values.select(
        "region_id",
        _month_start_column("month", "month_start"),
        "zhvi",
        (zhvi / previous_month_value()).alias("month_factor"),
        (
            zhvi / first("zhvi").over(region_history_window().rangeBetween(-12, -12))
        ).alias("year_factor"),
        avg("zhvi").over(trailing_window).alias("trailing_mean"),
        F.count("*").over(trailing_window).cast("int").alias("trailing_months"),
        (100 * zhvi / first("zhvi").over(region_history_window())).alias("rebased"),
    )


def interpolate_gaps(monthly_values: DataFrame) -> DataFrame:
    """Fill gaps of any length in each region's monthly history by linear interpolation."""
    filled = fill_periods(monthly_values, ["region_id"], "month", interpolated=["zhvi"])
    gap_months = when(col("periods_since") == 0, 0).otherwise(col("gap_length"))
    return filled.select(
        "region_id",
        _month_start_column("month", "month_start"),
        "zhvi",
        gap_months.alias("gap_months"),
    )


def find_outliers(
    monthly_values: DataFrame, radius: int = 3, min_values: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return values more than `factor` times above or below the rolling median of the months within `radius`."""
    zhvi = col("zhvi")
    median = col("local_median")
    count = size("nearby")

    def value_at_offset(offset: int) -> Column:
        in_window = (
            F.abs(lead("month", offset).over(region_history_window()) - col("month"))
            <= radius
        )
        return when(in_window, lead("zhvi", offset).over(region_history_window()))

    window_values = array(
        [
            value_at_offset(offset) if offset else zhvi
            for offset in range(-radius, radius + 1)
        ]
    )
    # Pre-filter on the window's min and max: very few rows pass, and only those need a sort to find the median.
    is_candidate = (zhvi > factor * array_min("nearby")) | (
        zhvi < array_max("nearby") / factor
    )
    median_expr = (
        get("nearby", ((count - 1) / 2).cast("int"))
        + get("nearby", (count / 2).cast("int"))
    ) / 2
    outliers = (
        monthly_values.withColumn("nearby", window_values)
        .filter(is_candidate)
        .withColumn("nearby", sort_array(array_compact("nearby")))
        .withColumn("local_median", median_expr)
        .filter(
            (count >= min_values)
            & ((zhvi > factor * median) | (zhvi < median / factor))
        )
    )
    return outliers.select(
        "region_id", _month_start_column("month", "month_start"), "zhvi", "local_median"
    )


def compute_seasonal_factors(monthly_values: DataFrame) -> DataFrame:
    """Compute 12 seasonal factors per region: mean ratios to the centred 12-month moving average, scaled to mean 1."""
    centred_window = region_history_window().rangeBetween(-6, 6)
    endpoint_sum = lag("zhvi", 6).over(region_history_window()) + lead("zhvi", 6).over(
        region_history_window()
    )
    trend = when(
        F.count("*").over(centred_window) == 13,
        (F.sum("zhvi").over(centred_window) - endpoint_sum / 2) / 12,
    )
    ratios = monthly_values.select(
        "region_id",
        (pmod("month", lit(12)) + 1).alias("month_of_year"),
        (col("zhvi") / trend).alias("ratio"),
    )
    raw_factors = (
        ratios.filter(col("ratio").isNotNull())
        .groupBy("region_id", "month_of_year")
        .agg(F.count("*").alias("years_used"), avg("ratio").alias("factor"))
    )
    region_window = Window.partitionBy("region_id")
    mean_factor = avg("factor").over(region_window)
    month_count = F.count("*").over(region_window)
    normalized = raw_factors.withColumns(
        {"factor": col("factor") / mean_factor, "months": month_count}
    )
    return normalized.filter(col("months") == 12).drop("months")


def find_decline_streaks(monthly_values: DataFrame, min_months: int = 6) -> DataFrame:
    """Return every streak of at least `min_months` consecutive monthly declines."""
    declines = monthly_values.withColumn("previous", previous_month_value()).filter(
        col("zhvi") < col("previous")
    )
    # Gaps and islands: month minus row number stays constant only across consecutive months.
    streaks = declines.withColumn(
        "spell", col("month") - row_number().over(region_history_window())
    )
    summaries = streaks.groupBy("region_id", "spell").agg(
        month_start(F.min("month")).alias("first_month"),
        month_start(F.max("month")).alias("last_month"),
        F.count("*").cast("int").alias("month_count"),
        F.max("previous").alias("start_value"),
        F.min("zhvi").alias("end_value"),
    )
    return summaries.filter(col("month_count") >= min_months).drop("spell")


def with_running_peaks(monthly_values: DataFrame) -> DataFrame:
    """Add the region's running maximum, `peak_value`, and the `peak_month` in which it was first reached."""
    previous_max = F.max("zhvi").over(
        region_history_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_peak = col("record").isNull() | (col("zhvi") > col("record"))
    peak_columns = {
        "peak_value": greatest("zhvi", "record"),
        "peak_month": F.max(when(is_new_peak, col("month"))).over(
            region_history_window()
        ),
    }
    return (
        monthly_values.withColumn("record", previous_max)
        .withColumns(peak_columns)
        .drop("record")
    )


def compute_max_drawdowns(monthly_values: DataFrame) -> DataFrame:
    """Compute each region's maximum drawdown and recovery month; a region that never declined gets nulls."""
    zhvi = col("zhvi")
    peak_value = col("peak_value")
    ratio_to_peak = (zhvi / peak_value).alias("share")
    drawdown = when(
        zhvi < peak_value,
        struct(ratio_to_peak, "month", "zhvi", "peak_month", "peak_value"),
    )
    with_trough = with_running_peaks(monthly_values).withColumn(
        "trough", F.min(drawdown).over(Window.partitionBy("region_id"))
    )
    is_recovered = (col("month") > col("trough.month")) & (
        zhvi >= col("trough.peak_value")
    )
    max_drawdowns = with_trough.groupBy(
        "region_id",
        "trough.peak_month",
        "trough.peak_value",
        col("trough.month").alias("trough_month"),
        col("trough.zhvi").alias("trough_value"),
    ).agg(F.min(when(is_recovered, col("month"))).alias("recovery_month"))
    return max_drawdowns.select(
        "region_id",
        _month_start_column("peak_month"),
        "peak_value",
        _month_start_column("trough_month"),
        "trough_value",
        _month_start_column("recovery_month"),
        (col("recovery_month") - col("trough_month")).alias("months_to_recover"),
    )


def find_price_alerts(monthly_values: DataFrame) -> DataFrame:
    """For each peak, return the first month, if any, in which the region's value is at least 10% below it."""
    below_threshold = with_running_peaks(monthly_values).filter(
        10 * col("zhvi") <= 9 * col("peak_value")
    )
    alerts = below_threshold.groupBy("region_id", "peak_month", "peak_value").agg(
        F.min("month").alias("alert_month"), min_by("zhvi", "month").alias("zhvi")
    )
    return alerts.select(
        "region_id",
        _month_start_column("peak_month"),
        "peak_value",
        _month_start_column("alert_month"),
        "zhvi",
    )


def _month_start_column(month_col: str, alias: str | None = None) -> Column:
    return month_start(col(month_col)).alias(alias or month_col)
