"""Latest home value per region and month: the base table for all price history analyses.

The table is deduplicated to one row per region and `month` (a `month_number`), however often that month was loaded.
A region's history is therefore bounded by the number of calendar months, and can be sorted or held in a single task
even if the staged data is heavily skewed towards that region.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from hearthline.functions.dates import month_number, within_years
from hearthline.functions.numeric import finite_mean, is_finite_positive, log_ratio
from hearthline.operators.partitioning import spread
from hearthline.operators.selection import keep_last

MONTH_KEY = ["region_id", "month"]

# Deduplication keeps the record that sorts last by these columns for each region and month.
DEDUP_ORDER = ("loaded_at", "zhvi")

# By default, a value is a spike if it is more than twice or less than half of most of its neighbours.
SPIKE_FACTOR = 2.0

# Number of months on either side of a value that spike detection compares it with.
_SPIKE_WINDOW_RADIUS = 2


def filter_valid_records(index: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return staged rows with a region id, a date and a finite positive `zhvi`, passing through the `keep` columns."""
    has_key = col("region_id").isNotNull() & col("obs_date").isNotNull()
    valid_df = index.filter(has_key & is_finite_positive(col("zhvi")))
    return valid_df.select(
        "region_id", month_number("obs_date").alias("month"), *DEDUP_ORDER, *keep
    )


def get_latest_records(index: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the most recently loaded valid record per region id and month, breaking ties by the largest `zhvi`."""
    return keep_last(
        spread(filter_valid_records(index, keep), *MONTH_KEY), MONTH_KEY, DEDUP_ORDER
    )


def monthly_values(index: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the output of `get_latest_records` without the `loaded_at` column."""
    return get_latest_records(index, keep).drop("loaded_at")


def region_history_window() -> WindowSpec:
    """Return a window partitioned by region and ordered by month."""
    return Window.partitionBy("region_id").orderBy("month")


def year_of_month() -> Column:
    """Return the calendar year of the `month` column."""
    return floor(col("month") / 12).cast("int")


def previous_month_value() -> Column:
    """Return the region's value in the previous calendar month, or null if that month is missing."""
    return when(
        lag("month").over(region_history_window()) == col("month") - 1,
        lag("zhvi").over(region_history_window()),
    )


def log_growth() -> Column:
    """Return the region's month-over-month log growth, or null if the previous calendar month is missing."""
    return log_ratio(col("zhvi"), previous_month_value())


def flag_spikes(
    values: DataFrame, slip_factor: float = SPIKE_FACTOR, as_of_year_end: bool = False
) -> DataFrame:
    """Flag spikes in `is_slip` and add `log_growth` as `growth`, null into or out of a spike. No rows are dropped.

    A spike, such as a misplaced decimal point, is more than `slip_factor` times above, or below, the majority of values
    within two months of it, itself included. Only transient outliers qualify: steep trends and lasting level shifts
    are not flagged, however large. The exception is a jump in the first or last month, which cannot be confirmed and
    is flagged. An infinite factor disables detection. With `as_of_year_end`, values from later years are excluded from
    the comparison to avoid look-ahead.
    """
    if not slip_factor > 1:
        raise ValueError(f"slip_factor must be above 1, not {slip_factor}")
    month, zhvi = col("month"), col("zhvi")
    window_end = (
        least(month + _SPIKE_WINDOW_RADIUS, 12 * year_of_month() + 11)
        if as_of_year_end
        else month + _SPIKE_WINDOW_RADIUS
    )

    def get_neighbour_value(offset: int) -> Column:
        is_in_window = (
            lead(month, offset)
            .over(region_history_window())
            .between(month - _SPIKE_WINDOW_RADIUS, window_end)
        )
        return when(is_in_window, lead(zhvi, offset).over(region_history_window()))

    offsets = [
        offset
        for offset in range(-_SPIKE_WINDOW_RADIUS, _SPIKE_WINDOW_RADIUS + 1)
        if offset
    ]
    neighbour_cols = {
        f"nearby_{i}": get_neighbour_value(offset) for i, offset in enumerate(offsets)
    }

    def holds_for_majority(predicate: Callable[[Column], Column]) -> Column:
        """Check whether `predicate` holds for most non-null values in the window, counting the current one as false."""
        return (
            sum(
                coalesce(2 * predicate(col(name)).cast("int") - 1, lit(0))
                for name in neighbour_cols
            )
            > 1
        )

    is_spike = holds_for_majority(
        lambda neighbour: zhvi > slip_factor * neighbour
    ) | holds_for_majority(lambda neighbour: neighbour > slip_factor * zhvi)
    values = spread(values, "region_id")
    flagged_df = (
        values.withColumns({**neighbour_cols, "growth": log_growth()})
        .withColumn("is_slip", is_spike)
        .drop(*neighbour_cols)
    )
    return flagged_df.withColumn(
        "growth",
        when(
            ~(col("is_slip") | lag("is_slip").over(region_history_window())),
            col("growth"),
        ),
    )


def compute_growth_without_spikes(
    values: DataFrame, slip_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Like `compute_monthly_growth`, but exclude growth into and out of the spikes detected by `flag_spikes`."""
    return (
        flag_spikes(values, slip_factor)
        .select(*MONTH_KEY, "growth")
        .filter(col("growth").isNotNull())
    )


def compute_monthly_growth(values: DataFrame) -> DataFrame:
    """Compute `log_growth` as `growth` for each region and month, dropping rows where it is null."""
    growth_df = spread(values, "region_id").select(
        *MONTH_KEY, log_growth().alias("growth")
    )
    return growth_df.filter(col("growth").isNotNull())


def compute_annual_values(values: DataFrame) -> DataFrame:
    """Compute each region's mean monthly `zhvi` for every `year` with at least one value."""
    return values.groupBy("region_id", year_of_month().alias("year")).agg(
        finite_mean(col("zhvi")).alias("zhvi")
    )


def build_annual_value_map(index: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row per region with an `annual` map from year to mean value, for each of `years` that has data."""
    yearly_df = compute_annual_values(
        monthly_values(index.filter(within_years("obs_date", years)))
    )
    return yearly_df.groupBy("region_id").agg(
        map_from_entries(collect_list(struct("year", "zhvi"))).alias("annual")
    )


def build_growth_paths(index: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Build a `path` array of yearly log growth after `first_year` for each region with a value in every year."""
    years = range(first_year, last_year + 1)
    annual_values = col("annual")
    growth_path = array(
        [log_ratio(annual_values[year], annual_values[year - 1]) for year in years[1:]]
    )
    return (
        build_annual_value_map(index, years)
        .filter(size(annual_values) == len(years))
        .select("region_id", growth_path.alias("path"))
    )
