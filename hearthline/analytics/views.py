"""Dashboard queries over the panel. Each function returns the data for one view.

Rankings apply to panel rows, not distinct regions: a region with conflicting survey rows counts once per row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    lit,
    when,
    xxhash64,
)

from hearthline.catalog import MEASURES, METRICS
from hearthline.functions.numeric import in_thousands, round_half_even
from hearthline.operators.joins import skew_join
from hearthline.operators.ranking import add_running_totals
from hearthline.operators.selection import top_n_per_group
from hearthline.session import create_small_table

# The value axis of a chart ends at this multiple of its largest value.
AXIS_HEADROOM = 1.1

# Dollar means that agree to this many decimal places are tied; further digits depend on summation order.
_TIE_DECIMALS = 6

HISTORY_COLUMNS = (
    "region_name",
    "year",
    "median_home_value",
    "median_household_income",
    "price_to_income_ratio",
)


def unpivot_metrics(
    panel: DataFrame, metrics: Sequence[str] = METRICS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per panel row and non-null metric. Raise `ValueError` for an unknown metric name."""
    unknown_metrics = [metric for metric in metrics if metric not in METRICS]
    if unknown_metrics:
        raise ValueError(
            f"unknown metric {unknown_metrics[0]!r}; choose from {', '.join(METRICS)}"
        )
    value_columns = [col(metric).cast("double").alias(metric) for metric in metrics]
    unpivoted = panel.unpivot(
        ["year", "region_name", *keep], value_columns, "metric", "metric_value"
    )
    return unpivoted.filter(col("metric_value").isNotNull())


def year_summary(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute unweighted means of five key metrics per requested year; years missing from the panel get nulls."""
    means = (
        panel.filter(col("year").isin(list(years)))
        .groupBy("year")
        .agg(
            round_half_even(avg("price_to_income_ratio"), 2).alias(
                "price_to_income_ratio"
            ),
            in_thousands(avg("median_home_value")).alias("home_value_k"),
            in_thousands(avg("median_household_income")).alias("household_income_k"),
            round_half_even(avg("mortgage30us"), 2).alias("mortgage_rate"),
            round_half_even(avg("median_gross_rent"))
            .try_cast("bigint")
            .alias("gross_rent"),
        )
    )
    # Safe to broadcast: both sides have at most one row per requested year.
    requested_years = create_small_table(
        panel.sparkSession, [(year,) for year in set(years)], {"year": "int"}
    )
    return requested_years.join(broadcast(means), "year", "left")


def national_trend(panel: DataFrame) -> DataFrame:
    """Return the national mortgage rate and sale price for each panel year that has both, sorted by year."""
    means = panel.groupBy("year").agg(
        avg("mortgage30us").alias("mortgage30us"), avg("mspus").alias("mspus")
    )
    return means.dropna().orderBy("year")


def with_postal_codes(df: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Add `postal_code` by left joining on the exact region name; unmatched names get null."""
    return skew_join(
        df, region_codes.select("region_name", "postal_code"), ["region_name"], "left"
    )


def metric_by_region(
    panel: DataFrame,
    region_codes: DataFrame,
    years: Sequence[int],
    metrics: Sequence[str],
) -> DataFrame:
    """Return map data for each year and metric: the value for every region that has a postal code."""
    metric_values = unpivot_metrics(
        panel.filter(col("year").isin(list(years))), metrics
    )
    matched = with_postal_codes(metric_values, region_codes).filter(
        col("postal_code").isNotNull()
    )
    return matched.select(
        "year", "metric", "region_name", "postal_code", "metric_value"
    )


def top_regions(
    panel: DataFrame,
    years: Sequence[int],
    metrics: Sequence[str],
    places: int = 10,
    lowest_first: bool = False,
) -> DataFrame:
    """Return the top (or bottom) `places` rows per year and metric, breaking ties by ascending region name."""
    metric_values = unpivot_metrics(
        panel.filter(col("year").isin(list(years))), metrics
    )
    sort_order = asc("metric_value") if lowest_first else desc("metric_value")
    ranked = top_n_per_group(
        metric_values, ["year", "metric"], [sort_order, "region_name"], places
    )
    return ranked.select("year", "metric", "place", "region_name", "metric_value")


def build_leaderboards(panel: DataFrame, places: int = 10) -> DataFrame:
    """Return the top and bottom `places` rows for every year and metric in a single pass over the panel."""
    entries = unpivot_metrics(panel).withColumn(
        "direction", explode(lit(["highest", "lowest"]))
    )
    value_if_highest = when(col("direction") == "highest", col("metric_value"))
    group_keys = ["year", "metric", "direction"]
    ranked = top_n_per_group(
        entries,
        group_keys,
        [value_if_highest.desc(), "metric_value", "region_name"],
        places,
    )
    return ranked.select(*group_keys, "place", "region_name", "metric_value")


def get_region_history(
    panel: DataFrame, region_names: Sequence[str], default_region: str
) -> DataFrame:
    """Return yearly home value, income and their ratio per requested region; unknown names use `default_region`."""
    histories = panel.filter(
        col("region_name").isin(*region_names, default_region)
    ).select(*HISTORY_COLUMNS)
    # Safe to broadcast: the size of both tables is bounded by the number of requested names.
    known_regions = histories.select("region_name").distinct()
    resolved_regions = (
        create_small_table(
            panel.sparkSession,
            [(name,) for name in set(region_names)],
            {"requested": "string"},
        )
        .join(broadcast(known_regions), col("requested") == col("region_name"), "left")
        .select(
            "requested",
            coalesce("region_name", lit(default_region)).alias("region_name"),
        )
    )
    joined = histories.join(broadcast(resolved_regions), "region_name")
    return joined.select("requested", *HISTORY_COLUMNS).orderBy(
        "requested", *HISTORY_COLUMNS
    )


def get_all_region_histories(panel: DataFrame) -> DataFrame:
    """Return the rows that `get_region_history` would return if every region in the panel were requested once."""
    return panel.select(col("region_name").alias("requested"), *HISTORY_COLUMNS)


def compute_region_means(panel: DataFrame) -> DataFrame:
    """Compute each region's mean and maximum annual home value over all its panel rows."""
    return panel.groupBy("region_name").agg(
        avg("zhvi").alias("mean_zhvi"), F.max("zhvi").alias("highest_zhvi")
    )


def get_most_expensive_regions(panel: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the `top_n` rows of `compute_region_means` by mean home value, breaking ties by ascending region name."""
    rounded_mean = round_half_even(col("mean_zhvi"), _TIE_DECIMALS)
    return (
        compute_region_means(panel)
        .orderBy(rounded_mean.desc(), "region_name")
        .limit(top_n)
    )


def get_top_regions_over_time(panel: DataFrame, top_n: int = 15) -> DataFrame:
    """Return yearly home values of the most expensive regions, sorted by year and value, with a shared axis limit."""
    top_regions = (
        get_most_expensive_regions(panel, top_n)
        .agg(
            collect_list("region_name").alias("names"),
            (F.max("highest_zhvi") * AXIS_HEADROOM).alias("axis_max"),
        )
        .select(explode("names").alias("region_name"), "axis_max")
    )
    joined = panel.join(broadcast(top_regions), "region_name")
    # The hash salts the sort key, so a skewed region and year with many conflicting rows can span partitions.
    ordered = joined.orderBy("year", "zhvi", "region_name", xxhash64(*MEASURES))
    return ordered.select("year", "region_name", "zhvi", "axis_max")


def list_regions(panel: DataFrame) -> DataFrame:
    """List the selectable regions, numbered in name order, with the years that each covers."""
    regions = panel.groupBy("region_name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        count_distinct("year").alias("year_count"),
        lit(1).alias("regions"),
    )
    # Number rows with a distributed running total: only one subtotal per shuffle partition goes through a single task.
    numbered = add_running_totals(regions, [], "region_name", ["regions"])
    row_number = col("regions_through").alias("place")
    return numbered.select(
        "region_name", row_number, "first_year", "last_year", "year_count"
    )
