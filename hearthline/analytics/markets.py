"""Home value comparisons across regions, states and eras."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
)

from hearthline.analytics.monthly import (
    MONTH_KEY,
    SPIKE_FACTOR,
    build_annual_value_map,
    log_growth,
    compute_monthly_growth,
    compute_growth_without_spikes,
)
from hearthline.analytics.series import compute_mortgage_rate_changes
from hearthline.catalog import ERAS
from hearthline.functions.dates import month_start
from hearthline.functions.numeric import (
    correlation,
    is_finite_positive,
    is_present,
    log_ratio,
    has_variance,
)
from hearthline.operators.joins import skew_join
from hearthline.operators.ranking import cumulative_distribution, percentile
from hearthline.session import materialize

UNKNOWN_AREA = "(unknown)"
ALL_AREAS = "(all)"

# KLL sketches are exact up to k values, and have a rank error of about 0.15% beyond that.
_QUANTILE_SKETCH_K = 2000

# Theta sketches with 2^14 entries are exact up to that cardinality, and have a standard error of 0.8% beyond it.
_THETA_SKETCH_LG_ENTRIES = 14


def area_name() -> Column:
    """Return the state name, or `UNKNOWN_AREA` if it is null."""
    return coalesce("state_name", lit(UNKNOWN_AREA))


def compute_era_growth_factors(
    index: DataFrame, eras: Mapping[str, tuple[int, int]] = ERAS
) -> DataFrame:
    """Compute each region's annualized growth factor from the year before an era to its last year, if both exist."""
    boundary_years = sorted(
        {
            year
            for first_year, last_year in eras.values()
            for year in (first_year - 1, last_year)
        }
    )
    era_structs = [
        struct(
            lit(era).alias("era"),
            col("annual")[first_year - 1].alias("start_value"),
            col("annual")[last_year].alias("end_value"),
            lit(last_year - first_year + 1).alias("years"),
        )
        for era, (first_year, last_year) in eras.items()
    ]
    region_eras_df = (
        build_annual_value_map(index, boundary_years)
        .select("region_id", inline(array(era_structs)))
        .dropna()
    )
    growth_factor = exp(log_ratio(col("end_value"), col("start_value")) / col("years"))
    return region_eras_df.withColumn("yearly_factor", growth_factor).drop("years")


def era_growth(
    index: DataFrame, eras: Mapping[str, tuple[int, int]] = ERAS
) -> DataFrame:
    """Return the output of `compute_era_growth_factors` with each era's exact median across all regions."""
    factors_df = materialize(compute_era_growth_factors(index, eras))
    distribution_df = cumulative_distribution(factors_df, ["era"], "yearly_factor")
    medians_df = distribution_df.groupBy("era").agg(
        percentile("yearly_factor", 0.5).alias("era_median")
    )
    # Safe to broadcast: one row per era.
    return factors_df.join(broadcast(medians_df), "era").select(
        *factors_df.columns, "era_median"
    )


def build_state_chained_index(values: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Build a monthly chain-linked index (base 100) for each state from the geometric mean growth of its regions.

    Each link uses only regions with a value in both that month and the previous one, so regions entering or leaving
    the data do not affect the index level.
    """
    growth_df = values.select(*MONTH_KEY, log_growth().alias("growth"))
    enriched_df = growth_df.join(
        region_codes.select("region_id", "state_fips").distinct(), "region_id"
    )
    state_growth_df = enriched_df.groupBy("state_fips", "month").agg(
        count("growth").alias("matched_regions"),
        coalesce(avg("growth"), lit(0.0)).alias("growth"),
    )
    return state_growth_df.select(
        "state_fips",
        month_start(col("month")).alias("month_start"),
        "matched_regions",
        exp("growth").alias("link_factor"),
        (
            100
            * exp(
                F.sum("growth").over(Window.partitionBy("state_fips").orderBy("month"))
            )
        ).alias("index_level"),
    )


def compute_rate_sensitivity(
    values: DataFrame, series: DataFrame, min_months: int = 36
) -> DataFrame:
    """Fit an OLS regression of each region's monthly growth on the change in the national mortgage rate."""
    growth = col("growth")
    rate_change = col("rate_change")
    # Safe to broadcast: the rate changes have one row per calendar month.
    joined_df = compute_monthly_growth(values).join(
        broadcast(compute_mortgage_rate_changes(series)), "month"
    )
    regressions_df = joined_df.groupBy("region_id").agg(
        count("*").alias("month_count"),
        regr_slope(growth, rate_change).alias("slope"),
        regr_intercept(growth, rate_change).alias("intercept"),
        F.pow(correlation(growth, rate_change), 2).alias("r_squared"),
        has_variance(rate_change).alias("has_slope"),
    )
    return regressions_df.filter(
        (col("month_count") >= min_months) & col("has_slope")
    ).drop("has_slope")


def compute_metro_sensitivity(
    values: DataFrame,
    region_codes: DataFrame,
    min_months: int = 36,
    slip_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Regress each region's monthly growth, excluding spikes, on the leave-one-out mean growth of its metro.

    A `slope` above 1 means the region amplifies its metro's movements. The leave-one-out mean is derived by subtracting
    the region's own growth from the metro total, so the cost is linear in the size of the metro.
    """
    metros_df = (
        region_codes.filter(col("metro_id").isNotNull())
        .select("region_id", "metro_id")
        .distinct()
    )
    growth = col("growth")
    leave_one_out_mean = col("rest")
    growth_df = materialize(
        compute_growth_without_spikes(values, slip_factor).join(metros_df, "region_id")
    )
    metro_totals_df = growth_df.groupBy("metro_id", "month").agg(
        F.sum(growth).alias("total"), count("*").alias("regions")
    )
    joined_df = skew_join(
        growth_df, metro_totals_df.filter(col("regions") > 1), ["metro_id", "month"]
    )
    regressions_df = (
        joined_df.withColumn(
            "rest", try_divide(col("total") - growth, col("regions") - 1)
        )
        .groupBy("region_id", "metro_id")
        .agg(
            count("*").alias("month_count"),
            regr_slope(growth, leave_one_out_mean).alias("slope"),
            correlation(growth, leave_one_out_mean).alias("correlation"),
        )
    )
    return regressions_df.filter(
        (col("month_count") >= min_months) & col("correlation").isNotNull()
    )


def value_bands(index: DataFrame) -> DataFrame:
    """Estimate the 35th, 50th and 65th percentiles (the middle tier) of cleaned home values by area and year."""
    sketches_df = _build_sketches_by_area(
        index.filter(is_finite_positive(col("zhvi"))),
        build=kll_sketch_agg_double("zhvi", _QUANTILE_SKETCH_K),
        merge=kll_merge_agg_double("sketch", _QUANTILE_SKETCH_K),
    )
    percentile_cols = [
        kll_sketch_get_quantile_double("sketch", lit(pct / 100)).alias(f"p{pct}")
        for pct in (35, 50, 65)
    ]
    return sketches_df.select(
        "year",
        "area_name",
        kll_sketch_get_n_double("sketch").alias("value_count"),
        *percentile_cols,
    )


def estimate_region_counts(index: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct counts of regions with a value in each area.

    A theta sketch retains the smallest hashes, so it is unaffected by duplicates and row order. The cumulative count
    merges the yearly sketches instead of rescanning the rows.
    """
    union_agg = theta_union_agg("sketch", _THETA_SKETCH_LG_ENTRIES)
    sketches_df = _build_sketches_by_area(
        index.filter(col("region_id").isNotNull() & is_present(col("zhvi"))),
        build=theta_sketch_agg("region_id", _THETA_SKETCH_LG_ENTRIES),
        merge=union_agg,
    )
    return sketches_df.select(
        "year",
        "area_name",
        theta_sketch_estimate("sketch").alias("regions_in_year"),
        theta_sketch_estimate(
            union_agg.over(Window.partitionBy("area_name").orderBy("year"))
        ).alias("regions_so_far"),
    )


def _build_sketches_by_area(
    index: DataFrame, build: Column, merge: Column
) -> DataFrame:
    """Build one `sketch` per year and state, plus an `ALL_AREAS` sketch per year merged from the state sketches."""
    valid_df = index.filter(col("obs_date").isNotNull())
    state_sketches_df = valid_df.groupBy(
        F.year("obs_date").alias("year"), area_name().alias("state")
    ).agg(build.alias("sketch"))
    areas_df = state_sketches_df.withColumn(
        "area_name", explode(array_distinct(array("state", lit(ALL_AREAS))))
    )
    return areas_df.groupBy("year", "area_name").agg(merge.alias("sketch"))
