"""Regional affordability metrics, their distributions and their trends over time."""

from datetime import MAXYEAR, MINYEAR
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    first,
    floor,
    lag,
    lead,
    lit,
    log,
    when,
)

from hearthline.analytics.panel import PANEL_KEY, annual_index
from hearthline.analytics.series import compute_yearly_means
from hearthline.analytics.views import unpivot_metrics
from hearthline.catalog import METRICS, REGIONAL_INDICATORS
from hearthline.functions.dates import within_years
from hearthline.functions.housing import has_positive_income_and_value
from hearthline.functions.numeric import clamp
from hearthline.operators.joins import skew_join
from hearthline.operators.ranking import (
    cumulative_distribution,
    percentile,
    weighted_median,
)
from hearthline.operators.timeseries import interpolate_at, collect_distinct_years
from hearthline.session import materialize, create_small_table


def compute_affordability_change(panel: DataFrame) -> DataFrame:
    """Compare each region's ratio with its previous and first surveys, and annualize home value and income growth."""
    yearly_df = (
        panel.filter(has_positive_income_and_value())
        .groupBy(PANEL_KEY)
        .agg(
            avg("price_to_income_ratio").alias("ratio"),
            avg("median_home_value").alias("value"),
            avg("median_household_income").alias("income"),
        )
    )
    region_window = Window.partitionBy("region_name").orderBy("year")
    previous_year = lag("year").over(region_window)
    annual_growth_factors = [
        F.pow(
            col(name) / lag(name).over(region_window), 1 / (col("year") - previous_year)
        ).alias(f"{name}_factor")
        for name in ("value", "income")
    ]
    return yearly_df.select(
        *PANEL_KEY,
        "ratio",
        previous_year.alias("previous_year"),
        (col("ratio") / lag("ratio").over(region_window)).alias("ratio_vs_previous"),
        *annual_growth_factors,
        (col("ratio") / first("ratio").over(region_window)).alias("ratio_vs_first"),
    )


def rollup_by_state(panel: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Roll up households, homeownership rate and the household-weighted ratio to state, division and national level.

    Each of the n conflicting rows for a region and year is weighted by 1/n, so every level sums to the same total.
    """
    ratio = col("price_to_income_ratio")
    units = col("total_occupied_units").cast("double")
    valid_df = panel.filter(
        (ratio > 0) & (units > 0) & col("owner_occupied_units").isNotNull()
    )
    states_df = state_codes.select(
        "state_fips", col("state_name").alias("state"), "division"
    )
    enriched_df = valid_df.join(states_df, "state_fips", "left").fillna(
        "unknown", ["state", "division"]
    )
    subtotals_df = enriched_df.groupBy(*PANEL_KEY, "state", "division").agg(
        count("*").alias("rows"),
        F.sum(units).alias("units"),
        F.sum(col("owner_occupied_units").cast("double")).alias("owned"),
        F.sum(units * ratio).alias("ratio_units"),
    )
    subtotals_df = subtotals_df.withColumns(
        {
            "rows": F.sum("rows").over(Window.partitionBy(PANEL_KEY)),
            "nation": lit("all"),
        }
    )
    areas_df = subtotals_df.unpivot(
        ids=[*PANEL_KEY, "rows", "units", "owned", "ratio_units"],
        values=["state", "division", "nation"],
        variableColumnName="area_level",
        valueColumnName="area_name",
    )
    households, owned_units, weighted_ratio_sum = (
        F.sum(col(name) / col("rows")) for name in ("units", "owned", "ratio_units")
    )
    return areas_df.groupBy("year", "area_level", "area_name").agg(
        count_distinct("region_name").alias("region_count"),
        households.alias("households"),
        (100 * owned_units / households).alias("homeownership_rate"),
        (weighted_ratio_sum / households).alias("weighted_ratio"),
    )


def compute_metric_distribution(panel: DataFrame) -> DataFrame:
    """Compute exact percentiles over panel rows and the household-weighted median for each metric and year."""
    units = col("total_occupied_units")
    households = (
        when(units > 0, units).otherwise(0).cast("decimal(19, 0)").alias("households")
    )
    # Materialize first: rows are partitioned by value next, and a recomputed mean may differ in its last digit.
    weighted_df = materialize(panel.select(*PANEL_KEY, *METRICS, households))
    unpivoted_df = unpivot_metrics(weighted_df, keep=["households"])
    distribution_df = cumulative_distribution(
        unpivoted_df, ["year", "metric"], "metric_value", ["households"]
    )
    return distribution_df.groupBy("year", "metric").agg(
        F.sum("rows").alias("value_count"),
        *[
            percentile("metric_value", pct / 100).alias(f"p{pct}")
            for pct in (10, 50, 90)
        ],
        weighted_median("metric_value", "households").alias("household_median"),
    )


def compute_theil_index(panel: DataFrame) -> DataFrame:
    """Compute the yearly Theil index of the price-to-income ratio across households, between and within states.

    The index is 0 if all ratios are equal and decomposes exactly into those two components. Each row is weighted by
    its occupied units, and each of a region's n conflicting rows by a further 1/n. Rows with a null state are treated
    as one separate state.
    """
    ratio = col("price_to_income_ratio")
    units = col("total_occupied_units").cast("double")
    sum_terms = {
        "units": units,
        "mass": units * ratio,
        "log_mass": units * ratio * log(ratio),
    }
    state_totals_df = (
        panel.filter(has_positive_income_and_value() & (units > 0))
        .groupBy(*PANEL_KEY, "state_fips")
        .agg(
            count("*").alias("rows"),
            *[F.sum(term).alias(name) for name, term in sum_terms.items()],
        )
        .withColumn("rows", F.sum("rows").over(Window.partitionBy(PANEL_KEY)))
        .groupBy("year", "state_fips")
        .agg(*[F.sum(col(name) / col("rows")).alias(name) for name in sum_terms])
    )
    mean_ratio = F.sum("mass") / F.sum("units")
    mean_log_region_ratio = F.sum("log_mass") / F.sum("mass")
    mean_log_state_ratio = F.sum(col("mass") * log(col("mass") / col("units"))) / F.sum(
        "mass"
    )
    return state_totals_df.groupBy("year").agg(
        mean_ratio.alias("weighted_ratio"),
        (mean_log_region_ratio - log(mean_ratio)).alias("inequality"),
        (mean_log_state_ratio - log(mean_ratio)).alias("between_states"),
        (mean_log_region_ratio - mean_log_state_ratio).alias("within_states"),
    )


def count_quintile_transitions(panel: DataFrame) -> DataFrame:
    """Count the regions that move between each pair of affordability quintiles in consecutive survey years.

    A region is ranked by its lowest positive ratio of the year. Ties share a quintile, and 1 is the most affordable.
    """
    valid_df = panel.filter(col("price_to_income_ratio") > 0)
    ratios_df = materialize(
        valid_df.groupBy(PANEL_KEY).agg(F.min("price_to_income_ratio").alias("ratio"))
    )
    rows_below = col("rows_through") - col("rows")
    quintile = (1 + floor(5 * rows_below / col("rows_total"))).cast("int")
    quintiles_df = cumulative_distribution(ratios_df, ["year"], "ratio").select(
        "year", "ratio", quintile.alias("quintile")
    )

    region_window = Window.partitionBy("region_name").orderBy("year")
    transitions_df = skew_join(ratios_df, quintiles_df, ["year", "ratio"]).select(
        col("year").alias("from_year"),
        lead("year").over(region_window).alias("to_year"),
        col("quintile").alias("from_quintile"),
        lead("quintile").over(region_window).alias("to_quintile"),
    )
    # Safe to broadcast: one row per survey year. The semi join drops transitions that span a skipped survey.
    year_pairs_df = create_small_table(
        panel.sparkSession,
        pairwise(collect_distinct_years(ratios_df)),
        {"from_year": "int", "to_year": "int"},
    )
    consecutive_df = transitions_df.join(
        broadcast(year_pairs_df), year_pairs_df.columns, "left_semi"
    )
    counts_df = consecutive_df.groupBy(transitions_df.columns).agg(
        count("*").alias("region_count")
    )
    from_quintile_total = F.sum("region_count").over(
        Window.partitionBy("from_year", "from_quintile")
    )
    return counts_df.withColumn(
        "region_share", col("region_count") / from_quintile_total
    )


def build_interpolated_panel(survey: DataFrame, index: DataFrame) -> DataFrame:
    """Linearly interpolate income and home value for every year between a region's surveys, using cleaned sources.

    Index rows from before the first survey year or after the last are pruned at scan time.
    """
    survey_years = collect_distinct_years(
        survey.select(clamp(col("year"), MINYEAR, MAXYEAR).alias("year"))
    )
    index = index.filter(
        within_years(
            "obs_date",
            range(survey_years[0], survey_years[-1] + 1) if survey_years else [],
        )
    )
    survey_points_df = (
        survey.filter(has_positive_income_and_value())
        .dropna(subset=PANEL_KEY)
        .groupBy(PANEL_KEY)
        .agg(
            avg("median_household_income").alias("income"),
            avg("median_home_value").alias("home_value"),
        )
    )
    return interpolate_at(
        annual_index(index), survey_points_df, ["region_name"], "year"
    ).select(
        *PANEL_KEY,
        "zhvi",
        "income",
        "home_value",
        (col("home_value") / col("income")).alias("price_to_income_ratio"),
        (col("periods_since") > 0).alias("is_estimated"),
    )


def filter_regional_series(catalog: DataFrame) -> DataFrame:
    """Return the catalog series that measure a regional indicator and have a non-null region name."""
    regional_df = catalog.filter(
        col("region_name").isNotNull()
        & col("indicator_name").isin(*REGIONAL_INDICATORS)
    )
    return regional_df.select("series_id", "region_name", "indicator_name")


def join_regional_indicators(
    panel: DataFrame, observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate the panel by region and year, and left join the yearly means of each region's economic indicators."""
    indicator_aggs = [
        avg(when(col("indicator_name") == name, col("mean_value"))).alias(name)
        for name in REGIONAL_INDICATORS
    ]
    indicators_df = (
        compute_yearly_means(observations)
        .join(filter_regional_series(catalog), "series_id")
        .groupBy(PANEL_KEY)
        .agg(*indicator_aggs)
    )
    regions_df = panel.groupBy(PANEL_KEY).agg(
        F.max("zhvi").alias("zhvi"), avg("price_to_income_ratio").alias("ratio")
    )
    return regions_df.join(indicators_df, PANEL_KEY, "left")
