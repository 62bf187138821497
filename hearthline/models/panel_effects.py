"""Decompose affordability into region and year fixed effects.

This is a two-way fixed-effects least-squares fit of the log price-to-income ratio. Demeaning by region (the within
transformation) eliminates the region effects and leaves one normal equation per year. Spark aggregates that system
exactly, without iteration, and its size depends only on the number of years.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    explode,
    log,
    size,
    sort_array,
    when,
)

from hearthline.analytics.panel import PANEL_KEY
from hearthline.operators.components import union_components
from hearthline.session import materialize, create_small_table


def fit_region_year_effects(panel: DataFrame) -> DataFrame:
    """Return the mean positive ratio per region and year, with the fitted `region_level` and `year_factor`.

    In each set of years connected by shared regions, the earliest is the baseline and has factor 1.
    """
    region_window = Window.partitionBy("region_name")
    valid_df = panel.filter(col("price_to_income_ratio") > 0)
    ratios = valid_df.groupBy(PANEL_KEY).agg(
        avg("price_to_income_ratio").alias("ratio")
    )
    observations = materialize(
        ratios.withColumn(
            "deviation", log("ratio") - avg(log("ratio")).over(region_window)
        )
    )
    effects = create_small_table(
        panel.sparkSession,
        _fit_year_effects(observations).items(),
        {"year": "int", "effect": "double"},
    )
    return observations.join(broadcast(effects), "year").select(
        *PANEL_KEY,
        "ratio",
        exp(avg(log("ratio") - col("effect")).over(region_window)).alias(
            "region_level"
        ),
        exp("effect").alias("year_factor"),
    )


def _fit_year_effects(observations: DataFrame) -> dict[int, float]:
    """Return each year's log effect. Only one value per year and per pair of years is collected to the driver."""
    deviations = dict(observations.groupBy("year").sum("deviation").collect())
    years = sorted(deviations)
    if not years:
        return {}
    overlap = _compute_year_overlap(observations, years)
    normal_matrix = np.diag(overlap.sum(axis=1)) - overlap
    year_indices = np.arange(len(years))
    is_free = union_components(year_indices, *np.nonzero(overlap)) != year_indices
    effects = np.zeros(len(years))
    rhs = np.array([deviations[year] for year in years])
    effects[is_free] = np.linalg.solve(
        normal_matrix[np.ix_(is_free, is_free)], rhs[is_free]
    )
    return dict(zip(years, effects.tolist()))


def _compute_year_overlap(observations: DataFrame, years: list[int]) -> np.ndarray:
    """Count the regions observed in each pair of years, weighting each by the inverse of its number of years."""
    region_years = observations.groupBy("region_name").agg(
        sort_array(collect_list("year")).alias("years")
    )
    year_set_weights = region_years.groupBy("years").agg(
        (count("*") / size("years")).alias("weight")
    )
    weight_sums = array(
        [
            F.sum(when(array_contains("years", year), col("weight")).otherwise(0))
            for year in years
        ]
    )
    overlap_by_year = dict(
        year_set_weights.withColumn("year", explode("years"))
        .groupBy("year")
        .agg(weight_sums)
        .collect()
    )
    return np.array([overlap_by_year[year] for year in years])
