"""Precompute every dashboard view for every selectable setting, so the dashboard can be served without Spark."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from hearthline.analytics import views
from hearthline.catalog import METRICS, SURVEY_YEARS
from hearthline.operators.selection import stack
from hearthline.session import run_together, create_small_table
from hearthline.sources.stored import overwrite_table


class _ViewSettings(NamedTuple):
    """The expression that gives each row's setting (`of_row`), and all settings a view supports (`offered`)."""

    of_row: Column
    offered: list[str]


def export_views(
    panel: DataFrame,
    region_codes: DataFrame,
    output_dir: str,
    years: Sequence[int] = SURVEY_YEARS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Overwrite one table per view under `views/`, and return the row count for each view and `setting`.

    Each view is computed once for all of its settings rather than once per setting.
    """
    spark = panel.sparkSession
    by_year = _ViewSettings(col("year").cast("string"), [str(year) for year in years])
    year_metric_keys = [f"{year}/{metric}" for year in years for metric in metrics]
    by_year_and_metric = _ViewSettings(
        concat_ws("/", "year", "metric"), year_metric_keys
    )
    single_setting = _ViewSettings(lit("all"), ["all"])
    exports = {
        "year_summary": (views.year_summary(panel, years), by_year),
        "metric_by_region": (
            views.metric_by_region(panel, region_codes, years, metrics),
            by_year_and_metric,
        ),
        "top_regions": (views.top_regions(panel, years, metrics), by_year_and_metric),
        "national_trend": (views.national_trend(panel), single_setting),
        "top_regions_over_time": (
            views.get_top_regions_over_time(panel),
            single_setting,
        ),
        "region_history": (views.get_all_region_histories(panel), single_setting),
    }

    def export_view(name: str) -> DataFrame:
        view_df, settings = exports[name]
        stored_df = overwrite_table(
            view_df.withColumn("setting", settings.of_row),
            f"{output_dir}/views/{name}.parquet",
        )
        return stored_df.select(
            lit(name).alias("view_name"), "setting", lit(1).alias("row_count")
        )

    count_dfs = run_together(spark, [partial(export_view, name) for name in exports])
    zero_counts = [
        (name, setting, 0)
        for name, (_, settings) in exports.items()
        for setting in settings.offered
    ]
    zero_counts_df = create_small_table(
        spark,
        zero_counts,
        {"view_name": "string", "setting": "string", "row_count": "int"},
    )
    return (
        stack([zero_counts_df, *count_dfs])
        .groupBy("view_name", "setting")
        .agg(F.sum("row_count").alias("row_count"))
    )
