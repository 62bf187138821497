"""The panel: the three sources, brought to yearly frequency and merged into one region-by-year table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from hearthline import schemas
from hearthline.analytics.cleaning import (
    clean_index,
    clean_series,
    clean_survey,
    normalize_year_column,
)
from hearthline.functions.dates import within_years
from hearthline.functions.housing import price_to_income
from hearthline.operators.joins import skew_join
from hearthline.operators.timeseries import compute_annual_means, collect_distinct_years

PANEL_KEY = ["region_name", "year"]


def build_panel(
    series: DataFrame,
    survey: DataFrame,
    index: DataFrame,
    years: Sequence[int] | None = None,
    from_text: bool = False,
) -> DataFrame:
    """Clean and join the staged sources for the given years, or for all survey years by default.

    The index is by far the largest source and most of its years have no survey, so the survey years are collected
    first and pushed down as a filter on the index scan. Set `from_text` if that scan parses its dates from strings.
    """
    survey = normalize_year_column(survey)
    if years is None:
        years = collect_distinct_years(survey)
    else:
        survey = survey.filter(col("year").isin(list(years)))
    index = index.filter(within_years("obs_date", years, from_text))
    return merge_sources(
        compute_national_means(clean_series(series)),
        clean_survey(survey),
        annual_index(clean_index(index)),
    )


def compute_national_means(series: DataFrame) -> DataFrame:
    """Compute the annual mean of each cleaned series, regardless of its frequency."""
    return compute_annual_means(series, "obs_date")


def annual_index(index: DataFrame) -> DataFrame:
    """Average the cleaned home values by region name and year, including all revisions and same-named regions."""
    return compute_annual_means(index, "obs_date", ["region_name"], ["zhvi"])


def merge_sources(
    national_means: DataFrame, survey: DataFrame, annual_index: DataFrame
) -> DataFrame:
    """Inner join the cleaned survey to the annual index, then left join the national means by year.

    Region names must match exactly. The price-to-income ratio is recomputed at full precision. `national_means` is
    broadcast because it has one row per calendar year. Extra input columns are placed after the panel columns.
    """
    merged = skew_join(survey, annual_index, PANEL_KEY).join(
        broadcast(national_means), "year", "left"
    )
    panel_columns = [name for name in schemas.PANEL if name in merged.columns]
    extra_columns = [name for name in merged.columns if name not in schemas.PANEL]
    return merged.withColumn("price_to_income_ratio", price_to_income()).select(
        *panel_columns, *extra_columns
    )
