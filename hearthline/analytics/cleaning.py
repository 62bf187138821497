"""Idempotent cleaning functions for each staged source. Deduplication removes exact duplicates only.

Rows that share a key but differ in a value are all retained; `quality.key_conflicts` reports them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64, year

from hearthline import schemas
from hearthline.catalog import MEASURES
from hearthline.functions.housing import (
    has_income_and_value,
    published_rate_columns,
    null_if_suppressed,
)
from hearthline.functions.numeric import is_present
from hearthline.functions.parsing import number, required_iso_date
from hearthline.operators.selection import deduplicate_rows


def clean_series(series: DataFrame) -> DataFrame:
    """Parse `obs_date` as a date and all other columns as numbers, then deduplicate.

    Non-numeric values become null and their rows are retained. An unparseable date fails the job.
    """
    obs_date = required_iso_date(col("obs_date").cast("string")).alias("obs_date")
    value_cols = [
        number(col(name).cast("string")).alias(name)
        for name in series.columns
        if name != "obs_date"
    ]
    return deduplicate_rows(series.select(obs_date, *value_cols))


def normalize_year_column(survey: DataFrame) -> DataFrame:
    """Rename the `survey_year` column to `year`, if present."""
    return survey.withColumnRenamed("survey_year", "year")


def nullify_suppressed_values(survey: DataFrame) -> DataFrame:
    """Replace suppression markers in the survey measures with null."""
    return survey.withColumns(
        {measure: null_if_suppressed(measure) for measure in MEASURES}
    )


def filter_valid_survey_rows(survey: DataFrame) -> DataFrame:
    """Keep survey rows with an income and a home value, and nullify suppression markers. Does not deduplicate."""
    return nullify_suppressed_values(
        normalize_year_column(survey).filter(has_income_and_value())
    )


def filter_valid_index_rows(index: DataFrame) -> DataFrame:
    """Keep index rows with a home value. Does not deduplicate."""
    return index.filter(is_present(col("zhvi")))


def clean_survey(survey: DataFrame) -> DataFrame:
    """Deduplicate the valid survey rows and add the homeownership rate and price-to-income ratio."""
    return deduplicate_rows(
        filter_valid_survey_rows(survey).select(*schemas.SURVEY_FACTS)
    ).withColumns(published_rate_columns())


def region_year_key() -> Column:
    """Return a hash of region id, name and year. Including the id keeps a common name from becoming a hot key."""
    return xxhash64("region_id", "region_name", year("obs_date"))


def clean_index(index: DataFrame, within: str | None = None) -> DataFrame:
    """Deduplicate the valid index rows, retaining revised values and rows with a null id, name or date.

    Rows with the same value in the `within` column are co-located in a few partitions, for a downstream aggregation
    on that column.
    """
    return deduplicate_rows(
        filter_valid_index_rows(index).select(*schemas.INDEX), region_year_key(), within
    )


def sort_for_storage(index: DataFrame) -> DataFrame:
    """Sort cleaned index rows within partitions so each region-year is contiguous. Does not shuffle.

    As the index grows, each file holds more regions, until their names overflow Parquet's dictionary and fall back to
    plain encoding. Sorting creates runs of the same name, id and rank, which compress well at any cardinality.
    """
    return index.sortWithinPartitions(region_year_key())
