"""Estimate survey values that are suppressed or not yet published."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log, when, year

from hearthline.analytics.panel import PANEL_KEY
from hearthline.functions.housing import has_positive_income_and_value
from hearthline.functions.numeric import clamp, is_finite_positive
from hearthline.models.regression import LOG_LIMIT, predict_with_region_effects

# The survey pools responses over this many years, so its home value lags the market.
_POOLED_YEARS = 5

# Dollars per month; used only when there are no rents to train on.
_FALLBACK_RENT = 1000.0


def predict_home_values(
    panel: DataFrame, index: DataFrame, first_unpublished_year: int = 2022
) -> DataFrame:
    """Predict the survey's median home value from the cleaned index, for the years from `first_unpublished_year` on.

    The model is trained on earlier years. It estimates the survey's lag from the trailing five years of the index,
    and each region's bias in owner-reported values relative to the index. It never uses a later year's index.
    """
    valid_df = panel.filter(
        (col("median_home_value") > 0) & is_finite_positive(col("zhvi"))
    )
    yearly_df = valid_df.groupBy(PANEL_KEY).agg(
        F.max("zhvi").alias("zhvi"), avg("median_home_value").alias("actual_value")
    )
    is_published = col("year") < first_unpublished_year
    premium = log("actual_value") - col("level")
    predicted = predict_with_region_effects(
        yearly_df.join(_compute_price_levels(index), PANEL_KEY),
        ["lag"],
        premium,
        is_published,
    )
    value = exp(clamp(col("level") + col("prediction"), -LOG_LIMIT, LOG_LIMIT))
    return predicted.filter(~is_published).select(
        *PANEL_KEY, "zhvi", "actual_value", value.alias("predicted_value")
    )


def impute_rents(survey: DataFrame, test_year: int = 2018) -> DataFrame:
    """Predict every region's rent in the cleaned survey from its income, home value, year and other years' rents.

    `row_role` is 'impute' where the survey rent is missing. The rents of `test_year` are held out, so its 'test' rows
    can be used to evaluate the estimates.
    """
    rent = col("median_gross_rent")
    # Rows that differ only in rent survive deduplication, so averaging over them would leak the target into the features.
    yearly_df = (
        survey.filter(has_positive_income_and_value())
        .dropna(subset=PANEL_KEY)
        .groupBy(PANEL_KEY)
        .agg(
            avg(when(rent > 0, rent)).alias("actual_rent"),
            log(F.max("median_household_income")).alias("log_income"),
            log(F.max("median_home_value")).alias("log_value"),
            (col("year").cast("double") - test_year).alias("years_on"),
        )
    )
    role = (
        when(col("actual_rent").isNull(), "impute")
        .when(col("year") == test_year, "test")
        .otherwise("train")
    )
    predicted = predict_with_region_effects(
        yearly_df.withColumn("row_role", role),
        ["log_income", "log_value", "years_on"],
        log("actual_rent"),
        is_training=col("row_role") == "train",
        untrained=math.log(_FALLBACK_RENT),
    )
    estimate = exp(clamp(col("prediction"), -LOG_LIMIT, LOG_LIMIT))
    return predicted.select(
        *PANEL_KEY, "row_role", "actual_rent", estimate.alias("predicted_rent")
    )


def _compute_price_levels(index: DataFrame) -> DataFrame:
    """Return the log price `level` per region and year, and `lag`: its trailing mean over the pooled years minus `level`.

    Each year's highest and lowest values are trimmed, so that a misplaced decimal point does not distort the level.
    """
    log_value, count = log("zhvi"), F.count("*")
    trimmed_mean = (F.sum(log_value) - F.max(log_value) - F.min(log_value)) / (
        count - 2
    )
    levels = (
        index.filter(is_finite_positive(col("zhvi")))
        .groupBy("region_name", year("obs_date").alias("year"))
        .agg(when(count > 2, trimmed_mean).otherwise(avg(log_value)).alias("level"))
    )
    trailing_window = (
        Window.partitionBy("region_name")
        .orderBy("year")
        .rangeBetween(1 - _POOLED_YEARS, 0)
    )
    return levels.withColumn("lag", avg("level").over(trailing_window) - col("level"))
