"""Logistic regression model for the probability that a region's home values fall next year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    first,
    lit,
    max_by,
    pmod,
    when,
)

from hearthline.analytics.monthly import SPIKE_FACTOR, flag_spikes, year_of_month
from hearthline.functions.numeric import finite_mean, log_ratio
from hearthline.models.regression import linear_score
from hearthline.session import materialize

# Carry-over into next year (log ratio of year-end value to annual mean), and mean last-quarter and full-year growth.
_FEATURES = ("head_start", "last_quarter", "last_year")


def predict_downturn_risk(
    values: DataFrame,
    last_training_year: int = 2016,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Return the predicted `risk` and the actual outcome, `fell`, per region and year after `last_training_year`.

    Training uses no data dated after `last_training_year`, and each year's features use only that year and the
    months immediately before it.
    """
    annual_df = materialize(
        _build_annual_features(flag_spikes(values, spike_factor, as_of_year_end=True))
    )
    # A year's label depends on the following year, so exclude `last_training_year` itself to avoid leakage.
    risk = _fit_probability(
        annual_df.filter((col("year") < last_training_year) & col("fell").isNotNull())
    )
    return annual_df.filter(col("year") > last_training_year).select(
        "region_id", "year", "fell", risk.alias("risk")
    )


def _build_annual_features(flagged_df: DataFrame) -> DataFrame:
    zhvi, is_valid = col("zhvi"), ~col("is_slip")
    carry_over = log_ratio(
        max_by(zhvi, when(is_valid, col("month"))), finite_mean(when(is_valid, zhvi))
    )
    last_year_growth = coalesce(avg("growth"), lit(0.0))
    last_quarter_growth = avg(when(pmod("month", lit(12)) >= 9, col("growth")))
    annual_df = flagged_df.groupBy("region_id", year_of_month().alias("year")).agg(
        finite_mean(zhvi).alias("zhvi"),
        coalesce(carry_over, lit(0.0)).alias("head_start"),
        coalesce(last_quarter_growth, last_year_growth).alias("last_quarter"),
        last_year_growth.alias("last_year"),
    )
    next_year_zhvi = first("zhvi").over(
        Window.partitionBy("region_id").orderBy("year").rangeBetween(1, 1)
    )
    return annual_df.withColumn("fell", next_year_zhvi < col("zhvi"))


def _fit_probability(train_df: DataFrame) -> Column:
    """Fit the model and return its probability column. Falls back to the smoothed base rate with only one class."""
    total, positives = train_df.agg(count("*"), count_if("fell")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    labelled_df = train_df.select(
        array_to_vector(array(*_FEATURES)).alias("features"),
        col("fell").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3).fit(labelled_df)
    return 1 / (
        1
        + exp(
            -linear_score(
                [model.intercept, *model.coefficients.toArray().tolist()], _FEATURES
            )
        )
    )
