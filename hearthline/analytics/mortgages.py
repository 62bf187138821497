"""Mortgage costs relative to income and rent."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    lag,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    try_element_at,
)

from hearthline.analytics.monthly import monthly_values, year_of_month
from hearthline.analytics.panel import PANEL_KEY
from hearthline.functions.dates import month_number, month_start
from hearthline.functions.housing import (
    DEFAULT_MORTGAGE_TERMS,
    MortgageTerms,
    has_positive_income_and_value,
)
from hearthline.functions.numeric import is_finite_positive
from hearthline.operators.joins import skew_join
from hearthline.session import create_small_table


def compute_monthly_burden(
    series: DataFrame,
    survey: DataFrame,
    index: DataFrame,
    terms: MortgageTerms = DEFAULT_MORTGAGE_TERMS,
) -> DataFrame:
    """Compute the payment-to-income ratio of a new mortgage on a typical home for every region and month.

    Expects cleaned `series` and `survey` data and a staged `index`. Each month uses the latest mortgage rate and survey
    income as of month end. Rows with a missing input are retained, with nulls in the dependent columns.
    """
    values_df = monthly_values(index, keep=["region_name"])
    last_rate_month, rates_df = _collect_monthly_rates(series)
    incomes_to_date = F.filter(
        "incomes", lambda entry: entry["survey_year"] <= year_of_month()
    )
    enriched_df = (
        skew_join(values_df, _build_income_histories(survey), ["region_name"], "left")
        .join(
            broadcast(rates_df),
            least("month", lit(last_rate_month)) == col("rate_month"),
            "left",
        )
        .withColumn("latest", try_element_at(incomes_to_date, lit(-1)))
        .select("*", "latest.*")
    )
    payment = terms.payment(col("zhvi"), col("mortgage_rate"))
    return enriched_df.select(
        "region_id",
        month_start(col("month")).alias("month_start"),
        "region_name",
        "zhvi",
        "mortgage_rate",
        "survey_year",
        "income",
        payment.alias("payment"),
        (12 * payment / col("income")).alias("burden"),
    )


def compare_rent_to_own(
    panel: DataFrame, terms: MortgageTerms = DEFAULT_MORTGAGE_TERMS
) -> DataFrame:
    """Compare rent with income, home value and the mortgage payment on a typical home, by region and year."""
    valid_df = panel.filter(
        (col("median_gross_rent") > 0)
        & (col("median_household_income") > 0)
        & is_finite_positive(col("zhvi"))
    )
    rent = avg("median_gross_rent")
    home_value = F.max("zhvi")
    payment = terms.payment(home_value, F.max("mortgage30us"))
    return valid_df.groupBy(PANEL_KEY).agg(
        (home_value / (12 * rent)).alias("price_to_rent"),
        (12 * rent / avg("median_household_income")).alias("rent_burden"),
        payment.alias("payment"),
        (payment / rent).alias("payment_to_rent"),
    )


def compute_breakeven_rates(
    panel: DataFrame, terms: MortgageTerms = DEFAULT_MORTGAGE_TERMS
) -> DataFrame:
    """Return the highest mortgage rate at which the median household can afford the median home, and the actual rate."""
    yearly_df = _get_median_households(panel)
    breakeven_bp = terms.breakeven_basis_points(col("home_value"), col("income"))
    return yearly_df.select(
        *PANEL_KEY,
        "home_value",
        "income",
        breakeven_bp.alias("breakeven_bp"),
        "mortgage_rate",
    )


def decompose_burden_changes(
    panel: DataFrame, terms: MortgageTerms = DEFAULT_MORTGAGE_TERMS
) -> DataFrame:
    """Decompose the change in the median home's payment-to-income ratio since each region's previous survey.

    `burden_factor` is the product of the factors attributed to home values, mortgage rates and incomes.
    """
    yearly_df = _get_median_households(panel).filter(col("mortgage_rate") > 0)
    costs_df = yearly_df.withColumn(
        "cost", 12 * terms.payment(lit(1.0), col("mortgage_rate"))
    )
    burdens_df = costs_df.withColumn(
        "burden", col("home_value") * col("cost") / col("income")
    )
    region_window = Window.partitionBy("region_name").orderBy("year")

    def growth_factor(col_name: str) -> Column:
        return col(col_name) / lag(col_name).over(region_window)

    changes_df = burdens_df.select(
        *PANEL_KEY,
        lag("year").over(region_window).alias("previous_year"),
        "burden",
        growth_factor("burden").alias("burden_factor"),
        growth_factor("home_value").alias("from_values"),
        growth_factor("cost").alias("from_rates"),
        (1 / growth_factor("income")).alias("from_incomes"),
    )
    return changes_df.filter(col("previous_year").isNotNull())


def _get_median_households(panel: DataFrame) -> DataFrame:
    """Return positive home value and income by region and year, averaging conflicting rows, with the mortgage rate."""
    return (
        panel.filter(has_positive_income_and_value())
        .groupBy(PANEL_KEY)
        .agg(
            avg("median_home_value").alias("home_value"),
            avg("median_household_income").alias("income"),
            F.max("mortgage30us").alias("mortgage_rate"),
        )
    )


def _collect_monthly_rates(series: DataFrame) -> tuple[int, DataFrame]:
    """Return the last month with a positive mortgage rate, and a forward-filled table of monthly rates up to it.

    Each month uses the mean rate on its latest observation date. There is at most one row per calendar month, so the
    rates are safe to collect and forward-fill on the driver.
    """
    valid_df = series.filter(col("obs_date").isNotNull() & (col("mortgage30us") > 0))
    daily_rates_df = valid_df.groupBy("obs_date").agg(avg("mortgage30us").alias("rate"))
    closing_rates = dict(
        daily_rates_df.groupBy(month_number("obs_date"))
        .agg(max_by("rate", "obs_date"))
        .collect()
    )
    last_month = max(closing_rates, default=0)
    month_ranges = pairwise([*sorted(closing_rates), last_month + 1])
    filled_rates = [
        (month, closing_rates[start])
        for start, end in month_ranges
        for month in range(start, end)
    ]
    return last_month, create_small_table(
        series.sparkSession,
        filled_rates,
        {"rate_month": "int", "mortgage_rate": "double"},
    )


def _build_income_histories(survey: DataFrame) -> DataFrame:
    """Collect each region's mean positive income per survey year into an `incomes` array, sorted by ascending year."""
    valid_df = survey.filter(col("median_household_income") > 0).dropna(
        subset=PANEL_KEY
    )
    incomes_df = valid_df.groupBy(PANEL_KEY).agg(
        avg("median_household_income").alias("income")
    )
    income_entries = collect_list(struct(col("year").alias("survey_year"), "income"))
    return incomes_df.groupBy("region_name").agg(
        sort_array(income_entries).alias("incomes")
    )
