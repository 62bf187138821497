"""Tests against hand-calculated results, which are independent of both the library's Spark code and its SQL."""

import math
from datetime import date, datetime

from hearthline.analytics import affordability, deliveries, mortgages, scenarios
from hearthline.analytics.monthly import monthly_values
from hearthline.schemas import PANEL
from hearthline.session import create_small_table
from tests.support import assert_same_rows, make_input_df


def make_growth_rates(spark, *rows: tuple):
    return make_input_df(
        spark,
        "growth_rates",
        [dict(zip(("scenario_id", "obs_date", "rate"), row)) for row in rows],
    )


def make_growth_bases(spark, *base_values: float | None):
    return make_input_df(
        spark,
        "growth_bases",
        [{"scenario_id": i, "base_value": base} for i, base in enumerate(base_values)],
    )


def make_panel(spark, *rows: dict):
    return create_small_table(
        spark, [[row.get(column) for column in PANEL] for row in rows], PANEL
    )


def make_household_row(
    region_name: str, state_fips: str, ratio: int, **overrides
) -> dict:
    metrics = {
        "median_household_income": 1,
        "median_home_value": ratio,
        "price_to_income_ratio": float(ratio),
    }
    return {
        "region_name": region_name,
        "state_fips": state_fips,
        "year": 2020,
        "total_occupied_units": 100,
        **metrics,
        **overrides,
    }


def test_growth_compounds_from_first_month_without_intermediate_rounding(spark):
    january, february, march = (date(2001, month, 1) for month in (1, 2, 3))
    rates_df = make_growth_rates(
        spark,
        *[(0, month, 0.004) for month in (january, february, march)],
        *[
            (1, january, 0.1),
            (1, january, 0.1),
            (1, january, 0.5),
            (1, february, None),
            (1, None, 9.0),
        ],
        *[
            (2, january, -1.0),
            (2, february, 5.0),
            (3, january, -1.5),
            (3, february, -3.0),
            (4, january, 0.1),
        ],
    )
    result_df = scenarios.compound_growth(
        make_growth_bases(spark, 100, 100, 100, 100, None), rates_df
    ).drop("region_name")
    expected = [
        (0, january, 100),
        (0, february, 101),
        (0, march, 101),
        (1, january, 165),
        (1, february, 165),
    ]
    assert_same_rows(
        result_df,
        [
            *expected,
            (2, january, 0),
            (2, february, 0),
            (3, january, -50),
            (3, february, 100),
        ],
    )


def test_regime_adjustments_switch_at_year_boundaries(spark):
    expected = {
        date(2003, 12, 1): (0.1, 1100),
        date(2004, 1, 1): (0.2, 1320),
        date(2006, 12, 1): (0.2, 1584),
        date(2007, 1, 1): (-0.003, 1579),
        date(2011, 12, 1): (-0.003, 1575),
        date(2012, 1, 1): (0.1, 1732),
        date(2019, 12, 1): (0.1, 1905),
        date(2020, 1, 1): (0.25, 2381),
    }
    rates_df = make_growth_rates(spark, *[(0, obs_date, 0.1) for obs_date in expected])
    assert_same_rows(
        scenarios.adjust_rates_for_regimes(rates_df),
        [(0, obs_date, 0.1, rate) for obs_date, (rate, _) in expected.items()],
    )
    result_df = scenarios.compound_growth_with_regimes(
        make_growth_bases(spark, 1000), rates_df
    )
    assert_same_rows(
        result_df,
        [
            (0, obs_date, rate, float(value))
            for obs_date, (rate, value) in expected.items()
        ],
    )


def test_same_date_rates_are_compounded_before_regime_adjustment(spark):
    obs_date = date(2005, 1, 1)
    assert_same_rows(
        scenarios.adjust_rates_for_regimes(
            make_growth_rates(spark, (0, obs_date, 0.1), (0, obs_date, 0.2))
        ),
        [(0, obs_date, 0.32, 0.64)],
    )


def test_theil_index_does_not_double_count_households_in_conflicting_rows(spark):
    rows = [
        make_household_row("a", "01", 2),
        make_household_row("b", "01", 8),
        make_household_row("b", "01", 8, median_gross_rent=900),
    ]
    theil = 0.2 * math.log(2 / 5) + 0.8 * math.log(8 / 5)
    assert_same_rows(
        affordability.compute_theil_index(make_panel(spark, *rows)),
        [(2020, 5.0, theil, 0.0, theil)],
    )


def test_theil_index_decomposes_into_between_and_within_state_components(spark):
    rows = [
        make_household_row("a", "01", 1),
        make_household_row("b", "01", 3),
        make_household_row("c", "02", 6, total_occupied_units=200),
    ]
    between = math.log(2 / 4) / 4 + math.log(6 / 4) * 3 / 4
    within = (math.log(1 / 2) + 3 * math.log(3 / 2)) / 16
    assert_same_rows(
        affordability.compute_theil_index(make_panel(spark, *rows)),
        [(2020, 4.0, between + within, between, within)],
    )


def test_burden_change_decomposes_into_value_rate_and_income_factors(spark):
    columns = (
        "region_name",
        "year",
        "median_home_value",
        "median_household_income",
        "mortgage30us",
    )
    rows = [
        dict(zip(columns, row))
        for row in (
            ("a", 2010, 125_000, 40_000, 3.0),
            ("a", 2014, 250_000, 50_000, 6.0),
        )
    ]
    # Monthly payments on a 30-year, $100,000 mortgage at 3% and 6%.
    payment_3pct = 421.6040337295
    payment_6pct = 599.5505251528
    expected = (
        "a",
        2014,
        2010,
        24 * payment_6pct / 50_000,
        1.6 * payment_6pct / payment_3pct,
        2.0,
        payment_6pct / payment_3pct,
        0.8,
    )
    assert_same_rows(
        mortgages.decompose_burden_changes(make_panel(spark, *rows)), [expected]
    )


def test_monthly_coverage_counts_gaps_between_first_and_last_valid_values(spark):
    zhvi_by_month = {
        (2019, 11): 1.0,
        (2019, 12): None,
        (2020, 2): 1.0,
        (2020, 3): 1.0,
        (2020, 8): 1.0,
        (2020, 9): 0.0,
    }
    rows = [
        {"region_id": 1, "obs_date": date(*year_month, 28), "zhvi": zhvi}
        for year_month, zhvi in zhvi_by_month.items()
    ]
    coverage_df = deliveries.compute_monthly_coverage(
        monthly_values(make_input_df(spark, "index_staged", rows * 2))
    )
    assert_same_rows(
        coverage_df, [(1, date(2019, 11, 1), date(2020, 8, 1), 4, 6, 2, 4)]
    )


def test_revision_summary_compares_latest_value_with_first(spark):
    loads = [
        (1, 1, 100),
        (1, 5, 500),
        (1, 11, 110),
        (2, 1, 100),
        (2, 21, 70),
        (3, 1, 100),
        (3, 9, 100),
        (4, 1, 100),
    ]
    rows = [
        {
            "region_id": 1,
            "obs_date": date(2020, obs_month, 28),
            "loaded_at": datetime(2021, 1, load_day),
            "zhvi": float(zhvi),
        }
        for obs_month, load_day, zhvi in loads
    ]
    assert_same_rows(
        deliveries.summarize_revisions(make_input_df(spark, "index_staged", rows)),
        [(2020, 4, 2, -0.1, 0.2, 15.0)],
    )
