"""Test the pipeline from staged rows to views on a small synthetic dataset with hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException

from hearthline import schemas
from hearthline.analytics import views
from hearthline.analytics.cleaning import clean_index, clean_series, clean_survey
from hearthline.analytics.panel import build_panel
from hearthline.catalog import MEASURES, SUPPRESSION_SENTINEL
from hearthline.plans import dashboard
from hearthline.plans import panel as panel_plans
from hearthline.session import materialize
from hearthline.sources.tables import read_staged
from tests.support import assert_same_rows, make_input_df, to_tuples


def make_survey_row(name, year, *measures):
    return {
        "region_name": name,
        "state_fips": "01",
        "survey_year": year,
        **dict(zip(MEASURES, measures)),
    }


def make_index_row(name, year, month, zhvi):
    return {"region_name": name, "obs_date": date(year, month, 28), "zhvi": zhvi}


@pytest.fixture(scope="module")
def staged(spark):
    series = [
        {"obs_date": "2020-01-01", "mspus": "300000", "mortgage30us": "4"},
        {"obs_date": "2020-01-01", "mspus": "3e5", "mortgage30us": "4.0"},
        {"obs_date": "2020-07-01", "mspus": ".", "mortgage30us": "3"},
        {"obs_date": "2021-01-01", "mspus": "400000", "mortgage30us": "5"},
        {"mspus": "1"},
    ]
    survey = [
        *[make_survey_row("North", 2020, 60_000, 200_000, 900, 1000, 625)] * 2,
        make_survey_row(
            "North",
            2022,
            64_000,
            256_000,
            950,
            SUPPRESSION_SENTINEL,
            SUPPRESSION_SENTINEL,
        ),
        make_survey_row("South", 2020, 30_000, 100_000, 701, 0, 0),
        make_survey_row("South", 2020, 30_000, 100_000, SUPPRESSION_SENTINEL, 0, 0),
        make_survey_row("Penniless", 2020, 0, 50_000),
        make_survey_row("Withheld", 2020, 40_000, SUPPRESSION_SENTINEL),
        make_survey_row("north", 2020, 1, 1),
        make_survey_row(None, 2020, 1, 1),
    ]
    index = [
        *[make_index_row("North", 2020, 1, 190_000)] * 2,
        make_index_row("North", 2020, 6, 210_000),
        make_index_row("North", 2021, 6, 999_000),
        make_index_row("North", 2022, 6, 260_000),
        make_index_row("South", 2020, 1, 110_000),
        make_index_row("South", 2020, 6, math.nan),
        *[
            make_index_row(name, 2020, 1, 50_000)
            for name in ("Penniless", "Withheld", None)
        ],
    ]
    tables = {"series_staged": series, "survey_staged": survey, "index_staged": index}
    return [make_input_df(spark, name, rows) for name, rows in tables.items()]


@pytest.fixture(scope="module")
def panel(staged):
    return materialize(build_panel(*staged))


def test_panel_has_one_row_per_survey_row_with_matching_index(panel):
    assert dict(panel.dtypes) == schemas.PANEL
    assert_same_rows(
        panel.select(
            "region_name",
            "year",
            "zhvi",
            "price_to_income_ratio",
            "homeownership_rate",
            "mortgage30us",
        ),
        [
            ("North", 2020, 200_000.0, 10 / 3, 62.5, 3.5),
            ("North", 2022, 260_000.0, 4.0, None, None),
            *[("South", 2020, 110_000.0, 10 / 3, None, 3.5)] * 2,
            ("Penniless", 2020, 50_000.0, None, None, 3.5),
        ],
    )


def test_clean_survey_rounds_ratio_to_two_decimals(staged):
    assert (
        clean_survey(staged[1])
        .filter("region_name = 'North' AND year = 2020")
        .first()
        .price_to_income_ratio
        == 3.33
    )


def test_cleaning_is_idempotent(spark, odd_dir):
    for clean, df in zip(
        (clean_series, clean_survey, clean_index), read_staged(spark, odd_dir)
    ):
        assert_same_rows(clean(clean(df)), clean(df))


def test_panel_ignores_row_order_and_duplicates(spark, odd_dir):
    tables = read_staged(spark, odd_dir)
    assert_same_rows(
        build_panel(*[df.union(df).repartition(5) for df in tables]),
        build_panel(*tables),
    )


def test_unparsable_series_date_raises(spark):
    with pytest.raises(PySparkException, match="2020-02-30"):
        clean_series(
            make_input_df(spark, "series_staged", [{"obs_date": "2020-02-30"}])
        ).collect()


def test_summary_is_null_for_year_missing_from_panel(panel):
    expected = [(2020, 3.33, 112.5, 30.0, 3.5, 800), (2021, *[None] * 5)]
    assert_same_rows(views.year_summary(panel, [2020, 2021]), expected)


def test_national_trend_requires_panel_year_and_both_series(panel):
    assert to_tuples(views.national_trend(panel)) == [(2020, 3.5, 300_000)]


def test_top_regions_breaks_ties_by_name_without_exceeding_limit(panel):
    ranked = views.top_regions(panel, [2020], ["price_to_income_ratio"], places=2)
    assert_same_rows(
        ranked.select("place", "region_name"), [(1, "North"), (2, "South")]
    )


def test_unknown_metrics_are_rejected(spark, odd_dir):
    for view in (dashboard.top_regions, dashboard.metric_by_region):
        with pytest.raises(ValueError, match="unknown metric 'total_population'"):
            view(spark, odd_dir, metric="total_population")


def test_unknown_region_falls_back_to_default(panel):
    history = views.get_region_history(
        panel, ["Withheld", "Penniless"], "North"
    ).select("requested", "region_name", "year")
    assert to_tuples(history) == [
        ("Penniless", "Penniless", 2020),
        ("Withheld", "North", 2020),
        ("Withheld", "North", 2022),
    ]
    assert views.get_region_history(panel, ["Withheld"], "Nowhere").isEmpty()


def test_top_regions_over_time_share_axis_limit(panel):
    rows = to_tuples(views.get_top_regions_over_time(panel, 2))
    assert [row[:2] for row in rows] == [
        (2020, "South"),
        (2020, "South"),
        (2020, "North"),
        (2022, "North"),
    ]
    assert {row[3] for row in rows} == {1.1 * 260_000}


def test_ordered_queries_return_sorted_rows(spark, odd_dir):
    days = [row[0] for row in to_tuples(panel_plans.clean_series(spark, odd_dir))]
    assert days == sorted(days, key=lambda day: day or date.max) and days[-1] is None
    years = [row[0] for row in to_tuples(dashboard.national_trend(spark, odd_dir))]
    assert years == sorted(years)
