"""Tests for synthetic boundary values and other edge cases that randomly generated tables rarely cover."""

from datetime import date, datetime

import numpy as np
import pytest

from hearthline.analytics import (
    affordability,
    comovement,
    markets,
    price_history,
    views,
)
from hearthline.analytics.cleaning import clean_series
from hearthline.analytics.series import compute_rate_price_correlation
from hearthline.catalog import MEASURES, SUPPRESSION_SENTINEL
from hearthline.jobs.panel_refresh import apply_increment
from hearthline.jobs.upserts import upsert_survey
from hearthline.plans.streams import stream_clean_index
from hearthline.schemas import PANEL
from hearthline.session import create_small_table
from hearthline.sources.index import unpivot_files
from tests.odd_tables import build_survey_body
from tests.support import assert_same_rows, make_input_df, append_input_file, to_tuples

RANDOM_WALK = (
    100 * np.exp(np.cumsum(np.random.default_rng(8).normal(0, 0.01, 40)))
).tolist()


@pytest.fixture
def histories(spark):
    """Return a factory for monthly price histories from January 2000. Pass one list per region; None skips a month."""

    def make_history_df(*values_by_region: list):
        rows = [
            (region_id, 24_000 + month, float(zhvi))
            for region_id, values in enumerate(values_by_region)
            for month, zhvi in enumerate(values)
            if zhvi is not None
        ]
        return create_small_table(
            spark, rows, {"region_id": "bigint", "month": "int", "zhvi": "double"}
        )

    return make_history_df


def test_exactly_double_or_half_median_is_not_outlier(histories):
    history_df = histories(
        *[[100, 100, middle, 100, 100] for middle in (200, 201, 50, 49)]
    )
    assert_same_rows(
        price_history.find_outliers(history_df).select("zhvi", "local_median"),
        [(201, 100), (49, 100)],
    )


def test_seasonal_factors_require_trend_for_all_12_months(histories):
    factors_df = price_history.compute_seasonal_factors(
        histories(RANDOM_WALK[:23], RANDOM_WALK[:24])
    )
    assert_same_rows(
        factors_df.select("region_id", "month_of_year", "years_used"),
        [(1, n, 1) for n in range(1, 13)],
    )


@pytest.mark.parametrize(("cycle", "expected"), [(5, [(1, 36)]), (100, [])])
def test_rate_sensitivity_requires_36_months_of_varying_rate_changes(
    spark, histories, cycle, expected
):
    rate_rows = [
        {
            "obs_date": date(2000 + month // 12, month % 12 + 1, 1).isoformat(),
            "mortgage30us": str(month % cycle / 10),
        }
        for month in range(40)
    ]
    series_df = clean_series(make_input_df(spark, "series_staged", rate_rows))
    sensitivity_df = markets.compute_rate_sensitivity(
        histories(RANDOM_WALK[:36], RANDOM_WALK[:37]), series_df
    )
    assert to_tuples(sensitivity_df.select("region_id", "month_count")) == expected


def test_metro_peers_require_36_overlapping_months(spark, histories):
    history_df = histories(RANDOM_WALK[:37], RANDOM_WALK, [None, *RANDOM_WALK[1:]])
    region_codes_df = make_input_df(
        spark, "region_codes", [{"region_id": n, "metro_id": 1} for n in range(3)]
    )
    peers_df = comovement.metro_peers(history_df, region_codes_df).select(
        "region_id", "peer_id", "shared_months"
    )
    assert_same_rows(peers_df, [(0, 1, 36), (1, 0, 36), (1, 2, 38), (2, 1, 38)])


def test_most_expensive_regions_breaks_ties_by_code_point_order(spark):
    names = ["b", "\U0001f3e0", "Z", "\uffee"]
    panel_df = create_small_table(
        spark,
        [(name, 1.0) for name in names],
        {"region_name": "string", "zhvi": "double"},
    )
    assert [
        row.region_name
        for row in views.get_most_expensive_regions(panel_df, 3).collect()
    ] == ["Z", "b", "\uffee"]


def test_summation_order_does_not_affect_tie_breaking(spark):
    rows = [("a", zhvi) for zhvi in (0.3, 0.2, 0.1)] + [
        ("b", zhvi) for zhvi in (0.1, 0.2, 0.3)
    ]
    panel_df = create_small_table(
        spark, rows, {"region_name": "string", "zhvi": "double"}
    ).coalesce(1)
    assert views.get_most_expensive_regions(panel_df, 1).first().region_name == "a"


def test_upsert_marks_refetched_row_with_nulls_as_unchanged(spark, tmp_path):
    existing_row = {
        "region_name": "North",
        "survey_year": 2020,
        MEASURES[0]: 1,
        MEASURES[1]: SUPPRESSION_SENTINEL,
    }
    payload = {
        "survey_year": 2020,
        "body": build_survey_body(["North", "1.0", *[None] * 7]),
    }
    staged_df = make_input_df(spark, "survey_staged", [existing_row])
    payloads_df = make_input_df(spark, "survey_payloads", [payload])
    assert to_tuples(
        upsert_survey(staged_df, payloads_df, str(tmp_path)).select("outcome")
    ) == [("unchanged",)]


def test_increment_inserts_region_when_index_arrives_after_survey(spark, tmp_path):
    since = datetime(2024, 1, 1)
    survey_rows = [
        {"region_name": "North", "survey_year": 2020, **dict.fromkeys(MEASURES, 1)}
    ]
    index_rows = [
        {
            "region_name": "North",
            "obs_date": date(2020, 1, 31),
            "zhvi": 1.0,
            "loaded_at": since,
        }
    ]
    tables = {
        "series_staged": [],
        "survey_staged": survey_rows,
        "index_staged": index_rows,
    }
    panel_df = apply_increment(
        *[make_input_df(spark, name, rows) for name, rows in tables.items()],
        str(tmp_path),
        since,
    )
    assert to_tuples(panel_df.select("outcome")) == [("inserted",)]


def test_unpivot_start_date_is_inclusive(spark):
    files_df = make_input_df(
        spark, "index_files", [{"body": "RegionName,1999-12-31,2000-01-01\nNorth,1,2"}]
    )
    assert to_tuples(unpivot_files(files_df).select("obs_date", "zhvi")) == [
        (date(2000, 1, 1), 2)
    ]


def test_correlation_requires_three_pairs(spark):
    quarterly_rows = [
        {"obs_date": f"2020-0{month}-01", "mspus": month, "mortgage30us": month}
        for month in "147"
    ]
    result_df = compute_rate_price_correlation(
        clean_series(make_input_df(spark, "series_staged", quarterly_rows)),
        longest_lag=1,
    )
    assert_same_rows(
        result_df.filter("basis = 'level'"),
        [("level", 0, 3, 1.0), ("level", 1, 2, None)],
    )


def make_single_row_panel(spark, **values):
    return create_small_table(
        spark,
        [
            [
                {"region_name": "North", "year": 2020, **values}.get(name)
                for name in PANEL
            ]
        ],
        PANEL,
    )


def test_household_median_is_null_without_households(spark):
    result_df = affordability.compute_metric_distribution(
        make_single_row_panel(spark, zhvi=5.0, total_occupied_units=0)
    )
    assert to_tuples(result_df) == [(2020, "zhvi", 1, 5, 5, 5, None)]


def test_stream_deduplicates_positive_and_negative_zero(spark, tmp_path):
    append_input_file(tmp_path, "index_staged", [{"zhvi": 0.0}, {"zhvi": -0.0}])
    assert (
        stream_clean_index(spark, str(tmp_path), str(tmp_path / "output")).count() == 1
    )
