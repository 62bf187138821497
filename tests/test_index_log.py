"""Tests that index streams track previously seen rows in a log table instead of the streaming state store."""

from datetime import date, datetime
from pathlib import Path

import pytest

from hearthline import schemas
from hearthline.plans import streams
from hearthline.streaming.index_log import IndexLog
from tests.support import assert_same_rows, make_input_df, append_input_file

JANUARY_ROW = {
    "region_name": "A",
    "obs_date": date(2020, 1, 31),
    "zhvi": 1.0,
    "loaded_at": datetime(2020, 2, 15),
}


def run_with_redelivery(spark, data_dir: Path, query, *extra_rows: dict):
    """Run `query` after each of two deliveries and assert that it writes no state store files.

    The second delivery duplicates the first and adds a late-arriving revision for January.
    """
    for revisions in (
        [],
        [{**JANUARY_ROW, "zhvi": 3.0, "loaded_at": datetime(2021, 1, 1)}],
    ):
        append_input_file(
            data_dir, "index_staged", [JANUARY_ROW, *extra_rows, *revisions]
        )
        result_df = query(spark, str(data_dir), str(data_dir / "output"))
    assert not list(data_dir.glob("output/checkpoints/*/state/*"))
    return result_df


def test_panel_stream_is_stateless(spark, tmp_path):
    measures = {"median_household_income": 1, "median_home_value": 2}
    append_input_file(
        tmp_path,
        "survey_staged",
        [{"region_name": "A", "survey_year": 2020, **measures}],
    )
    append_input_file(tmp_path, "series_staged", [])
    assert_same_rows(
        run_with_redelivery(spark, tmp_path, streams.stream_panel).select(
            "year", "zhvi"
        ),
        [(2020, 2.0)],
    )


def test_index_log_raises_when_earlier_batches_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="earlier batches"):
        IndexLog(spark, str(tmp_path), schemas.INDEX).add_cleaned(
            make_input_df(spark, "index_staged", [JANUARY_ROW]), 3
        )


def test_monthly_close_stream_is_stateless(spark, tmp_path):
    monthly_close_df = run_with_redelivery(
        spark, tmp_path, streams.stream_monthly_close
    )
    assert_same_rows(monthly_close_df, [("(unknown)", date(2020, 1, 1), 1, 1, 1.0)])


def test_clean_index_stream_is_stateless_and_deduplicates_rows_with_null_keys(
    spark, tmp_path
):
    cleaned_df = run_with_redelivery(
        spark, tmp_path, streams.stream_clean_index, {"zhvi": 5.0}
    )
    assert_same_rows(
        cleaned_df.select("region_name", "zhvi"), [("A", 1.0), ("A", 3.0), (None, 5.0)]
    )


def test_annual_index_stream_is_stateless(spark, tmp_path):
    same_name_row = {
        **JANUARY_ROW,
        "region_id": 7,
        "obs_date": date(2020, 2, 29),
        "zhvi": 5.0,
    }
    assert_same_rows(
        run_with_redelivery(
            spark, tmp_path, streams.stream_annual_index, same_name_row
        ),
        [("A", 2020, 3.0, 3, 2)],
    )
