"""Tests that interrupted and restarted jobs produce the same results as an uninterrupted run."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from hearthline import schemas
from hearthline.jobs import backfill, panel_build, panel_refresh, upserts
from hearthline.plans import dashboard, ingestion, panel
from hearthline.plans.statements import build_statement
from hearthline.sources.files import Marker
from hearthline.sources.stored import YearlyTable
from hearthline.sources.tables import read_staged
from tests.odd_tables import build_edge_case_tables, build_survey_body
from tests.support import (
    Stopped,
    assert_same_rows,
    get_file_mtimes,
    make_input_df,
    append_input_file,
    run_sql,
    stop_at,
)


def test_step_reruns_only_after_interruption_or_input_change(spark, tmp_path):
    def fail():
        raise Stopped

    marker = Marker(spark, str(tmp_path / "step"))
    assert [marker.run_once(list, version) for version in "aab"] == [True, False, True]
    with pytest.raises(Stopped):
        marker.run_once(fail, "c")
    assert marker.run_once(list, "b")


@pytest.mark.parametrize(
    "query",
    [ingestion.index_upsert, ingestion.survey_upsert, panel.panel_incremental_refresh],
)
def test_merge_is_idempotent_after_interruption(spark, odd_dir, tmp_path, query):
    with stop_at(YearlyTable, "_commit"):
        query(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            query(spark, odd_dir, str(tmp_path)),
            run_sql(build_statement(query.__name__), odd_dir),
        )


@pytest.mark.parametrize("labels", [("june", "july"), (None, None)])
def test_subsequent_index_upsert_reports_only_its_own_changes(spark, tmp_path, labels):
    staged_df = make_input_df(
        spark,
        "index_staged",
        [{"region_id": 1, "obs_date": date(2020, 1, 31), "zhvi": 1.0}],
    )
    for label, values in zip(labels, ("2,3", ",4")):
        files_df = make_input_df(
            spark,
            "index_files",
            [{"body": f"RegionID,RegionName,2020-01-31,2020-02-29\n1,A,{values}"}],
        )
        merged_df = upserts.upsert_index(staged_df, files_df, str(tmp_path), label)
    assert_same_rows(
        merged_df,
        [
            (1, date(2020, 1, 1), 2.0, 2.0, "unchanged"),
            (1, date(2020, 2, 1), 4.0, 3.0, "updated"),
        ],
    )


def test_subsequent_survey_upsert_reports_only_its_own_changes_without_label(
    spark, tmp_path
):
    for region_name in ("North", "South"):
        body = build_survey_body([region_name, *"12345678"])
        payloads_df = make_input_df(
            spark, "survey_payloads", [{"survey_year": 2020, "body": body}]
        )
        merged_df = upserts.upsert_survey(
            make_input_df(spark, "survey_staged", []), payloads_df, str(tmp_path)
        )
    assert_same_rows(
        merged_df.select("region_name", "outcome"),
        [("North", "unchanged"), ("South", "inserted")],
    )


def test_applies_consecutive_incremental_refreshes(spark, odd_dir, tmp_path):
    series_df, survey_df, index_df = read_staged(spark, odd_dir)
    first_cutoff = datetime(2016, 1, 1)
    second_cutoff = datetime(2024, 1, 1)
    panel_refresh.store_panel_before(
        series_df, survey_df, index_df, str(tmp_path), first_cutoff
    )
    pre_2024_dfs = [df.filter("year(loaded_at) < 2024") for df in (survey_df, index_df)]
    panel_refresh.apply_increment(series_df, *pre_2024_dfs, str(tmp_path), first_cutoff)
    refreshed_df = panel_refresh.apply_increment(
        series_df, survey_df, index_df, str(tmp_path), second_cutoff
    )
    assert_same_rows(
        refreshed_df, run_sql(build_statement("panel_incremental_refresh"), odd_dir)
    )


def test_backfill_rewrites_incomplete_partition_and_skips_completed_ones(
    spark, odd_dir, tmp_path
):
    staged_dfs = read_staged(spark, odd_dir)
    output_dir = str(tmp_path)
    assert backfill.backfill(*staged_dfs, output_dir, through_year=2012) == [
        20,
        2010,
        2012,
    ]
    completed_mtimes = get_file_mtimes(tmp_path / "panel.parquet" / "year=2012")
    with stop_at(Marker, "write"):
        backfill.backfill(*staged_dfs, output_dir)
    assert (tmp_path / "panel.parquet" / "year=2014").exists()
    assert backfill.backfill(*staged_dfs, output_dir) == [
        2014,
        2016,
        2018,
        2020,
        2022,
        2023,
    ]
    assert get_file_mtimes(tmp_path / "panel.parquet" / "year=2012") == completed_mtimes
    assert_same_rows(
        panel_build.get_panel_table(spark, output_dir).read(),
        panel.affordability_panel(spark, odd_dir),
    )

    all_mtimes = get_file_mtimes(tmp_path)
    assert backfill.backfill(*staged_dfs, output_dir) == []
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_refresh_reuses_completed_stages_until_new_downloads_arrive(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for table_name, rows in build_edge_case_tables().items():
        append_input_file(data_dir, table_name, rows)

    def refresh_and_compare() -> None:
        refreshed_df = panel.raw_to_panel_job(spark, str(data_dir), str(output_dir))
        assert_same_rows(
            refreshed_df, run_sql(build_statement("raw_to_panel_job"), data_dir)
        )

    def get_staged_mtimes() -> list:
        return [
            get_file_mtimes(output_dir / f"{source}_staged.csv")
            for source in ("series", "survey", "index")
        ]

    with stop_at(panel_build, "write_csv"):
        refresh_and_compare()
    initial_mtimes = get_staged_mtimes()
    refresh_and_compare()
    assert get_staged_mtimes() == initial_mtimes

    body = build_survey_body(["Outlying Area", *"12345678"])
    append_input_file(
        data_dir,
        "survey_payloads",
        [{"payload_id": 99, "survey_year": 2020, "body": body}],
    )
    refresh_and_compare()
    assert [
        current == initial
        for current, initial in zip(get_staged_mtimes(), initial_mtimes)
    ] == [True, False, True]


def test_export_overwrites_previous_output(spark, odd_dir, tmp_path):
    for _ in range(2):
        manifest_df = dashboard.view_export_job(spark, odd_dir, str(tmp_path))
        assert_same_rows(
            manifest_df, run_sql(build_statement("view_export_job"), odd_dir)
        )
    for name in ("top_regions", "metric_by_region"):
        default_setting_filter = [("setting", "=", "2020/price_to_income_ratio")]
        view = pq.read_table(
            tmp_path / "views" / f"{name}.parquet", filters=default_setting_filter
        )
        assert_same_rows(
            view.drop_columns(["year", "metric", "setting"]),
            run_sql(build_statement(name), odd_dir),
        )


def test_schema_validation_rejects_stored_panel_with_missing_column(
    spark, odd_dir, tmp_path
):
    incomplete_df = panel.affordability_panel(spark, odd_dir).drop("houst")
    incomplete_df.write.parquet(str(tmp_path / "panel.parquet"), partitionBy="year")
    with pytest.raises(schemas.SchemaError, match="houst"):
        panel_build.check_stored_panel(spark, str(tmp_path))
