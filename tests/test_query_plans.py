"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re
from unittest.mock import patch

import pytest

from hearthline.catalog import SOURCES
from hearthline.jobs import panel_build, staging
from hearthline.operators import partitioning
from hearthline.plans import dashboard, ingestion, panel, prices, series
from hearthline.plans.registry import get_all_queries
from hearthline.plans.statements import build_statement
from hearthline.session import materialize
from hearthline.sources.csv_files import write_csv
from hearthline.sources.staged_csv import read_staged_csv, staged_csv_path
from hearthline.sources.stored import YearlyTable
from hearthline.sources.tables import read_staged
from tests.support import assert_same_rows, get_executed_plan, run_sql

READ_ONLY_QUERIES = [
    name
    for name, query in get_all_queries().items()
    if "output_dir" not in query.__annotations__
]
NUMPY_KERNEL_QUERIES = {
    "metro_peers",
    "index_trend_cycle",
    "market_regime_detection",
    "approx_similar_markets",
}


@pytest.fixture(autouse=True)
def as_if_the_tables_were_large(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def find_file_scan(table: str, plan: str) -> str:
    return next(
        line for line in plan.splitlines() if "FileScan" in line and table in line
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plans_use_equi_joins_and_no_unexpected_python_udfs(spark, odd_dir, name):
    plan = get_executed_plan(get_all_queries()[name](spark, odd_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert bool(re.search("InArrow|InPandas|ArrowEvalPython", plan)) == (
        name in NUMPY_KERNEL_QUERIES
    )


def test_panel_scans_only_survey_years_and_broadcasts_only_national_means(
    spark, shared_dir
):
    plan = get_executed_plan(panel.affordability_panel(spark, shared_dir))
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", plan) == ["year"]
    assert "LessThanOrEqual(obs_date,2010-12-31)" in find_file_scan(
        "index_staged", plan
    )
    assert "loaded_at" not in find_file_scan("index_staged", plan)


def test_single_year_view_pushes_down_year_filter(spark, shared_dir):
    plan = get_executed_plan(dashboard.metric_by_region(spark, shared_dir))
    assert "GreaterThanOrEqual(obs_date,2020-01-01)" in find_file_scan(
        "index_staged", plan
    )
    assert "EqualTo(survey_year,2020)" in find_file_scan("survey_staged", plan)


def test_region_history_pushes_down_region_filter(spark, shared_dir):
    plan = get_executed_plan(dashboard.region_history(spark, shared_dir))
    assert "In(region_name" in find_file_scan("index_staged", plan)


def test_leaderboards_apply_group_limit_before_shuffle(spark, shared_dir):
    plan = get_executed_plan(dashboard.leaderboards_all_years(spark, shared_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_staging_parses_index_once_without_rereading_csv(spark, odd_dir):
    with patch.object(staging, "write_csv") as write_mock, patch.object(
        staging, "materialize", wraps=materialize
    ) as materialize_spy:
        staged = ingestion.ingest_index(spark, odd_dir)
    assert [
        "Generate" in get_executed_plan(call.args[0])
        for call in materialize_spy.call_args_list
    ] == [True]
    for df in (staged, *(call.args[0] for call in write_mock.call_args_list)):
        assert not re.search("FileScan|Generate", get_executed_plan(df))


def test_refresh_reuses_staged_dataframes_without_rereading_csv(
    spark, odd_dir, tmp_path
):
    with patch.object(
        panel_build, "build_panel", wraps=panel_build.build_panel
    ) as build_spy:
        refreshed = panel.raw_to_panel_job(spark, odd_dir, str(tmp_path))
    assert_same_rows(refreshed, run_sql(build_statement("raw_to_panel_job"), odd_dir))
    for source, df in zip(SOURCES, build_spy.call_args.args, strict=True):
        assert "FileScan" not in get_executed_plan(df)
        csv_df = read_staged_csv(spark, staged_csv_path(str(tmp_path), source), source)
        assert df.dtypes == csv_df.dtypes
        assert_same_rows(df, csv_df)
        with patch.object(
            partitioning, "TASK_BYTES", partitioning._estimate_source_bytes(csv_df) / 30
        ):
            plan = get_executed_plan(partitioning.spread(df, df.columns[0]))
        assert 30 <= int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) <= 200


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_build_from_csv_avoids_redundant_parsing(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    work_dir = str(tmp_path)
    for source, df in zip(SOURCES, read_staged(spark, data_dir)):
        write_csv(df, staged_csv_path(work_dir, source))
    with patch.object(
        YearlyTable, "overwrite", autospec=True, side_effect=YearlyTable.overwrite
    ) as overwrite_spy:
        result = panel_build.build_from_csv(spark, work_dir, work_dir)
    assert_same_rows(result, run_sql(build_statement("affordability_panel"), data_dir))
    plan = get_executed_plan(overwrite_spy.call_args.args[1])
    # Allow one obs_date parse for the survey-year filter, plus one each for the null checks on the yearly means and the join.
    assert max(line.count("RLIKE(obs_date") for line in plan.splitlines()) <= 3
    assert "survey_staged" not in plan


def test_each_json_response_is_parsed_once(spark, shared_dir):
    assert (
        get_executed_plan(series.series_monthly_grid(spark, shared_dir)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        prices.index_growth_rates,
        prices.seasonal_factors,
        prices.price_decline_spells,
        prices.drawdown_recovery,
    ],
)
def test_history_queries_shuffle_by_region_month_then_once_by_region(
    spark, shared_dir, query
):
    plan = get_executed_plan(query(spark, shared_dir))
    shuffle_keys = [
        re.sub(r"#\w+", "", match)
        for match in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]
    assert shuffle_keys == ["region_id", "region_id, month"]
    assert "region_name" not in find_file_scan("index_staged", plan)
