"""End-to-end CLI tests, from synthetic responses saved as plain files to exported views."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hearthline.catalog import MEASURES, NATIONAL_SERIES, SOURCES
from hearthline.cli import main
from hearthline.jobs.panel_build import build_from_csv, get_panel_table
from hearthline.plans.dashboard import metric_by_region
from hearthline.plans.panel import affordability_panel
from hearthline.plans.statements import build_statement
from hearthline.schemas import PANEL, SchemaError
from hearthline.sources.csv_files import read_written_csv, write_csv
from hearthline.sources.staged_csv import staged_csv_path
from hearthline.sources.tables import read_staged
from tests.odd_tables import build_series_body, build_survey_body
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_file_mtimes,
    run_sql,
    to_tuples,
)


def write_files(directory, files: dict[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text)
    return str(directory)


@pytest.fixture
def state_tables() -> dict[str, str]:
    """Return staged CSVs as an external tool might write them, with provider headers and integers formatted as floats."""
    return {
        "series_staged.csv": f"date,{','.join(NATIONAL_SERIES)}\n2020-01-01,1,2,3,4,5,.\n",
        "survey_staged.csv": (
            f"state_name,{','.join(MEASURES)},state_fips,year\nOhio,50000.0,150000,,4,3,1,9,039,2020\n"
        ),
        "index_staged.csv": "RegionName,date,zhvi\nOhio,2020-01-31,160000.0\n",
    }


def test_acquire_build_check_export_end_to_end(spark, tmp_path):
    files = {
        f"series/{name}.json": build_series_body(
            ("2020-01-01", "4"), ("2020-02-01", ".")
        )
        for name in NATIONAL_SERIES
    }
    files["survey/2020.json"] = build_survey_body(
        *[[name, 50_000, 150_000, *"12345", "39"] for name in ("Ohio", "Atlantis")]
    )
    files["survey/2022.json"] = "<html>"
    files["index/states.1.csv"] = "<html>"
    files["index/states.2.csv"] = "RegionName,2020-01-31\nOhio,160000\nAtlantis,1\n"
    files["index/states.3.csv"] = "RegionName,2020-01-31\nOhio,1\n"
    data_dir = write_files(tmp_path / "data", files)
    output_dir = str(tmp_path / "output")

    for command in (
        ["acquire", data_dir, output_dir],
        ["build", output_dir, output_dir],
        ["check", output_dir],
        ["export", output_dir],
    ):
        assert main(command) == 0
    exported_view = pq.read_table(
        f"{output_dir}/views/metric_by_region.parquet",
        filters=[("setting", "=", "2020/zhvi")],
    )
    assert to_tuples(
        exported_view.select(["region_name", "postal_code", "metric_value"])
    ) == [("Ohio", "OH", 160_000)]
    assert_same_rows(
        read_written_csv(spark, f"{output_dir}/panel.csv", PANEL),
        get_panel_table(spark, output_dir).read(),
    )


def test_start_date_series_and_survey_years_are_configurable(spark, tmp_path):
    series_ids = [*NATIONAL_SERIES, "UNRATE"]
    files = {
        f"series/{name}.json": build_series_body(
            ("2020-01-01", "9"), ("2020-02-01", "4")
        )
        for name in series_ids
    }
    files |= {
        f"survey/{year}.json": build_survey_body(
            ["Ohio", 50_000, 150_000, *"12345", "39"]
        )
        for year in (2020, 2022)
    }
    files["index/states.csv"] = (
        "RegionName,2020-01-31,2020-02-29,2022-01-31\nOhio,1,2,3\n"
    )
    data_dir = write_files(tmp_path / "data", files)
    output_dir = str(tmp_path / "output")

    acquire_args = [
        "--since",
        "2020-02-01",
        "--series",
        *series_ids,
        "--survey-years",
        "2020",
    ]
    assert (
        main(["acquire", data_dir, output_dir, *acquire_args])
        == main(["build", output_dir, output_dir])
        == main(["check", output_dir])
        == 0
    )
    assert to_tuples(
        get_panel_table(spark, output_dir)
        .read()
        .select("year", "zhvi", "mspus", "unrate")
    ) == [(2020, 2, 4, 4)]

    run_args = [
        "--set",
        "series_ids=UNRATE;HOUST",
        "--set",
        "since=2020-01-15",
        "--save",
        f"{output_dir}/two",
    ]
    assert main(["run", "ingest_series", data_dir, *run_args]) == 0
    assert pq.read_table(f"{output_dir}/two").to_pylist() == [
        {"obs_date": date(2020, 2, 1), "unrate": 4, "houst": 4}
    ]
    assert (
        main(
            [
                "run",
                "ingest_survey",
                data_dir,
                "--set",
                "survey_years=2022",
                "--save",
                f"{output_dir}/one",
            ]
        )
        == 0
    )
    assert pq.read_table(f"{output_dir}/one")["year"].to_pylist() == [2022]


def test_build_accepts_custom_date_format(spark, tmp_path, state_tables):
    files = {
        name: re.sub(r"2020-01-(\d\d)", r"01/\1/2020", text)
        for name, text in state_tables.items()
    }
    assert (
        main(
            [
                "build",
                write_files(tmp_path, files),
                str(tmp_path),
                "--date-format",
                "MM/dd/yyyy",
            ]
        )
        == 0
    )
    assert to_tuples(
        get_panel_table(spark, str(tmp_path)).read().select("zhvi", "mspus")
    ) == [(160_000, 1)]


@pytest.mark.parametrize("tables", ["shared_dir", "odd_dir"])
def test_panel_matches_reference_sql_after_csv_round_trip(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    work_dir = str(tmp_path)
    for source, staged_df in zip(SOURCES, read_staged(spark, data_dir)):
        write_csv(staged_df, staged_csv_path(work_dir, source))
    expected = run_sql(build_statement("affordability_panel"), data_dir)
    assert_same_rows(build_from_csv(spark, work_dir, work_dir), expected)
    assert_same_rows(read_written_csv(spark, f"{work_dir}/panel.csv", PANEL), expected)


def test_build_reads_staged_csvs_from_external_tools(spark, tmp_path, state_tables):
    staged_dir = write_files(tmp_path / "staged", state_tables)
    survey_values = (50_000, 150_000, None, 4, 3, 1, 9, 75, 3)
    for splittable in (False, True):
        panel_df = build_from_csv(
            spark, staged_dir, str(tmp_path / "output"), splittable
        )
        assert to_tuples(panel_df) == [
            ("Ohio", "039", 2020, *survey_values, 160_000, 1, 2, 3, 4, 5, None)
        ]


def test_job_output_directories_are_queryable(spark, tmp_path, state_tables):
    staged_dir = write_files(tmp_path / "staged", state_tables)
    output_dir = str(tmp_path / "output")
    assert_same_rows(
        affordability_panel(spark, staged_dir),
        build_from_csv(spark, staged_dir, output_dir),
    )
    metric_df = metric_by_region(spark, staged_dir, panel_dir=output_dir)
    assert to_tuples(metric_df) == [("Ohio", "OH", 3.0)]
    assert re.search(
        r"PartitionFilters: \[.*year#\d+ = 2020", get_executed_plan(metric_df)
    )


def test_missing_column_fails_build_before_writing(spark, tmp_path, state_tables):
    staged_dir = write_files(
        tmp_path / "staged", {**state_tables, "index_staged.csv": "RegionName,date\n"}
    )
    with pytest.raises(SchemaError, match="zhvi"):
        build_from_csv(spark, staged_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_invalid_date_fails_build_and_preserves_existing_panel(
    spark, tmp_path, state_tables
):
    output_dir = tmp_path / "output"
    build_from_csv(
        spark, write_files(tmp_path / "staged", state_tables), str(output_dir)
    )
    mtimes_before = get_file_mtimes(output_dir)
    staged_dir = write_files(
        tmp_path / "staged",
        {"index_staged.csv": "RegionName,date,zhvi\nOhio,31/01/2020,1\n"},
    )
    with pytest.raises(PySparkException, match="31/01/2020"):
        build_from_csv(spark, staged_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_failures_return_nonzero_exit_code(spark, tmp_path):
    assert (
        main(["acquire", str(tmp_path), str(tmp_path / "output"), "--source", "index"])
        == 1
    )
    assert main(["check", str(tmp_path / "output")]) == 1


def test_run_parses_typed_query_parameters(spark, shared_dir, tmp_path):
    run_args = [
        "--set",
        "year=2018",
        "--set",
        "metric=zhvi",
        "--set",
        "places=3",
        "--set",
        "lowest_first=true",
    ]
    assert (
        main(
            [
                "run",
                "top_regions",
                shared_dir,
                *run_args,
                "--save",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    values = pq.read_table(tmp_path / "top")["metric_value"].to_pylist()
    assert len(values) == 3 and values == sorted(values)
    assert (
        main(
            [
                "run",
                "year_summary",
                shared_dir,
                "--set",
                "years=2010;2012",
                "--save",
                str(tmp_path / "years"),
            ]
        )
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "years")["year"].to_pylist()) == [2010, 2012]


@pytest.mark.parametrize(
    "arguments", [["no_such_query", "."], ["top_regions", ".", "--set", "colour=red"]]
)
def test_invalid_arguments_exit_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert arguments[0] in capsys.readouterr().err


def test_list_prints_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "affordability_panel          The region-by-year table"
        in capsys.readouterr().out
    )
