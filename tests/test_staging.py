"""Tests for the files written by the staging jobs. All response bodies, valid and malformed, are synthetic."""

import csv
import json
import random
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from hearthline import schemas
from hearthline.catalog import NATIONAL_SERIES, SUPPRESSION_SENTINEL
from hearthline.jobs import staging
from hearthline.plans import ingestion
from hearthline.sources import index
from hearthline.sources.csv_files import read_csv_text, write_csv
from hearthline.sources.downloads import SourceUnavailableError
from hearthline.sources.quarantine import quarantine, read_quarantine
from hearthline.sources.staged_csv import read_staged_csv
from hearthline.sources.tables import read_downloads, read_table
from tests.odd_tables import build_series_body, build_survey_body
from tests.support import assert_same_rows, get_file_mtimes, make_input_df, to_tuples

WIDE_CSV = """RegionID,RegionName,Note,1999-12-31,2000-01-31,2000-02-29
1,"North, ""Old"" Town",x,99000,100000, 1.01e5
two,007,y,79000,,bad

3,Short
"""


def read_csv_records(csv_dir: Path) -> list[dict]:
    """Read the records from a directory of CSV part files in filename order, without Spark."""
    records = []
    for path in sorted(csv_dir.glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_series_staging_sorts_by_date_and_writes_sample_and_report(
    spark, shared_dir, tmp_path
):
    ingestion.ingest_series(spark, shared_dir, str(tmp_path))
    records = read_csv_records(tmp_path / "series_staged.csv")
    dates = [record["obs_date"] for record in records]
    assert dates == sorted(dates)
    assert read_csv_records(tmp_path / "series_sample.csv") == records[:100]
    report = json.loads((tmp_path / "series_report.json").read_text())
    assert (report["row_count"], report["first_date"], report["last_date"]) == (
        len(dates),
        dates[0],
        dates[-1],
    )


def test_survey_sample_contains_first_rows_by_year_and_state(
    spark, shared_dir, tmp_path
):
    ingestion.ingest_survey(spark, shared_dir, str(tmp_path))
    keys, sample_keys = (
        [
            (record["year"], record["state_fips"] or "none")
            for record in read_csv_records(tmp_path / name)
        ]
        for name in ("survey_staged.csv", "survey_sample.csv")
    )
    assert sample_keys == sorted(keys)[:100]


def test_index_staging_sorts_by_name_and_date_and_saves_raw_files(
    spark, shared_dir, tmp_path
):
    ingestion.ingest_index(spark, shared_dir, str(tmp_path))
    keys, sample_keys = (
        [
            (record["region_name"], record["obs_date"])
            for record in read_csv_records(tmp_path / name)
        ]
        for name in ("index_staged.csv", "index_sample.csv")
    )
    assert keys == sorted(keys) and sample_keys == keys[:100]
    selected_files_df = read_table(spark, shared_dir, "index_files").join(
        ingestion.index_source_choice(spark, shared_dir), "file_id", "left_semi"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "index_raw.parquet")), selected_files_df
    )


def test_malformed_survey_response_is_skipped_and_quarantined(spark, tmp_path):
    valid_body = build_survey_body(
        [
            "South",
            "40000",
            str(SUPPRESSION_SENTINEL),
            None,
            800,
            "400.0",
            " 400 ",
            "n/a",
            "02",
        ]
    )
    bodies = [valid_body, valid_body[:-3]]
    payloads_df = make_input_df(
        spark,
        "survey_payloads",
        [{"survey_year": 2020, "body": body} for body in bodies],
    )
    staged = staging.stage_survey(payloads_df, str(tmp_path))
    assert to_tuples(staged.rows) == [
        (
            "South",
            "02",
            2020,
            40000,
            SUPPRESSION_SENTINEL,
            None,
            800,
            400,
            400,
            None,
            50.0,
            None,
        )
    ]
    assert staged.report == staging.StagingReport(
        row_count=1, region_count=1, rows_per_year={2020: 1}
    )
    rejected_df = read_quarantine(spark, str(tmp_path)).select(
        "source_name", "download_id", "reason", "body"
    )
    assert to_tuples(rejected_df) == [("survey", 2, "bad_content", valid_body[:-3])]


def test_repeated_quarantine_adds_only_new_rejects(spark, tmp_path):
    for count in (2, 2, 3):
        quarantine(
            make_input_df(spark, "index_files", [{"http_status": 404}] * count),
            "index",
            str(tmp_path),
        )
    assert_same_rows(
        read_quarantine(spark, str(tmp_path)).select("download_id"), [(1,), (2,), (3,)]
    )


def test_failed_source_keeps_existing_files_and_does_not_block_others(
    spark, odd_dir, tmp_path
):
    first_run = to_tuples(ingestion.acquire_all_sources(spark, odd_dir, str(tmp_path)))
    mtimes_before = get_file_mtimes(tmp_path)
    incomplete_series = [
        {"series_id": name, "body": build_series_body(("2020-01-01", "1"))}
        for name in NATIONAL_SERIES[1:]
    ]
    downloads = {
        "series": make_input_df(spark, "series_payloads", incomplete_series),
        "survey": read_downloads(spark, odd_dir, "survey"),
        "index": make_input_df(spark, "index_files", [{"body": "<html>"}]),
    }
    second_run = to_tuples(staging.acquire(spark, downloads.get, str(tmp_path)))
    assert second_run == [
        ("series", "failed", *[None] * 5),
        first_run[1],
        ("index", "failed", *[None] * 5),
    ]
    changed_files = set(mtimes_before.items()) ^ set(get_file_mtimes(tmp_path).items())
    assert changed_files and all(
        "survey" in str(path.relative_to(tmp_path)) for path, _ in changed_files
    )


def test_acquires_only_requested_source(spark, odd_dir, tmp_path):
    acquire = partial(ingestion.acquire_all_sources, spark, odd_dir, str(tmp_path))
    assert [row[:2] for row in to_tuples(acquire(["series"]))] == [("series", "ok")]
    assert all("series" in path.name for path in tmp_path.iterdir())
    with pytest.raises(ValueError, match="unknown source"):
        acquire(["weather"])


def test_csv_round_trip_preserves_values(spark, odd_dir, tmp_path):
    df = read_table(spark, odd_dir, "index_staged")
    write_csv(df.select(df.columns[::-1]), str(tmp_path / "index.csv"))
    assert_same_rows(
        read_staged_csv(spark, str(tmp_path / "index.csv"), "index"),
        df.select(*schemas.INDEX),
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(6)
    names = [
        "".join(rng.choices('a ,"#\\\r\n\t\0\ufeff\u2028', k=rng.randrange(5)))
        for _ in range(3000)
    ]
    df = make_input_df(
        spark,
        "survey_staged",
        [{"region_name": name, "state_fips": name} for name in names],
    )
    write_csv(df.select("region_name", "state_fips"), str(tmp_path / "names.csv"))
    assert_same_rows(
        read_csv_text(spark, str(tmp_path / "names.csv")),
        [(name, name) for name in names],
    )


def test_wide_csv_staging_matches_unpivoted_download(spark, tmp_path):
    (tmp_path / "page.csv").write_text("<html>\n")
    (tmp_path / "quarters.csv").write_text("RegionName,2000-Q1\nNorth,1\n")
    (tmp_path / "twice.csv").write_text("RegionName,2000-01-31,2000-01-31\nNorth,1,2\n")
    (tmp_path / "sound.csv").write_text(WIDE_CSV)
    paths = [
        str(tmp_path / f"{name}.csv")
        for name in ("absent", "page", "quarters", "twice", "sound")
    ]
    staged_df = staging.stage_wide_index(spark, paths, str(tmp_path / "out")).rows
    assert_same_rows(
        staged_df,
        index.unpivot_files(make_input_df(spark, "index_files", [{"body": WIDE_CSV}])),
    )
    assert staged_df.count() == 6
    assert_same_rows(
        staged_df.dropna(subset=["zhvi"]).select("region_name", "obs_date", "zhvi"),
        [
            ('North, "Old" Town', date(2000, 1, 31), 100_000.0),
            ('North, "Old" Town', date(2000, 2, 29), 101_000.0),
        ],
    )
    with pytest.raises(SourceUnavailableError):
        staging.stage_wide_index(spark, paths[:-1], str(tmp_path / "out"))
