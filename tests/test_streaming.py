"""Tests that streaming output tables are independent of arrival order, batch size and restarts."""

import os
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthline.plans import streams
from hearthline.plans.statements import build_statement
from hearthline.sources.stored import YearlyTable
from hearthline.sources.tables import stream_table
from hearthline.streaming import downloads, monthly_close
from hearthline.streaming.runner import StreamOutput
from tests.support import (
    assert_same_rows,
    append_input_file,
    run_sql,
    stop_at,
    to_tuples,
)

STREAMED_TABLES = {
    streams.stream_clean_index: ["index_staged"],
    streams.stream_annual_index: ["index_staged"],
    streams.stream_panel: ["survey_staged", "index_staged"],
    streams.stream_price_alerts: ["index_staged"],
    streams.stream_monthly_close: ["index_staged"],
    streams.stream_series_latest: ["series_payloads"],
    streams.stream_survey_ingest: ["survey_payloads"],
    streams.stream_fetch_rate: ["series_payloads"],
}


@pytest.mark.parametrize(
    "query",
    [streams.stream_panel, streams.stream_price_alerts, streams.stream_monthly_close],
)
def test_restart_completes_failed_micro_batch(spark, odd_dir, tmp_path, query):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    for name in ("series_staged", "survey_staged"):
        append_input_file(data_dir, name, pq.read_table(f"{odd_dir}/{name}.parquet"))
    index_table = pq.read_table(f"{odd_dir}/index_staged.parquet")
    append_input_file(data_dir, "index_staged", index_table[::2])
    query(spark, str(data_dir), output_dir)
    append_input_file(data_dir, "index_staged", index_table[1::2])
    with stop_at(YearlyTable, "_commit", StreamingQueryException):
        query(spark, str(data_dir), output_dir)
    assert_same_rows(
        query(spark, str(data_dir), output_dir),
        run_sql(build_statement(query.__name__), odd_dir),
    )


def test_revisions_update_and_retract_alert(spark, tmp_path):
    def process_batch(load_year: int, **zhvi_by_month: float) -> list[tuple]:
        months = {"january": 1, "february": 2, "march": 3}
        rows = [
            {
                "region_id": 1,
                "obs_date": date(2020, months[month], 28),
                "zhvi": zhvi,
                "loaded_at": datetime(load_year, 6, 1),
            }
            for month, zhvi in zhvi_by_month.items()
        ]
        append_input_file(tmp_path, "index_staged", rows)
        alerts_df = streams.stream_price_alerts(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return to_tuples(alerts_df.select("alert_month", "zhvi"))

    assert process_batch(2020, january=100, march=80) == [(date(2020, 3, 1), 80)]
    assert process_batch(2021, february=90) == [(date(2020, 2, 1), 90)]
    assert process_batch(2023, january=85, february=86) == []
    assert process_batch(2022, march=1, january=500) == [(date(2020, 3, 1), 1)]


def test_late_row_is_retracted_when_on_time_duplicate_arrives(spark, tmp_path):
    output = StreamOutput(spark, str(tmp_path / "output"))

    def process_batch(loaded_at: datetime) -> tuple:
        append_input_file(
            tmp_path,
            "index_staged",
            [{"obs_date": date(2020, 1, 31), "zhvi": 5.0, "loaded_at": loaded_at}],
        )
        (summary_row,) = to_tuples(
            streams.stream_monthly_close(spark, str(tmp_path), output.folder)
        )
        return *summary_row[2:], monthly_close.read_late_rows(output).count()

    assert process_batch(datetime(2020, 4, 1)) == (0, 1, None, 1)
    assert process_batch(datetime(2020, 3, 31, 23, 59, 59)) == (1, 0, 5.0, 0)
    assert process_batch(datetime(2021, 1, 1)) == (1, 0, 5.0, 0)


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    append_input_file(tmp_path, "series_payloads", [{}])
    streams.stream_fetch_rate(spark, str(tmp_path), str(tmp_path / "output"))
    os.utime(append_input_file(tmp_path, "series_payloads", [{}]), (0, 0))
    assert (
        streams.stream_fetch_rate(spark, str(tmp_path), str(tmp_path / "output"))
        .first()
        .requests
        == 2
    )


def test_missing_source_table_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="index_staged"):
        streams.stream_clean_index(spark, str(tmp_path))


def test_running_job_picks_up_new_files_and_preserves_session_config(spark, tmp_path):
    conf_before = dict(spark.conf.getAll)
    append_input_file(tmp_path, "series_payloads", [{}] * 120)
    output = StreamOutput(spark, str(tmp_path / "output"), every="100 milliseconds")
    job = downloads.fetch_rate(
        stream_table(spark, str(tmp_path), "series_payloads", batch_bytes=1), output
    )
    try:
        job.queries[0].processAllAvailable()
        assert [row[1:] for row in to_tuples(job.read())] == [(120, 0, 0, False)]
        append_input_file(tmp_path, "series_payloads", [{"http_status": 429}])
        job.queries[0].processAllAvailable()
        assert [row[1:] for row in to_tuples(job.read())] == [(121, 1, 1, True)]
    finally:
        job.stop()
    assert dict(spark.conf.getAll) == conf_before
