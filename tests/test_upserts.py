"""Tests that merges minimize the number of passes over the data. All downloads are synthetic."""

import re
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from hearthline.jobs import upserts
from hearthline.plans import ingestion
from hearthline.plans.statements import build_statement
from hearthline.session import run_together, create_small_table
from hearthline.sources import stored
from tests.support import assert_same_rows, get_executed_plan, make_input_df, run_sql

KEYS = {"key": "string", "year": "int"}
VALUES = {"value": "int"}
JANUARY = date(2020, 1, 1)


@pytest.fixture(autouse=True)
def as_if_the_changes_were_many(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    with patch.object(stored, "_FEW_CHANGE_BYTES", 0):
        yield


def upsert_regions(spark, output_dir, num_regions: int) -> DataFrame:
    staged_df = make_input_df(
        spark, "index_staged", [{"region_id": 0, "obs_date": JANUARY, "zhvi": 1.0}]
    )
    lines = [
        "RegionID,RegionName,2020-01-31",
        *[f"{region_id},A,2" for region_id in range(num_regions)],
    ]
    return upserts.upsert_index(
        staged_df,
        make_input_df(spark, "index_files", [{"body": "\n".join(lines)}]),
        str(output_dir),
    )


def test_changed_keys_are_scanned_and_shuffled_once(spark, tmp_path):
    merged_df = upsert_regions(spark, tmp_path, 2)
    assert sorted(merged_df.collect()) == [
        (0, JANUARY, 2.0, 1.0, "updated"),
        (1, JANUARY, 2.0, None, "inserted"),
    ]
    plan = get_executed_plan(merged_df).partition("== Initial Plan ==")[0]
    scanned_columns = re.findall(r"FileScan parquet \[(.*?)\].*/_changes/", plan)
    assert sorted("zhvi" in columns for columns in scanned_columns) == [False, True]
    assert "functions=[]" not in plan


def test_keys_from_multiple_merges_are_deduplicated_before_join(spark, tmp_path):
    upsert_regions(spark, tmp_path, 1)
    assert "functions=[]" in get_executed_plan(upsert_regions(spark, tmp_path, 2))


@pytest.mark.parametrize("regions, passes", [(1, 1), (1000, 0)])
def test_incoming_keys_are_collected_only_when_they_prune_the_scan(
    spark, tmp_path, regions, passes
):
    with (
        patch.object(stored, "run_together", wraps=run_together) as run_together_spy,
        patch.object(
            upserts, "split_by_keys", wraps=upserts.split_by_keys
        ) as split_spy,
    ):
        assert upsert_regions(spark, tmp_path, regions).count() == regions
    assert len(run_together_spy.call_args.args[1]) == passes
    scan_plan = get_executed_plan(split_spy.call_args.args[0])
    assert "= 2020)" in scan_plan and ("EqualTo(region_id,0)" in scan_plan) == (
        regions == 1
    )


def test_merge_label_defaults_to_row_count_and_hash(spark, tmp_path):
    df = create_small_table(
        spark, [("a", 2020, 1), ("b", 2021, None)], {**KEYS, **VALUES}
    )
    upserts.UpsertTable(spark, str(tmp_path / "table"), KEYS, VALUES).merge(
        df.filter("key = 'a'"), df
    )
    json_rows = [
        '{"key":"a","year":2020,"new":{"value":1}}',
        '{"key":"b","year":2021,"new":{}}',
    ]
    first_hash, second_hash = (
        spark.range(1)
        .select([xxhash64(lit(json_row)) for json_row in json_rows])
        .first()
    )
    assert pq.read_table(tmp_path / "table/_changes/1")["changed_in"].to_pylist() == [
        f"2:{first_hash ^ second_hash}"
    ]


def test_upsert_matches_keys_with_null_safe_equality(spark, tmp_path):
    schema = {**KEYS, **VALUES}
    table = stored.YearlyTable(
        spark, str(tmp_path / "table"), schema, list(KEYS), one_row_per_key=True
    )
    table.overwrite(
        create_small_table(
            spark,
            [(None, 2019, 1), (None, 2020, 2), ("", 2020, 3), ("a", 2020, 4)],
            schema,
        )
    )
    table.upsert(
        create_small_table(
            spark, [(None, 2020, 5), ("a", 2020, 6), ("a", 2020, 6)], schema
        )
    )
    other_rows = [(None, 2019, 1), ("", 2020, 3), ("a", 2020, 6), ("a", 2020, 6)]
    assert_same_rows(table.read(), [*other_rows, (None, 2020, 5)])
    table.upsert(
        create_small_table(spark, [(None, 2020, 7), ("b", 2020, None)], schema)
    )
    assert_same_rows(table.read(), [*other_rows, (None, 2020, 7), ("b", 2020, None)])


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", [ingestion.index_upsert, ingestion.survey_upsert])
def test_upsert_matches_sql_on_edge_case_and_empty_tables(
    spark, request, query, tables
):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        query(spark, data_dir), run_sql(build_statement(query.__name__), data_dir)
    )
