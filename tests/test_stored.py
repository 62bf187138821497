"""Tests that stored-table update cost scales with the changes, and that partial or stale panels are never served."""

from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hearthline.cli import main
from hearthline.jobs import backfill
from hearthline.jobs.panel_build import UnusablePanelError
from hearthline.operators import joins
from hearthline.plans import dashboard, panel
from hearthline.plans.statements import build_statement
from hearthline.schemas import PANEL
from hearthline.session import create_small_table
from hearthline.sources import stored
from hearthline.sources.stored import YearlyTable
from hearthline.sources.tables import STAGED_TABLES, read_staged
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    get_file_mtimes,
    append_input_file,
    run_sql,
    stop_at,
)

SCHEMA = {"key": "string", "year": "int", "value": "int"}
INITIAL_ROWS = [("a", 2019, 1), ("a", 2020, 2), ("a", 2020, 3), (None, 2020, 4)]


@pytest.fixture
def table(spark, tmp_path) -> YearlyTable:
    table = YearlyTable(spark, str(tmp_path / "table"), SCHEMA, ["key", "year"])
    table.overwrite(create_small_table(spark, INITIAL_ROWS, SCHEMA))
    return table


def upsert(table: YearlyTable, *rows: tuple) -> None:
    table.upsert(create_small_table(table.spark, rows, SCHEMA))


def copy_staged_tables(source_dir: str, target_dir: Path) -> str:
    for name in STAGED_TABLES:
        append_input_file(
            target_dir, name, pq.read_table(f"{source_dir}/{name}.parquet")
        )
    return str(target_dir)


@pytest.mark.parametrize("key_bits, compared_rows", [(2**26, 2), (1, 4)])
def test_large_change_set_is_anti_joined_only_with_candidate_rows(
    table, key_bits, compared_rows
):
    changes = [("a", 2019, 5), (None, 2020, 6), ("b", 2020, 7)]
    upsert(table, *changes)
    with (
        patch.object(stored, "_FEW_CHANGE_BYTES", 0),
        patch.object(joins, "_KEY_BITS", key_bits),
        patch.object(stored, "without_keys", wraps=joins.without_keys) as anti_join_spy,
    ):
        assert_same_rows(table.read(), [("a", 2020, 2), ("a", 2020, 3), *changes])
    assert anti_join_spy.call_args.args[0].count() == compared_rows


def test_read_returns_latest_committed_rows_per_key(table):
    mtimes_before = get_file_mtimes(Path(table.path))
    upsert(table, ("a", 2020, 5), (None, 2020, 6))
    with stop_at(YearlyTable, "_commit"):
        upsert(table, ("a", 2019, 0))
    upsert(table, (None, 2020, 7), (None, 2020, 7), ("b", 2021, 8))
    expected = [
        ("a", 2019, 1),
        ("a", 2020, 5),
        (None, 2020, 7),
        (None, 2020, 7),
        ("b", 2021, 8),
    ]
    assert_same_rows(table.read(), expected)
    assert mtimes_before.items() <= get_file_mtimes(Path(table.path)).items()
    reopened_table = YearlyTable.open(table.spark, table.path)
    assert_same_rows(reopened_table.read(), expected)
    reopened_table.compact()
    assert_same_rows(pq.read_table(table.path).select(list(SCHEMA)), expected)


def test_compaction_interrupted_during_partition_swap_loses_no_data(table):
    upsert(table, ("a", 2020, 5))
    with stop_at(YearlyTable, "_publish"):
        table.compact()
    # Simulate the worst case: the old partition is deleted, but its replacement has not been moved into place.
    for path in Path(table.path, "year=2020").iterdir():
        path.unlink()
    expected = [("a", 2019, 1), ("a", 2020, 5), (None, 2020, 4)]
    assert_same_rows(table.read(), expected)
    upsert(table, ("c", 2021, 6))
    assert_same_rows(table.read(), [*expected, ("c", 2021, 6)])


def test_auto_compacts_at_change_set_limit(table):
    with patch.object(stored, "_MOST_CHANGE_SETS", 2):
        for value in (5, 6, 7):
            upsert(table, ("a", 2019, value))
    assert [path.name for path in Path(table.path).glob("_changes/*.done")] == [
        "1.done"
    ]
    assert_same_rows(table.read(), [("a", 2019, 7), *INITIAL_ROWS[1:]])


def test_lookup_pushes_key_filters_down_to_scan(spark, table):
    matched_df = table.lookup(
        create_small_table(spark, [("a", 2020)], {"key": "string", "year": "int"})
    )
    assert_same_rows(matched_df, INITIAL_ROWS[1:3])
    assert "EqualTo(key,a)" in get_executed_plan(
        matched_df
    ) and "= 2020)" in get_executed_plan(matched_df)


def assert_served_trend_matches_sql(
    spark, data_dir: str, panel_dir: str | None
) -> None:
    trend_df = dashboard.national_trend(spark, data_dir, panel_dir)
    assert_same_rows(trend_df, run_sql(build_statement("national_trend"), data_dir))


def test_incomplete_backfill_is_never_served(spark, odd_dir, tmp_path):
    data_dir = copy_staged_tables(odd_dir, tmp_path)
    backfill.backfill(*read_staged(spark, data_dir), data_dir, through_year=2016)
    assert_served_trend_matches_sql(spark, data_dir, None)
    with pytest.raises(UnusablePanelError, match="no finished panel"):
        dashboard.top_regions(spark, data_dir, panel_dir=data_dir)
    backfill.backfill(*read_staged(spark, data_dir), data_dir)
    assert_served_trend_matches_sql(spark, data_dir, data_dir)


def test_refreshed_panel_is_served_in_full_after_interrupted_compaction(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path)
    with stop_at(YearlyTable, "_commit"):
        panel.panel_incremental_refresh(spark, odd_dir, output_dir)
    with pytest.raises(UnusablePanelError):
        dashboard.national_trend(spark, odd_dir, output_dir)
    panel.panel_incremental_refresh(spark, odd_dir, output_dir)
    with stop_at(YearlyTable, "_publish"):
        main(["compact", f"{output_dir}/panel.parquet"])
    assert_served_trend_matches_sql(spark, odd_dir, output_dir)
    assert main(["compact", f"{output_dir}/panel.parquet"]) == 0
    compacted_table = pq.read_table(f"{output_dir}/panel.parquet").select(list(PANEL))
    assert_same_rows(
        compacted_table, run_sql(build_statement("affordability_panel"), odd_dir)
    )
