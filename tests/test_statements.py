"""Tests that each query returns its documented schema and matches its DuckDB reference SQL, if it has any."""

import re
from pathlib import Path

import pytest

from hearthline.plans.registry import get_all_queries
from hearthline.plans.statements import has_statement, build_statement
from hearthline.sources.downloads import SourceUnavailableError
from tests.support import assert_same_rows, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_REQUIRING_DOWNLOADS = ("ingest_series", "ingest_index", "raw_to_panel_job")


def get_documented_columns(query_name: str) -> list[tuple[str, str]]:
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    schema_text = re.search(
        rf"### {query_name}\n.*?- Returns: ([^#]*)", docs, re.DOTALL
    )[1]
    return [tuple(column.split()) for column in schema_text.split(",")]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_schema_and_sql_on_shared_tables(spark, shared_dir, name):
    result_df = QUERIES[name](spark, shared_dir)
    assert result_df.dtypes == get_documented_columns(name)
    assert_same_rows(result_df, run_sql(build_statement(name), shared_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, settings, odd_dir, name
):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    expected = run_sql(build_statement(name), odd_dir)
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_REQUIRING_DOWNLOADS:
        with pytest.raises(SourceUnavailableError):
            QUERIES[name](spark, empty_dir)
    else:
        result_df = QUERIES[name](spark, empty_dir)
        assert result_df.dtypes == get_documented_columns(name)
        assert_same_rows(
            result_df,
            (
                run_sql(build_statement(name), empty_dir)
                if name in QUERIES_WITH_SQL
                else []
            ),
        )
