"""Tests for line deduplication, which keeps a duplicate line only in the first document that contains it."""

from hearthline.llm import queries, statements
from hearthline.llm.line_dedup import with_deduplicated_text, deduplicate_lines
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.deduplicated_lines(spark, corpus),
        run_sql(statements.DEDUPLICATED_LINES_SQL, corpus),
    )


def test_compares_normalised_lines_and_preserves_original_text(spark):
    rows = [
        (2, " COOKIE NOTICE\t\nninechars\nmine\ncookie notice"),
        (1, "Cookie Notice \nninechars\ncookie notice"),
        (3, "cookie notice"),
        (None, "cookie notice\n"),
        (4, None),
    ]
    result_df = with_deduplicated_text(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    expected = [
        (2, 4, 2, "ninechars\nmine"),
        (1, 3, 0, rows[1][1]),
        (3, 1, 1, ""),
        (None, 2, 1, ""),
        (4, 1, 0, ""),
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_lines", "n_dropped", "kept_text"), expected
    )
    assert_conflicting_columns_preserved(result_df, "n_lines")


def test_min_documents_counts_distinct_documents_not_occurrences(spark):
    rows = [
        (1, "ab\nab\ncd"),
        (1, "ab"),
        (2, "ab\ncd"),
        (3, "cd\nef"),
        (4, None),
        (5, "cd\n "),
        (6, " "),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = [(1, "ab\nab\ncd"), (1, "ab"), (2, "ab"), (3, "ef"), (4, None), (6, " ")]
    assert_same_rows(
        deduplicate_lines(docs_df, min_documents=3, min_length=2), expected
    )


def test_hot_key_is_split_by_adaptive_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    docs_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 1, 1, id) AS doc_id", "'a line of all' AS text", "uuid() AS url"
    )
    result_df = deduplicate_lines(docs_df)
    assert [row.doc_id for row in result_df.collect()] == [0]
    assert "skew=true" in get_executed_plan(result_df)
