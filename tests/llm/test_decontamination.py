"""Test that FM-index search matches a brute-force scan and that benchmark passages are located exactly."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import queries, statements
from hearthline.llm.arrays import lengths_to_offsets
from hearthline.llm.decontamination import (
    replace_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from hearthline.llm.fm_index import FMIndex, build_suffix_array
from hearthline.session import create_small_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def items(spark, rows):
    return create_small_table(spark, rows, {"item_id": "bigint", "text": "string"})


def to_sorted_rows(table) -> list[str]:
    return sorted(map(str, table.to_pylist()))


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200), st.integers(1, 20), st.data()
)
def test_fm_index_locates_all_occurrences(symbols, sample_rate, data):
    patterns = data.draw(
        st.lists(st.lists(st.sampled_from(symbols), min_size=1, max_size=5), min_size=1)
    )
    index = FMIndex(np.array(symbols), sample_rate)
    lengths = np.array([len(pattern) for pattern in patterns])
    for pattern, (low, high) in zip(
        patterns,
        index.search(
            np.concatenate(patterns), lengths_to_offsets(lengths)[:-1], lengths
        ).T,
    ):
        expected = [
            start
            for start in range(len(symbols))
            if symbols[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("scale", [1, 2**28])
def test_suffix_array_sorts_repetitive_sequence(scale):
    symbols = [scale * symbol for symbol in [1, 2, 1] * 100 + [3] * 100 + [0]]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_query_matches_reference_sql(spark, corpus):
    actual = queries.benchmark_contamination(spark, corpus).toArrow()
    assert to_sorted_rows(actual) == to_sorted_rows(
        run_sql(statements.BENCHMARK_CONTAMINATION_SQL, corpus)
    )


def test_shuffle_fallback_matches_broadcast_result(spark, settings, corpus):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    docs, benchmark = (
        queries.read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    docs = with_conflicting_columns(docs)
    shuffle_result = find_contamination(
        docs, benchmark, shard_bytes=100_000, broadcast_bytes=0
    )
    assert to_sorted_rows(shuffle_result.toArrow()) == to_sorted_rows(
        find_contamination(docs, benchmark).toArrow()
    )


def test_matches_merge_within_but_not_across_documents(spark):
    docs = make_documents_df(
        spark, [(1, "é A b, c d; x y. é x-y"), (2, "x y a b"), (3, "c d"), (4, None)]
    ).coalesce(1)
    benchmark = items(spark, [(10, "a b c d"), (9, "X Y"), (8, "")])
    result = replace_contaminated_spans(
        find_contamination(docs, benchmark, window=3), "…"
    )
    assert [tuple(row) for row in result.orderBy("doc_id").collect()] == [
        (1, "é …. é …", 10, 8, ["10", "9"], [(2, 15), (19, 22)]),
        (2, "… a b", 4, 2, ["9"], [(0, 3)]),
        (3, "c d", 2, 0, [], []),
        (4, None, 0, 0, [], []),
    ]


def test_drops_only_contaminated_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(1, "the answer is 42"), (2, "the answer is 421"), (3, None)]
        )
    )
    result = drop_contaminated(docs, items(spark, [(1, "Answer is: 42")]))
    assert_same_rows(result.select("doc_id"), [(2,), (3,)])
    assert_conflicting_columns_preserved(result)
    assert drop_contaminated(docs, items(spark, [])).count() == 3
