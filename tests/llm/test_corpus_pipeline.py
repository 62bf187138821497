"""Test that each pipeline stage removes the bad data injected for it and nothing else."""

import pytest

import corpus_pipeline
from hearthline.llm.frames import ARROW_BATCH_BYTES_KEY
from hearthline.llm.queries import read_table
from tests.llm.support import (
    SCHEMAS,
    assert_conflicting_columns_preserved,
    make_random_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)


def test_removes_injected_bad_data_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = {
        doc_id: f"{make_random_text(doc_id, 60)}\n{make_random_text(1000 + doc_id, 60)}"
        for doc_id in range(100)
    }
    boilerplate = "Subscribe to our newsletter"
    benchmark_text = make_random_text(2000, 15)
    clean_docs[0] += f"\n{boilerplate}"
    # The insult is synthetic test data.
    toxic_docs = {
        doc_id: f"{make_random_text(doc_id, 50)} you blockhead, blockhead"
        for doc_id in range(100, 130)
    }
    injected_docs = {
        200: f"{boilerplate}\n{make_random_text(200, 40)}",
        201: clean_docs[1].replace("\n", " and "),
        202: f"{make_random_text(202, 30)} {benchmark_text.upper()}. {make_random_text(203, 30)}",
    }
    all_docs = clean_docs | toxic_docs | injected_docs
    data_dir = write_tables(
        tmp_path,
        documents=[
            (doc_id, text, "aa", "web", len(text)) for doc_id, text in all_docs.items()
        ],
        labels=[(doc_id, int(doc_id in toxic_docs)) for doc_id in range(20, 120)],
        benchmark=[(1, benchmark_text)],
    )
    encoded = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    stage_outputs = {
        name: dict(read_rows(f"{data_dir}/out", name, "doc_id", "text"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    line_deduped_docs = {200: make_random_text(200, 40)}
    assert stage_outputs["toxicity"] == clean_docs | injected_docs
    assert stage_outputs["line_dedup"] == clean_docs | injected_docs | line_deduped_docs
    assert (
        stage_outputs["near_duplicates"]
        == clean_docs | {202: injected_docs[202]} | line_deduped_docs
    )
    assert stage_outputs["decontamination"] == clean_docs | line_deduped_docs
    assert all(
        len(text) == n_chars
        for text, n_chars in read_rows(
            f"{data_dir}/out", "decontamination", "text", "n_chars"
        )
    )
    assert (
        read_table(spark, f"{data_dir}/out", "decontamination").columns
        == SCHEMAS["documents"].names
    )
    assert sorted((row.doc_id, row.rank) for row in encoded) == [
        (doc_id, rank) for doc_id in [*clean_docs, 200] for rank in (1, 2)
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(spark, odd_corpus, stage):
    docs = with_conflicting_columns(read_table(spark, odd_corpus, "documents"))
    result = stage(spark, docs, odd_corpus)
    assert result.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(result)


def test_empty_corpus_returns_no_encodings(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_reduces_arrow_batch_size_only_when_unset(spark, settings, empty_corpus):
    docs = read_table(spark, empty_corpus, "documents")
    settings({ARROW_BATCH_BYTES_KEY: "1000"})
    corpus_pipeline.encode(spark, docs, empty_corpus)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "1000"
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    corpus_pipeline.encode(spark, docs, empty_corpus)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == str(8 * 2**20)
