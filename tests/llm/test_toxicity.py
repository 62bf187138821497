"""Tests for the subword toxicity classifier on held-out documents and unseen spellings."""

import zlib

import numpy as np
import pytest

from hearthline.llm import queries
from hearthline.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from hearthline.session import create_small_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, get_data_dir

# The insults and the surrounding text are synthetic test data.
INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def make_text_with_word(seed: int, word: str) -> str:
    return f"{make_random_text(seed, 20)} {word}, {make_random_text(-seed - 1000, 20)} {word}"


EXAMPLES = [
    (
        n,
        make_text_with_word(n, INSULTS[n % 3] if n % 4 == 0 else "friend"),
        int(n % 4 == 0),
    )
    for n in range(200)
]


def make_labels_df(spark, rows):
    return create_small_table(spark, rows, {"doc_id": "bigint", "toxic": "int"})


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in EXAMPLES])
    )
    labels_df = with_conflicting_columns(
        make_labels_df(spark, [row[::2] for row in EXAMPLES])
    )
    return fit_toxicity(docs_df, labels_df, TrainingConfig(sample_documents=100))


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas().set_index("doc_id")
    assert (
        scores_pdf.held_out
        == [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.index]
    ).all()
    true_labels = scores_pdf.index.map(
        dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    )
    assert scores_pdf[scores_pdf.held_out & (true_labels == 1)].predicted.mean() >= 0.9
    assert scores_pdf[scores_pdf.held_out & (true_labels == 0)].predicted.mean() <= 0.01


def test_detects_unseen_misspellings(spark, model):
    words = ["BLOCKHEEEAD", "nincomp00p", "sc*undrels", "friends"]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(n, make_text_with_word(500 + n, word)) for n, word in enumerate(words)],
        )
    )
    scored_df = score_toxicity(docs_df, model)
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 1, 0]
    assert_conflicting_columns_preserved(scored_df, "score")
    assert_same_rows(drop_toxic(docs_df, model), docs_df.where("doc_id = 3"))


def test_start_and_end_of_long_text_are_weighted_equally(spark, model):
    filler = make_random_text(0, 50_000)
    toxic_text = " scoundrel" * 1000
    toxic_start_row, toxic_end_row, clean_row = score_toxicity(
        make_documents_df(
            spark, enumerate([f"{toxic_text} {filler}", filler + toxic_text, filler])
        ),
        model,
    ).collect()
    assert (
        toxic_start_row.score == pytest.approx(toxic_end_row.score)
        and toxic_end_row.score > clean_row.score
    )


def test_scores_every_row(spark, corpus):
    scored_rows = queries.toxicity_scores(spark, corpus).collect()
    assert [(row.doc_id,) for row in scored_rows] == read_rows(
        corpus, "documents", "doc_id"
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def train_model(flip_held_out: bool):
        labels = [
            (n, toxic ^ (flip_held_out and zlib.crc32(str(n).encode()) % 5 == 0))
            for n, _, toxic in EXAMPLES
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("data"),
            documents=[row[:2] for row in EXAMPLES],
            labels=labels,
        )
        return queries.train_toxicity_model(spark, data_dir)

    np.testing.assert_equal(
        vars(train_model(flip_held_out=True)), vars(train_model(flip_held_out=False))
    )


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, known):
    docs_df = make_documents_df(
        spark, [(1, "some words"), (2, "some more words"), (3, None)]
    )
    assert (
        drop_toxic(docs_df, fit_toxicity(docs_df, make_labels_df(spark, known))).count()
        == 3
    )
