"""Tests for training the language ID model and labelling spans in mixed-language text."""

import zlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct

from hearthline.llm import queries
from hearthline.llm.arrays import lengths_to_offsets
from hearthline.llm.frames import sample_per_label
from hearthline.llm.language_id import (
    viterbi_decode_spans,
    fit_language_id_model,
    identify_languages,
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
from tests.support import assert_same_rows

# Syllables used to generate text in four synthetic languages.
SYLLABLES = {
    "aa": "ba de fi go hu",
    "bb": "sch ung keit ver tz",
    "el": "κα λο μη πε",
    "ja": "の は カ 日 本 語",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_random_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return fit_language_id_model(
        create_small_table(spark, rows, {"text": "string", "lang": "string"})
    )


@pytest.mark.parametrize(("spread", "penalty"), [(30, 40), (3, 60), (1, 5)])
def test_viterbi_path_is_optimal_across_blocks(spread, penalty):
    offsets = lengths_to_offsets([1, 0, 700, 128, 3, 0, 1500, 0])
    scores = (
        -np.random.default_rng(spread)
        .integers(spread, size=(offsets[-1], 3))
        .astype(np.int16)
    )
    span_starts, labels = viterbi_decode_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff(span_starts, append=len(scores)))
    for start, end in pairwise(offsets):
        best_scores = np.zeros(3, int)
        for word_scores in scores[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        doc_path = path[start:end]
        assert (
            scores[np.arange(start, end), doc_path].sum()
            - penalty * np.count_nonzero(np.diff(doc_path))
            == best_scores.max()
        )


def test_splits_spans_on_passages_but_not_on_loanwords(spark, model):
    aa_text = make_random_text(9, 30, SYLLABLES["aa"])
    bb_text = make_random_text(9, 8, SYLLABLES["bb"])
    el_text = "καλο"
    texts = [
        f"😀 {aa_text}. {bb_text.upper()}, {el_text}!",
        f"{aa_text} verkeit {aa_text}",
        make_random_text(9, 20, SYLLABLES["ja"]),
    ]
    mixed_row, loanword_row, multi_script_row = identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    spans = [(texts[0][start:end], lang) for start, end, lang in mixed_row.lang_spans]
    assert spans == [(aa_text, "aa"), (bb_text.upper(), "bb"), (el_text, "el")]
    assert (
        mixed_row.lang_pred,
        loanword_row.lang_pred,
        multi_script_row.lang_pred,
    ) == ("aa", "aa", "ja")
    assert mixed_row.score == pytest.approx(
        sum(map(str.isalpha, aa_text)) / sum(map(str.isalpha, texts[0]))
    )
    assert len(loanword_row.lang_spans) == len(multi_script_row.lang_spans) == 1


def test_handles_texts_without_letters_or_in_unknown_script(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate([None, "", "12 ½ ́ 😀", "שלום"]))
    )
    predictions_df = identify_languages(docs_df, model)
    assert_same_rows(
        predictions_df.select("lang_pred", "score"), [("und", 0.0)] * 3 + [("aa", 0.25)]
    )
    assert_conflicting_columns_preserved(predictions_df, "score")


def test_predicts_known_language_or_undetermined_for_every_row(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text", "lang")
    predictions = queries.document_languages(spark, corpus).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _, _ in rows]
    for row, (doc_id, text, _) in zip(predictions, rows):
        assert row.held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2
        )
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, text or "")
        ) and 0 <= row.score <= 1
    if len(rows) > 100:
        assert (
            np.mean(
                [
                    row.lang_pred == lang
                    for row, (_, _, lang) in zip(predictions, rows)
                    if row.held_out
                ]
            )
            >= 0.97
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(20) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    data_dir = write_tables(
        tmp_path, documents=[(doc_id, "some words", "aa") for doc_id in held_out_ids]
    )
    assert {
        row.lang_pred for row in queries.document_languages(spark, data_dir).collect()
    } == {"und"}


def test_sample_is_capped_per_label_and_keeps_rare_labels(spark):
    examples_df = spark.range(3000).selectExpr(
        "if(id < 3, 'rare', 'common') AS label", "lpad(id % 2000, 10, 'x') AS text"
    )
    counts_df = (
        sample_per_label(examples_df, 500)
        .groupBy("label")
        .agg(count("*"), count_distinct("text"))
    )
    assert_same_rows(counts_df, [("rare", 3, 3), ("common", 50, 50)])


def test_label_with_only_duplicate_texts_is_still_sampled(spark):
    duplicates_df = spark.range(100_000).selectExpr(
        "'hot' AS label", "'the one text' AS text"
    )
    assert_same_rows(sample_per_label(duplicates_df, 5), [("hot", "the one text")])
