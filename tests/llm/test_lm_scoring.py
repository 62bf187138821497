"""Tests for the GRU language model against a reference implementation, a unigram baseline and held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hearthline.llm import gru, queries
from hearthline.llm.arrays import lengths_to_offsets
from hearthline.llm.lm_scoring import fit_and_score, score_documents
from tests.llm.support import (
    blank_separated,
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SMALL_NETWORK_SHAPE = gru.NetworkConfig(
    hidden=5, classes=3, class_size=4, window=4, lanes=8
)
COUNT_BASED_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture
def weights() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(
        SMALL_NETWORK_SHAPE, np.ones(SMALL_NETWORK_SHAPE.units)
    )
    return {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }


def reference_gru_score(weights: dict[str, np.ndarray], token_ids: list[int]) -> float:
    state = np.zeros(SMALL_NETWORK_SHAPE.hidden)
    log_likelihood = 0.0
    for prev_token_id, token_id in zip([gru.END_TOKEN_ID, *token_ids], token_ids):
        input_proj = np.split(
            weights["input"] @ weights["embedding"][prev_token_id]
            + weights["bias"][:, 0],
            3,
        )
        hidden_proj = np.split(weights["recurrent"] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(token_id, SMALL_NETWORK_SHAPE.class_size)
        for matrix, target in (
            (weights["class_output"], class_id),
            (weights["unit_output"][class_id], index_in_class),
        ):
            logits = matrix @ np.append(state, 1)
            log_likelihood += logits[target] - np.log(np.exp(logits).sum())
    return log_likelihood


def reference_count_scores(rows: list[tuple], train_rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in [*blank_separated(text), None]
    )
    total_tokens, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*blank_separated(text), None]]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                total_tokens,
                base_score,
            )
        )
    return expected


def test_hidden_state_persists_across_windows_and_resets_between_sequences(weights):
    rng = np.random.default_rng(1)
    lengths = [0, 3000, *rng.integers(6, size=1500), 50]
    sequences = [
        [*rng.integers(1, SMALL_NETWORK_SHAPE.units, size=length), gru.END_TOKEN_ID]
        for length in lengths
    ]
    actual = gru.compute_log_likelihoods(
        weights,
        np.concatenate(sequences),
        lengths_to_offsets([len(sequence) for sequence in sequences]),
        window=4,
    )
    np.testing.assert_allclose(
        actual, [reference_gru_score(weights, sequence) for sequence in sequences]
    )


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(2)
    token_ids = rng.integers(SMALL_NETWORK_SHAPE.units, size=(7, 9))
    state = rng.normal(size=(SMALL_NETWORK_SHAPE.hidden, 9))

    def compute_loss(perturbed_weights: dict[str, np.ndarray]) -> float:
        return (
            -gru.HierarchicalSoftmax(
                perturbed_weights,
                gru.GRUForwardPass(perturbed_weights, token_ids[:-1], state).states,
                token_ids[1:],
            )
            .log_probs()
            .sum()
        )

    forward_pass = gru.GRUForwardPass(weights, token_ids[:-1], state)
    output_gradients, state_gradients = gru.HierarchicalSoftmax(
        weights, forward_pass.states, token_ids[1:]
    ).gradients()
    gradients = output_gradients | forward_pass.gradients(state_gradients)
    for name, values in weights.items():
        perturbation = rng.normal(0, 1e-6, values.shape)
        loss_delta = (
            compute_loss(weights | {name: values + perturbation})
            - compute_loss(weights | {name: values - perturbation})
        ) / 2
        assert (gradients[name] * perturbation).sum() == pytest.approx(
            loss_delta, rel=1e-5
        ), name


def test_counts_are_exact_and_gru_beats_unigram_baseline_on_held_out_text(
    spark, corpus
):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    train_rows = [
        row
        for row in rows
        if row[0] is None or zlib.crc32(str(row[0]).encode()) % 7 != 2
    ]
    scores_table = queries.language_model_scores(spark, corpus).toArrow()
    assert_same_rows(
        scores_table.select(COUNT_BASED_COLUMNS),
        reference_count_scores(rows, train_rows),
    )
    scores_pdf = scores_table.to_pandas()
    assert (
        scores_pdf.held_out.sum() == len(rows) - len(train_rows)
        and scores_pdf.score.between(-math.inf, 0, "neither").all()
    )
    if len(rows) > 100:
        held_out_pdf = scores_pdf[scores_pdf.held_out]
        assert (
            held_out_pdf.score - held_out_pdf.base_score
        ).sum() / held_out_pdf.n_tokens.sum() > math.log10(1.5)


@pytest.mark.parametrize("broadcast_words", [0, 300])
def test_words_over_broadcast_limit_fall_back_to_join(spark, broadcast_words):
    rows = [*make_edge_case_documents(), (20, make_random_text(20, 500))]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    _, scored_df = fit_and_score(
        docs_df, col("doc_id") < 12, broadcast_words=broadcast_words
    )
    train_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id is not None and doc_id < 12
    ]
    assert_same_rows(
        scored_df.select(COUNT_BASED_COLUMNS), reference_count_scores(rows, train_rows)
    )


def test_model_learns_word_order(spark):
    words = "one two three four five six".split()
    docs_df = make_documents_df(spark, [(n, " ".join(words * n)) for n in range(1, 60)])
    model, _ = fit_and_score(docs_df, lit(True), SMALL_NETWORK_SHAPE)
    eval_df = make_documents_df(
        spark, [(0, " ".join(words * 3)), (1, " ".join(words[::-1] * 3))]
    )
    ordered_row, reversed_row = (
        score_documents(eval_df, model).orderBy("doc_id").collect()
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < ordered_row.base_score < ordered_row.score - 10


def test_scores_are_independent_of_partitioning_batch_size_and_row_order(
    spark, settings
):
    def compute_scores(rows: list[tuple]) -> list[float]:
        _, scored_df = fit_and_score(
            make_documents_df(spark, rows), lit(True), SMALL_NETWORK_SHAPE
        )
        return [row.score for row in sorted(scored_df.collect())]

    rows = [(doc_id, make_random_text(doc_id, 30)) for doc_id in range(100)]
    expected = compute_scores(rows)
    settings(
        {
            "spark.sql.leafNodeDefaultParallelism": "5",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        }
    )
    assert compute_scores(rows[::-1]) == pytest.approx(expected, rel=1e-6)


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    _, scored_df = fit_and_score(
        make_documents_df(spark, [(1, "some words")]), lit(False)
    )
    (row,) = scored_df.collect()
    assert row[:-1] == (1, 3, 0, 0, 0.0) and -math.inf < row.score < 0
