"""Tests that sampled segmentations round-trip to their text and are correctly sampled without replacement."""

import math
import os
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from hearthline.llm import queries
from hearthline.llm.pieces import PieceModel
from hearthline.llm.segmentation import (
    decode_pieces,
    sample_batch,
    sample_segmentations,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_tuples

TOY_SCORES = {
    "a": -1.0,
    "b": -1.5,
    " ": -1.0,
    "ab": -1.8,
    "ba": -2.5,
    " a": -1.2,
    "aba": -3.0,
    "aé": -6.0,
}
TOY_PIECES = [*range(256), *TOY_SCORES]
TOY_MODEL = PieceModel.of(
    TOY_PIECES, np.array([-3.0] * 256 + list(TOY_SCORES.values()))
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path) -> PieceModel:
    return PieceModel.load(model_path)


def enumerate_segmentations(text: str, alpha: float) -> dict[tuple, float]:
    """Map every segmentation of the text to its probability under the toy model."""

    def segment(suffix: str) -> list[tuple]:
        if not suffix:
            return [()]
        prefixes = [
            ((TOY_PIECES.index(piece),), len(piece))
            for piece in TOY_SCORES
            if suffix.startswith(piece)
        ]
        if suffix[0] not in TOY_SCORES:
            prefixes.append((tuple(suffix[0].encode()), 1))
        return [
            prefix_ids + tail_ids
            for prefix_ids, length in prefixes
            for tail_ids in segment(suffix[length:])
        ]

    weights = {
        piece_ids: math.exp(alpha * TOY_MODEL.log_probs[list(piece_ids)].sum())
        for piece_ids in segment(" " + text)
    }
    return {
        piece_ids: weight / sum(weights.values())
        for piece_ids, weight in weights.items()
    }


def sample_toy_model(
    text: str, num_trials: int, num_samples: int, alpha: float = 1.0
) -> list[list[dict]]:
    return sample_batch(
        pa.array([text] * num_trials),
        np.arange(num_trials),
        TOY_MODEL,
        num_samples,
        alpha,
    ).to_pylist()


@pytest.mark.parametrize("text", ["b", "ababa", "aé ab  aba"])
def test_returns_each_segmentation_once_when_sample_size_exceeds_total(text):
    expected = enumerate_segmentations(text, alpha=0.5)
    for samples in sample_toy_model(text, 5, len(expected) + 3, alpha=0.5):
        assert [sample["rank"] for sample in samples] == list(
            range(1, len(expected) + 1)
        )
        assert {
            tuple(sample["piece_ids"]): math.exp(sample["log_prob"])
            for sample in samples
        } == pytest.approx(expected)
        assert {sample["log_inclusion"] for sample in samples} == {0}


def test_matches_weighted_sampling_without_replacement():
    probs = enumerate_segmentations("ab a", alpha=1.0)
    num_trials = 12_000
    observed = Counter(
        tuple(tuple(sample["piece_ids"]) for sample in samples)
        for samples in sample_toy_model("ab a", num_trials, 3)
    )
    expected = {
        (a, b, c): num_trials
        * probs[a]
        * probs[b]
        / (1 - probs[a])
        * probs[c]
        / (1 - probs[a] - probs[b])
        for a, b, c in permutations(probs, 3)
    }
    assert observed.keys() <= expected.keys()
    chi_square = sum(
        (observed[outcome] - count) ** 2 / count for outcome, count in expected.items()
    )
    assert chi_square < len(expected) + 4 * math.sqrt(2 * len(expected))


def test_inclusion_probabilities_give_unbiased_estimates():
    text = "abab aba ab"
    estimates = [
        sum(
            math.exp(sample["log_prob"] - sample["log_inclusion"]) * sample["n_pieces"]
            for sample in samples
        )
        for samples in sample_toy_model(text, 5000, 4)
    ]
    mean_length = sum(
        probability * len(piece_ids)
        for piece_ids, probability in enumerate_segmentations(text, alpha=1.0).items()
    )
    assert np.mean(estimates) == pytest.approx(mean_length, rel=0.03)


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\nthe"), min_size=1))
def test_arbitrary_text_round_trips(model, texts):
    for text, samples in zip(
        texts, sample_batch(pa.array(texts), np.arange(len(texts)), model, 3, 0.3)
    ):
        assert set(model.decode(samples.values.field("piece_ids")).to_pylist()) == {
            text.encode()
        }


def test_sentencepiece_decodes_samples_to_original_text(spark, model_path, corpus):
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    samples = queries.sampled_segmentations(spark, corpus).toArrow().to_pylist()
    expected_counts = Counter(
        (doc_id, text or "")
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    )
    decoded = [
        (row["doc_id"], processor.decode(row["piece_ids"]) or "") for row in samples
    ]
    assert (
        Counter(pair for pair, row in zip(decoded, samples) if row["rank"] == 1)
        == expected_counts
    )
    assert set(decoded) == set(expected_counts)
    assert all(
        row["round_trip"] and row["log_prob"] <= 0 and row["log_inclusion"] <= 0
        for row in samples
    )
    assert all(
        row["piece_ids"] != prev_row["piece_ids"]
        for prev_row, row in zip(samples, samples[1:])
        if row["rank"] == 2
    )


def test_samples_depend_on_key_and_seed_but_not_batching(spark, settings, model):
    docs_df = make_documents_df(
        spark, [(doc_id, make_random_text(doc_id % 2, 50)) for doc_id in range(6)]
    )
    single_batch_rows = to_tuples(sample_segmentations(docs_df.coalesce(1), model))
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert (
        sorted(to_tuples(sample_segmentations(docs_df.orderBy(desc("doc_id")), model)))
        == single_batch_rows
    )
    assert len({tuple(row[3]) for row in single_batch_rows}) == 12
    assert to_tuples(sample_segmentations(docs_df, model, seed=1)) != single_batch_rows


def test_decodes_piece_ids_in_spark(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "  déjà vu 😀\n"), (2, "")])
    )
    encoded_df = sample_segmentations(docs_df, model, samples=1)
    assert all(
        text == decoded
        for text, decoded in encoded_df.select(
            "text", decode_pieces("piece_ids", model)
        ).collect()
    )
    assert_conflicting_columns_preserved(encoded_df, "rank")
    # Edge cases: control IDs, a null element, a truncated UTF-8 sequence, and a null array.
    edge_cases_df = spark.sql(
        "SELECT explode(array(array(1, 264, NULL, 2), array(198), NULL)) AS ids"
    )
    assert to_tuples(edge_cases_df.select(decode_pieces("ids", model))) == [
        ("a",),
        ("�",),
        (None,),
    ]


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.of(["a", "b"], np.zeros(2))
