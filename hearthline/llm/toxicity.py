"""A fastText-style bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word vector is the sum of its character n-gram embeddings, a text vector is the mean of its word vectors, and a linear
softmax layer maps that to a probability. The embeddings and softmax layer are trained jointly. An unseen misspelling
of an insult shares most of its n-grams with the correct spelling, so it gets a similar vector.

Only n-grams whose frequency differs significantly between the classes get an embedding. Without this feature
selection, a few hundred toxic examples are far too few for millions of n-grams, and the model overfits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from hearthline.llm.adam import Adam, Weights
from hearthline.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    softmax,
    to_struct_array,
)
from hearthline.llm.frames import (
    sample_per_label,
    make_text_udf,
    iter_text_slices,
    uniform,
    with_struct_fields,
)
from hearthline.llm.words import (
    TokenizedBatch,
    to_code_points,
    tokenize_by_mask,
    map_characters,
)
from hearthline.session import materialize

_HASH_BITS = 22
_SHORTEST_NGRAM, _LONGEST_NGRAM = 3, 7
_EXTRA_WORD_CHARS = "@$*"  # used in place of letters in obfuscated spellings
_PADDING_WORDS = 20  # zero vectors added to every mean, so a single noisy word cannot dominate a very short text
_MIN_CHI_SQUARED = 10.83  # G-test critical value at p = 0.001
_TRAINING_CHUNK_SIZE = 2**18
_MIN_NGRAMS = 64  # kept regardless of significance, so the model can still learn from a very small training set


@dataclass(frozen=True)
class TrainingConfig:
    """Per-class limits on the training sample, plus the model size and training schedule."""

    sample_documents: int = 4000
    sample_bytes: int = 12 * 2**20
    ngrams: int = 8192
    dimensions: int = 16
    updates: int = 400
    batch_documents: int = 128
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the selected n-grams, and the `embedding`, `output` and `bias` weights."""

    ngrams: np.ndarray
    weights: Weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded random sample per class of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other labels, empty texts and rows with nulls are skipped. An id with both labels is treated as toxic, and texts
    are deduplicated. With no toxic examples, the model never predicts toxic.
    """
    labels_df = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    labels_df = labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    labels_df = labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    labels_df = materialize(
        labels_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    clean_df, toxic_df = (
        labels_df.filter(col("label") == label)
        .orderBy(uniform("doc_id"))
        .limit(config.sample_documents)
        for label in (0, 1)
    )
    examples_df = materialize(
        docs.select("doc_id", "text").join(
            broadcast(clean_df.union(toxic_df)), "doc_id"
        )
    )
    sample = sample_per_label(examples_df, config.sample_bytes).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and `predicted`, which is 1 when `score` >= 0.5.

    A text that is null or has no words is scored as the zero vector. Each row's score depends only on its own text.
    """

    def score(texts: pa.Array) -> pa.Array:
        scores = predict_probabilities(texts, model)
        return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    return with_struct_fields(
        docs, make_text_udf(score, "score double, predicted int")("text")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts as toxic, leaving the schema unchanged."""
    return docs.filter(
        make_text_udf(
            lambda texts: pa.array(predict_probabilities(texts, model) < 0.5), "boolean"
        )("text")
    )


def predict_probabilities(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return each text's probability of being toxic. All layers are linear, so each n-gram reduces to a single logit."""
    weights = model.weights
    ngram_logits = np.zeros(2**_HASH_BITS, np.float32)
    ngram_logits[model.ngrams] = weights["embedding"] @ (
        weights["output"][1] - weights["output"][0]
    )
    words = _tokenize(texts)
    word_logits = sum(
        row_sums(ngram_logits[hashes], offsets).astype(float)
        for hashes, offsets in _hash_ngrams(words)
    )
    text_logits = row_sums(word_logits[words.ids], words.bounds) / (
        np.diff(words.bounds) + _PADDING_WORDS
    )
    return softmax(
        np.stack([np.zeros_like(text_logits), text_logits]) + weights["bias"]
    )[1]


def train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> ToxicityModel:
    """Select n-gram features, then fit their embeddings and the softmax layer by minibatch gradient descent."""
    ngrams, relevance = _select_ngram_features(texts, labels, config.ngrams)
    rng = np.random.default_rng(config.seed)
    initial_weights = {
        "embedding": np.zeros((len(ngrams), config.dimensions)),
        "output": rng.normal(0, 1, (2, config.dimensions)),
        "bias": np.log(np.bincount(labels, minlength=2) + [1, 0.5])[:, None],
    }
    if not len(ngrams):
        return ToxicityModel(ngrams, initial_weights)

    # Scale each embedding by its n-gram's relevance, so the most discriminative features are learnt first.
    feature_ids, feature_values, offsets = _build_ngram_bags(texts, ngrams)
    feature_values *= relevance[feature_ids]
    optimizer = Adam(initial_weights, rate=0.1)
    weights = optimizer.weights
    for _ in range(config.updates):
        batch = rng.choice(
            len(labels), min(config.batch_documents, len(labels)), replace=False
        )
        sizes = offsets[batch + 1] - offsets[batch]
        entries = concat_ranges(offsets[batch], sizes)
        bags = np.zeros((len(batch), len(ngrams)))
        bags[
            offsets_to_row_indices(lengths_to_offsets(sizes)), feature_ids[entries]
        ] = feature_values[entries]
        vectors = bags @ weights["embedding"]
        errors = (
            softmax(weights["output"] @ vectors.T + weights["bias"])
            - np.eye(2)[:, labels[batch]]
        )
        embedding_grad = bags.T @ (errors.T @ weights["output"])
        optimizer.step(
            {
                "embedding": embedding_grad,
                "output": errors @ vectors,
                "bias": errors.sum(1, keepdims=True),
            }
        )
    return ToxicityModel(
        ngrams, weights | {"embedding": weights["embedding"] * relevance[:, None]}
    )


def _select_ngram_features(
    texts: pa.Array, labels: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the n-grams most associated with the label by G-test, and return them with relevance scores in [0, 1]."""
    doc_freq = np.zeros((2, 2**_HASH_BITS), np.int32)
    for chunk in iter_text_slices(texts, _TRAINING_CHUNK_SIZE):
        text_indices, hashes, _ = _count_ngrams(_tokenize(texts[chunk]))
        np.add.at(
            doc_freq.ravel(),
            (labels[chunk][text_indices].astype(np.int64) << _HASH_BITS) + hashes,
            np.int32(1),
        )
    candidates = np.flatnonzero(doc_freq[0] + doc_freq[1] > 1)
    # Base expected counts on each class's share of n-grams rather than of texts, since long texts contain more n-grams.
    class_share = (doc_freq.sum(axis=1, keepdims=True) + 1e-9) / max(doc_freq.sum(), 1)
    observed = doc_freq[:, candidates]
    expected = class_share * observed.sum(axis=0)
    g_stat = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)
    num_features = np.clip(
        (g_stat >= _MIN_CHI_SQUARED).sum(),
        min(_MIN_NGRAMS, (g_stat > 1e-3).sum()),
        max_features,
    )
    selected = np.argsort(-g_stat, kind="stable")[:num_features]
    # Relevance is the G statistic per occurrence, shrunk towards zero when the overall statistic is small.
    relevance = (
        g_stat[selected]
        / observed[:, selected].sum(axis=0)
        * (g_stat[selected] / (g_stat[selected] + 20)) ** 3
    )
    return candidates[selected], relevance / relevance.max(initial=np.finfo(float).tiny)


def _build_ngram_bags(
    texts: pa.Array, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a CSR bag-of-n-grams matrix, as (indices into `ngrams`, length-normalised counts, per-text offsets)."""
    hash_to_feature = np.full(2**_HASH_BITS, -1, np.int32)
    hash_to_feature[ngrams] = np.arange(len(ngrams))
    parts = []
    for chunk in iter_text_slices(texts, _TRAINING_CHUNK_SIZE):
        words = _tokenize(texts[chunk])
        text_indices, hashes, counts = _count_ngrams(words, hash_to_feature >= 0)
        lengths = np.diff(words.bounds) + _PADDING_WORDS
        parts.append(
            (
                hash_to_feature[hashes],
                counts / lengths[text_indices],
                np.bincount(text_indices, minlength=len(lengths)),
            )
        )
    feature_ids, feature_values, sizes = map(np.concatenate, zip(*parts))
    return feature_ids, feature_values, lengths_to_offsets(sizes)


def _count_ngrams(
    words: TokenizedBatch, hash_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs in sorted order, with their counts."""
    text_indices = offsets_to_row_indices(words.bounds)
    pairs = []
    for hashes, offsets in _hash_ngrams(words):
        sizes = np.diff(offsets)[words.ids]
        occurrences = hashes[concat_ranges(offsets[words.ids], sizes)]
        packed = np.repeat(text_indices << _HASH_BITS, sizes) | occurrences
        pairs.append(
            packed if hash_mask is None else packed.compress(hash_mask[occurrences])
        )
    unique_pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return unique_pairs >> _HASH_BITS, unique_pairs & (2**_HASH_BITS - 1), counts


def _hash_ngrams(words: TokenizedBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return words.ngrams(_SHORTEST_NGRAM, _LONGEST_NGRAM, _HASH_BITS)


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    code_points, offsets = to_code_points(texts)
    letters = map_characters(
        code_points,
        lambda char: (
            ord(char.lower()[0]) if char.isalnum() or char in _EXTRA_WORD_CHARS else 0
        ),
    )
    return tokenize_by_mask(letters, offsets, run_start_mask(letters > 0), letters > 0)
