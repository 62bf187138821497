"""Document-level scoring with a recurrent language model trained on the corpus itself.

Tokens are words (runs of characters other than ASCII whitespace, with A-Z lower-cased) plus one end-of-text token. The
network (see `gru`) predicts a fixed number of output classes, called units. The most frequent words each get a
dedicated unit. Every other word maps to the unit for its three-byte prefix, and its probability within that unit is
its add-one smoothed frequency. The model therefore supports a vocabulary of any size, which remains a DataFrame.

Word counts cover every training token, while the network trains on deduplicated texts. Counts for the most frequent
words are broadcast, so only rare words, which do not produce hot keys, need a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    posexplode,
    substring,
    when,
)

from hearthline.llm import gru
from hearthline.llm.adam import Adam, Weights
from hearthline.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    to_list_array,
    to_struct_array,
)
from hearthline.llm.frames import join_skewed, make_text_udf, iter_text_slices, uniform
from hearthline.llm.gru import END_TOKEN_ID, NetworkConfig
from hearthline.llm.words import to_binary_array, split_words, to_utf8_bytes
from hearthline.session import materialize, resolve_output_dir
from hearthline.sources.stored import overwrite_table

_END_WORD = b""  # safe sentinel, since real words are never empty
_UNKNOWN_UNIT_ID = 1  # fallback for words whose prefix has no unit
_PREFIX_BYTES = 3
_BROADCAST_WORD_BYTES = 64
_STREAM_BYTES = 12 * 2**20
_WARM_UP_TOKENS, _WARM_UP_UPDATES = 2**20, 200
_WARM_UP_RATE, _TRAINING_RATE = 0.01, 0.002
_MIN_COPIES, _TOKENS_PER_COPY = 8, 2**23
_ENCODED_SCHEMA = "units binary, n_known long, log_counts double, log_totals double, rare_words array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """Training token counts and the mapping from words to units."""

    tokens: int
    distinct: int
    texts: int
    common: Broadcast  # Arrow table of `word` and `count`, sorted by descending count
    rare: DataFrame  # `word` and `count` for all remaining words
    own_units: int  # number of most frequent words that have a dedicated unit
    openings: pa.Array  # word prefixes, whose units follow the dedicated ones
    unit_counts: np.ndarray
    unit_totals: (
        np.ndarray
    )  # per-unit sum of (count + 1), including one unseen word if the unit can contain any


@dataclass(frozen=True)
class RecurrentLanguageModel:
    """A trained language model."""

    vocabulary: Vocabulary
    weights: Weights
    shape: NetworkConfig


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    config: NetworkConfig = NetworkConfig(),
    broadcast_words: int = 2**18,
) -> tuple[RecurrentLanguageModel, DataFrame]:
    """Train on the rows where `is_training` is true, and return the model and `score_documents` output for all rows.

    Texts are hash-partitioned across network replicas, which are trained independently and then averaged. The model
    therefore depends only on the texts, not on the cluster or row order. With no training rows, all counts are 0 and
    the network is untrained. At most `broadcast_words` word counts are broadcast.
    """
    vocabulary = build_vocabulary(docs.filter(is_training), config, broadcast_words)
    encoded_df = _encode_documents(
        docs.select("doc_id", "text", is_training.alias("is_training")), vocabulary
    )
    model = RecurrentLanguageModel(
        vocabulary,
        _train_distributed(encoded_df.filter("is_training"), vocabulary, config),
        config,
    )
    return model, _score_encoded(encoded_df, model)


def score_documents(docs: DataFrame, model: RecurrentLanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each input row.

    `score` is the model's log10 probability of the whole text. `base_score` is the same under an add-one smoothed
    unigram model, and `n_known` is the number of tokens that were seen in training. Null text is treated as empty and
    contains only the end-of-text token. Each row's scores depend only on its own text.
    """
    return _score_encoded(
        _encode_documents(docs.select("doc_id", "text"), model.vocabulary), model
    )


def build_vocabulary(
    docs: DataFrame, config: NetworkConfig, broadcast_words: int
) -> Vocabulary:
    """Count all tokens in `docs`, and assign half the units to frequent words and half to prefixes of the rest."""
    if not 4 <= config.units <= 2**16:
        raise ValueError("a network must have from 4 to 65,536 units")
    partial_counts_df = docs.select("text").mapInArrow(
        _count_words, "word binary, count long"
    )
    # This table has many small rows and is read four times, which is far cheaper from Parquet than from a checkpoint.
    counts_df = overwrite_table(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        resolve_output_dir(docs.sparkSession, None),
    )

    # Broadcast whole frequency buckets, highest first, to avoid a global sort of the vocabulary.
    is_broadcastable = length("word").between(1, _BROADCAST_WORD_BYTES)
    bucket = when(is_broadcastable, floor(8 * log2("count"))).otherwise(-1)
    end_token_count = F.sum(when(col("word") == _END_WORD, col("count")).otherwise(0))
    bucket_stats = sorted(
        counts_df.groupBy(bucket)
        .agg(count("*"), F.sum("count"), end_token_count)
        .collect(),
        reverse=True,
    )
    bucket_ids, word_counts, token_counts, text_counts = (
        np.array(bucket_stats, np.int64).reshape(-1, 4).T
    )
    is_common = bucket > int(
        bucket_ids[np.cumsum(word_counts) > broadcast_words].max(initial=-1)
    )
    common_words = (
        counts_df.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    top_words = common_words[: config.units // 2 - 1]

    remaining_df = counts_df.filter(col("word") != _END_WORD)
    if len(top_words):
        cutoff = top_words[-1:].to_pylist()[0]
        is_top_tie = (col("count") == cutoff["count"]) & (col("word") <= cutoff["word"])
        remaining_df = remaining_df.filter(
            ~(is_common & ((col("count") > cutoff["count"]) | is_top_tie))
        )
    prefixes = remaining_df.groupBy(
        substring("word", 1, _PREFIX_BYTES).alias("opening")
    )
    prefixes = prefixes.agg(F.sum("count").alias("count"), count("*").alias("words"))
    prefixes = (
        prefixes.orderBy(desc("count"), "opening")
        .limit(config.units - 2 - len(top_words))
        .toArrow()
    )

    unit_counts, unit_sizes = np.zeros((2, config.units), np.int64)
    prefix_units = slice(2 + len(top_words), 2 + len(top_words) + len(prefixes))
    unit_counts[END_TOKEN_ID], unit_sizes[END_TOKEN_ID] = (
        text_counts.sum(),
        text_counts.any(),
    )
    unit_counts[2 : prefix_units.start], unit_sizes[2 : prefix_units.start] = (
        top_words["count"].to_numpy(),
        1,
    )
    unit_counts[prefix_units], unit_sizes[prefix_units] = (
        prefixes["count"].to_numpy(),
        prefixes["words"].to_numpy(),
    )
    unit_counts[_UNKNOWN_UNIT_ID], unit_sizes[_UNKNOWN_UNIT_ID] = (
        token_counts.sum() - unit_counts.sum(),
        word_counts.sum() - unit_sizes.sum(),
    )
    unit_sizes[np.r_[_UNKNOWN_UNIT_ID, prefix_units]] += 1
    return Vocabulary(
        tokens=int(token_counts.sum()),
        distinct=int(word_counts.sum()),
        texts=int(text_counts.sum()),
        common=docs.sparkSession.sparkContext.broadcast(common_words),
        rare=counts_df.filter(~is_common),
        own_units=len(top_words),
        openings=prefixes["opening"].combine_chunks(),
        unit_counts=unit_counts,
        unit_totals=np.maximum(unit_counts + unit_sizes, 1),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [_END_WORD], "count": [len(batch)]})
        tokenized_slices = (
            split_words(batch["text"][text_slice])
            for text_slice in iter_text_slices(batch["text"])
        )
        if slice_counts := [
            (words.vocabulary, words.counts()) for words in tokenized_slices
        ]:
            vocabularies, counts = zip(*slice_counts)
            merged = pa.concat_arrays(vocabularies).dictionary_encode()
            totals = np.bincount(merged.indices, np.concatenate(counts)).astype(
                np.int64
            )
            yield pa.record_batch(
                {"word": merged.dictionary.cast(pa.binary()), "count": totals}
            )


def _encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a row id, and replace `text` with its unit ids, partial scores from common words, and rare words."""
    common_words = vocabulary.common
    num_top_words = vocabulary.own_units
    prefixes = vocabulary.openings
    num_train_texts = vocabulary.texts
    log_totals = np.log10(vocabulary.unit_totals)

    def encode(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        batch_vocab = words.vocabulary.cast(pa.binary())
        # Arrow rehashes the second argument on every call, so pass the smaller batch vocabulary there.
        batch_idx = np.asarray(
            pc.index_in(common_words.value["word"], batch_vocab).fill_null(-1)
        )
        common_idx = np.full(len(batch_vocab), -1)
        common_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        prefix_idx = np.asarray(
            pc.index_in(
                pc.binary_slice(batch_vocab, 0, _PREFIX_BYTES), prefixes
            ).fill_null(-1)
        )
        is_top_word = (common_idx >= 0) & (common_idx < num_top_words)
        unit_ids = np.select(
            [is_top_word, prefix_idx >= 0],
            [2 + common_idx, 2 + num_top_words + prefix_idx],
            _UNKNOWN_UNIT_ID,
        )
        log_counts = np.log10(
            np.append(common_words.value["count"].to_numpy(), 0)[common_idx] + 1
        )

        stream = np.insert(
            unit_ids.astype(np.uint16)[words.ids], words.bounds[1:], END_TOKEN_ID
        )
        offsets = lengths_to_offsets(np.diff(words.bounds) + 1)
        rare_positions = np.flatnonzero((common_idx < 0)[words.ids])
        rare_offsets = np.searchsorted(rare_positions, words.bounds)
        return to_struct_array(
            units=to_binary_array(stream, offsets).cast(pa.binary()),
            n_known=np.diff(words.bounds)
            - np.diff(rare_offsets)
            + (num_train_texts > 0),
            log_counts=row_sums(log_counts[words.ids], words.bounds)
            + math.log10(num_train_texts + 1),
            log_totals=row_sums(log_totals[stream], offsets),
            rare_words=to_list_array(
                batch_vocab.take(words.ids[rare_positions]), rare_offsets
            ),
        )

    encoded_df = docs.withColumn(
        "encoded", make_text_udf(encode, _ENCODED_SCHEMA, 4 * 2**20)("text")
    )
    indexed_df = encoded_df.select(
        monotonically_increasing_id().alias("row"), "*", "encoded.*"
    )
    return materialize(indexed_df.drop("text", "encoded"))


def _train_distributed(
    encoded_df: DataFrame, vocabulary: Vocabulary, config: NetworkConfig
) -> Weights:
    """Train one data-parallel epoch, then average the replicas' parameters, weighted by token count."""
    initial_weights = _train_warm_start(encoded_df, vocabulary, config)

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := [_unpack_unit_streams(batch["units"])[0] for batch in batches]:
            optimizer = Adam(initial_weights, _TRAINING_RATE)
            stream = np.concatenate(chunks)
            gru.train(optimizer, stream, config)
            flat_weights = np.concatenate(
                [weights.ravel() for weights in optimizer.weights.values()]
            )
            yield pa.record_batch({"tokens": [len(stream)], "weights": [flat_weights]})

    # Give each replica a representative sample of the corpus, deduplicated so repeated texts are not overweighted.
    num_replicas = max(math.ceil(vocabulary.tokens / _TOKENS_PER_COPY), _MIN_COPIES)
    streams_df = (
        encoded_df.select("units")
        .distinct()
        .repartitionById(num_replicas, (uniform("units") * num_replicas).cast("int"))
    )
    streams_df = streams_df.sortWithinPartitions(uniform("units"))
    replicas_df = streams_df.mapInArrow(
        train_replica, "tokens long, weights array<float>"
    )
    weights_df = replicas_df.select(
        "tokens", posexplode("weights").alias("place", "value")
    )
    means_df = weights_df.groupBy("place").agg(
        (F.sum(col("tokens") * col("value")) / F.sum("tokens")).alias("mean")
    )
    flat_weights = (
        means_df.toArrow().sort_by("place")["mean"].to_numpy().astype(np.float32)
    )
    if not len(flat_weights):
        return initial_weights
    chunks = np.split(
        flat_weights,
        np.cumsum([weights.size for weights in initial_weights.values()])[:-1],
    )
    return {
        name: chunk.reshape(weights.shape)
        for (name, weights), chunk in zip(initial_weights.items(), chunks)
    }


def _train_warm_start(
    encoded_df: DataFrame, vocabulary: Vocabulary, config: NetworkConfig
) -> Weights:
    """Train initial weights on a small sample, so that replicas starting from them stay close enough to average."""
    optimizer = Adam(gru.init_weights(config, vocabulary.unit_counts), _WARM_UP_RATE)
    hashed_df = encoded_df.select("units", uniform("units").alias("draw"))
    sample = (
        hashed_df.filter(col("draw") * vocabulary.tokens < _WARM_UP_TOKENS)
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    stream = _unpack_unit_streams(sample["units"].combine_chunks())[0][:_WARM_UP_TOKENS]
    # Limit the number of epochs to avoid overfitting a small corpus.
    for _ in range(4):
        if len(stream) and optimizer.steps < _WARM_UP_UPDATES:
            gru.train(optimizer, stream, config)
    return optimizer.weights


def _score_encoded(encoded_df: DataFrame, model: RecurrentLanguageModel) -> DataFrame:
    vocabulary = model.vocabulary
    weights = model.weights
    window = model.shape.window

    def score_units(units: pa.Array) -> pa.Array:
        return pa.array(
            gru.compute_log_likelihoods(weights, *_unpack_unit_streams(units), window)
            / math.log(10)
        )

    scored_df = encoded_df.select(
        "row",
        "doc_id",
        "n_known",
        "log_counts",
        (length("units") / 2).cast("long").alias("n_tokens"),
        (
            make_text_udf(score_units, "double", _STREAM_BYTES)("units")
            - col("log_totals")
        ).alias("log_units"),
    )
    rare_df = join_skewed(
        encoded_df.select("row", explode("rare_words").alias("word")),
        vocabulary.rare,
        "word",
    )
    # A text's rare words are spread across all tasks, so partial aggregation before the shuffle would save nothing.
    rare_df = rare_df.select("row", "count").repartition("row")
    rare_df = rare_df.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    return scored_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - col("n_tokens") * math.log10(vocabulary.tokens + vocabulary.distinct + 1)
        ).alias("base_score"),
        (log_counts + col("log_units")).alias("score"),
    )


def _unpack_unit_streams(units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated unit ids of a batch of encoded texts, and the offsets of each text."""
    data, offsets = to_utf8_bytes(units)
    return data.view(np.uint16), offsets // 2
