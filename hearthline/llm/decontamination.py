"""Detect and remove evaluation benchmark passages in training text.

The corpus is processed in shards of a few megabytes, with a word-level FM-index built for each shard. Every benchmark
n-gram is looked up by backward search, its occurrences are located, and overlapping or adjacent matches are merged
into spans. Words are compared as strings rather than hashes, so the result is exact.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from hearthline.llm.arrays import (
    run_start_mask,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
    to_struct_array,
)
from hearthline.llm.fm_index import FMIndex
from hearthline.llm.frames import (
    document_key,
    join_skewed,
    make_text_udf,
    iter_text_slices,
    unique_column_name,
    with_struct_fields,
)
from hearthline.llm.words import (
    ASCII_NON_ALPHANUMERICS,
    TokenizedBatch,
    split_words,
    to_utf8_bytes,
)

_CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
_END_OF_TEXT_ID = (
    1  # appended to each text in the index so that matches cannot cross text boundaries
)
_FIRST_WORD_ID = 2


@dataclass(frozen=True)
class Phrases:
    """The sliding word windows (n-grams) of a block of benchmark items."""

    vocabulary: pa.Array
    words: np.ndarray  # concatenated words of all items, as vocabulary indices
    starts: np.ndarray  # offset of each window's first word in `words`
    lengths: np.ndarray
    items: np.ndarray  # each window's source item, as an index into `item_ids`
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.RecordBatch, window: int) -> Iterator["Phrases"]:
        """Yield the windows of a batch with `item_id` and `text` columns, in blocks of bounded size."""
        for row_slice in iter_text_slices(items["text"]):
            words = split_words(items["text"][row_slice], ASCII_NON_ALPHANUMERICS)
            word_counts = np.diff(words.bounds)
            window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
            item_indices = np.repeat(
                np.arange(len(word_counts), dtype=np.int32), window_counts
            )
            starts = concat_ranges(words.bounds[:-1], window_counts)
            lengths = np.minimum(word_counts, window).astype(np.int32)[item_indices]
            yield cls(
                words.vocabulary,
                words.ids,
                starts.astype(np.int32),
                lengths,
                item_indices,
                items["item_id"][row_slice],
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 * 2**20,
    broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` columns describing each document's overlap with `benchmark`.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A window is `window`
    consecutive words of a benchmark item (`item_id`, `text`), or the whole item if it is shorter. A document word is
    a hit if it falls within a matching window. `spans` holds the runs of hit words as end-exclusive code point
    offsets, and `item_ids` holds the distinct matching item IDs as sorted strings.

    Null texts have no words. Items with a null ID still produce hits but are omitted from `item_ids`. Each row's
    result depends only on its text.

    A benchmark of up to `broadcast_bytes` is broadcast, which avoids shuffling the corpus. A larger one is replicated
    to every shard through a shuffle; in that case, increase `shard_bytes` to reduce the number of copies.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items_df = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text").isNotNull()
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 16
    if (items_df.agg(F.sum(item_bytes)).first()[0] or 0) > broadcast_bytes:
        return _find_contamination_by_shuffle(docs, items_df, window, shard_bytes)
    batches = items_df.toArrow().combine_chunks().to_batches()
    broadcast_phrases = docs.sparkSession.sparkContext.broadcast(
        [vars(block) for batch in batches for block in Phrases.of(batch, window)]
    )

    def search_texts(texts: pa.Array) -> pa.Array:
        return search_shard(
            texts, (Phrases(**block) for block in broadcast_phrases.value)
        )

    return with_struct_fields(
        docs, make_text_udf(search_texts, _CONTAMINATION_SCHEMA, shard_bytes)("text")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no hits, preserving the input schema."""
    contamination_df = find_contamination(
        docs.select(struct("*").alias("document"), "text"), benchmark, window
    )
    return contamination_df.filter(col("n_hit") == 0).select("document.*")


def replace_contaminated_spans(
    contamination_df: DataFrame, replacement: str = ""
) -> DataFrame:
    """Replace the `spans` of each `text` with `replacement`, given the output of `find_contamination`."""

    def replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
            offsets = [
                0,
                *(
                    offset
                    for span in text_spans
                    for offset in (span["start"], span["end"])
                ),
                None,
            ]
            cleaned_texts.append(
                text
                and replacement.join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        return pa.array(cleaned_texts, pa.string())

    contaminated_text = when(size("spans") > 0, make_valid_utf8("text"))
    return contamination_df.withColumn(
        "text",
        coalesce(
            make_text_udf(replace_spans, "string")(contaminated_text, "spans"), "text"
        ),
    )


def search_shard(texts: pa.Array, phrase_blocks: Iterable[Phrases]) -> pa.StructArray:
    """Index one shard of texts, search it for all phrases, and return a contamination struct for each text."""
    words = split_words(texts, ASCII_NON_ALPHANUMERICS)
    index = FMIndex(
        np.insert(words.ids + _FIRST_WORD_ID, words.bounds[1:], _END_OF_TEXT_ID)
    )
    text_starts = words.bounds + np.arange(len(words.bounds))
    match_ends = np.zeros(
        len(words.ids), np.int64
    )  # end offset of the longest match starting at each word
    matched_item_ids = [set() for _ in range(len(texts))]
    for phrases in phrase_blocks:
        window_indices, window_to_phrase, (low, high, lengths) = _find_matching_windows(
            index, words.vocabulary, phrases
        )
        positions = index.locate(concat_ranges(low, high - low))
        phrase_indices = np.repeat(np.arange(len(low)), high - low)
        text_indices = np.searchsorted(text_starts, positions, "right") - 1
        np.maximum.at(
            match_ends,
            positions - text_indices,
            positions - text_indices + lengths[phrase_indices],
        )
        phrase_items = _build_distinct_table(
            phrase=window_to_phrase,
            item=phrases.item_ids.take(phrases.items[window_indices]),
        ).drop_null()
        matches = _build_distinct_table(phrase=phrase_indices, text=text_indices).join(
            phrase_items, "phrase", join_type="inner", use_threads=False
        )
        for row in _build_distinct_table(
            text=matches["text"], item=matches["item"]
        ).to_pylist():
            matched_item_ids[row["text"]].add(row["item"])

    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_hit=row_sums(is_hit.astype(np.int64), words.bounds),
        item_ids=pa.array(map(sorted, matched_item_ids), pa.list_(pa.string())),
        spans=_merge_hits_into_spans(texts, words, np.flatnonzero(is_hit)),
    )


def _find_matching_windows(
    index: FMIndex, vocabulary: pa.Array, phrases: Phrases
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matching windows, their deduplicated phrase indices, and each phrase's suffix range and length."""
    benchmark_word_ids = np.asarray(
        pc.index_in(vocabulary, phrases.vocabulary).fill_null(-1)
    )
    symbols = np.zeros(len(phrases.vocabulary), np.int64)
    symbols[benchmark_word_ids[benchmark_word_ids >= 0]] = (
        np.flatnonzero(benchmark_word_ids >= 0) + _FIRST_WORD_ID
    )
    symbols = symbols[phrases.words]
    oov_prefix_sums = np.append(0, np.cumsum(symbols == 0))
    window_indices = np.flatnonzero(
        oov_prefix_sums[phrases.starts]
        == oov_prefix_sums[phrases.starts + phrases.lengths]
    )
    low, high = index.search(
        symbols, phrases.starts[window_indices], phrases.lengths[window_indices]
    )
    matches = np.stack([low, high, phrases.lengths[window_indices]])[:, low < high]
    distinct_matches, window_to_phrase = np.unique(matches, axis=1, return_inverse=True)
    return window_indices[low < high], window_to_phrase.ravel(), distinct_matches


def _build_distinct_table(**columns) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])


def _merge_hits_into_spans(
    texts: pa.Array, words: TokenizedBatch, hit_indices: np.ndarray
) -> pa.ListArray:
    """Merge each text's consecutive hit words into spans of code point offsets."""
    text_indices = offsets_to_row_indices(words.bounds)[hit_indices]
    is_span_start = run_start_mask(
        hit_indices - np.arange(len(hit_indices)) + text_indices
    )
    first_words = hit_indices[is_span_start]
    last_words = hit_indices[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    utf8_bytes, text_offsets = to_utf8_bytes(texts)
    continuation_offsets = np.flatnonzero((utf8_bytes & 0xC0) == 0x80)
    byte_offsets = np.stack(
        [
            text_offsets[text_indices],
            words.starts[first_words],
            words.starts[last_words] + words.lengths[words.ids[last_words]],
        ]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    spans = to_struct_array(start=start - text_start, end=end - text_start)
    return to_list_array(
        spans, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )


def _find_contamination_by_shuffle(
    docs: DataFrame, items_df: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Find contamination without a broadcast: each task reads a shard's texts, then streams the items in blocks."""
    num_shards = math.ceil(
        (docs.agg(F.sum(octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    texts_df = docs.select(document_key().alias("key"), "text").dropDuplicates(["key"])
    texts_df = texts_df.withColumns(
        {"shard": pmod(xxhash64("key"), lit(num_shards)), "is_item": lit(False)}
    )
    replicated_items_df = items_df.select(
        "*", explode(sequence(lit(0), lit(num_shards - 1))).alias("shard")
    )
    combined_df = texts_df.unionByName(
        replicated_items_df.withColumn("is_item", lit(True)), allowMissingColumns=True
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            text_batches = []
            while not (batch := next(shard_batches))["is_item"][0].as_py():
                text_batches.append(batch)
            if text_batches:
                shard = pa.concat_batches(text_batches)
                phrase_blocks = (
                    block
                    for item_batch in chain([batch], shard_batches)
                    for block in Phrases.of(item_batch, window)
                )
                yield pa.record_batch(
                    {
                        "key": shard["key"],
                        "findings": search_shard(shard["text"], phrase_blocks),
                    }
                )

    schema = f"key {texts_df.schema['key'].dataType.simpleString()}, findings struct<{_CONTAMINATION_SCHEMA}>"
    findings_df = (
        combined_df.repartition("shard")
        .sortWithinPartitions("shard", "is_item")
        .mapInArrow(search_partition, schema)
    )
    key_col = unique_column_name(docs, "key")
    findings_col = unique_column_name(docs, "findings")
    joined_df = join_skewed(
        docs.withColumn(key_col, document_key()),
        findings_df.toDF(key_col, findings_col),
        key_col,
    )
    return with_struct_fields(joined_df, col(findings_col)).drop(key_col, findings_col)


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever `shard` or `is_item` changes."""
    for batch in batches:
        split_points = np.flatnonzero(
            run_start_mask(np.asarray(batch["shard"]))
            | run_start_mask(np.asarray(batch["is_item"]))
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([*split_points.tolist(), len(batch)])
        )
