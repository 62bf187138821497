"""Span-level language identification.

A word is a run of letters in one script. Its script determines its candidate languages, and its character n-grams
give it a score for each of them. The Viterbi algorithm then finds the best label sequence for the words of a text.
Each language switch incurs a penalty, so a passage in another language is detected but an isolated loanword is not.
"""

import bisect
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthline.llm.arrays import (
    run_start_mask,
    from_list_array,
    offsets_to_row_indices,
    row_sums,
    softmax,
    to_list_array,
    to_struct_array,
)
from hearthline.llm.frames import (
    BATCH_BYTES,
    sample_per_label,
    make_text_udf,
    iter_text_slices,
    with_struct_fields,
)
from hearthline.llm.words import (
    TokenizedBatch,
    to_code_points,
    tokenize_by_mask,
    map_characters,
)

UNDETERMINED = "und"

# Maps the first code point of each range of Unicode blocks to the script of its letters.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0750: "Arabic",
    0x0780: "Other",
    0x0870: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1D00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x2E80: "Han",
    0x3040: "Kana",
    0x3100: "Other",
    0x3130: "Hangul",
    0x3190: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Other",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "Armenian",
    0xFB1D: "Hebrew",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Kana",
    0xFFA0: "Hangul",
    0x10000: "Other",
    0x20000: "Han",
}
_RANGE_STARTS = list(_SCRIPT_RANGES)
_SCRIPTS = [
    None,
    *dict.fromkeys(_SCRIPT_RANGES.values()),
]  # id 0 is reserved for non-letters
_COMBINING_MARK_ID = len(_SCRIPTS)

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 16
_SMOOTHING = (
    0.01  # weight of the cross-language mean in each language's n-gram frequencies
)
_QUANTIZATION_STEPS_PER_NAT = (
    16  # scores are quantized to integers so that the best path is exact
)
_EXCLUDED_SCORE = -(2**14)
_BLOCK_WORDS = 128
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageIdModel:
    """Fitted language identification parameters. Each array has one column per entry of `languages`."""

    languages: list[str]
    log_probs: np.ndarray  # log probability of each hashed n-gram
    writes: np.ndarray  # whether the language is written in each script


def fit_language_id_model(
    docs: DataFrame,
    sample_bytes_per_language: int = 4 * 2**20,
    min_script_share: float = 0.05,
) -> LanguageIdModel:
    """Fit a model on a random sample of the distinct texts of each `lang`. Rows with a null label or text are skipped.

    A language is a candidate for the scripts that account for at least `min_script_share` of its letters.
    """

    def build_profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts = np.zeros(2**_HASH_BITS)
        letter_counts = np.zeros(len(_SCRIPTS))
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                words, scripts = _split_words_by_script(batch["text"][text_slice])
                word_counts = words.counts()
                letter_counts += np.bincount(
                    scripts, word_counts * words.lengths, len(letter_counts)
                )
                for hashes, bounds in words.ngrams(1, _MAX_NGRAM_LENGTH, _HASH_BITS):
                    ngram_counts += np.bincount(
                        hashes,
                        np.repeat(word_counts, np.diff(bounds)),
                        len(ngram_counts),
                    )
        freqs = {
            "ngrams": ngram_counts / max(ngram_counts.sum(), 1),
            "letters": letter_counts / max(letter_counts.sum(), 1),
        }
        yield pa.record_batch(
            {
                "label": batch["label"][:1],
                **{name: [np.float32(v)] for name, v in freqs.items()},
            }
        )

    examples = docs.select(col("lang").cast("string").alias("label"), "text")
    sample = sample_per_label(examples, sample_bytes_per_language).groupBy("label")
    profiles = sample.applyInArrow(
        build_profile, "label string, ngrams array<float>, letters array<float>"
    )
    profiles = profiles.toArrow().sort_by("label")
    ngram_freqs = (
        from_list_array(profiles["ngrams"])[0].reshape(len(profiles), 2**_HASH_BITS).T
    )
    script_shares = (
        from_list_array(profiles["letters"])[0].reshape(len(profiles), len(_SCRIPTS)).T
    )
    background = ngram_freqs.sum(axis=1, keepdims=True) / max(
        len(profiles), 1
    ) + 1 / len(ngram_freqs)
    log_probs = np.ascontiguousarray(
        np.log(ngram_freqs + _SMOOTHING * background), np.float32
    )
    return LanguageIdModel(
        profiles["label"].to_pylist(), log_probs, script_shares >= min_script_share
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add `lang_pred` (the language with the most letters in a text), its `score`, and `lang_spans` for all languages.

    `score`, from 0 to 1, is that language's share of the letters times its probability given those letters. Spans are
    end-exclusive code-point offsets. `switch_penalty` is in nats; a single word contributes at most half of it, unless
    its script rules a language out. Ties go to the language that sorts first.

    A text that is null or has no letters gets `und` with score 0 and no spans, as does every text if the model has no
    languages. Words in a script that no known language uses favour no language. Each prediction depends only on the
    row's own text.
    """
    if not 0 < switch_penalty <= 500:
        raise ValueError("switch_penalty must be above 0 and at most 500")
    # The UDF holds a score for every word and language in memory, so use smaller batches for more languages.
    batch_bytes = BATCH_BYTES * 4 // max(len(model.languages), 8)
    predict_udf = make_text_udf(
        lambda texts: predict_language_batch(texts, model, switch_penalty),
        _PREDICTION_SCHEMA,
        batch_bytes,
    )
    return with_struct_fields(docs, predict_udf("text"))


def predict_language_batch(
    texts: pa.Array, model: LanguageIdModel, switch_penalty: float
) -> pa.StructArray:
    """Compute the output columns of `identify_languages` for a batch of texts."""
    if not model.languages:
        texts = pa.nulls(len(texts), pa.string())
        model = _EMPTY_MODEL
    words, scripts = _split_words_by_script(texts)
    penalty = max(int(switch_penalty * _QUANTIZATION_STEPS_PER_NAT), 2)
    scores = _score_words(words, scripts, model, penalty // 2).take(words.ids, axis=0)
    first_words, labels = viterbi_decode_spans(scores, words.bounds, penalty)

    span_bounds = np.append(first_words, len(scores))
    text_span_bounds = np.searchsorted(first_words, words.bounds)
    text_ids = offsets_to_row_indices(text_span_bounds)
    lengths = words.lengths[words.ids]
    letter_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(letter_counts, (text_ids, labels), row_sums(lengths, span_bounds))
    top_labels = letter_counts.argmax(axis=1)
    rows = np.arange(len(texts))
    logits = row_sums(
        row_sums(scores.astype(np.int64), span_bounds)
        * (labels == top_labels[text_ids])[:, None],
        text_span_bounds,
    )
    confidence = softmax(logits.T / _QUANTIZATION_STEPS_PER_NAT)[top_labels, rows]

    names = pa.array([*model.languages, UNDETERMINED])
    last_words = span_bounds[1:] - 1
    spans = to_struct_array(
        start=words.starts[first_words],
        end=words.starts[last_words] + lengths[last_words],
        lang=names.take(labels),
    )
    return to_struct_array(
        lang_pred=names.take(
            np.where(letter_counts.any(axis=1), top_labels, len(model.languages))
        ),
        score=confidence
        * letter_counts[rows, top_labels]
        / np.maximum(letter_counts.sum(axis=1), 1),
        lang_spans=to_list_array(spans, text_span_bounds),
    )


def viterbi_decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode each text's Viterbi path through `scores` (words by labels), returning each span's first word and label."""
    deficits = _compute_viterbi_deficits(scores, bounds, penalty)
    n_words = len(scores)
    # The best path ending in a label switched to it just after that label last trailed the best by more than the penalty.
    switch_points = np.append(-1, np.flatnonzero(deficits.ravel() < -penalty))
    non_empty = np.diff(bounds) > 0
    text_starts = bounds[:-1][non_empty]
    last_words = bounds[1:][non_empty] - 1
    spans = [np.empty((2, 0), np.int64)]
    while len(last_words):
        labels = deficits[:, last_words].argmax(axis=0)
        prev_last = (
            switch_points[
                np.searchsorted(switch_points, labels * n_words + last_words) - 1
            ]
            - labels * n_words
        )
        spans.append(np.stack([np.maximum(prev_last + 1, text_starts), labels]))
        text_starts, last_words = (
            text_starts[prev_last >= text_starts],
            prev_last[prev_last >= text_starts],
        )
    first_words, labels = np.concatenate(spans, axis=1)
    order = np.argsort(first_words)
    return first_words[order], labels[order]


def _compute_viterbi_deficits(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> np.ndarray:
    """Return, for each label and word, the score of the best path ending there relative to the best over all labels.

    The words are split into blocks that are processed in parallel, each starting from a guess of the previous block's
    final state. Blocks with a wrong guess are recomputed. States converge within a few words regardless of the initial
    state, so two passes are usually enough, and the result is always exact (Maleki et al., 2014).
    """
    n_words, n_labels = scores.shape
    n_blocks = n_words // _BLOCK_WORDS + 1
    padded = np.pad(scores, ((0, n_blocks * _BLOCK_WORDS - n_words), (0, 0)))
    emissions = np.ascontiguousarray(
        padded.reshape(n_blocks, _BLOCK_WORDS, n_labels).transpose(1, 2, 0)
    )
    switch_scores = np.full(len(padded), -penalty, scores.dtype)
    switch_scores[bounds] = 0  # a text may start with any label
    switch_scores = switch_scores.reshape(n_blocks, _BLOCK_WORDS).T

    deficits = np.empty_like(emissions)
    initial_states = np.zeros((n_labels, n_blocks), scores.dtype)
    stale = np.arange(n_blocks)
    while len(stale):
        state = initial_states.take(stale, axis=1)
        steps = emissions.take(stale, axis=2)
        for step, switch_score in zip(steps, switch_scores.take(stale, axis=1)):
            step += np.maximum(state, switch_score)
            step -= step.max(axis=0)
            state = step
        deficits[:, :, stale] = steps
        final_states = np.maximum(deficits[-1, :, :-1], -penalty)
        stale = np.flatnonzero((final_states != initial_states[:, 1:]).any(axis=0)) + 1
        initial_states[:, 1:] = final_states
    return deficits.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]


def _score_words(
    words: TokenizedBatch, scripts: np.ndarray, model: LanguageIdModel, max_deficit: int
) -> np.ndarray:
    """Score each distinct word per language, relative to the best. Candidate languages are clipped at `-max_deficit`."""
    ngrams = words.ngrams(1, _MAX_NGRAM_LENGTH, _HASH_BITS)
    log_likelihoods = sum(
        row_sums(model.log_probs.take(hashes, axis=0), bounds)
        for hashes, bounds in ngrams
    )
    candidates = model.writes[scripts]
    best = log_likelihoods.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
    # N-grams of different lengths cover the same letters, so average their log-likelihoods over the lengths.
    scores = np.rint(
        np.clip(
            (log_likelihoods - best)
            * (_QUANTIZATION_STEPS_PER_NAT / _MAX_NGRAM_LENGTH),
            -max_deficit,
            0,
        )
    ).astype(np.int16)
    scores[~candidates & model.writes.any(axis=1)[scripts, None]] = _EXCLUDED_SCORE
    return scores


def _split_words_by_script(texts: pa.Array) -> tuple[TokenizedBatch, np.ndarray]:
    """Return the lower-cased words, with `starts` relative to each text, and the script id of each distinct word."""
    code_points, bounds = to_code_points(texts)
    packed = map_characters(
        code_points,
        lambda character: ord(character.lower()[0]) << 8 | _get_script_id(character),
    )
    scripts = packed.astype(np.uint8)
    # Combining marks inherit the script of the preceding letter in the same text, if there is one.
    scripts[np.intersect1d(np.flatnonzero(scripts == _COMBINING_MARK_ID), bounds)] = 0
    marks = np.flatnonzero(scripts == _COMBINING_MARK_ID)
    scripts[marks] = scripts[
        np.maximum.accumulate(marks * run_start_mask(marks - np.arange(len(marks)))) - 1
    ]

    words = tokenize_by_mask(packed >> 8, bounds, run_start_mask(scripts), scripts > 0)
    word_scripts = np.zeros(words.vocabulary_size, np.int64)
    word_scripts[words.ids] = scripts[words.starts]
    words.starts[:] -= np.repeat(bounds[:-1], np.diff(words.bounds))
    return words, word_scripts


def _get_script_id(character: str) -> int:
    if not character.isalpha():
        return (
            _COMBINING_MARK_ID if unicodedata.category(character).startswith("M") else 0
        )
    return _SCRIPTS.index(
        _SCRIPT_RANGES[_RANGE_STARTS[bisect.bisect(_RANGE_STARTS, ord(character)) - 1]]
    )


_EMPTY_MODEL = LanguageIdModel(
    [UNDETERMINED], np.zeros((1, 1), np.float32), np.zeros((len(_SCRIPTS), 1), bool)
)
