"""Vectorised tokenisation of text batches into words and character n-grams, without per-token Python objects."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hearthline.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERICS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded words of a batch of texts. A symbol is a byte or a code point, depending on the input."""

    ids: np.ndarray  # vocabulary index of each word
    bounds: np.ndarray  # per-text offsets into `ids`
    starts: np.ndarray  # offset of each word's first symbol from the start of the batch
    spellings: np.ndarray  # concatenated symbols of the vocabulary (the distinct words)
    spelling_bounds: np.ndarray

    @property
    def vocabulary(self) -> pa.Array:
        return to_binary_array(self.spellings, self.spelling_bounds)

    @property
    def vocabulary_size(self) -> int:
        return len(self.spelling_bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of symbols in each vocabulary entry."""
        return np.diff(self.spelling_bounds)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each vocabulary entry."""
        return np.bincount(self.ids, minlength=self.vocabulary_size)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry that is stable across batches."""
        positions = concat_ranges(
            np.ones(self.vocabulary_size, np.int64), self.lengths
        ).view(np.uint64)
        return splitmix64(
            row_sums(
                splitmix64(positions * HASH_MULTIPLIER + self.spellings),
                self.spelling_bounds,
            )
        )

    def ngrams(
        self, min_length: int, max_length: int, hash_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the vocabulary's n-grams as `hash_bits`-bit hashes, with per-word offsets.

        Each word is padded with a space on both sides, so prefixes and suffixes are distinct from interior n-grams.
        """
        padded = np.insert(
            self.spellings, np.repeat(self.spelling_bounds, 2)[1:-1], ord(" ")
        )
        padded_offsets = lengths_to_offsets(self.lengths + 2)
        remaining = padded_offsets[1:][
            offsets_to_row_indices(padded_offsets)
        ] - np.arange(len(padded))
        rolling_hash = np.zeros(len(padded), np.uint64)
        for length in range(1, max_length + 1):
            shifted = padded[length - 1 :]
            rolling_hash = (rolling_hash[: len(shifted)] + shifted) * HASH_MULTIPLIER
            if length >= min_length:
                hashes = rolling_hash.compress(
                    remaining[: len(shifted)] >= length
                ) >> np.uint64(64 - hash_bits)
                yield hashes.view(np.int64), lengths_to_offsets(
                    np.maximum(self.lengths + 3 - length, 0)
                )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of a batch and the per-text offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's code points and per-text offsets. Nulls are treated as empty; invalid UTF-8 becomes U+FFFD."""
    decoded = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.frombuffer(
        "".join(decoded).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in decoded])


def tokenize_by_mask(
    symbols: np.ndarray,
    offsets: np.ndarray,
    start_mask: np.ndarray,
    word_mask: np.ndarray,
) -> TokenizedBatch:
    """Group the symbols in `word_mask` into words, starting a new word at each text and wherever `start_mask` is set."""
    start_mask = np.append(start_mask, False)
    start_mask[offsets] = True
    symbol_indices = np.flatnonzero(word_mask)
    word_offsets = np.flatnonzero(start_mask[symbol_indices])
    encoded = to_binary_array(
        symbols[symbol_indices], np.append(word_offsets, len(symbol_indices))
    ).dictionary_encode()
    vocab_bytes, vocab_offsets = to_utf8_bytes(encoded.dictionary)
    starts = symbol_indices[word_offsets]
    return TokenizedBatch(
        ids=encoded.indices.to_numpy(),
        bounds=np.searchsorted(starts, offsets),
        starts=starts,
        spellings=vocab_bytes.view(symbols.dtype),
        spelling_bounds=vocab_offsets // symbols.itemsize,
    )


def split_words(texts: pa.Array, separators: str = ASCII_WHITESPACE) -> TokenizedBatch:
    """Split texts into words on ASCII `separators`, lower-casing A-Z only."""
    data, offsets = to_utf8_bytes(texts)
    lowered = data.tobytes().lower()
    word_mask = np.frombuffer(
        lowered.translate(bytes(chr(byte) not in separators for byte in range(256))),
        bool,
    )
    return tokenize_by_mask(
        np.frombuffer(lowered, np.uint8), offsets, run_start_mask(word_mask), word_mask
    )


def map_characters(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map `code_points` through a character-to-integer function, calling it once per distinct code point."""
    lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [func(chr(code_point)) for code_point in distinct]
    return lookup[code_points]


def to_binary_array(symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ragged data as an Arrow binary array without copying it."""
    buffers = [None, pa.py_buffer(offsets * symbols.itemsize), pa.py_buffer(symbols)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
