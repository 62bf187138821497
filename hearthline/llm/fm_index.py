"""An FM-index (Ferragina and Manzini, 2000) over a sequence of integer symbols, with batched phrase search."""

import numpy as np

from hearthline.llm.arrays import run_start_mask


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self.words)
        self.ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        words = self.words[positions >> 6]
        masks = np.uint64(1) << (positions & 63).astype(np.uint64)
        return (words & masks) != 0, self.ones_before[
            positions >> 6
        ] + np.bitwise_count(words & (masks - np.uint64(1)))


class WaveletTree:
    """A wavelet tree for symbol rank queries. The nodes of each level are concatenated into one bit vector.

    Levels partition by the least significant bit first, so the leaves are sorted by symbol. A position therefore
    maps to a leaf index equal to its rank among equal symbols plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self.levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the symbols smaller than each given symbol, plus its occurrences before the given position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, bit_vector in enumerate(self.levels):
            bits, ranks = bit_vector.read(positions)
            goes_right = bits if symbols is None else symbols & (1 << level)
            positions = np.where(
                goes_right, bit_vector.zeros + ranks, positions - ranks
            )
        return positions


class FMIndex:
    """An FM-index over positive symbols. The suffix array is sampled every `sample_interval` text positions."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16):
        terminated_symbols = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated_symbols)
        self.size = len(terminated_symbols)
        self.preceding = WaveletTree(terminated_symbols[suffix_array - 1])
        is_sampled = suffix_array % sample_interval == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range matching each phrase `symbols[start : start + length]`, by backward search.

        The result has two rows: inclusive starts and exclusive ends. All symbols must occur in the indexed sequence.
        """
        ranges = np.tile([[0], [self.size]], len(starts))
        active, num_matched = np.arange(len(starts)), 0
        while len(
            active := active[
                (lengths[active] > num_matched)
                & (ranges[0, active] < ranges[1, active])
            ]
        ):
            num_matched += 1
            ranges[:, active] = self.preceding.sorted_rank(
                ranges[:, active],
                symbols[starts[active] + lengths[active] - num_matched],
            )
        return ranges

    def locate(self, suffix_indices: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array index by following the LF-mapping to a sampled suffix."""
        starts = np.empty(len(suffix_indices), np.int64)
        pending, steps = np.arange(len(suffix_indices)), 0
        while len(pending):
            is_sampled, sample_indices = self.sampled.read(suffix_indices)
            starts[pending[is_sampled]] = (
                self.samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            suffix_indices = self.preceding.sorted_rank(suffix_indices[~is_sampled])
            steps = steps + 1
        return starts


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only zero.

    Each pass sorts only the suffixes that are still tied. In natural language, few remain after the first two passes.
    """
    size = len(symbols)
    rank = symbols.astype(np.int64)
    base = max(size, int(rank.max()) + 1)
    suffix_array = np.arange(size)
    tied_indices = np.arange(size)
    prefix_length = 1
    while len(tied_indices):
        suffixes = suffix_array[tied_indices]
        keys, order = _sort_with_indices(
            rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        )
        suffix_array[tied_indices] = suffixes = suffixes[order]
        is_run_start = run_start_mask(keys)
        rank[suffixes] = np.maximum.accumulate(tied_indices * is_run_start)
        tied_indices = tied_indices.compress(
            ~(is_run_start & np.append(is_run_start[1:], True))
        )
        prefix_length = 2 * prefix_length
    return suffix_array


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Indices are packed into the keys' spare bits when they fit, which is much faster than `argsort`.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort((keys << index_bits) | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
