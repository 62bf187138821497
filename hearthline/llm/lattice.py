"""The lattice of all segmentations of a batch of texts into subword pieces.

Texts are first split into chunks wherever no piece can span two adjacent bytes. This preserves every segmentation and
makes the chunks independent, so the lattice is built only once per distinct chunk. A node is a byte position in a
chunk, and an edge is a piece that starts there. An edge's probability already marginalizes over all segmentations of
the rest of the chunk.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.arrays import lengths_to_offsets, concat_ranges
from hearthline.llm.pieces import PieceModel
from hearthline.llm.words import tokenize_by_mask, to_utf8_bytes


class SegmentationLattice:
    """A distribution over segmentations, proportional to the product of the piece probabilities raised to `alpha`."""

    def __init__(self, texts: pa.Array, model: PieceModel, alpha: float):
        data, self.text_bounds = _prepend_prefix(texts, model.prefix)
        is_chunk_start = np.ones(len(data), bool)
        is_chunk_start[1:] = ~model.joinable[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        chunks = tokenize_by_mask(
            data, self.text_bounds, is_chunk_start, np.ones(len(data), bool)
        )

        # Nodes are ordered by level (the bytes remaining in their chunk), then by descending chunk length. Each level
        # is therefore contiguous, edges point to lower levels, and level 0 holds the chunks' end nodes.
        longest_first = np.argsort(-chunks.lengths, kind="stable")
        level_sizes = np.cumsum(np.bincount(chunks.lengths, minlength=1)[::-1])[::-1]
        level_bounds = lengths_to_offsets(level_sizes).astype(np.int32)
        remaining_bytes = np.repeat(
            np.arange(len(level_sizes), dtype=np.int32), level_sizes
        )
        chunk_ranks = concat_ranges(np.zeros_like(level_sizes), level_sizes).astype(
            np.int32
        )
        positions = (
            chunks.spelling_bounds[1:][longest_first].astype(np.int32)[chunk_ranks]
            - remaining_bytes
        )

        self.end_nodes = chunks.vocabulary_size
        self.chunk_starts = chunks.starts
        self.chunk_nodes = (level_bounds[chunks.lengths] + np.argsort(longest_first))[
            chunks.ids
        ]
        self.edge_bounds, self.piece = _build_edges(
            model, chunks.spellings, positions, remaining_bytes
        )
        self.length = np.asarray(pc.binary_length(model.spellings), np.int16)[
            self.piece
        ]
        degrees = np.diff(self.edge_bounds)
        self.target = level_bounds[
            np.repeat(remaining_bytes, degrees) - self.length
        ] + np.repeat(chunk_ranks, degrees)
        self.probability = self._weigh(alpha * model.log_probs, level_bounds)

    def _weigh(self, scores: np.ndarray, level_bounds: np.ndarray) -> np.ndarray:
        """Run the backward pass and return each edge's probability, conditional on reaching its source node."""
        log_beta = np.zeros(level_bounds[-1])
        probability = np.empty(len(self.piece))
        for level_start, level_end in pairwise(level_bounds[1:].tolist()):
            bounds = self.edge_bounds[level_start : level_end + 1]
            edges = slice(bounds[0], bounds[-1])
            starts = bounds[:-1] - bounds[0]
            degrees = bounds[1:] - bounds[:-1]
            log_weights = scores[self.piece[edges]] + log_beta[self.target[edges]]
            max_log_weights = np.maximum.reduceat(log_weights, starts)
            weights = np.exp(log_weights - max_log_weights.repeat(degrees))
            totals = np.add.reduceat(weights, starts)
            probability[edges] = weights / totals.repeat(degrees)
            log_beta[level_start:level_end] = max_log_weights + np.log(totals)
        return probability

    def edges_of(self, node: int) -> range:
        return range(self.edge_bounds[node], self.edge_bounds[node + 1])

    def source(self, edge: int) -> int:
        return int(self.edge_bounds.searchsorted(edge, "right")) - 1

    def walk(self, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path through all texts, given a uniform draw per byte. Return its edges' start offsets and ids."""
        sampled_edges = np.full(len(draws), -1, np.int64)
        positions = self.chunk_starts
        nodes = self.chunk_nodes
        while len(nodes):
            edges = self.edge_bounds[nodes]
            residual = draws[positions] - self.probability[edges]
            active = np.flatnonzero(residual >= 0)
            while len(
                active := active[
                    edges[active] + 1 < self.edge_bounds[nodes[active] + 1]
                ]
            ):
                edges[active] += 1
                residual[active] -= self.probability[edges[active]]
                active = active[residual[active] >= 0]
            sampled_edges[positions] = edges
            nodes = self.target[edges]
            unfinished = np.flatnonzero(nodes >= self.end_nodes)
            positions = positions[unfinished] + self.length[edges[unfinished]]
            nodes = nodes[unfinished]
        positions = np.flatnonzero(sampled_edges >= 0)
        return positions, sampled_edges[positions]


def _prepend_prefix(texts: pa.Array, prefix: bytes) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = to_utf8_bytes(texts)
    lengths = np.diff(bounds)
    starts = bounds[:-1][lengths > 0]
    data = np.insert(
        data,
        np.repeat(starts, len(prefix)),
        np.frombuffer(prefix * len(starts), np.uint8),
    )
    return data, lengths_to_offsets(lengths + len(prefix) * (lengths > 0))


def _build_edges(
    model: PieceModel,
    data: np.ndarray,
    positions: np.ndarray,
    remaining_bytes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's edge offsets and the edges' piece ids, longest first. Unknown characters use byte fallback."""
    matches = list(model.trie.matches(data, positions, remaining_bytes))
    unknown = remaining_bytes > 0
    for nodes, pieces in matches[:4]:
        unknown[nodes.compress(model.is_character[pieces])] = False
    unknown = np.flatnonzero(unknown)
    matches.insert(0, (unknown, model.byte_ids[data[positions[unknown]]]))

    degrees = np.zeros(len(positions), np.int16)
    for nodes, _ in matches:
        degrees[nodes] += 1
    bounds = lengths_to_offsets(degrees)
    edge_pieces = np.empty(bounds[-1], np.int32)
    for nodes, pieces in matches:
        degrees[nodes] = slots = degrees[nodes] - 1
        edge_pieces[bounds[nodes] + slots] = pieces
    return bounds, edge_pieces
