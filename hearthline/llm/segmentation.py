"""SentencePiece encoding and decoding, with sampled segmentations for subword regularisation.

Uses the Gumbel-top-k trick: adding Gumbel noise to each segmentation's log-probability and taking the top k samples k
segmentations without replacement. A* search finds them without enumerating the rest (Maddison et al., 2014; Kool et
al., 2019). Its priority queue holds sets of segmentations, each keyed by its maximum perturbed score. The lattice
gives each set's exact probability, so the search expands the best set directly to a complete path and enqueues the
sets that branch off it, with keys drawn from a Gumbel distribution truncated at the best set's key.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    explode,
    lit,
    make_valid_utf8,
    xxhash64,
)

from hearthline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_list_array,
    to_struct_array,
)
from hearthline.llm.frames import make_text_udf, unique_column_name, with_struct_fields
from hearthline.llm.lattice import SegmentationLattice
from hearthline.llm.pieces import PieceModel

_SAMPLE_SCHEMA = "rank int, piece_ids array<int>, n_pieces long, log_prob double, log_inclusion double, round_trip boolean"
_BATCH_BYTES = 2**20

# A random lattice path for one text, as (start byte offset of each edge, edges).
SampledPath = tuple[np.ndarray, np.ndarray]


@dataclass(order=True)
class _Hypothesis:
    """The set of segmentations that start with the `prefix` edges and do not leave `node` via an `excluded` edge."""

    cost: float  # negated maximum perturbed log-probability in the set
    prefix: np.ndarray = field(compare=False)
    node: int = field(compare=False)
    excluded: tuple[int, ...] = field(compare=False)


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Sample up to `samples` distinct segmentations per text and return one row for each.

    Adds `rank` (1-based draw order), `piece_ids`, `n_pieces`, `log_prob` (natural log of the segmentation's
    probability given the text), `log_inclusion` (log of its inclusion probability) and `round_trip` (whether the ids
    decode back to the text). Weighting samples by `exp(log_prob - log_inclusion)` gives an unbiased estimate of a mean
    over all segmentations. A lower `alpha` flattens the distribution.

    Sampling depends only on `seed`, the `key` column and the text, so duplicate rows get identical samples. A null key
    is treated like any other key. An empty text has one segmentation with no pieces; a null text is treated as empty.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return sample_batch(
            texts, np.asarray(seeds).view(np.uint64), model, samples, alpha
        )

    samples_col = unique_column_name(docs, "drawn")
    encode_udf = make_text_udf(encode, f"array<struct<{_SAMPLE_SCHEMA}>>", _BATCH_BYTES)
    encoded_df = docs.withColumn(
        samples_col, encode_udf("text", xxhash64(lit(seed), col(key).cast("string")))
    )
    return with_struct_fields(encoded_df, explode(samples_col)).drop(samples_col)


def decode_pieces(piece_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. Control ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return make_valid_utf8(
        arrow_udf(decode, "binary")(array_compact(piece_ids)).cast("string")
    )


def sample_batch(
    texts: pa.Array, seeds: np.ndarray, model: PieceModel, samples: int, alpha: float
) -> pa.ListArray:
    """Sample segmentations for each text in a batch."""
    lattice = SegmentationLattice(texts, model, alpha)
    rngs = [np.random.default_rng(seed) for seed in seeds.tolist()]
    walks_by_text = zip(*(_sample_paths(lattice, rngs) for _ in range(samples)))
    samples_by_text = [
        _sample_without_replacement(lattice, walks, rng)
        for walks, rng in zip(walks_by_text, rngs)
    ]

    counts = np.array([len(text_samples) for text_samples in samples_by_text])
    pieces, log_probs, log_inclusions = zip(
        *(sample for text_samples in samples_by_text for sample in text_samples)
    )
    lengths = np.array([len(ids) for ids in pieces])
    piece_ids = to_list_array(np.concatenate(pieces), lengths_to_offsets(lengths))
    originals = (
        texts.cast(pa.binary())
        .fill_null(b"")
        .take(offsets_to_row_indices(lengths_to_offsets(counts)))
    )
    rows = to_struct_array(
        rank=concat_ranges(np.ones_like(counts), counts).astype(np.int32),
        piece_ids=piece_ids,
        n_pieces=lengths,
        log_prob=np.array(log_probs),
        log_inclusion=np.array(log_inclusions),
        round_trip=pc.equal(model.decode(piece_ids), originals),
    )
    return to_list_array(rows, lengths_to_offsets(counts))


def _sample_paths(
    lattice: SegmentationLattice, rngs: Sequence[np.random.Generator]
) -> list[SampledPath]:
    """Sample an independent random path for each text. The search uses it for the chunks after a branch point."""
    offsets = lattice.text_bounds
    draws = [rng.random(size) for rng, size in zip(rngs, np.diff(offsets).tolist())]
    positions, edges = lattice.walk(np.concatenate(draws))
    spans = pairwise(np.searchsorted(positions, offsets).tolist())
    return [
        (positions[start:end] - offset, edges[start:end])
        for (start, end), offset in zip(spans, offsets)
    ]


def _sample_without_replacement(
    lattice: SegmentationLattice, walks: Sequence[SampledPath], rng: np.random.Generator
) -> list[tuple]:
    """Return up to `len(walks)` samples for one text, as (piece ids, log-probability, log inclusion probability)."""
    _, edges = walks[0]
    if not len(edges):
        return [(lattice.piece[edges], 0.0, 0.0)]
    heap = [_Hypothesis(-rng.gumbel(), edges[:0], lattice.source(edges[0]), ())]
    results = []
    while heap and len(results) < len(walks):
        best = heapq.heappop(heap)
        path = _complete_hypothesis(lattice, best, walks[len(results)], rng)
        probabilities = lattice.probability[path]
        log_probs = np.log(probabilities)
        cum_log_probs = log_probs.cumsum()
        results.append((lattice.piece[path], float(cum_log_probs[-1])))

        # Partition the remaining segmentations in the set by the step at which they first diverge from this path.
        depth = len(best.prefix)
        excluded = (*best.excluded, path[depth])
        branch_probs = 1 - probabilities[depth:]
        branch_probs[0] = sum(
            lattice.probability[edge]
            for edge in lattice.edges_of(best.node)
            if edge not in excluded
        )
        with np.errstate(divide="ignore"):
            keys = (cum_log_probs - log_probs)[depth:] + np.log(
                branch_probs / rng.standard_exponential(len(branch_probs))
            )
        for _ in range(len(walks) - len(results) + 1):
            if keys[step := int(keys.argmax())] == -np.inf:
                break
            edge, cost = path[depth + step], float(np.logaddexp(best.cost, -keys[step]))
            branch = _Hypothesis(
                cost,
                path[: depth + step],
                lattice.source(edge),
                (edge,) if step else excluded,
            )
            heapq.heappush(heap, branch)
            keys[step] = -np.inf
    threshold = -heap[0].cost if heap else -math.inf
    return [
        (pieces, log_prob, _gumbel_log_survival(log_prob - threshold))
        for pieces, log_prob in results
    ]


def _complete_hypothesis(
    lattice: SegmentationLattice,
    hypothesis: _Hypothesis,
    walk: SampledPath,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the path that attains a hypothesis's key, by sampling its segmentations in proportion to probability."""
    positions, edges = walk
    if not hypothesis.excluded:
        return edges
    node, branch_edges = hypothesis.node, []
    while node >= lattice.end_nodes:
        allowed = [
            edge for edge in lattice.edges_of(node) if edge not in hypothesis.excluded
        ]
        branch_edges.append(
            max(
                allowed,
                key=lambda edge: lattice.probability[edge] / rng.standard_exponential(),
            )
        )
        node = lattice.target[branch_edges[-1]]
    head = np.concatenate([hypothesis.prefix, branch_edges])
    return np.concatenate(
        [head, edges[positions.searchsorted(lattice.length[head].sum()) :]]
    )


def _gumbel_log_survival(margin: float) -> float:
    """Return log P(`margin` + G > 0) for standard Gumbel noise G."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
