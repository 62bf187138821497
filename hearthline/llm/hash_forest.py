"""Approximate nearest neighbour search by cosine similarity, using an LSH Forest (Bawa et al., 2005).

Each tree hashes a vector to a bit string, with one bit per random hyperplane, and stores the hashes in a sorted array
so that hashes with a common prefix are contiguous. A query starts at its longest matching prefix, which is then
shortened one bit at a time across all trees. The search stops once a vector closer than the current k-th best is
unlikely to have been missed by every tree (Aumueller et al., 2019), so the search cost adapts to the data while
recall is independent of it.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task builds the forest for one
shard and searches it for one block of queries. The per-shard results are then merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from hearthline.llm.arrays import run_start_mask, from_list_array, concat_ranges

_HASH_BITS = 32
_QUERY_BATCH_SIZE = 128
_CACHE_BLOCK_SIZE = 2**16
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Parallel arrays of query index, neighbour ID and score.
SearchResults = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ForestConfig:
    """Index and search parameters for an LSH Forest."""

    trees: int = 48
    miss_probability: float = 0.05  # upper bound for each true neighbour
    task_values: int = 2**20  # vector components per shard and per query block
    seed: int = 0


class HashForest:
    """An LSH Forest over one shard of unit vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestConfig):
        self.ids = ids
        self.vectors = vectors
        self.rough_vectors = vectors.astype(np.float32)
        self.settings = settings
        self.planes = np.random.default_rng(settings.seed).standard_normal(
            (settings.trees, vectors.shape[1], _HASH_BITS)
        )
        hashes = self._hash_strings(vectors)
        order = np.argsort(hashes, axis=1)
        self.strings = np.take_along_axis(hashes, order, axis=1).ravel()
        self.rows = order.ravel()
        self.comparisons = 0

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> SearchResults:
        """Return the approximate `k` nearest neighbours for a batch of unit query vectors, excluding self-matches."""
        hashes = self._hash_strings(queries).T
        num_vectors = len(self.ids)
        is_unvisited = (self.ids != own_ids[:, None]).ravel()
        top_k, kth_scores = _select_top_k(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), len(queries), k
        )
        active_queries = np.arange(len(queries))
        low = high = np.searchsorted(self.strings, hashes)
        for depth in range(self._longest_match(hashes, low), -1, -1):
            prefixes = hashes[active_queries] >> (_HASH_BITS - depth)
            next_low, next_high = np.searchsorted(
                self.strings, np.stack([prefixes, prefixes + 1]) << (_HASH_BITS - depth)
            )
            starts = np.hstack([next_low, high])
            counts = np.hstack([low - next_low, next_high - high])
            pair_indices = self.rows[
                concat_ranges(starts.ravel(), counts.ravel())
            ] + np.repeat(num_vectors * active_queries, counts.sum(axis=1))
            is_candidate = np.zeros_like(is_unvisited)
            is_candidate[pair_indices] = is_unvisited[pair_indices]
            is_unvisited[pair_indices] = False
            candidates = self._contenders(
                queries,
                *np.divmod(np.flatnonzero(is_candidate), num_vectors),
                kth_scores
            )
            top_k, kth_scores = _select_top_k(
                *map(np.append, top_k, candidates), len(queries), k
            )

            is_active = (
                self._miss_probability(kth_scores[active_queries], depth)
                > self.settings.miss_probability
            )
            active_queries = active_queries[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            if not len(active_queries):
                break
        return top_k

    def _hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash each vector for each tree. Hashes are prefixed with the tree index so all trees share one sorted array."""
        hashes = [
            np.packbits(vectors @ planes > 0, axis=1).view(">u4")[:, 0]
            for planes in self.planes
        ]
        return np.array(hashes, np.int64) + (
            np.arange(len(hashes))[:, None] << _HASH_BITS
        )

    def _longest_match(self, hashes: np.ndarray, insertion_points: np.ndarray) -> int:
        """Return the longest common prefix length across all queries and trees, using adjacent hashes in sort order."""
        adjacent_hashes = self.strings.take(
            np.stack([insertion_points - 1, insertion_points]), mode="clip"
        )
        return max(_HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length(), 0)

    def _contenders(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        row_indices: np.ndarray,
        kth_scores: np.ndarray,
    ) -> SearchResults:
        """Return the candidates that may beat their query's k-th score, prefiltered in float32 and rescored exactly."""
        self.comparisons += len(row_indices)
        approx_scores = _paired_cosine_similarity(
            queries.astype(np.float32), query_indices, self.rough_vectors, row_indices
        )
        shortlist = np.flatnonzero(
            approx_scores + (queries.shape[1] + 2) * np.finfo(np.float32).eps
            >= kth_scores[query_indices]
        )
        query_indices = query_indices[shortlist]
        row_indices = row_indices[shortlist]
        return (
            query_indices,
            self.ids[row_indices],
            _paired_cosine_similarity(
                queries, query_indices, self.vectors, row_indices
            ),
        )

    def _miss_probability(self, similarities: np.ndarray, depth: int) -> np.ndarray:
        """Return the probability that no tree matches the first `depth` bits of a vector at each cosine similarity."""
        bit_collision_prob = 1 - np.arccos(similarities.clip(-1, 1)) / np.pi
        return (1 - bit_collision_prob**depth) ** self.settings.trees


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Find the approximate `k` nearest `vectors` for each query.

    Both inputs need `vec_id` and `embedding` columns; other columns are ignored. The result has `query_id`, a 1-based
    `rank`, `vec_id` and the exact cosine similarity `score`. A query never matches its own ID, and ties are broken by
    the smaller ID. If a query has at most `k` candidates, all of them are returned.

    Rows with a null ID are dropped, as are vectors that are null, empty or zero, or have a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate IDs are deduplicated by highest score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = _compute_num_partitions(vectors, settings)
    num_blocks = _compute_num_partitions(queries, settings)
    index_df = vectors.select(
        "*",
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    query_df = queries.select(
        "*",
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )

    def search_group(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, settings)

    group_keys = ["length", "shard", "block"]
    cogrouped = index_df.groupBy(group_keys).cogroup(query_df.groupBy(group_keys))
    candidates_df = cogrouped.applyInArrow(
        search_group, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    columns = [col("vec_id").cast("long"), col("embedding"), size("embedding")]
    return valid_df.select(columns).toDF("id", "vector", "length")


def _compute_num_partitions(vectors: DataFrame, settings: ForestConfig) -> int:
    """Return the number of partitions needed for `vectors`. Even a low-dimensional vector stores one hash per tree."""
    total_values = vectors.agg(F.sum(greatest("length", lit(settings.trees)))).first()[
        0
    ]
    return math.ceil((total_values or 1) / settings.task_values)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, settings: ForestConfig
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return _NEIGHBOURS_SCHEMA.empty_table()
    forest = HashForest(shard["id"].to_numpy(), _normalize_vectors(shard), settings)
    results = []
    for queries in query_block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_indices, ids, scores = forest.search(
            _normalize_vectors(queries), queries["id"].to_numpy(), k
        )
        results.append(
            pa.table(
                [queries["id"].take(query_indices), ids, scores],
                schema=_NEIGHBOURS_SCHEMA,
            )
        )
    max_scores = (
        pa.concat_tables(results)
        .group_by(["query_id", "vec_id"], use_threads=False)
        .aggregate([("score", "max")])
    )
    return max_scores.rename_columns({"score_max": "score"})


def _normalize_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = (
        from_list_array(table["vector"])[0].astype(np.float64).reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(
        axis=1, keepdims=True
    )  # rescale to avoid overflow or underflow when squaring
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _paired_cosine_similarity(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the dot product of each pair of rows. Unlike matmul, this gives identical vectors identical scores."""
    similarities = np.empty(len(left_indices), left.dtype)
    block_size = _CACHE_BLOCK_SIZE // left.shape[1] + 1
    for start in range(0, len(similarities), block_size):
        block = slice(start, start + block_size)
        similarities[block] = np.einsum(
            "ij,ij->i",
            left.take(left_indices[block], axis=0),
            right.take(right_indices[block], axis=0),
        )
    return similarities


def _select_top_k(
    query_indices: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    num_queries: int,
    k: int,
) -> tuple[SearchResults, np.ndarray]:
    """Return each query's top `k` distinct IDs by score, and its k-th score (-inf if it has fewer than `k`)."""
    order = np.lexsort((-scores, ids, query_indices))
    order = order[run_start_mask(query_indices[order]) | run_start_mask(ids[order])]
    order = order[np.lexsort((-scores[order], query_indices[order]))]
    ranks = np.arange(len(order)) - np.searchsorted(
        query_indices[order], query_indices[order]
    )
    top_indices = order[ranks < k]
    kth_indices = order[ranks == k - 1]
    kth_scores = np.full(num_queries, -np.inf)
    kth_scores[query_indices[kth_indices]] = scores[kth_indices]
    return (
        query_indices[top_indices],
        ids[top_indices],
        scores[top_indices],
    ), kth_scores
