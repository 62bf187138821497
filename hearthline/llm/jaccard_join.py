"""An exact Jaccard self-join on word shingles, by grouped prefix filtering (GroupJoin; Bouros et al., 2012).

With all shingles ordered by ascending frequency, two sets that meet the similarity threshold must share one of their
first few shingles, called the prefix. The join runs in five steps:

1. Documents with identical shingle sets are deduplicated.
2. A set with at least a prefix length of shingles that occur in no other set cannot match anything. Counting a fixed
   fraction of the hash space is enough to prune most sets, and only the remaining candidates go on.
3. The candidates' shingles are counted exactly, and sets with the same size and prefix are collapsed into a group.
4. Groups that share a prefix shingle are assigned to the same cell. Large cells are split into tiles of bounded size.
5. Each tile filters its pairs of groups, expands those that pass, and verifies the members on their full sets. It
   returns one row per linked set rather than per pair, however dense the links are.

Counting every link takes time quadratic in the cell size. When only the connected components are needed, sets that
are already known to be connected are not compared, so a large cluster of near-duplicates takes linear time.

Shingles are compared by 63-bit hashes, and sets by 128-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hearthline.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    run_start_mask,
    from_list_array,
    splitmix64,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
    to_struct_array,
)
from hearthline.llm.frames import (
    document_key,
    join_skewed,
    make_text_udf,
    unique_column_name,
)
from hearthline.llm.words import split_words
from hearthline.operators.components import find_component_roots, union_components
from hearthline.session import default_settings, materialize

# Fraction of the hash space that the prefilter counts on top of the prefix fraction. Affects performance only.
_PREFILTER_MARGIN = 0.1
_MATRIX_COLUMNS = 2048
_LINKS_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64(), "links": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents are linked if their sets of `shingle_words`-word shingles have a Jaccard index of `threshold` or more.
    Each side of a tile holds about `block_sets` sets, or fewer if they have more than a thousand shingles each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_sets: int = 512

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_length(self, size: Column) -> Column:
        """Return the number of leading shingles within which a set must overlap every set it matches."""
        numerator, denominator = self.ratio
        return floor(size * (denominator - numerator) / denominator) + 1

    def short_prefix_length(self, size: Column) -> Column:
        """Return the prefix length that suffices for matching sets of equal or larger size."""
        numerator, denominator = self.ratio
        return floor(size * (denominator - numerator) / (denominator + numerator)) + 1

    def is_enough(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the left/right pairs that meet the threshold, given a matrix of their intersection sizes."""
        numerator, denominator = self.ratio
        return (
            overlap * (denominator + numerator)
            >= np.add.outer(left_sizes, right_sizes) * numerator
        )


def find_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Words are runs of characters other than ASCII whitespace, with A-Z lower-cased. A text with fewer words than the
    shingle width has a single shingle of all its words. A null or wordless text has no shingles and no links.

    `component_id` is the smallest id in the row's connected component, and `n_links` is the number of other rows it is
    directly linked to. Duplicate rows count as copies of each other, but a shared id alone does not link rows. A row
    with a null id connects rows like any other; `component_id` is null only if every id in the component is null.
    """
    components = _assign_components(docs, similarity, _find_all_links)
    return components.select("key.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component of `find_similar_documents`.

    Documents without words are all kept, except that rows with the same id and text are always deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    components = _assign_components(docs, similarity, _find_connecting_links)
    duplicates = components.filter(col("key") != col("keeper")).select(
        col("key").alias(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(duplicates, key_col, "left_anti")
        .drop(key_col)
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct `width`-word shingles, and the per-text offsets."""
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(
        words.hashes()[words.ids], np.repeat(words.bounds[1:], padding), 0
    )
    rolling = padded
    for shift in range(1, width):
        rolling = rolling[:-1] * HASH_MULTIPLIER + padded[shift:]
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    hashes = (
        splitmix64(
            rolling[
                concat_ranges(
                    lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
                )
            ]
        )
        >> np.uint64(1)
    ).view(np.int64)
    bounds = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes)
    is_first[bounds[:-1][shingle_counts > 0]] = True
    return _filter_ragged(hashes, bounds, is_first)


def _filter_ragged(
    values: np.ndarray, bounds: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(wanted)
    return values[indices], np.searchsorted(indices, bounds)


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, find_links: Callable[..., DataFrame]
) -> DataFrame:
    """Return each row's `key`, its component's representative key (`keeper`) and its `find_similar_documents` results."""
    doc_sets, candidates = _prefilter_sets(docs, similarity)
    sets = _materialize_and_clean_shuffle(
        _recompute_shingle_sets(docs, candidates, similarity)
    )
    prefixes = _materialize_and_clean_shuffle(_compute_prefixes(sets, similarity))
    linked = find_links(
        sets, materialize(_assign_to_cells(prefixes, similarity)), similarity
    )

    link_counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = candidates.join(link_counts, "node").join(
        find_component_roots(linked.select("node", "root")), "node", "left"
    )
    nodes = nodes.withColumn("root", coalesce("root", "node"))
    representatives = nodes.groupBy("root").agg(
        _min_document_key("key").alias("keeper")
    )
    linked_sets = join_skewed(nodes, representatives, "root").select(
        "set_id", "keeper", "links"
    )
    set_components = _deduplicate_sets(doc_sets).join(linked_sets, "set_id", "left")
    set_components = set_components.select(
        "set_id",
        coalesce("keeper", "key").alias("keeper"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    representative = coalesce("keeper", "key")
    return join_skewed(doc_sets, set_components, "set_id", "left").select(
        "key",
        representative.alias("keeper"),
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and have Spark delete the shuffle files immediately instead of at a later garbage collection."""
    with default_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df = rows.select("*")
    return materialize(df)


def _min_document_key(key: str) -> Column:
    return F.min(struct(col(key)["doc_id"].isNull(), col(key)))[key]


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its number of `copies` and its smallest document `key`."""
    grouped = doc_sets.filter(col("size") > 0).groupBy("set_id", "size")
    return grouped.agg(
        count("*").alias("copies"), _min_document_key("key").alias("key")
    )


def _prefilter_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set id and size, and the distinct candidate sets that may have a match, each with a `node` id."""
    hash_cutoff = int(min(1 - similarity.threshold + _PREFILTER_MARGIN, 1) * 2**63) - 1

    def compute_sketch(texts: pa.Array) -> pa.Array:
        hashes, bounds = build_shingle_sets(texts, similarity.shingle_words)
        low = row_sums(splitmix64(hashes.view(np.uint64)), bounds).view(np.int64)
        set_id = to_struct_array(high=row_sums(hashes, bounds), low=low)
        sampled = to_list_array(*_filter_ragged(hashes, bounds, hashes < hash_cutoff))
        return to_struct_array(set_id=set_id, size=np.diff(bounds), counted=sampled)

    sketch_udf = make_text_udf(
        compute_sketch,
        "set_id struct<high: long, low: long>, size long, counted array<long>",
    )
    sketches = docs.select(
        document_key().alias("key"), sketch_udf("text").alias("sketch")
    )
    sketches = materialize(sketches.select("key", "sketch.*"))
    doc_sets = materialize(sketches.drop("counted"))

    postings = sketches.select(
        col("set_id.low").alias("holder"), explode("counted").alias("shingle")
    )
    postings = postings.groupBy("shingle").agg(
        F.min("holder").alias("holder"), F.max("holder").alias("last")
    )
    unique_counts = (
        postings.filter(col("holder") == col("last"))
        .groupBy("holder")
        .agg(count("*").alias("private"))
    )
    sets = _deduplicate_sets(doc_sets).join(
        unique_counts, col("set_id.low") == col("holder"), "left"
    )
    candidates = sets.filter(
        coalesce("private", lit(0)) < similarity.prefix_length(col("size"))
    )
    node_id = monotonically_increasing_id().alias("node")
    return doc_sets, _materialize_and_clean_shuffle(
        candidates.select(node_id, "set_id", "key", "copies")
    )


def _recompute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute each candidate's `shingles`. Rereading its text is cheaper than storing the sets of all documents."""
    shingle_udf = make_text_udf(
        lambda texts: to_list_array(
            *build_shingle_sets(texts, similarity.shingle_words)
        ),
        "array<long>",
    )
    texts = docs.select(document_key().alias("key"), "text").dropDuplicates(["key"])
    return texts.join(candidates, "key").select(
        "node", "copies", shingle_udf("text").alias("shingles")
    )


def _compute_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's `size`, `prefix` and `group`. Shingles unique to one set sort first and are omitted."""
    postings = sets.select("node", explode("shingles").alias("shingle"))
    shared = (
        postings.groupBy("shingle")
        .agg(count("*").alias("sets"))
        .filter(col("sets") > 1)
    )
    rarest_first = sort_array(collect_list(struct("sets", "shingle")))["shingle"]
    ordered = (
        join_skewed(postings, shared, "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
    )
    ordered = ordered.join(
        sets.select("node", F.size("shingles").cast("long").alias("size")), "node"
    )
    length = similarity.prefix_length(col("size")) - (col("size") - F.size("shared"))
    prefix = F.slice("shared", 1, length.cast("int")).alias("prefix")
    return (
        ordered.filter(length > 0)
        .select("node", "size", prefix)
        .withColumn("group", xxhash64("size", "prefix"))
    )


def _assign_to_cells(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per set and `cell` of its group, with the cell's number of `blocks` and the group's `earlier_cells`.

    A shingle's cell id is derived from the group with the longest prefix that contains it. Near-duplicates, which share
    most of their prefixes, are therefore assigned to a few cells rather than to one cell per shingle.
    """
    groups = prefixes.groupBy("group", "size", "prefix").agg(
        count("*").alias("members")
    )
    n_omitted = similarity.prefix_length(col("size")) - F.size("prefix")
    postings = groups.select(
        "group",
        "members",
        (col("members") * _block_load_fraction(similarity)).alias("load"),
        (
            shiftleft(F.size("prefix").cast("long"), 40)
            + shiftrightunsigned("group", 24)
        ).alias("name"),
        (similarity.short_prefix_length(col("size")) - n_omitted).alias("short"),
        posexplode("prefix").alias("position", "shingle"),
    )
    shingle_cells = postings.groupBy("shingle").agg(
        F.max("name").alias("cell"),
        ((F.sum("members") > 1) & bool_or(col("position") < col("short"))).alias(
            "may_link"
        ),
    )
    group_cells = (
        join_skewed(postings, shingle_cells.filter("may_link"), "shingle")
        .select("group", "cell", "load")
        .distinct()
    )
    block_counts = group_cells.groupBy("cell").agg(ceil(F.sum("load")).alias("blocks"))
    cells = sort_array(collect_set(struct("cell", "blocks"))).alias("cells")
    assigned = join_skewed(
        prefixes,
        join_skewed(group_cells, block_counts, "cell").groupBy("group").agg(cells),
        "group",
    )
    assigned = assigned.select("*", posexplode("cells").alias("place", "visit"))
    return assigned.select(
        *prefixes.columns,
        "visit.*",
        F.slice("cells.cell", 1, col("place")).alias("earlier_cells")
    )


def _block_load_fraction(similarity: SimilarityConfig) -> Column:
    """Return the fraction of a block's capacity that a set occupies."""
    return greatest(col("size") / 1000, lit(1)) / similarity.block_sets


def _hash_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col))


def _find_all_links(
    sets: DataFrame, visits: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find all links by comparing each block of a cell with every block of that cell."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    return _verify_candidate_pairs(
        sets,
        visits.withColumn("block", _hash_block_id("blocks")),
        all_blocks,
        similarity,
    )


def _find_connecting_links(
    sets: DataFrame, visits: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find a subset of the links that yields the same connected components as all links.

    Each block is first compared only with itself and its two neighbours, which connects most of a cluster of
    near-duplicates. The sets outside a cell's largest component are then compared with all other sets in the cell.
    """
    block = col("block")
    neighbours = sequence(
        greatest(block - 1, lit(0)), least(block + 1, col("blocks") - 1)
    )
    linked = _verify_candidate_pairs(
        sets,
        visits.withColumn("block", _hash_block_id("blocks")),
        neighbours,
        similarity,
    )
    large_cell_sets = visits.filter(col("blocks") > 2)
    if large_cell_sets.isEmpty():
        return linked

    large_cell_sets = large_cell_sets.join(
        find_component_roots(linked.select("node", "root")), "node", "left"
    )
    large_cell_sets = materialize(
        large_cell_sets.withColumn("root", coalesce("root", "node"))
    )
    components = large_cell_sets.groupBy("cell", "root").agg(
        F.sum(_block_load_fraction(similarity)).alias("load")
    )
    cells = components.groupBy("cell").agg(
        max_by("root", "load").alias("largest"),
        ceil(F.max("load")).alias("inner_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
    )
    outer_blocks = col("outer_blocks")
    in_largest = col("root") == col("largest")
    unresolved = join_skewed(
        large_cell_sets, materialize(cells.filter(outer_blocks > 0)), "cell"
    ).withColumn(
        "block",
        when(in_largest, outer_blocks + _hash_block_id("inner_blocks")).otherwise(
            _hash_block_id("outer_blocks")
        ),
    )
    paired_blocks = sequence(
        lit(0),
        when(in_largest, outer_blocks).otherwise(outer_blocks + col("inner_blocks"))
        - 1,
    )
    return linked.union(
        _verify_candidate_pairs(sets, unresolved, paired_blocks, similarity)
    )


def _verify_candidate_pairs(
    sets: DataFrame,
    visits: DataFrame,
    paired_blocks: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify one tile for each `block` of a cell and each of its `paired_blocks`. The pairing must be symmetric.

    Returns one row per tile and linked `node`, with the smallest node reachable within the tile (`root`) and the
    node's number of `links` there.
    """
    tile_columns = [
        "node",
        "copies",
        "group",
        "size",
        "prefix",
        "shingles",
        "cell",
        "earlier_cells",
        "block",
    ]
    rows = sets.join(visits, "node").select(
        *tile_columns, explode(paired_blocks).alias("other")
    )
    rows = rows.withColumns(
        {"left": least("block", "other"), "right": greatest("block", "other")}
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, similarity)

    return _materialize_and_clean_shuffle(
        rows.groupBy("cell", "left", "right").applyInArrow(
            verify, "node long, root long, links long"
        )
    )


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("node")
    block_ids, nodes, copies, sizes = (
        tile[name].to_numpy() for name in ("block", "node", "copies", "size")
    )
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    candidates = _build_candidate_mask(tile, left, right, similarity)
    if tile["left"][0] == tile["right"][0]:
        candidates = np.triu(candidates, 1)
    if not candidates.any():
        return _LINKS_SCHEMA.empty_table()

    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    candidates = candidates[row_mask][:, column_mask]
    linked = candidates & similarity.is_enough(
        _compute_intersection_sizes(tile["shingles"], left, right),
        sizes[left],
        sizes[right],
    )
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += linked @ copies[right]
    link_counts[right] += copies[left] @ linked
    left_indices, right_indices = np.nonzero(linked)
    roots = union_components(
        np.arange(len(tile)), left[left_indices], right[right_indices]
    )
    return pa.table([nodes, nodes[roots], link_counts], schema=_LINKS_SCHEMA).filter(
        link_counts > 0
    )


def _build_candidate_mask(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return a mask of the left/right row pairs that this tile must verify, evaluated once per pair of groups."""
    groups = tile["group"].to_numpy()
    sizes = tile["size"].to_numpy()
    _, left_first_rows, left_groups = np.unique(
        groups[left], return_index=True, return_inverse=True
    )
    _, right_first_rows, right_groups = np.unique(
        groups[right], return_index=True, return_inverse=True
    )
    left = left[left_first_rows]
    right = right[right_first_rows]

    # Bound the overlap: a shared shingle is either in both prefixes or in the suffix of the set whose prefix ends first.
    numerator, denominator = similarity.ratio
    suffix_lengths = sizes - (sizes * (denominator - numerator) // denominator + 1)
    max_overlap = _compute_intersection_sizes(
        tile["prefix"], left, right
    ) + np.maximum.outer(suffix_lengths[left], suffix_lengths[right])
    max_overlap = np.minimum(max_overlap, np.minimum.outer(sizes[left], sizes[right]))
    is_first_shared_cell = (
        _compute_intersection_sizes(tile["earlier_cells"], left, right) == 0
    )
    return (
        is_first_shared_cell
        & similarity.is_enough(max_overlap, sizes[left], sizes[right])
    )[left_groups][:, right_groups]


def _compute_intersection_sizes(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each `left` row with each `right` row, using products of binary matrices."""
    rows, inverse = np.unique(np.append(left, right), return_inverse=True)
    left, right = inverse[: len(left)], inverse[len(left) :]
    values, bounds = from_list_array(sets.take(rows))
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    row_ids = offsets_to_row_indices(bounds)[order[is_shared]]
    column_ids = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start, end in pairwise(
        [
            *np.flatnonzero(run_start_mask(column_ids // _MATRIX_COLUMNS)),
            len(column_ids),
        ]
    ):
        matrix = np.zeros(
            (len(rows), column_ids[end - 1] - column_ids[start] + 1), np.float32
        )
        matrix[row_ids[start:end], column_ids[start:end] - column_ids[start]] = 1
        overlaps += (matrix[left] @ matrix[right].T).astype(np.int64)
    return np.where(np.equal.outer(left, right), np.diff(bounds)[right], overlaps)
