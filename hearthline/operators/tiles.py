"""All-pairs comparison within groups using matrix operations, without materializing a row per pair.

Each group is hash-partitioned by ID into tiles of bounded size, and each task processes a pair of tiles. A kernel
compares them with NumPy and returns only the relevant results, such as each row's best matches. A group of any
size is thus distributed over as many tasks as it needs, and every candidate pair is evaluated.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthline.operators.joins import skew_join
from hearthline.operators.selection import stack

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

TILE_ROWS = 4096

# Kernels score this many rows at a time against a tile, which limits their matrices to a few megabytes.
_CHUNK_ROWS = 256


def compare_within(
    df: DataFrame,
    group_col: str,
    id_col: str,
    kernel: Kernel,
    schema: pa.Schema,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Apply `kernel` once to each unordered pair of tiles in a group, including each tile paired with itself."""
    counts_df = df.groupBy(group_col).agg(
        _count_tiles(count("*"), tile_rows).alias("tiles")
    )
    tiled_df = _assign_and_replicate_tiles(
        skew_join(df, counts_df, [group_col]), id_col, col("tiles"), col("tiles")
    )
    pairs_df = tiled_df.withColumns(
        {"low_tile": least("tile", "partner"), "high_tile": greatest("tile", "partner")}
    )

    def apply_kernel(table: pa.Table) -> pa.Table:
        low_tile = table.filter(pc.field("tile") == pc.field("low_tile"))
        high_tile = table.filter(pc.field("tile") == pc.field("high_tile"))
        return kernel(low_tile, high_tile)

    return pairs_df.groupBy(group_col, "low_tile", "high_tile").applyInArrow(
        apply_kernel, from_arrow_schema(schema)
    )


def compare_between(
    probes_df: DataFrame,
    members_df: DataFrame,
    group_col: str,
    id_col: str,
    kernel: Kernel,
    schema: pa.Schema,
    tile_rows: int = TILE_ROWS,
    split_members: bool = True,
) -> DataFrame:
    """Apply `kernel` to every pair of a `probes_df` tile and a `members_df` tile in the same group.

    If the kernel needs all of a group's members at once and they are known to be few, pass `split_members=False`
    to keep them in a single tile.
    """
    is_probe = col("is_probe")
    df = stack(
        [
            probes_df.withColumn("is_probe", lit(True)),
            members_df.withColumn("is_probe", lit(False)),
        ]
    )
    counts_df = df.groupBy(group_col).agg(
        _count_tiles(count_if(is_probe), tile_rows).alias("probe_tiles"),
        _count_tiles(count_if(~is_probe & split_members), tile_rows).alias(
            "member_tiles"
        ),
    )

    def by_side(probe_col: str, member_col: str) -> Column:
        return when(is_probe, col(probe_col)).otherwise(col(member_col))

    num_tiles = by_side("probe_tiles", "member_tiles")
    num_partner_tiles = by_side("member_tiles", "probe_tiles")
    tiled_df = _assign_and_replicate_tiles(
        skew_join(df, counts_df, [group_col]), id_col, num_tiles, num_partner_tiles
    )
    pairs_df = tiled_df.withColumns(
        {
            "probe_tile": by_side("tile", "partner"),
            "member_tile": by_side("partner", "tile"),
        }
    )

    def apply_kernel(table: pa.Table) -> pa.Table:
        return kernel(
            table.filter(pc.field("is_probe")), table.filter(~pc.field("is_probe"))
        )

    return pairs_df.groupBy(group_col, "probe_tile", "member_tile").applyInArrow(
        apply_kernel, from_arrow_schema(schema)
    )


def iter_chunk_slices(row_count: int) -> Iterator[slice]:
    """Return the row slices that a kernel uses to process a tile in chunks."""
    return (
        slice(start, start + _CHUNK_ROWS) for start in range(0, row_count, _CHUNK_ROWS)
    )


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's `k` highest scores, ignoring scores of negative infinity.

    Ties go to the lowest column index. `scores` is modified in place.
    """
    rows = np.arange(len(scores))
    index_pairs = []
    for _ in range(k):
        columns = scores.argmax(axis=1)
        is_candidate = scores[rows, columns] > -np.inf
        index_pairs.append(np.stack([rows[is_candidate], columns[is_candidate]]))
        scores[rows, columns] = -np.inf
    best_rows, best_columns = np.concatenate(index_pairs, axis=1)
    return best_rows, best_columns


def _count_tiles(row_count: Column, tile_rows: int) -> Column:
    return greatest(ceil(row_count / tile_rows), lit(1))


def _assign_and_replicate_tiles(
    df: DataFrame, id_col: str, num_tiles: Column, num_partner_tiles: Column
) -> DataFrame:
    """Assign each row to a `tile` and replicate it once for each `partner` tile it is compared with."""
    return df.select(
        "*",
        pmod(xxhash64(id_col), num_tiles).alias("tile"),
        explode(sequence(lit(0), num_partner_tiles - 1)).alias("partner"),
    )
