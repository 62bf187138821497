"""Home value co-movement between regions in the same metropolitan area.

Regions are compared by the Pearson correlation of their monthly growth, using pairwise-complete months. All the
required sums are matrix products, so each metro is processed in pairs of tiles, and each task emits only the top
peers or the cluster link for each region.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size

from hearthline.analytics.monthly import compute_monthly_growth
from hearthline.functions.numeric import EPSILON
from hearthline.operators.components import find_component_roots, union_components
from hearthline.operators.histories import collect_histories, unpack_histories
from hearthline.operators.joins import skew_join
from hearthline.operators.selection import top_n_per_group
from hearthline.operators.tiles import (
    TILE_ROWS,
    top_k_indices,
    compare_within,
    iter_chunk_slices,
)
from hearthline.session import materialize

MIN_SHARED_MONTHS = 36

# Correlations equal to this many decimals are treated as ties; further digits depend on summation order.
_TIE_DECIMALS = 12

_PEERS_SCHEMA = pa.schema(
    {
        "region_id": pa.int64(),
        "peer_id": pa.int64(),
        "shared_months": pa.int64(),
        "correlation": pa.float64(),
    }
)
_LINKS_SCHEMA = pa.schema({"region_id": pa.int64(), "linked_id": pa.int64()})


def metro_peers(
    values: DataFrame,
    region_codes: DataFrame,
    count: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each region's `count` most correlated peers in the same metro, breaking ties by lowest id."""
    histories_df = _build_metro_histories(values, region_codes)
    candidates_df = compare_within(
        histories_df,
        "metro_id",
        "region_id",
        partial(_find_top_peers, count),
        _PEERS_SCHEMA,
        tile_rows,
    )
    # Two regions that share more than one metro produce duplicate pairs.
    candidates_df = candidates_df.dropDuplicates(["region_id", "peer_id"])
    peers_df = top_n_per_group(
        candidates_df,
        ["region_id"],
        [F.round("correlation", _TIE_DECIMALS).desc(), "peer_id"],
        count,
    )
    return peers_df.select(
        "region_id", "place", "peer_id", "shared_months", "correlation"
    )


def cluster_regions(
    values: DataFrame,
    region_codes: DataFrame,
    threshold: float = 0.9,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster all regions into connected components (correlation >= `threshold`), labelled by smallest region id."""
    histories_df = _build_metro_histories(values, region_codes)
    edges_df = compare_within(
        histories_df,
        "metro_id",
        "region_id",
        partial(_find_spanning_links, threshold),
        _LINKS_SCHEMA,
        tile_rows,
    )
    roots_df = find_component_roots(edges_df).toDF("region_id", "cluster_id")
    cluster_sizes_df = roots_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    regions_df = (
        values.select("region_id").distinct().join(roots_df, "region_id", "left")
    )
    members_df = regions_df.withColumn(
        "cluster_id", coalesce("cluster_id", "region_id")
    )
    joined_df = skew_join(members_df, cluster_sizes_df, ["cluster_id"], "left")
    return joined_df.select(
        "region_id",
        "cluster_id",
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _build_metro_histories(values: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Build the growth history of each region that has a metro and at least `MIN_SHARED_MONTHS` months of growth."""
    histories_df = collect_histories(
        compute_monthly_growth(values), "region_id", "month", "growth"
    )
    metros_df = (
        region_codes.filter(col("metro_id").isNotNull())
        .select("region_id", "metro_id")
        .distinct()
    )
    return materialize(
        histories_df.filter(size("periods") >= MIN_SHARED_MONTHS).join(
            metros_df, "region_id"
        )
    )


def _build_growth_matrix(
    regions: pa.Table, months: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-filled region-by-month growth matrix and a mask that is 1 where growth is observed."""
    row_indices, periods, growth = unpack_histories(regions)
    cell_indices = (row_indices, np.searchsorted(months, periods))
    matrix, mask = np.zeros((2, len(regions), len(months)))
    matrix[cell_indices], mask[cell_indices] = growth, 1
    return matrix, mask


def _iter_correlation_blocks(
    regions: pa.Table, others: pa.Table
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk of `regions` with its shared month counts and correlations with `others` (-inf if undefined)."""
    if not len(regions) or not len(others):
        return
    months = np.union1d(unpack_histories(regions)[1], unpack_histories(others)[1])
    all_x, all_x_mask = _build_growth_matrix(regions, months)
    y, y_mask = (matrix.T for matrix in _build_growth_matrix(others, months))
    y_squared = y * y
    region_ids = regions["region_id"].to_numpy()
    other_ids = others["region_id"].to_numpy()
    for chunk in iter_chunk_slices(len(regions)):
        x, x_mask = all_x[chunk], all_x_mask[chunk]
        shared_months = x_mask @ y_mask
        sum_x = x @ y_mask
        sum_y = x_mask @ y
        n_sum_xx = shared_months * ((x * x) @ y_mask)
        n_sum_yy = shared_months * (x_mask @ y_squared)
        scaled_var_x = n_sum_xx - sum_x**2
        scaled_var_y = n_sum_yy - sum_y**2
        is_defined = (
            (shared_months >= MIN_SHARED_MONTHS)
            & (scaled_var_x > EPSILON * n_sum_xx)
            & (scaled_var_y > EPSILON * n_sum_yy)
        )
        is_defined &= region_ids[chunk, None] != other_ids
        denominator = np.sqrt(np.where(is_defined, scaled_var_x * scaled_var_y, 1))
        yield chunk, shared_months, np.where(
            is_defined,
            np.clip((shared_months * (x @ y) - sum_x * sum_y) / denominator, -1, 1),
            -np.inf,
        )


def _find_top_peers(count: int, regions: pa.Table, others: pa.Table) -> pa.Table:
    """Find each region's top `count` peers in the other tile, reusing one correlation matrix for both directions."""
    regions = regions.sort_by("region_id")
    others = others.sort_by("region_id")
    region_ids = regions["region_id"]
    other_ids = others["region_id"]
    candidate_tables = [_PEERS_SCHEMA.empty_table()]
    for chunk, shared_months, correlation in _iter_correlation_blocks(regions, others):
        candidate_tables.append(
            _select_top_peers_per_row(
                count, region_ids[chunk], other_ids, shared_months, correlation
            )
        )
        if region_ids != other_ids:
            candidate_tables.append(
                _select_top_peers_per_row(
                    count, other_ids, region_ids[chunk], shared_months.T, correlation.T
                )
            )
    # Every chunk emits candidates for all of `others`, so reduce them to the overall top `count` per region.
    candidates = pa.concat_tables(candidate_tables)
    region_id, peer_id, _, correlation = (
        column.to_numpy() for column in candidates.columns
    )
    order = np.lexsort([peer_id, -correlation.round(_TIE_DECIMALS), region_id])
    ranks = np.arange(len(order)) - np.searchsorted(region_id[order], region_id[order])
    return candidates.take(order[ranks < count])


def _select_top_peers_per_row(
    count: int,
    row_ids: pa.ChunkedArray,
    column_ids: pa.ChunkedArray,
    shared_months: np.ndarray,
    correlation: np.ndarray,
) -> pa.Table:
    top_indices = rows, columns = top_k_indices(
        np.ascontiguousarray(correlation).round(_TIE_DECIMALS), count
    )
    pair_stats = shared_months[top_indices].astype(np.int64), correlation[top_indices]
    return pa.table(
        [row_ids.take(rows), column_ids.take(columns), *pair_stats],
        schema=_PEERS_SCHEMA,
    )


def _find_spanning_links(
    threshold: float, regions: pa.Table, others: pa.Table
) -> pa.Table:
    """Return one edge per region, pointing to the lowest id in its connected component within these two tiles."""
    ids, nodes = np.unique(
        np.concatenate([regions["region_id"], others["region_id"]]), return_inverse=True
    )
    region_nodes, other_nodes = np.split(nodes, [len(regions)])
    roots = np.arange(len(ids))
    for chunk, _, correlation in _iter_correlation_blocks(regions, others):
        rows, columns = np.nonzero(correlation >= threshold)
        roots = union_components(roots, region_nodes[chunk][rows], other_nodes[columns])
    return pa.table([ids, ids[roots]], schema=_LINKS_SCHEMA)
