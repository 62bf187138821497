"""Euclidean k-nearest-neighbour search over a two-level Voronoi partitioning.

Each point is assigned to the district (coarse partition) of its nearest upper pivot, and within that district to the
cell (fine partition) of its nearest lower pivot. Pivots are sampled uniformly from the points, so dense areas get
more cells and cell size is independent of the number of points. Each query first searches its own cell, which gives
an upper bound on the distance to its neighbours. It then probes only the districts and cells whose boundary lies
within that radius.

The fan-out of each level is about the square root of the number of cells, and only the upper pivots are broadcast:
about a thousand for a billion points.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from hearthline.operators.joins import skew_join
from hearthline.operators.selection import keep_first, top_n_per_group
from hearthline.operators.tiles import (
    TILE_ROWS,
    Kernel,
    top_k_indices,
    compare_between,
    iter_chunk_slices,
)
from hearthline.session import materialize

_DISTRICT_POINT_SCHEMA = "id bigint, point array<double>, place int, district bigint"
_CELL_POINT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "point": pa.list_(pa.float64()),
        "place": pa.int32(),
        "cell": pa.int64(),
    }
)
_DISTRICT_PROBE_SCHEMA = (
    "id bigint, point array<double>, cell bigint, radius double, district bigint"
)
_CELL_PROBE_SCHEMA = pa.schema(
    {"id": pa.int64(), "point": pa.list_(pa.float64()), "cell": pa.int64()}
)
_CANDIDATE_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbor_id": pa.int64(), "distance": pa.float64()}
)


def find_nearest_neighbors(
    rows: DataFrame,
    id_column: str,
    vector_column: str,
    count: int,
    reach: float = 1.0,
    cell_rows: int = 1024,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's `count` nearest other rows, with their rank (`place`), `neighbor_id` and exact `distance`.

    The search is exact when `reach` is 1. A smaller value prunes cells whose boundary lies beyond that fraction of
    the search radius; the last neighbour found is then at most 1/`reach` times as far away as the true one.
    """
    points = materialize(
        rows.select(
            col(id_column).cast("bigint").alias("id"), col(vector_column).alias("point")
        )
    )
    # Add one for the self-match. Duplicate points share a single query, and only their lowest ids can rank in the top k.
    k = count + 1
    eligible_points = top_n_per_group(points, ["point"], ["id"], k)
    distinct_points = eligible_points.filter(col("place") == 1)
    num_points = distinct_points.count()
    num_cells = math.ceil(num_points / cell_rows)
    num_districts = math.isqrt(num_cells)
    # Sample by hash for determinism. The pre-filter avoids collecting points with no realistic chance of being sampled.
    sample = (
        distinct_points.filter(_hash_uniform(0) * num_points < 2 * num_districts + 100)
        .orderBy(_hash_uniform(0))
        .limit(num_districts)
        .collect()
    )
    upper_pivots = rows.sparkSession.sparkContext.broadcast(
        np.array([row.point for row in sample])
    )
    district_points = materialize(
        eligible_points.mapInArrow(
            partial(_assign_district, upper_pivots), _DISTRICT_POINT_SCHEMA
        )
    )
    # Always include each district's lowest id as a pivot, so that every district has at least one cell.
    pivot_pool = district_points.filter(col("place") == 1)
    lower_pivots = pivot_pool.filter(
        _hash_uniform(1) * num_points < num_cells - num_districts
    ).union(keep_first(pivot_pool, ["district"], ["id"]))
    lower_pivots = materialize(
        lower_pivots.select("district", "id", "point").distinct()
    )

    def compare_to_pivots(
        visitors: DataFrame, kernel: Kernel, schema: pa.Schema
    ) -> DataFrame:
        return compare_between(
            visitors,
            lower_pivots,
            "district",
            "id",
            kernel,
            schema,
            tile_rows,
            split_members=False,
        )

    cell_points = materialize(
        compare_to_pivots(district_points, _assign_cell, _CELL_POINT_SCHEMA)
    )
    members = cell_points.drop("place")
    queries = cell_points.filter(col("place") == 1).drop("place")

    def search_cells(probes: DataFrame) -> DataFrame:
        return compare_between(
            probes,
            members,
            "cell",
            "id",
            partial(_find_nearest_members, k),
            _CANDIDATE_SCHEMA,
            tile_rows,
        )

    def select_nearest(candidates: DataFrame, limit: int) -> DataFrame:
        return top_n_per_group(candidates, ["id"], ["distance", "neighbor_id"], limit)

    local_neighbors = materialize(select_nearest(search_cells(queries), k))
    radii = local_neighbors.filter(col("place") == k).select(
        "id", (reach * col("distance")).alias("radius")
    )
    district_probes = queries.join(radii, "id", "left").mapInArrow(
        partial(_find_probe_districts, upper_pivots, k), _DISTRICT_PROBE_SCHEMA
    )
    cell_probes = compare_to_pivots(
        materialize(district_probes), partial(_find_probe_cells, k), _CELL_PROBE_SCHEMA
    )
    neighbors = select_nearest(
        local_neighbors.drop("place").unionByName(
            search_cells(materialize(cell_probes))
        ),
        k,
    )

    neighbors_by_point = neighbors.join(queries, "id").select(
        "point", "neighbor_id", "distance"
    )
    neighbor_pairs = skew_join(points, neighbors_by_point, ["point"]).filter(
        col("id") != col("neighbor_id")
    )
    return select_nearest(neighbor_pairs, count).select(
        col("id").alias(id_column), "place", "neighbor_id", "distance"
    )


def _hash_uniform(seed: int) -> Column:
    """Return a pseudo-random number between 0 and 1, determined only by the point's id and `seed`."""
    return xxhash64(lit(seed), "id") / 2.0**64 + 0.5


def _to_point_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["point"]).to_numpy().reshape(len(rows), -1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, shifting the origin to limit cancellation error."""
    left, right = left - right[0], right - right[0]
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def _find_nearest_pivots(
    rows: pa.Table | pa.RecordBatch, pivots: np.ndarray
) -> np.ndarray:
    nearest = [
        _squared_distances(_to_point_matrix(rows[chunk]), pivots).argmin(axis=1)
        for chunk in iter_chunk_slices(len(rows))
    ]
    return np.concatenate(nearest)


def _find_pivots_in_radius(
    rows: pa.Table | pa.RecordBatch, pivots: np.ndarray, wanted: int
) -> np.ndarray:
    """Return the row and pivot indices of each pair where the pivot's partition may lie within the row's `radius`."""
    pairs = []
    for chunk in iter_chunk_slices(len(rows)):
        sq_distances = _squared_distances(_to_point_matrix(rows[chunk]), pivots)
        radius = rows["radius"][chunk].fill_null(np.inf).to_numpy()
        if len(pivots) >= wanted:
            # Pivots are data points too, so they bound the radius of a point whose own cell is nearly empty.
            radius = np.minimum(
                radius,
                np.sqrt(np.partition(sq_distances, wanted - 1, axis=1)[:, wanted - 1]),
            )
        # A pivot's partition lies beyond the hyperplane that bisects it and the point's nearest pivot.
        pivot_spacing = np.sqrt(
            _squared_distances(pivots[sq_distances.argmin(axis=1)], pivots)
        )
        sq_excess = sq_distances - sq_distances.min(axis=1, keepdims=True)
        boundary_distance = np.divide(
            sq_excess,
            2 * pivot_spacing,
            out=np.zeros_like(sq_excess),
            where=pivot_spacing > 0,
        )
        pairs.append(
            np.argwhere(boundary_distance <= radius[:, None]) + [chunk.start, 0]
        )
    return np.concatenate(pairs).T


def _assign_district(
    upper: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield batch.append_column(
            "district", pa.array(_find_nearest_pivots(batch, upper.value))
        )


def _assign_cell(rows: pa.Table, lower: pa.Table) -> pa.Table:
    """Add each point's `cell`: the id of the nearest pivot in its district."""
    if not len(rows):
        return _CELL_POINT_SCHEMA.empty_table()
    lower = lower.sort_by("id")
    cells = lower["id"].take(_find_nearest_pivots(rows, _to_point_matrix(lower)))
    return pa.table(
        [rows["id"], rows["point"], rows["place"], cells], schema=_CELL_POINT_SCHEMA
    )


def _find_probe_districts(
    upper: Broadcast, wanted: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query point and district to probe, including the point's own district."""
    for batch in filter(len, batches):
        query_indices, districts = _find_pivots_in_radius(batch, upper.value, wanted)
        yield batch.take(query_indices).append_column("district", pa.array(districts))


def _find_probe_cells(wanted: int, trips: pa.Table, lower: pa.Table) -> pa.Table:
    """Return one row per query point and cell to probe within a district, excluding the point's own cell."""
    if not len(trips) or not len(lower):
        return _CELL_PROBE_SCHEMA.empty_table()
    lower = lower.sort_by("id")
    query_indices, pivot_indices = _find_pivots_in_radius(
        trips, _to_point_matrix(lower), wanted
    )
    trips = trips.take(query_indices)
    cells = lower["id"].take(pivot_indices)
    return pa.table(
        [trips["id"], trips["point"], cells], schema=_CELL_PROBE_SCHEMA
    ).filter(pc.not_equal(cells, trips["cell"]))


def _find_nearest_members(
    wanted: int, visitors: pa.Table, members: pa.Table
) -> pa.Table:
    """Return the nearest cell members for each query point in `visitors`, with distances recomputed at full precision."""
    results = [_CANDIDATE_SCHEMA.empty_table()]
    if len(members):
        members = members.sort_by("id")
        member_points = _to_point_matrix(members)
        for chunk in iter_chunk_slices(len(visitors)):
            query_points = _to_point_matrix(visitors[chunk])
            query_indices, member_indices = top_k_indices(
                -_squared_distances(query_points, member_points), wanted
            )
            distance = np.linalg.norm(
                query_points[query_indices] - member_points[member_indices], axis=1
            )
            ids = visitors["id"][chunk].take(query_indices), members["id"].take(
                member_indices
            )
            results.append(pa.table([*ids, distance], schema=_CANDIDATE_SCHEMA))
    return pa.concat_tables(results)
