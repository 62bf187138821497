"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. A node's neighbours
are only ever aggregated to their minimum, so the edges of a high-degree node are never collected in one task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from hearthline.operators.joins import skew_join
from hearthline.session import materialize


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Given an edge list of two id columns, return each `node` with the smallest id in its component as `root`.

    Root nodes have no row of their own.
    """
    id_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components of nodes `src[i]` and `dst[i]` with an in-memory union-find.

    Both `roots` and the result map each node to the lowest node index in its component. A kernel that returns
    roots instead of edges emits one row per node, however dense the graph is.
    """
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    nodes = endpoints.groupBy("id").agg(
        count("*").alias("edges"), bool_or(col("end") == "node").alias("points")
    )
    return nodes.filter(col("points") & (col("edges") > 1)).isEmpty()


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbors = _find_min_neighbors(edges).withColumnRenamed("node", "root")
    joined_df = skew_join(edges, min_neighbors, ["root"], "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = skew_join(edges, _find_min_neighbors(edges), ["node"])
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
