"""Test generic operators against brute force, using small sizes to force many tiles, cells and partitions."""

import itertools
import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from hearthline.operators import ranking, selection, timeseries
from hearthline.operators.components import find_component_roots, union_components
from hearthline.operators.joins import skew_join, without_keys
from hearthline.operators.neighbors import find_nearest_neighbors
from hearthline.session import create_small_table
from tests.support import assert_same_rows, get_executed_plan, to_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_stack_unions_columns_by_name(spark):
    first_df = create_small_table(spark, [(1, "a")], {"n": "int", "s": "string"})
    second_df = create_small_table(spark, [("a",), ("a",)], {"s": "string"})
    assert_same_rows(
        selection.stack([first_df, second_df]), [(1, "a"), (None, "a"), (None, "a")]
    )


def test_deduplication_sorts_nulls_lowest_and_breaks_ties_by_remaining_columns(spark):
    rows = [("x", 1, None), ("y", 1, 5), ("z", 1, 5), ("w", None, None)]
    df = create_small_table(
        spark, rows, {"other": "string", "key": "int", "order": "int"}
    )
    assert_same_rows(selection.keep_last(df, ["key"], ["order"]), [rows[2], rows[3]])
    assert_same_rows(selection.keep_first(df, ["key"], ["order"]), [rows[0], rows[3]])


def test_anti_join_is_null_safe(spark):
    df = create_small_table(
        spark, [(1, None), (1, 2), (None, None)], {"a": "int", "b": "int"}
    )
    assert_same_rows(without_keys(df, df.filter("b IS NULL"), ["a", "b"]), [(1, 2)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS v"
    )
    lookup = spark.range(60_000).groupBy(col("id").cast("int").alias("key")).count()
    joined = skew_join(facts, lookup, ["key"], how)
    result = joined.groupBy("key").agg(
        count("*").alias("n"), F.max(struct(joined.columns))
    )
    assert sum(row.n for row in result.collect()) == 60_000
    assert "skew=true" in get_executed_plan(result)


def test_percentiles_are_exact_across_partitions_and_ties(spark, settings):
    settings(NO_COALESCE_CONF)
    rng = random.Random(2)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "hot": [rng.choice([7.0, rng.uniform(0, 9)]) for _ in range(999)],
    }
    rows = [
        (group, value, n % 4)
        for group, values in groups.items()
        for n, value in enumerate([None, *values])
    ]
    df = create_small_table(
        spark, rows, {"group": "string", "value": "double", "weight": "int"}
    )
    quantiles = (0.0, 0.1, 0.5, 0.95, 1.0)
    result = (
        ranking.cumulative_distribution(df, ["group"], "value", ["weight"])
        .groupBy("group")
        .agg(
            *[ranking.percentile("value", q) for q in quantiles],
            ranking.weighted_median("value", "weight"),
        )
    )
    expected = []
    for group, values in groups.items():
        repeated = sorted(
            value for n, value in enumerate(values, 1) for _ in range(n % 4)
        )
        expected.append(
            (
                group,
                *np.quantile(values, quantiles).tolist(),
                repeated[(len(repeated) - 1) // 2],
            )
        )
    assert_same_rows(result, expected)


def test_running_totals_are_global_without_partition_keys(spark, settings):
    settings(NO_COALESCE_CONF)
    df = spark.range(500).selectExpr("-id AS position", "1 AS n")
    totals = ranking.add_running_totals(df, [], "position", ["n"]).select(
        "position", "n_through", "n_total"
    )
    assert_same_rows(totals, [(-n, 500 - n, 500) for n in range(500)])


def test_gaps_are_interpolated_or_forward_filled(spark):
    schema = {"k": "int", "t": "int", "x": "double", "s": "string"}
    points = create_small_table(spark, [(1, 3, 1.0, "a"), (1, 6, 4.0, "b")], schema)
    expected = [
        (1, 3, 1.0, "a", 0, 2),
        (1, 4, 2.0, "a", 1, 2),
        (1, 5, 3.0, "a", 2, 2),
        (1, 6, 4.0, "b", 0, 0),
    ]
    assert_same_rows(timeseries.fill_periods(points, ["k"], "t", ["x"]), expected)


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(300), 300)
    hub_edges = [(999, spoke) for spoke in range(500, 600)]
    edges = [*itertools.pairwise(chain), *hub_edges, (700, 700), (801, 800), (800, 801)]
    expected = {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(501, 600), 999], 500),
        801: 800,
    }
    assert_same_rows(
        find_component_roots(
            create_small_table(spark, edges, {"a": "int", "b": "int"})
        ),
        list(expected.items()),
    )
    assert union_components(np.arange(1000), *np.array(edges).T).tolist() == [
        expected.get(node, node) for node in range(1000)
    ]


@pytest.mark.parametrize(("size", "cell_rows"), [(1, 10), (3, 1), (300, 2), (300, 40)])
def test_full_search_radius_returns_exact_neighbors(spark, size, cell_rows):
    points = np.random.default_rng(4).normal(size=(size, 4))
    points[1::3] = 0.5
    points[-1] *= 1000
    df = create_small_table(
        spark, enumerate(points.tolist()), {"key": "bigint", "vector": "array<double>"}
    )
    expected = []
    for key, point in enumerate(points):
        candidates = sorted(
            (float(np.linalg.norm(point - other)), n)
            for n, other in enumerate(points)
            if n != key
        )
        expected += [
            (key, rank, n, distance)
            for rank, (distance, n) in enumerate(candidates[:5], 1)
        ]
    result = find_nearest_neighbors(
        df, "key", "vector", 5, cell_rows=cell_rows, tile_rows=16
    )
    assert_same_rows(result, expected)


def test_half_search_radius_has_high_recall_on_random_points(spark):
    points = np.random.default_rng(5).normal(size=(3000, 10))
    df = create_small_table(
        spark, enumerate(points.tolist()), {"key": "bigint", "vector": "array<double>"}
    )
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5] for point in points
    ]
    result = to_tuples(
        find_nearest_neighbors(df, "key", "vector", 5, reach=0.5, cell_rows=30)
    )
    assert len(result) == 15_000
    assert (
        np.mean(
            [distance <= kth_distances[key] + 1e-12 for key, _, _, distance in result]
        )
        > 0.97
    )
    assert all(distance <= 2 * kth_distances[key] for key, _, _, distance in result)


def test_broadcast_size_scales_with_sqrt_of_cell_count(spark):
    points = np.random.default_rng(7).normal(size=(4000, 3))
    df = create_small_table(
        spark, enumerate(points.tolist()), {"key": "bigint", "vector": "array<double>"}
    )
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        result = to_tuples(
            find_nearest_neighbors(df, "key", "vector", 5, reach=0.5, cell_rows=10)
        )
    assert [len(call.args[0]) for call in broadcast_spy.call_args_list] == [20]
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5] for point in points
    ]
    assert (
        len(result) == 20_000
        and np.mean(
            [distance <= kth_distances[key] + 1e-12 for key, _, _, distance in result]
        )
        > 0.9
    )


def test_small_search_radius_still_returns_k_neighbors(spark):
    points = np.random.default_rng(6).normal(size=(300, 3))
    df = create_small_table(
        spark, enumerate(points.tolist()), {"key": "bigint", "vector": "array<double>"}
    )
    assert (
        find_nearest_neighbors(df, "key", "vector", 5, reach=0.1, cell_rows=3).count()
        == 1500
    )
