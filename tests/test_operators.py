"""Test operators with inputs that trigger their large-scale code paths: many blocks, many partitions and dense cells."""

import math
import random
import statistics
from collections import defaultdict
from itertools import accumulate, combinations, groupby, product

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.brute_force import shapes
from tests.brute_force.common import group_by
from tests.support import get_executed_plan, collect_sorted_tuples
from tractwise.functions.plane import polygons_intersect
from tractwise.operators import graph
from tractwise.operators.chains import follow_chains
from tractwise.operators.graph import connected_components, shortest_depths
from tractwise.operators.harmonic import impute_from_neighbors
from tractwise.operators.hulls import convex_hulls
from tractwise.operators.lookups import KeySet, skew_aware_join
from tractwise.operators.ordered import OrderedGroups, exact_medians, with_offsets
from tractwise.operators.proximity import (
    cluster_by_distance,
    join_nearest,
    join_within_distance,
)
from tractwise.operators.ranking import latest_per_key, top_per_group
from tractwise.operators.spatial_join import box_join
from tractwise.sources.inputs import create_literal_df
from tractwise.storage.folders import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rng():
    return random.Random(0)


@pytest.fixture
def frame(spark):
    return lambda rows, schema: create_literal_df(
        spark, list(rows), schema
    ).repartition(3)


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(map(frozenset, components.values()))


def group_by_component(pairs):
    return {
        frozenset(member for member, _ in group)
        for group in group_by(pairs, lambda pair: pair[1]).values()
    }


def random_points(rng, count, lon, lat, spread_deg):
    return [
        (
            math.remainder(lon + rng.uniform(-spread_deg, spread_deg), 360),
            lat + rng.uniform(-spread_deg, spread_deg),
        )
        for _ in range(count)
    ]


def test_offsets_accumulate_across_partitions(frame, rng):
    sizes = [rng.choice([None, 0, 1, 2**33]) for _ in range(200)]
    offsets_df = with_offsets(
        frame(enumerate(sizes), "id int, size bigint"), ["id"], col("size"), "offset"
    )
    assert [offset for *_, offset in collect_sorted_tuples(offsets_df)] == list(
        accumulate((size or 0 for size in sizes[:-1]), initial=0)
    )


def test_run_numbers_and_running_totals_span_partitions_of_skewed_group(frame, rng):
    values = {
        "hot": [rng.choice("ab") for _ in range(60)] + [None] * 90 + ["a"] * 50,
        "one": [None],
        "few": list("aab"),
    }
    df = frame(
        ((key, pos, value) for key in values for pos, value in enumerate(values[key])),
        "key string, at int, value string",
    )
    groups = OrderedGroups.of(df, ["key"], ["at"]).with_run_numbers(
        col("value"), col("value"), "run"
    )
    result_df = groups.with_running_total(col("at"), "total").rows.select(
        "key", "at", "run", "total"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (key, pos, run_no, sum(range(pos)))
        for key in values
        for run_no, (_, members) in enumerate(
            groupby(enumerate(values[key]), lambda pair: pair[1]), 1
        )
        for pos, _ in members
    )


def test_medians_are_exact(frame, rng):
    values = {
        size: [rng.randrange(size) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 300, 301)
    }
    df = frame(
        ((key, value) for key in values for value in values[key]),
        "key int, value double",
    )
    assert collect_sorted_tuples(exact_medians(df, ["key"], "value", "median")) == [
        (key, statistics.median(values[key])) for key in values
    ]


def test_ranking_uses_partial_window_group_limit_or_salting(spark, configure):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert ", Partial" in get_executed_plan(latest_per_key(df, ["key"], ["id"]))
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "1"})
    salted_df = top_per_group(df, ["key"], [desc("id")], 2)
    assert "xxhash64" in get_executed_plan(salted_df) and collect_sorted_tuples(
        salted_df
    ) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]


def test_skewed_partition_is_split_when_joining_to_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 20_000, 1, 8).selectExpr("id", "if(id % 20 = 0, id, -1) AS key")
    joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"]).where(
        "id < 2 OR count > 20000"
    )
    assert sorted(joined_df.collect()) == [(0, 0, 1), (1, -1, 19_000)]
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("max_listed", [2, 3])
def test_key_set_excludes_same_rows_whether_collected_or_materialized(
    spark, max_listed
):
    assert collect_sorted_tuples(
        KeySet(spark.range(1, 4), max_listed).exclude(spark.range(5))
    ) == [(0,), (4,)]


def test_chains_are_traversed_across_nested_blocks(frame, rng):
    next_positions = {
        (chain, pos): pos + rng.choice([1, 2, 3, 19])
        for chain in "ab"
        for pos in range(300)
        if (chain, pos) < ("b", 77)
    }
    starts = [("a", 0, 0), ("b", 5, 2), ("c", 9, 0)]
    expected = []
    for chain, position, step_no in starts:
        while position is not None:
            expected.append((chain, position, step_no))
            position = next_positions.get((chain, position))
            step_no = step_no + 1
    visited_df = follow_chains(
        frame(starts, "chain string, position bigint, step_no bigint"),
        frame(
            ((*key, target) for key, target in next_positions.items()),
            "chain string, position bigint, next bigint",
        ),
        span=8,
        fan_out=8,
    )
    assert collect_sorted_tuples(visited_df) == expected


def test_connected_components_span_blocks(frame, rng):
    edges = [(n, n + 1) for n in range(300)] + [(500, n) for n in range(501, 700)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    components_df = connected_components(
        frame(edges, "source bigint, target bigint"), block_links=25
    )
    assert group_by_component(
        collect_sorted_tuples(components_df)
    ) == expected_components({node for edge in edges for node in edge}, edges)


def test_shortest_depths_match_bfs_across_blocks(frame, rng):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(rng.randrange(70), rng.randrange(70)) for _ in range(8)]
        + [(90, 0)]
    )
    depths, queue = {0: 0, 80: 0}, [0, 80]
    for node in queue:
        unvisited = {
            target for source, target in edges if source == node
        } - depths.keys()
        depths |= dict.fromkeys(unvisited, depths[node] + 1)
        queue += unvisited
    result_df = shortest_depths(
        frame([(0,), (80,)], "node int"),
        frame(edges, "source int, target int"),
        block_links=20,
    )
    assert dict(collect_sorted_tuples(result_df)) == depths


def test_shortest_depths_query_plan_does_not_grow_across_iterations(frame, monkeypatch):
    scan_counts = []

    def count_scans_and_materialize(df):
        scan_counts.append(get_executed_plan(df).count("Scan"))
        return materialize(df)

    monkeypatch.setattr(graph, "materialize", count_scans_and_materialize)
    edges_df = frame([(n, n + 1) for n in range(4)], "source int, target int")
    assert collect_sorted_tuples(
        shortest_depths(frame([(0,)], "node int"), edges_df, block_links=1)
    ) == [(n, n) for n in range(5)]
    assert len(scan_counts) == 4 and len(set(scan_counts[1:])) == 1


def test_distributed_imputation_fills_gap_too_large_for_one_task(frame, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    edges = [(n, n + 1) for n in range(11)] + [(1, 3), (0, 20), (20, 21), (30, 31)]
    known_values = {0: 70.0, 11: 81.0}
    neighbors = defaultdict(list)
    for a, b in edges:
        neighbors[a].append(b)
        neighbors[b].append(a)
    imputed_df = impute_from_neighbors(
        frame(edges, "source int, target int"),
        frame(known_values.items(), "node int, value double"),
        5,
    )
    estimates = dict(collect_sorted_tuples(imputed_df.select("node", "estimate")))
    assert (estimates.pop(30), estimates.pop(31)) == (None, None) and len(
        estimates
    ) == 12
    for node, estimate in estimates.items():
        assert estimate == pytest.approx(
            np.mean(
                [(known_values | estimates)[neighbor] for neighbor in neighbors[node]]
            ),
            abs=1e-8,
        )


def test_merged_partial_hulls_match_full_convex_hull(frame, rng):
    points = list(
        {(float(rng.randrange(30)), float(rng.randrange(30))) for _ in range(400)}
    )
    ((_, n_points, hull),) = collect_sorted_tuples(
        convex_hulls(
            frame(((1, *p) for p in points), "key int, x double, y double"), ["key"]
        )
    )
    assert (n_points, [(vertex["x"], vertex["y"]) for vertex in hull]) == (
        len(points),
        shapes.hull(points),
    )


def test_box_join_returns_each_intersecting_pair_once_for_mixed_box_sizes(frame, rng):
    def make_random_box():
        (x, y), (width, height) = (
            (rng.randrange(-32, 32) / 16 for _ in "xy"),
            rng.choices([0, 2**-9, 2**-4, 1, 40], k=2),
        )
        return x, y, x + width, y + height

    left, right = ([make_random_box() for _ in range(120)] for _ in "lr")
    schema = (
        "id int, box struct<west: double, south: double, east: double, north: double>"
    )
    pairs_df = box_join(
        frame(enumerate(left), schema), frame(enumerate(right), schema)
    ).selectExpr("a.id AS a", "b.id AS b")
    expected = [
        (a, b)
        for a, b in product(range(120), repeat=2)
        if shapes.boxes_intersect(left[a], right[b])
    ]
    assert collect_sorted_tuples(pairs_df) == expected


def test_box_join_does_not_broadcast_exploded_boxes(frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    schema = (
        "id int, box struct<west: double, south: double, east: double, north: double>"
    )
    boxes_df = frame([(1, (0.0, 0.0, 3.5, 3.5))], schema)
    pairs_df = box_join(boxes_df, boxes_df).selectExpr("a.id AS a", "b.id AS b")
    assert "BroadcastExchange" not in get_executed_plan(pairs_df)
    assert collect_sorted_tuples(pairs_df) == [(1, 1)]


def test_distance_join_handles_antimeridian_equator_and_pole(frame, rng):
    points = random_points(rng, 40, 180, 0, 0.002) + random_points(
        rng, 40, 0, -60, 0.002
    )
    points += [(rng.uniform(-180, 180), 90 - rng.uniform(0, 0.002)) for _ in range(40)]
    queries_df = frame([*points, (None, None), (0, 91)], "lon double, lat double")
    sites_df = frame(points, "site_lon double, site_lat double")
    pairs_df = join_within_distance(queries_df, sites_df, 100).drop("distance_m")
    assert collect_sorted_tuples(pairs_df) == sorted(
        (*a, *b)
        for a, b in product(points, repeat=2)
        if shapes.great_circle_distance_m(a, b) <= 100
    )


def test_nearest_neighbor_join_is_exact_in_dense_cells(frame, rng):
    sites = (
        random_points(rng, 200, 10, 50, 1e-4)
        + random_points(rng, 20, 10, 50, 0.003)
        + [(10.0, 50.0)] * 100
    )
    queries = (
        random_points(rng, 60, 10, 50, 1e-4)
        + random_points(rng, 60, 10, 50, 0.003)
        + [(10.0, 50.0)] * 2
    )
    result_df = join_nearest(
        frame(queries, "lon double, lat double"),
        frame(
            ((site_id, *site) for site_id, site in enumerate(sites)),
            "site int, site_lon double, site_lat double",
        ),
        radius_m=100,
        tie_break="site",
        crowded=12,
    )
    nearest_sites = (
        min(
            (shapes.great_circle_distance_m(query, site), site_id)
            for site_id, site in enumerate(sites)
        )
        for query in sorted(queries)
    )
    assert [
        row[2] for row in collect_sorted_tuples(result_df.select("lon", "lat", "site"))
    ] == [
        site_id if distance_m <= 100 else None for distance_m, site_id in nearest_sites
    ]


def test_dense_clusters_merge_only_if_nearest_points_are_within_radius(frame, rng):
    dense_clusters = [
        random_points(rng, 80, 10, lat, 2e-5) for lat in (50, 50.00048, 50.00098)
    ]
    points = [point for cluster in dense_clusters for point in cluster] + random_points(
        rng, 60, 180, 0, 0.002
    )
    points_df = frame(
        ((point_id, *point) for point_id, point in enumerate(points)),
        "id int, lon double, lat double",
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if shapes.great_circle_distance_m(points[a], points[b]) <= 50
    ]
    actual = group_by_component(
        collect_sorted_tuples(
            cluster_by_distance(points_df, 50, crowded=40).select("id", "group")
        )
    )
    assert (
        actual == expected_components(range(len(points)), edges)
        and frozenset(range(160)) in actual
    )
