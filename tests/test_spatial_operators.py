"""Test joins and graph operators against brute force, with tile sizes and limits small enough to be exceeded."""

from __future__ import annotations

import heapq
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.functions.geo import Point, grid_cell_columns
from milepost.operators import nearest
from milepost.operators.components import label_connected_cells
from milepost.operators.grid_graph import compute_shortest_path_costs, page_rank
from milepost.operators.lookup import join_lookup, salted_join, estimate_tasks_per_key
from milepost.operators.nearest import (
    SITES_PER_PAGE,
    join_nearest_sites,
    summarise_sites_within,
)
from milepost.operators.proximity import join_within_radius
from milepost.plans.fleet.sql import TRIP_POINTS
from milepost.plans.fleet.tracks import simplify_tracks, track_simplify
from milepost.session import borrowed_defaults
from milepost.sources.tables import read_table
from tests.compare import assert_same_rows, get_query_plan, run_sql
from tests.tables import after_noon, make_df

POINT_SCHEMA = "id int, latitude double, longitude double"
SITE_SCHEMA = "site int, site_latitude double, site_longitude double"
LINK_SCHEMA = "from_y int, from_x int, to_y int, to_x int, weight double"


def km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    return (
        2
        * 6371
        * math.asin(
            min(
                math.sqrt(
                    sin_half_dlat**2
                    + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
                ),
                1,
            )
        )
    )


def generate_points(seed: int, count: int) -> list[tuple]:
    """Generate random points near both poles, the antimeridian and (0, 0), and in the service area."""
    rng = random.Random(seed)
    regions = [
        (89.9, 0, 180),
        (-89.9, 0, 180),
        (65, 180, 0.3),
        (0, 0, 0.1),
        (52, -1, 0.2),
    ]
    return [
        (
            point_id,
            latitude + rng.uniform(-0.1, 0.1),
            (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for point_id, (latitude, longitude, spread) in enumerate(
            rng.choices(regions, k=count)
        )
    ]


@pytest.mark.parametrize("radius_km", [1, 8, 3000])
def test_radius_join_returns_each_pair_exactly_once_worldwide(
    spark, as_if_huge, radius_km
):
    points = generate_points(1, 400)
    sites = generate_points(2, 150)
    centre = Point("site_latitude", "site_longitude")
    pairs_df = join_within_radius(
        make_df(spark, POINT_SCHEMA, points),
        make_df(spark, SITE_SCHEMA, sites),
        centre,
        radius_km,
    )
    expected = [
        {"id": p[0], "site": s[0]}
        for p in points
        for s in sites
        if km(p, s) <= radius_km
    ]
    assert expected and "_salt" in get_query_plan(pairs_df)
    assert_same_rows(pairs_df.select("id", "site"), expected)


def test_finds_nearest_sites_at_any_distance(spark):
    points = [*generate_points(3, 200), (200, -40.0, 100.0)]
    sites = generate_points(4, 60)
    points_df = make_df(spark, POINT_SCHEMA, points).withColumn("kind", F.col("id") % 2)
    sites_df = make_df(spark, SITE_SCHEMA, sites).withColumn("kind", F.col("site") % 2)
    expected = [
        {"id": point[0], "rank_no": rank, "site": site[0]}
        for point in points
        for rank, site in enumerate(
            sorted(sites[point[0] % 2 :: 2], key=lambda site: km(point, site))[:3], 1
        )
    ]
    assert_same_rows(
        join_nearest_sites(points_df, "id", sites_df, "site", "kind", 3).select(
            "id", "rank_no", "site"
        ),
        expected,
    )


@pytest.mark.parametrize("page_sites", [1, SITES_PER_PAGE])
def test_site_summary_within_radius_matches_brute_force(spark, page_sites):
    points = generate_points(5, 300)
    sites = generate_points(6, 200)
    sites_df = make_df(spark, SITE_SCHEMA, sites).withColumn("kind", F.col("site") % 17)
    expected = [
        {
            "id": point[0],
            "sites": len(nearby_sites),
            "kinds": sorted({site[0] % 17 for site in nearby_sites}),
            "nearest_km": min(km(point, site) for site in nearby_sites),
        }
        for point in points
        if (nearby_sites := [site for site in sites if km(point, site) <= 6])
    ]
    summary_df = summarise_sites_within(
        make_df(spark, POINT_SCHEMA, points), sites_df, "kind", 6, page_sites
    )
    assert_same_rows(summary_df.drop("latitude", "longitude"), expected)


def test_dense_sites_are_split_into_bounded_pages_and_fully_counted(spark):
    point = (1, 52.0, -1.0)
    # 200 sites share one nearby location; another 200 form a line crossing the radius boundary.
    sites = [
        (n, 52.001 if n < 200 else 52.053 + (n - 200) / 100_000, -1.0)
        for n in range(400)
    ]
    points_df = make_df(spark, POINT_SCHEMA, [point])
    sites_df = make_df(spark, SITE_SCHEMA, sites).withColumn("kind", F.lit("any"))
    pages_df = nearest._build_site_pages(
        points_df.select(*grid_cell_columns(nearest._SUMMARY_GRID)),
        sites_df,
        "kind",
        6,
        16,
    )
    assert (
        pages_df.agg(F.max(F.greatest(F.size("_rim"), F.size("_closest")))).first()[0]
        == 16
    )
    nearby_count = sum(km(point, site) <= 6 for site in sites)
    expected = [
        {"sites": nearby_count, "kinds": ["any"], "nearest_km": km(point, sites[0])}
    ]
    assert 200 < nearby_count < 400
    assert_same_rows(
        summarise_sites_within(points_df, sites_df, "kind", 6, 16).drop(
            *points_df.columns
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_large_tables_and_broadcasts_small_ones(spark, request, how):
    pairs = [(n, None if n % 50 == 0 else 7 if n % 3 else n) for n in range(600)]
    df = make_df(spark, "id int, key int", pairs)
    lookup_df = make_df(
        spark, "key int, name string", [(key, f"#{key}") for key in range(300)]
    )
    expected = [
        {"id": n, "key": key, "name": f"#{key}" if key in range(300) else None}
        for n, key in pairs
    ]
    expected = [row for row in expected if row["name"] or how == "left"]

    broadcast_df = join_lookup(df, lookup_df, ["key"], how)
    request.getfixturevalue("as_if_huge")
    salted_df = join_lookup(df, lookup_df, ["key"], how)
    assert "_salt" in get_query_plan(salted_df) and "_salt" not in get_query_plan(
        broadcast_df
    )
    assert_same_rows(broadcast_df, expected)
    assert_same_rows(salted_df, expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    df = make_df(
        spark,
        "id int, ts timestamp",
        [(n, after_noon(n if n % 3 else 0)) for n in range(3000)],
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with borrowed_defaults(spark, shuffle_join_conf):
        joined_df = salted_join(
            df, df.groupBy("ts").count(), estimate_tasks_per_key(df, ["ts"])
        )
        per_partition = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("count") == 1000))
            .collect()
        )
    hot_key_counts = [count for _, count in per_partition]
    assert sum(hot_key_counts) == 1000 and max(hot_key_counts) < 500


def flood_fill(cells: set[tuple]) -> dict[tuple, tuple]:
    labels = {}
    for root in sorted(cells):
        stack = [root]
        while stack:
            cell = stack.pop()
            if cell in cells and cell not in labels:
                labels[cell] = root
                stack += itertools.product(
                    *((coord - 1, coord, coord + 1) for coord in cell)
                )
    return labels


def test_connected_components_match_flood_fill_across_tiles(spark):
    rng = random.Random(7)
    winding_path = {
        (y, x)
        for y in range(-20, 20)
        for x in range(-20, 20)
        if y % 2 == 0 or x == (19 if y % 4 == 1 else -20)
    }
    cells = winding_path | {
        (rng.randrange(25, 55), rng.randrange(-15, 15)) for _ in range(400)
    }
    components_df = label_connected_cells(
        make_df(spark, "y int, x int", list(cells)), ["y", "x"], tile_side=4
    )
    expected = [
        {"y": y, "x": x, "group": dict(zip("yx", root))}
        for (y, x), root in flood_fill(cells).items()
    ]
    assert_same_rows(components_df, expected)


def generate_road_network() -> list[tuple]:
    rng = random.Random(8)
    offsets = [
        offset for offset in itertools.product((-1, 0, 1), repeat=2) if any(offset)
    ]
    cells = itertools.product(range(-8, 8), range(-12, 12))
    return [
        (y, x, y + dy, x + dx, rng.uniform(1, 9))
        for y, x in cells
        for dy, dx in offsets
        if rng.random() < 0.33
    ]


def test_page_rank_matches_linear_system_solution(spark):
    links = generate_road_network()
    cells = sorted({endpoint for link in links for endpoint in (link[:2], link[2:4])})
    adjacency = np.zeros((len(cells), len(cells)))
    for link in links:
        adjacency[cells.index(link[:2]), cells.index(link[2:4])] = link[4]
    adjacency[adjacency.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(cells)) - damped_transitions.T,
        np.full(len(cells), 0.15 / len(cells)),
    )
    expected = [
        {"cell_y": y, "cell_x": x, "score": float(score)}
        for (y, x), score in zip(cells, scores)
    ]
    assert_same_rows(
        page_rank(make_df(spark, LINK_SCHEMA, links), 0.85, tile_side=12), expected
    )


def test_shortest_path_costs_match_dijkstra(spark):
    links = generate_road_network()
    cells = {endpoint for link in links for endpoint in (link[:2], link[2:4])}
    costs = {}
    heap = sorted((0.0, cell) for cell in cells if cell[1] == -12)
    while heap:
        cost, cell = heapq.heappop(heap)
        if cell not in costs:
            costs[cell] = cost
            for link in links:
                if link[2:4] == cell:
                    heapq.heappush(heap, (cost + link[4], link[:2]))
    assert len(costs) < len(cells)
    actual_df = compute_shortest_path_costs(
        make_df(spark, LINK_SCHEMA, links), F.col("cell_x") == -12, tile_side=6
    )
    assert_same_rows(
        actual_df,
        [{"cell_y": y, "cell_x": x, "cost": costs.get((y, x))} for y, x in cells],
    )


def douglas_peucker(points: list[dict]) -> list[dict]:
    if len(points) < 3:
        return points
    (ax, ay), *interior, (bx, by) = [
        (68.5 * point["longitude"], 111.2 * point["latitude"]) for point in points
    ]
    dx, dy = bx - ax, by - ay

    def distance_to_segment(x: float, y: float) -> float:
        fraction = (
            min(max(((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy), 0), 1)
            if dx or dy
            else 0
        )
        return math.sqrt((x - ax - fraction * dx) ** 2 + (y - ay - fraction * dy) ** 2)

    distances = [distance_to_segment(*point) for point in interior]
    if max(distances) <= 0.1:
        return [points[0], points[-1]]
    farthest_index = distances.index(max(distances)) + 1
    return (
        douglas_peucker(points[: farthest_index + 1])
        + douglas_peucker(points[farthest_index:])[1:]
    )


def reference_simplified_tracks(data_dir: str) -> list[dict]:
    def trip_key(point: dict) -> tuple:
        return point["device_id"], point["trip_start_ts"]

    points = sorted(
        run_sql(TRIP_POINTS, data_dir),
        key=lambda point: (*trip_key(point), point["point_no"]),
    )
    return [
        point
        for _, track in itertools.groupby(points, trip_key)
        for point in douglas_peucker(list(track))
    ]


def test_simplified_tracks_match_recursive_douglas_peucker(spark, sample_dir):
    assert_same_rows(
        track_simplify(spark, sample_dir), reference_simplified_tracks(sample_dir)
    )


def test_simplified_tracks_match_reference_when_split_across_tasks(
    spark, as_if_huge, awkward_dir
):
    simplified_df = simplify_tracks(
        read_table(spark, awkward_dir, "gps_records"), max_task_points=30
    )
    assert_same_rows(simplified_df, reference_simplified_tracks(awkward_dir))
