"""Test spatial joins and area calculations against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from kerbstone.operators import proximity
from kerbstone.operators.containment import join_positions_to_rings
from kerbstone.operators.proximity import nearest_point, sum_within_radius
from kerbstone.plans.geometry.queries import multipolygon_areas
from tests.support import (
    assert_same_rows,
    latest_by_id,
    has_valid_coordinates,
    haversine_metres,
    node,
    read_rows,
    relation,
    way,
    write_data_folder,
)

POINT_SCHEMA = "lat double, lon double"


def generate_scattered_points(rng, count):
    """Generate `count` points per region: a city, the antimeridian, the North Pole and (0, 0)."""
    positions = []
    for lat, lon, lon_spread in (
        (59.9, 10.7, 0.05),
        (-16.5, 180, 0.03),
        (89.99, 0, 180),
        (0, 0, 0.03),
    ):
        for _ in range(count):
            raw_lon = lon + rng.uniform(-lon_spread, lon_spread)
            positions.append(
                {
                    "lat": lat + rng.uniform(-0.01, 0.01),
                    "lon": (raw_lon + 180) % 360 - 180,
                }
            )
    return positions


def generate_clustered_points(rng, count):
    """Generate points whose density increases towards a single location in the city."""
    spreads = [10 ** -rng.uniform(2, 6) for _ in range(count)]
    return [
        {"lat": 59.9 + rng.gauss(0, spread), "lon": 10.7 + rng.gauss(0, spread)}
        for spread in spreads
    ]


@pytest.mark.parametrize("crowd", [10_000, 20])
def test_distance_joins_handle_pole_antimeridian_and_dense_clusters(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(proximity, "CROWD", crowd)
    rng = random.Random(1)
    # The last site is exactly one search radius from the centre of the dense cluster.
    sites = [
        *generate_scattered_points(rng, 25),
        *generate_clustered_points(rng, 20),
        {"lat": 59.9 + math.degrees(500 / 6371000), "lon": 10.7},
    ]
    points = [
        {**point, "id": point_id}
        for point_id, point in enumerate(
            (generate_scattered_points(rng, 30) + generate_clustered_points(rng, 150))
            * 2
        )
    ]
    dfs = spark.createDataFrame(sites, POINT_SCHEMA), spark.createDataFrame(
        points, f"{POINT_SCHEMA}, id bigint"
    )
    matches_by_site = {
        (site["lat"], site["lon"]): [
            (d, point["id"])
            for point in points
            if (d := haversine_metres(site, point)) <= 500
        ]
        for site in sites
    }
    assert not all(matches_by_site.values())

    expected_nearest = [
        (*site, *min(matches)) for site, matches in matches_by_site.items() if matches
    ]
    assert_same_rows(nearest_point(*dfs, 500), expected_nearest)
    expected_sums = [
        (*site, sum(point_id for _, point_id in matches))
        for site, matches in matches_by_site.items()
        if matches
    ]
    assert_same_rows(sum_within_radius(*dfs, 500, ["id"]), expected_sums)


def test_point_in_polygon_join_handles_small_large_and_sliver_rings(spark):
    rng = random.Random(2)

    def random_point(spread):
        return 56 + rng.uniform(-spread, spread), rng.uniform(-spread, spread)

    def is_inside(ring, lat, lon):
        edges = [
            (a, b)
            for a, b in itertools.pairwise(ring)
            if min(a[0], b[0]) <= lat < max(a[0], b[0])
        ]
        return (
            sum(
                lon > a[1] + (lat - a[0]) / (b[0] - a[0]) * (b[1] - a[1])
                for a, b in edges
            )
            % 2
            == 1
        )

    ring_vertices = [
        [random_point(spread) for _ in range(rng.randrange(3, 8))]
        for spread in (0.001, 0.002, 0.05, 3)
        for _ in range(6)
    ]
    ring_vertices += [
        [random_point(0.002), random_point(0.002), (0.0, 0.0)],
        [(56.0, 0.0), (56.0, 0.5), (56.5, 0.5), (56.5, 0.0)],
    ]
    rings = [(ring_id, [*ring, ring[0]]) for ring_id, ring in enumerate(ring_vertices)]
    positions = [
        random_point(spread) for spread in (0.002, 0.05, 3) for _ in range(200)
    ]
    result_df = join_positions_to_rings(
        spark.createDataFrame(positions, POINT_SCHEMA),
        spark.createDataFrame(
            rings, f"id bigint, points array<struct<{POINT_SCHEMA}>>"
        ),
    )
    expected = [
        (ring_id, *position)
        for ring_id, ring in rings
        for position in positions
        if is_inside(ring, *position)
    ]
    assert_same_rows(result_df.select("id", "lat", "lon"), expected)


@pytest.fixture(scope="module")
def polygon_dir(tmp_path_factory):
    """Write multipolygons, some invalid, whose rings are split into ways of random length and direction."""
    rng = random.Random(3)
    nodes = []
    ways = []
    relations = []
    for relation_id in range(60):
        members = []
        for role in ["outer"] * rng.randrange(3) + ["inner"] * rng.randrange(3):
            ring = range(len(nodes), len(nodes) + rng.randrange(3, 9))
            nodes += [
                node(
                    ref,
                    rng.choice([59.0] * 60 + [95.0]) + rng.random() / 999,
                    rng.random() / 999,
                )
                for ref in ring
            ]
            split_indices = sorted(
                {0, len(ring), *rng.choices(range(len(ring)), k=rng.randrange(4))}
            )
            for start, end in itertools.pairwise(split_indices):
                members.append(("way", len(ways), role))
                ways.append(
                    way(
                        len(ways),
                        [*ring, ring[0]][start : end + 1][:: rng.choice([1, -1])],
                    )
                )
        extra_members = [
            [],
            [],
            members[:1],
            [("node", 1, "outer"), ("way", 0, "label")],
            [("way", None, "inner")],
            [("way", 0, "outer")],
        ]
        members = rng.sample(members, len(members))[rng.random() < 0.1 :] + rng.choice(
            extra_members
        )
        relations.append(
            relation(
                relation_id,
                members,
                "type=route" if relation_id % 20 == 0 else "type=multipolygon",
            )
        )
    tables = {"map_nodes": nodes, "map_ways": ways, "map_relations": relations}
    return write_data_folder(tmp_path_factory.mktemp("polygons"), tables)


def reference_ring_areas(lines, nodes):
    """Assemble node lists into rings and return their exact shoelace areas, or None if the rings are invalid."""
    if set(Counter(end for line in lines for end in (line[0], line[-1])).values()) - {
        2
    }:
        return None
    lines, areas = list(lines), []
    while lines:
        ring = lines.pop()
        while ring[0] != ring[-1]:
            line = lines.pop(
                next(
                    index
                    for index, line in enumerate(lines)
                    if ring[-1] in (line[0], line[-1])
                )
            )
            ring = ring + (line if line[0] == ring[-1] else line[::-1])[1:]
        points = [
            (Fraction(nodes[ref]["lon"]), Fraction(nodes[ref]["lat"])) for ref in ring
        ]
        areas.append(
            abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in itertools.pairwise(points)))
            / 2
        )
    return areas


def reference_multipolygon_metrics(members, ways, nodes):
    refs_by_role = [
        {m["ref"] for m in members if (m["kind"], m["role"]) == ("way", role)}
        for role in ("outer", "inner")
    ]
    lines = [
        [ways[ref]["node_refs"] if ref in ways else [] for ref in refs]
        for refs in refs_by_role
    ]
    if lines[0] and all(
        len(line) >= 2 and set(line) <= nodes.keys() for line in lines[0] + lines[1]
    ):
        outer = reference_ring_areas(lines[0], nodes)
        inner = reference_ring_areas(lines[1], nodes)
        if outer is not None and inner is not None:
            min_lat = min(
                nodes[ref]["lat"] for line in lines[0] + lines[1] for ref in line
            )
            area = (
                float(sum(outer) - sum(inner))
                * 111195**2
                * math.cos(math.radians(min_lat))
            )
            return True, len(outer), len(inner), area
    return False, None, None, None


@pytest.mark.parametrize("tables", ["sample_dir", "polygon_dir"])
def test_multipolygon_areas_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    nodes, ways, relations = (
        latest_by_id(read_rows(data_dir, f"map_{kind}"))
        for kind in ("nodes", "ways", "relations")
    )
    valid_nodes = {
        node_id: row for node_id, row in nodes.items() if has_valid_coordinates(row)
    }
    expected = [
        (
            relation_id,
            *reference_multipolygon_metrics(row["members"], ways, valid_nodes),
        )
        for relation_id, row in relations.items()
        if {"k": "type", "v": "multipolygon"} in row["tags"]
    ]
    assert {row[1] for row in expected} == {True, False}
    assert_same_rows(multipolygon_areas(spark, data_dir), expected)
