"""Test connected components, nested relations and PageRank against Python reference implementations."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from kerbstone.operators import components
from kerbstone.plans.network import pagerank
from kerbstone.plans.network.queries import (
    connected_streets,
    road_components,
    roads_behind_lift_gates,
    station_pagerank,
)
from kerbstone.plans.network.relations import expand_relations
from kerbstone.workspace import materialize
from tests.support import (
    assert_same_rows,
    latest_by_id,
    make_df,
    read_rows,
    relation,
    get_tag_pairs,
)


def test_connected_components_of_chains_stars_and_triangles_over_multiple_contractions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_SHARE", 300)
    rng = random.Random(1)
    ids = rng.sample(range(-(10**12), 10**12), 4000)
    chain = ids[:2000]
    star = ids[2000:3400]
    triangles = [ids[start : start + 3] for start in range(3400, 4000, 3)]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star), (7, 7)]
    edges += [
        pair for triangle in triangles for pair in itertools.permutations(triangle, 2)
    ]
    result_df = components.connected_components(
        spark.createDataFrame(edges, "x bigint, y bigint")
    )
    assert_same_rows(
        result_df,
        [
            (vertex, min(group))
            for group in (chain, star, *triangles)
            for vertex in group
        ],
    )


def test_expands_long_relation_cycle_to_full_depth(spark):
    size = 21
    relations = [
        relation(
            relation_id,
            [("relation", (relation_id + 1) % size, ""), ("node", relation_id, "")],
        )
        for relation_id in range(size)
    ]
    expected = [
        (relation_id, kind, (relation_id + depth - offset) % size, depth)
        for relation_id in range(size)
        for depth in range(1, size + 1)
        for kind, offset in (("relation", 0), ("node", 1))
    ]
    assert_same_rows(
        expand_relations(make_df(spark, "map_relations", relations)), expected
    )


def reference_pagerank(data_dir):
    edges = {
        trip["trip_id"]: (trip["start_station_id"], trip["end_station_id"])
        for trip in read_rows(data_dir, "bike_trips")
    }
    edges = [
        (start, end)
        for start, end in edges.values()
        if None not in (start, end) and start != end
    ]
    stations = sorted({station for edge in edges for station in edge})
    size = len(stations)
    adjacency = np.zeros((len(stations), len(stations)))
    for start, end in edges:
        adjacency[stations.index(end), stations.index(start)] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(size, 0.15 / size),
    )
    return list(zip(stations, scores.tolist(), strict=True))


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_pagerank_matches_linear_system_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(station_pagerank(spark, data_dir), reference_pagerank(data_dir))


def test_pagerank_does_not_use_broadcast_joins(spark, capsys, monkeypatch):
    monkeypatch.setattr(
        pagerank,
        "materialize",
        lambda df, label: df.explain() or materialize(df, label),
    )
    trips = [
        {"trip_id": n, "start_station_id": n, "end_station_id": (n + 1) % 4}
        for n in range(4)
    ]
    assert_same_rows(
        pagerank.station_pagerank(make_df(spark, "bike_trips", trips)),
        [(n, 0.25) for n in range(4)],
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_road_components_match_reference(spark, request, tables):
    data_dir, groups = request.getfixturevalue(tables), []
    for way_id, row in latest_by_id(read_rows(data_dir, "map_ways")).items():
        if "highway" in dict(get_tag_pairs(row)):
            members = {
                ("way", way_id),
                *(("node", ref) for ref in row["node_refs"] if ref is not None),
            }
            overlapping = [group for group in groups if group & members]
            groups = [group for group in groups if not group & members] + [
                members.union(*overlapping)
            ]
    expected = {
        frozenset(ref for kind, ref in group if kind == "way") for group in groups
    }
    result_df = (
        road_components(spark, data_dir)
        .groupBy("component_id")
        .agg({"way_id": "collect_list"})
    )
    assert {frozenset(way_ids) for _, way_ids in result_df.collect()} == expected


def find_reachable_nodes(start_nodes, neighbours, closed=frozenset()):
    visited, frontier = set(), set(start_nodes)
    while frontier := frontier - visited - closed:
        visited |= frontier
        frontier = {
            neighbour for vertex in frontier for neighbour in neighbours[vertex]
        }
    return visited


def read_highways_and_tagged_nodes(data_dir, tag):
    highways = [
        row
        for row in latest_by_id(read_rows(data_dir, "map_ways")).values()
        if "highway" in dict(get_tag_pairs(row))
    ]
    return highways, {
        ref
        for ref, row in latest_by_id(read_rows(data_dir, "map_nodes")).items()
        if tag in get_tag_pairs(row)
    }


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_connected_streets_match_breadth_first_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    neighbours = defaultdict(set)
    names = {}
    highways, humps = read_highways_and_tagged_nodes(
        data_dir, ("traffic_calming", "hump")
    )
    for row in highways:
        if (
            name := next((v for k, v in get_tag_pairs(row) if k == "name"), None)
        ) is not None:
            names[row["id"]] = name
            for street_node in (
                (name, ref) for ref in row["node_refs"] if ref is not None
            ):
                neighbours[row["id"]].add(street_node)
                neighbours[street_node].add(row["id"])

    expected = set()
    for way_id, name in names.items():
        street = find_reachable_nodes([way_id], neighbours)
        way_ids = street & names.keys()
        refs = {ref for _, ref in street - way_ids}
        expected.add((min(way_ids), name, len(way_ids), len(refs), len(refs & humps)))
    assert_same_rows(connected_streets(spark, data_dir), list(expected))


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_roads_behind_lift_gates_are_unreachable_when_gates_are_closed(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    neighbours = defaultdict(set)
    sources = set()
    highways, gates = read_highways_and_tagged_nodes(data_dir, ("barrier", "lift_gate"))
    refs_by_way = {row["id"]: set(row["node_refs"]) - {None} for row in highways}
    for row in highways:
        if any(
            k == "highway" and v in ("primary", "secondary", "tertiary")
            for k, v in get_tag_pairs(row)
        ):
            sources |= refs_by_way[row["id"]] - gates
        for a, b in (
            pair for pair in itertools.pairwise(row["node_refs"]) if None not in pair
        ):
            neighbours[a].add(b)
            neighbours[b].add(a)

    gated_nodes = (
        find_reachable_nodes(sources, neighbours)
        - find_reachable_nodes(sources, neighbours, closed=gates)
        - gates
    )
    expected = [
        (way_id, len(refs & gated_nodes), len(refs))
        for way_id, refs in refs_by_way.items()
        if refs & gated_nodes
    ]
    assert_same_rows(roads_behind_lift_gates(spark, data_dir), expected)
