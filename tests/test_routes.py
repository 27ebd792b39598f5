"""Test the routing jobs against a pure-Python implementation of Dijkstra's algorithm."""

import heapq
import itertools
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbstone.operators import region_search, shortest_paths
from kerbstone.plans.network import cycling_rules, queries
from tests.support import (
    assert_same_rows,
    latest_by_id,
    make_df,
    has_valid_coordinates,
    haversine_metres,
    node,
    read_rows,
    relation,
    collect_rows,
    way,
    write_data_folder,
)

GRID_SIZE = 12
SHORTEST_ROUTE_JOBS = (
    queries.station_route_lengths,
    queries.trip_load_on_roads,
    queries.station_catchments,
)


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory):
    """Write a synthetic road network on a jittered grid and return its data directory.

    It includes gaps, one-way streets, barriers, turn restrictions, a disconnected component and a long detour.
    """
    rng, ways, relations = random.Random(1), [], []
    barrier_tags = [[]] * 25 + [
        ["barrier=bollard"],
        ["barrier=wall"],
        ["barrier=gate", "access=private"],
    ]
    nodes = [
        node(
            node_id,
            60 + (node_id // GRID_SIZE + rng.random() / 2) / 1000,
            (node_id % GRID_SIZE - 6 + rng.random() / 2) / 500,
            *rng.choice(barrier_tags),
        )
        for node_id in range(GRID_SIZE**2)
    ]
    access_tags = [[]] * 10 + [
        ["oneway=yes"],
        ["oneway=yes"],
        ["oneway=-1"],
        ["access=no"],
    ]
    for line, start in itertools.product(range(GRID_SIZE), range(0, GRID_SIZE - 2, 2)):
        for line_stride, step_stride in ((GRID_SIZE, 1), (1, GRID_SIZE)):
            refs = [
                line * line_stride + step * step_stride
                for step in range(start, start + 3)
            ]
            refs[1:1] = rng.choice([[]] * 20 + [[None], [9999], refs[:1]])
            ways.append(
                way(len(ways), refs, "highway=residential", *rng.choice(access_tags))
            )
    for relation_id in range(80):
        via_node = rng.choice(
            [ref for ref in rng.choice(ways)["node_refs"] if ref is not None]
        )
        from_way, to_way = rng.choices(
            [row["id"] for row in ways if via_node in row["node_refs"]], k=2
        )
        rule = rng.choice(["no_left_turn", "no_u_turn", "only_straight_on"])
        members = [
            ("way", from_way, "from"),
            ("node", via_node, "via"),
            ("way", to_way, "to"),
        ]
        except_tags = ["except=psv;bicycle"] if relation_id % 8 == 0 else []
        relations.append(
            relation(
                relation_id,
                members,
                "type=restriction",
                f"restriction={rule}",
                *except_tags,
            )
        )

    nodes += [
        node(500, 59.997, 0.0),
        node(501, 59.997, 0.004),
        node(600, 59.997, -0.012),
        node(601, 59.8, -0.012),
    ]
    ways += [
        way(500, [500, 501], "highway=path"),
        way(600, [600, 601, 0], "highway=path"),
    ]
    locations = [
        *rng.sample(nodes[: GRID_SIZE**2], 14),
        *nodes[-4:-1],
        nodes[-2],
        {"lat": 61.0, "lon": 0.0},
        {"lat": None, "lon": 0.0},
    ]
    stations = [
        {"station_id": i, "lat": location["lat"], "lon": location["lon"]}
        for i, location in enumerate(locations)
    ]
    pairs = [
        pair
        for pair in itertools.product([*range(21), None], repeat=2)
        for _ in range(rng.randrange(3))
    ]
    trips = [
        {"trip_id": i, "start_station_id": a, "end_station_id": b}
        for i, (a, b) in enumerate(pairs)
    ]
    tables = {
        "map_nodes": nodes,
        "map_ways": ways,
        "map_relations": relations,
        "bike_stations": stations,
    }
    return write_data_folder(
        tmp_path_factory.mktemp("town"), {**tables, "bike_trips": trips + trips[:50]}
    )


def first(element, key):
    return next((tag["v"] for tag in element["tags"] if tag["k"] == key), None)


def dijkstra(start, get_neighbours):
    """Return the shortest distance and path to every reachable state."""
    visited, queue = {}, [(0.0, (start,))]
    while queue:
        distance, path = heapq.heappop(queue)
        if path[-1] not in visited:
            visited[path[-1]] = distance, path
            for state, length in get_neighbours(path[-1]):
                heapq.heappush(queue, (distance + length, (*path, state)))
    return visited


class ReferenceRoadNetwork:
    def __init__(self, data_dir):
        self.nodes = {
            ref: row
            for ref, row in latest_by_id(read_rows(data_dir, "map_nodes")).items()
            if has_valid_coordinates(row)
        }
        self.segments = [
            (row, a, b, haversine_metres(self.nodes[a], self.nodes[b]))
            for row in latest_by_id(read_rows(data_dir, "map_ways")).values()
            for a, b in itertools.pairwise(row["node_refs"])
            if a in self.nodes
            and b in self.nodes
            and any(tag["k"] == "highway" for tag in row["tags"])
        ]
        self.stations = [
            row
            for row in read_rows(data_dir, "bike_stations")
            if has_valid_coordinates(row)
        ]
        trips = {
            row["trip_id"]: (row["start_station_id"], row["end_station_id"])
            for row in read_rows(data_dir, "bike_trips")
        }
        self.trips = Counter(
            (a, b) for a, b in trips.values() if None not in (a, b) and a != b
        )

    def snapped(self, node_ids):
        nearest = {
            row["station_id"]: min(
                (haversine_metres(row, self.nodes[ref]), ref) for ref in node_ids
            )
            for row in self.stations
        }
        return {
            station: ref
            for station, (distance, ref) in nearest.items()
            if distance <= 200
        }


def run_concurrently(spark, data_dir, *jobs):
    """Run the jobs in parallel threads, since each consists of many small steps that mostly wait."""
    with ThreadPoolExecutor() as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in jobs
        }


@pytest.fixture(scope="module")
def sample_runs(spark, sample_dir):
    return run_concurrently(spark, sample_dir, *SHORTEST_ROUTE_JOBS)


@pytest.fixture(scope="module")
def town_runs(spark, town_dir):
    """Run the routing jobs with very small cell and batch sizes so that routes cross many regions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shortest_paths, "ARCS_PER_CELL", 60)
        patch.setattr(shortest_paths, "CELLS_PER_REGION", 2)
        patch.setattr(shortest_paths, "SEARCHES_PER_TASK", 8)
        patch.setattr(region_search, "_SLOTS_AT_ONCE", 200)
        return run_concurrently(
            spark, town_dir, *SHORTEST_ROUTE_JOBS, queries.legal_bike_routes
        )


@pytest.fixture(scope="module", params=["sample", "town"])
def network(request):
    """Return the job futures, reference shortest paths per station, and reference routes for pairs with trips."""
    reference = ReferenceRoadNetwork(request.getfixturevalue(f"{request.param}_dir"))
    neighbours = defaultdict(list)
    for _, a, b, length in reference.segments:
        neighbours[a].append((b, length))
        neighbours[b].append((a, length))
    station_nodes = reference.snapped(neighbours)
    paths_by_station = {
        station: dijkstra(ref, neighbours.get) for station, ref in station_nodes.items()
    }
    routes = [
        (a, b, n, *paths_by_station.get(a, {}).get(station_nodes.get(b), (None, ())))
        for (a, b), n in reference.trips.items()
    ]
    return request.getfixturevalue(f"{request.param}_runs"), paths_by_station, routes


def test_route_lengths(network):
    futures, _, routes = network
    assert_same_rows(
        futures[queries.station_route_lengths].result(), [route[:4] for route in routes]
    )


def test_trip_loads(network):
    futures, _, routes = network
    loads = Counter()
    for _, _, trip_count, _, path in routes:
        for edge in itertools.pairwise(path):
            loads[min(edge), max(edge)] += trip_count
    expected = [(*segment, trip_count) for segment, trip_count in loads.items()]
    assert_same_rows(futures[queries.trip_load_on_roads].result(), expected)


def test_catchments(network):
    futures, paths_by_station, _ = network
    candidates = sorted(
        (distance, station, ref)
        for station, paths in paths_by_station.items()
        for ref, (distance, _) in paths.items()
    )
    nearest = {
        ref: (ref, station, distance)
        for distance, station, ref in reversed(candidates)
        if distance <= 1000
    }
    assert_same_rows(
        futures[queries.station_catchments].result(), list(nearest.values())
    )


def test_legal_routes_match_turn_restricted_dijkstra(town_dir, town_runs):
    reference = ReferenceRoadNetwork(town_dir)
    out_edges = defaultdict(list)
    restrictions = defaultdict(list)
    blocked_nodes = {
        ref
        for ref, row in reference.nodes.items()
        if first(row, "barrier") == "wall" or first(row, "access")
    }
    for row, a, b, length in reference.segments:
        if a != b and not {a, b} & blocked_nodes and first(row, "access") != "no":
            out_edges[a] += [(row["id"], b, length)] * (first(row, "oneway") != "-1")
            out_edges[b] += [(row["id"], a, length)] * (first(row, "oneway") != "yes")
    for row in read_rows(town_dir, "map_relations"):
        from_way, via_node, to_way = (member["ref"] for member in row["members"])
        restrictions[from_way, via_node] += [(first(row, "restriction"), to_way)] * (
            first(row, "except") is None
        )

    def get_allowed_turns(state):
        way_in, prev_node, current_node = state
        for way_out, next_node, length in out_edges[current_node]:
            applicable_rules = restrictions[way_in, current_node]
            matching_rules = [
                rule
                for rule, to_way in applicable_rules
                if to_way == way_out
                and (
                    way_out != way_in
                    or (next_node == prev_node) == (rule == "no_u_turn")
                )
            ]
            has_mandatory_turn = any(
                rule.startswith("only") for rule, _ in applicable_rules
            )
            if all(rule.startswith("only") for rule in matching_rules) and (
                matching_rules or not has_mandatory_turn
            ):
                yield (way_out, current_node, next_node), length

    station_nodes = reference.snapped(list(out_edges))
    paths_by_station = {
        station: dijkstra((-1, -1, ref), get_allowed_turns)
        for station, ref in station_nodes.items()
    }

    def get_expected_route(start, end):
        if not {start, end} <= station_nodes.keys():
            return "off_network", None, None
        candidates = sorted(
            route
            for state, route in paths_by_station[start].items()
            if state[2] == station_nodes[end]
        )
        if not candidates:
            return "no_legal_route", None, None
        return (
            "ok",
            candidates[0][0],
            ",".join(str(state[2]) for state in candidates[0][1]),
        )

    expected = [
        (*pair, trip_count, *get_expected_route(*pair))
        for pair, trip_count in reference.trips.items()
    ]
    assert {row[3] for row in expected} == {"ok", "off_network", "no_legal_route"}
    assert_same_rows(town_runs[queries.legal_bike_routes].result(), expected)


def test_cell_is_serialized_compactly_and_paths_use_aliases(spark):
    rng, num_segments = random.Random(1), 1000
    arcs = [
        (
            tail,
            0.0,
            tail / 1e5,
            head,
            0.0,
            head / 1e5,
            length,
            -2 if head == 2 else None,
        )
        for start, length in enumerate(rng.uniform(2, 3) for _ in range(num_segments))
        for tail, head in ((start, start + 1), (start + 1, start))
    ]
    schema = "tail long, lat double, lon double, head long, next_lat double, next_lon double, length_m double"
    graph = shortest_paths.RoadGraph.of(
        spark.createDataFrame(arcs, f"{schema}, alias long"), directed=True
    )
    (cell,) = graph.region_arcs().collect()
    assert len(cell.arcs) < 10 * len(arcs)
    legs_df = spark.createDataFrame(
        [(cell.region, 0, 3, 9.0)],
        "region long, entry long, exit long, length_m double",
    )
    assert [
        leg.path for leg in shortest_paths.with_leg_paths(graph, legs_df).collect()
    ] == [[1, -2, 3]]


def test_most_specific_tag_determines_bicycle_access(spark):
    expected = {
        "highway=residential": (True, True, True),
        "highway=footway": (False, True, True),
        "highway=footway access=yes": (False, True, True),
        "highway=FOOTWAY bicycle=Designated": (True, True, True),
        "highway=trunk motorroad=yes": (False, True, True),
        "highway=service access=private": (False, True, True),
        "highway=service access=private bicycle=yes": (True, True, True),
        "highway=service access=yes vehicle=no": (False, True, True),
        "highway=service barrier=lift_gate": (True, True, True),
        "highway=service barrier=gate locked=yes": (False, True, True),
        "highway=service barrier=gate locked=yes bicycle=yes": (False, True, True),
        "highway=service barrier=wall access=yes": (False, True, True),
        "highway=construction bicycle=yes": (False, True, True),
        "highway=abandoned": (False, True, True),
        "highway=road oneway=yes": (True, True, False),
        "highway=road oneway=-1": (True, False, True),
        "highway=road oneway=yes oneway:bicycle=no": (True, True, True),
        "highway=road oneway=yes cycleway=opposite_lane": (True, True, True),
        "highway=road junction=roundabout": (True, True, False),
    }
    ways_df = make_df(
        spark, "map_ways", [way(1, [], *tags.split(), doc=tags) for tags in expected]
    )
    actual = collect_rows(
        ways_df.select(
            "doc",
            cycling_rules.is_rideable(),
            *cycling_rules.allowed_directions().values(),
        )
    )
    assert {tags: tuple(flags) for tags, *flags in actual} == expected
