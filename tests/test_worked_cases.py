"""Test queries against small cases with hand-computed results, each targeting the query's most error-prone rule."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import NamedTuple

import pytest

from kerbstone.catalog import discover_queries
from tests.support import (
    assert_same_rows,
    node,
    relation,
    make_line_rows,
    way,
    write_data_folder,
)

# A thousandth of a degree along the equator or a meridian, in metres.
STEP_METRES = 6_371_000 * math.radians(0.001)


class QueryCase(NamedTuple):
    tables: dict
    columns: str
    rows: list


def at(hour):
    return datetime(2023, 10, 2, hour)


def edit(edit_id, hour, kind, element, change_type="modify", uid=1):
    timestamp = at(hour).replace(tzinfo=UTC)
    return {
        "node_refs": [],
        **element,
        "edit_id": edit_id,
        "edited_at": timestamp,
        "published_at": timestamp,
    } | {
        "kind": kind,
        "change_type": change_type,
        "uid": uid,
    }


def trips(*trip_specs):
    """Build trip rows from `(start_id, end_id, start_hour, end_hour, station_name)` tuples, duplicating each row."""
    return [
        {
            "trip_id": trip_id,
            "start_station_id": start_id,
            "end_station_id": end_id,
            "start_station_name": station_name,
        }
        | {
            "started_at": at(start_hour).replace(tzinfo=UTC),
            "ended_at": at(end_hour).replace(tzinfo=UTC),
        }
        | {"duration": end_hour - start_hour}
        for trip_id, (
            start_id,
            end_id,
            start_hour,
            end_hour,
            station_name,
        ) in enumerate(trip_specs)
    ] * 2


def make_equator_nodes(*node_ids):
    return [node(node_id, 0.0, node_id / 1000) for node_id in node_ids]


def make_turn_restriction(relation_id, restriction_type, from_way, via_ways, to_way):
    members = [
        ("way", to_way, "to"),
        *(("way", via_way, "via") for via_way in via_ways),
        ("way", from_way, "from"),
    ]
    return relation(
        relation_id, members, "type=restriction", f"restriction={restriction_type}"
    )


def make_road_with_detour(*restrictions, gate=(), middle="highway=road"):
    """Build input tables for the road 0-1-2-3-4-5 (one way element per segment, some reversed) with a detour 1-9-4."""
    way_refs = {10: [0, 1], 11: [2, 1], 13: [4, 3], 14: [4, 5], 19: [1, 9, 4]}
    return {
        "map_nodes": [
            *make_equator_nodes(0, 1, 3, 4, 5),
            node(2, 0.0, 0.002, *gate),
            node(9, 0.001, 0.002),
        ],
        "map_ways": [
            way(12, [2, 3], *middle.split()),
            *(way(n, refs, "highway=road") for n, refs in way_refs.items()),
        ],
        "map_relations": restrictions,
        "bike_stations": [
            {"station_id": node_id, "lat": 0.0, "lon": node_id / 1000}
            for node_id in (0, 1, 3, 5)
        ],
        "bike_trips": [
            {"trip_id": trip_id, "start_station_id": start_id, "end_station_id": end_id}
            for trip_id, (start_id, end_id) in enumerate(
                [(0, 5), (0, 3), (1, 5), (5, 0)]
            )
        ],
    }


def routes(*node_ids):
    return "node_ids", [(",".join(route),) for route in node_ids]


HUMP = "traffic_calming=hump"
GATE = "barrier=lift_gate"
ROAD = "highway=road"
L_SHAPE_NODES = [
    node(n, y / 1000, x / 1000)
    for n, (x, y) in enumerate([(0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2)])
]
L_BUILDING = way(1, [0, 1, 2, 3, 4, 5, 0], "building=yes")
STATION = {"station_id": 1, "lat": 0.0, "lon": 0.0}
REDELIVERED_TRIPS = [
    {"trip_id": trip_id, "start_station_name": name}
    for trip_id, name in zip((1, 1, 1, 2, 3), "AAABB")
]

CASES = {
    "dangling_references": QueryCase(
        {
            "map_nodes": make_equator_nodes(1),
            "map_relations": [
                relation(5, [(k, 1, "") for k in ("node", "way", "Node")])
            ],
        },
        "pos ref_kind",
        [(1, "way"), (2, "Node")],
    ),
    "unused_nodes": QueryCase(
        {
            "map_nodes": make_equator_nodes(1, 2, 3),
            "map_ways": [way(1, [1]), way(1, [2, None], version=2, doc="b.osm")],
            "map_relations": [relation(1, [("way", 3, "")])],
        },
        "node_id",
        [(1,), (3,)],
    ),
    "way_defects": QueryCase(
        {
            "map_ways": [
                way(
                    1,
                    [None, None, 1, 1, 1, None],
                    "building=",
                    "building=a",
                    "building=b",
                )
            ]
        },
        "defect n",
        [
            ("too_few_nodes", 1),
            ("open_building", 1),
            ("doubled_node", 2),
            ("repeated_key", 1),
            ("incomplete_tag", 1),
        ],
    ),
    "duplicate_buildings": QueryCase(
        {
            "map_nodes": [*L_SHAPE_NODES, node(9, 0.0, 0.0)],
            "map_ways": [
                L_BUILDING,
                way(2, [5, 4, 3, 2, 1, 9], "building=a"),
                way(3, [*range(7)], "building=a"),
            ],
        },
        "way_id keep_id copies",
        [(1, 1, 2), (2, 1, 2)],
    ),
    "duplicate_addresses": QueryCase(
        {
            "map_nodes": [
                node(
                    1,
                    0.0,
                    0.0,
                    "addr:street= ØVRE  vei",
                    "addr:housenumber=1 A",
                    "addr:city",
                )
            ],
            "map_ways": [
                way(
                    1,
                    [],
                    "addr:street=Øvre vei",
                    "addr:housenumber=1a",
                    "addr:street=Other",
                )
            ],
        },
        "city street house_number elements nodes spellings",
        [("", "øvre vei", "1a", 2, 1, 2)],
    ),
    "street_name_variants": QueryCase(
        {
            "map_ways": [
                way(n, [], f"addr:street={v}")
                for n, v in enumerate([*["Åsen"] * 4, "A\u030aSEN ", "Åsan"])
            ]
        },
        "n folded_n canonical likely_meant",
        [(4, 5, "Åsen", None), (1, 5, "Åsen", None), (1, 1, "Åsan", "åsen")],
    ),
    "buildings_by_type": QueryCase(
        {
            "map_ways": [
                L_BUILDING,
                way(2, [1], "building=no", "building=yes"),
                way(3, [1, None], "building"),
            ]
        },
        "building_type buildings avg_nodes",
        [("yes", 1, 6.0), (None, 1, 1.0)],
    ),
    "rank_all_highways": QueryCase(
        {
            "map_ways": [
                way(10, [1, None], ROAD),
                way(9, [1, 1], "highway"),
                way(1, [], ROAD, ROAD),
            ]
        },
        "way_id rank_no",
        [(9, 1), (10, 2), (1, 3)],
    ),
    "top_highways_by_humps": QueryCase(
        {
            "map_nodes": [node(1, 0.0, 0.0, HUMP, HUMP)],
            "map_ways": [way(1, [1, 2, 1], ROAD, HUMP), way(2, [1])],
        },
        "way_id hump_count",
        [(1, 1)],
    ),
    "lift_gate_node_ways_by_type": QueryCase(
        {
            "map_nodes": [node(1, 0.0, 0.0, GATE)],
            "map_ways": [
                way(1, [1, 1], ROAD, "highway=path"),
                way(2, [1], ROAD),
                way(3, [2], ROAD, GATE),
            ],
        },
        "highway_type ways gated_ways gates",
        [
            ("road", 3, 2, 1),
            ("path", 1, 1, 1),
            ("service", 0, 0, 0),
            ("unclassified", 0, 0, 0),
        ],
    ),
    "street_profile": QueryCase(
        {
            "map_nodes": [node(1, 0.0, 0.0, HUMP)],
            "map_ways": [
                way(1, [1], ROAD, "name=A"),
                way(2, [1], ROAD, "name=A"),
                way(3, [1], "name=B"),
            ],
            "bike_trips": trips((1, 2, 0, 1, "A"), (1, 2, 0, 1, "B")),
        },
        "street addresses highways humps trips",
        [("A", 0, 2, 1, 1)],
    ),
    "explode_element_tags": QueryCase(
        {"map_nodes": [node(1, 0.0, 0.0, "a=1", "a=1")], "map_ways": [way(1, [], "b")]},
        "kind pos k v",
        [("node", 0, "a", "1"), ("node", 1, "a", "1"), ("way", 0, "b", None)],
    ),
    "tag_key_statistics": QueryCase(
        {"map_ways": [way(1, [], "k=a", "k", "k", "k=B")]},
        "ways uses distinct_values top_value top_uses",
        [(1, 4, 2, "B", 1)],
    ),
    "tag_key_rules": QueryCase(
        {
            "map_ways": [
                way(1, [], "a", "a", "b"),
                way(2, [], "b"),
                way(3, [], "b"),
                way(4, [], "c"),
                way(5, []),
            ]
        },
        "if_key and_key then_key confidence lift",
        [("a", None, "b", 1.0, 4 / 3)],
    ),
    "most_updated_objects": QueryCase(
        {
            "map_nodes": make_equator_nodes(1, 1),
            "map_ways": [way(1, []), way(1, [], version=2, doc="b.osm")],
        },
        "doc kind overall",
        [("a.osm", "node", False), ("a.osm", "way", False), ("b.osm", "way", True)],
    ),
    "extract_freshness": QueryCase(
        {
            "map_ways": [
                way(1, [], doc=d)
                | {"edited_at": datetime(2020, 1, 1, tzinfo=UTC), "uid": 7}
                for d in "aab"
            ]
        },
        "doc edit_year elements editors",
        [
            ("a", 2020, 1, 1),
            ("b", 2020, 1, 1),
            ("a", None, 1, 1),
            ("b", None, 1, 1),
            (None, None, 2, 1),
        ],
    ),
    "tag_change_history": QueryCase(
        {
            "map_ways": [way(1, [], "a=1", "b=1", version=2)],
            "map_edits": [edit(1, 1, "way", way(1, [], "a", "a=2", "a=1", version=5))],
        },
        "version previous_version k change_kind new_v",
        [(5, 2, "a", "changed", "2"), (5, 2, "b", "removed", None)],
    ),
    "resolve_way_nodes": QueryCase(
        {"map_nodes": [node(1, 95.0, None)], "map_ways": [way(1, [1, None, 2, 1])]},
        "pos lat",
        [(0, 95.0), (3, 95.0)],
    ),
    "road_length_by_type": QueryCase(
        {
            "map_nodes": [*make_equator_nodes(0, 1, 5), node(2, None, None, HUMP)],
            "map_ways": [way(1, [0, 1, 0, 2, 5], ROAD)],
        },
        "length_m humps humps_per_km",
        [(2 * STEP_METRES, 1, 500 / STEP_METRES)],
    ),
    "road_graph_edges": QueryCase(
        {
            "map_nodes": make_equator_nodes(0, 1, 2, 3),
            "map_ways": [way(1, [0, 1, 2, 3, 1], ROAD), way(2, [2])],
        },
        "start_pos end_pos length_m",
        [(0, 1, STEP_METRES), (1, 4, 4 * STEP_METRES)],
    ),
    "building_footprints": QueryCase(
        {"map_nodes": L_SHAPE_NODES, "map_ways": [L_BUILDING]},
        "corners area_m2 perimeter_m centre_lat",
        [(6, 3 * 111.195**2, 8 * 111.195, 0.001)],
    ),
    "addresses_in_buildings": QueryCase(
        {
            "map_nodes": [
                *L_SHAPE_NODES,
                node(8, 0.0015, 0.0015, "addr:street"),
                node(9, 0.001, 0.0005, "addr:street"),
            ],
            "map_ways": [L_BUILDING],
        },
        "node_id buildings way_id",
        [(8, 0, None), (9, 1, 1)],
    ),
    "feature_density_grid": QueryCase(
        {
            "map_nodes": [node(1, None, 0.0), node(2, 0.1, -0.001)],
            "map_ways": [way(1, [1, 2], "building=yes")],
        },
        "cells_per_degree cell_y cell_x buildings",
        [(8, 0, -1, 1), (64, 6, -1, 1), (512, 51, -1, 1)],
    ),
    "station_flows": QueryCase(
        {
            "bike_trips": trips(
                (1, 2, 0, 1, ""), (1, 2, 0, 4, ""), (1, 2, 5, 5, ""), (1, 1, 5, 4, "")
            )
        },
        "end_station_id trips origin_share reverse_trips median_duration",
        [(2, 3, 0.75, 0, 2.5), (1, 1, 0.25, 1, None)],
    ),
    "station_daily_balance": QueryCase(
        {
            "bike_trips": trips(
                (1, None, 1, 2, ""),
                (1, None, 2, 3, ""),
                (None, 1, 0, 2, ""),
                (None, 1, 0, 3, ""),
            )
        },
        "departures arrivals net bikes_needed",
        [(2, 2, 0, 1)],
    ),
    "station_name_history": QueryCase(
        {
            "bike_trips": trips(
                (1, 1, 4, 4, "A"),
                (1, 1, 1, 1, "A"),
                (1, 1, 2, 2, "A"),
                (1, 1, 2, 2, "B"),
            )
        },
        "period_no station_name trips valid_from valid_to",
        [
            (1, "A", 2, at(1), at(2)),
            (2, "B", 1, at(2), at(4)),
            (3, "A", 1, at(4), None),
        ],
    ),
    "nearest_road_to_station": QueryCase(
        {
            "map_nodes": make_equator_nodes(0, 2, -2),
            "map_ways": [
                way(1, [0]),
                way(2, [2], ROAD),
                way(4, [-2], ROAD, "name=B"),
                way(3, [-2], ROAD),
            ],
            "bike_stations": [STATION, {"station_id": 2, "lat": 0.0, "lon": 0.011}],
        },
        "station_id node_id distance_m way_id street",
        [(1, -2, 2 * STEP_METRES, 3, None), (2, None, None, None, None)],
    ),
    "station_surroundings": QueryCase(
        {
            "map_nodes": [
                node(1, 0.0, 0.00269, "shop=a", "shop=b", HUMP),
                node(2, 0.002, 0.002, "shop=a"),
            ],
            "bike_stations": [STATION],
            "bike_trips": trips((1, 2, 0, 1, "")),
        },
        "addresses shops humps departures",
        [(0, 1, 1, 1)],
    ),
    "connected_streets": QueryCase(
        {
            "map_ways": [
                way(n, [n, n + 1, None], ROAD, f"name={name}")
                for n, name in enumerate("AAABA")
            ]
        },
        "street_id street ways node_count",
        [(0, "A", 3, 4), (3, "B", 1, 2), (4, "A", 1, 2)],
    ),
    "roads_behind_lift_gates": QueryCase(
        {
            "map_nodes": [node(2, 0.0, 0.0, GATE), node(5, 0.0, 0.0, GATE)],
            "map_ways": [
                way(1, [0, 1], "highway=primary"),
                way(2, [1, 2, 3, 4], ROAD),
                way(3, [1, 5, 6, 0], ROAD),
            ]
            + [way(4, [8, 9], ROAD)],
        },
        "way_id nodes_behind node_count",
        [(2, 2, 4)],
    ),
    "addresses_without_street": QueryCase(
        {
            "map_nodes": [
                *make_equator_nodes(0, 9),
                node(20, 0.0001, 0.0045, "addr:street=Long"),
                node(21, 0.0019, 0.0045, "addr:street=Long"),
                node(22, 0.0, 0.0109, "addr:street=Long"),
                node(23, 0.0001, 0.0045, "addr:street=Other"),
            ],
            "map_ways": [way(1, [0, 9], "highway=road", "name=Long")],
        },
        "node_id",
        [(21,), (22,), (23,)],
    ),
    "route_relation_lengths": QueryCase(
        {
            "map_nodes": make_equator_nodes(*range(8)),
            "map_ways": [
                way(1, [0, 1]),
                way(2, [2, 1]),
                way(3, [6, 7]),
                way(4, [0, 1, 2]),
                way(5, [3, 1, 4, 3]),
            ],
            "map_relations": [
                relation(
                    1,
                    [("way", 3, "platform"), ("way", 1, ""), ("way", 2, None)],
                    "type=route",
                ),
                relation(
                    2,
                    [("way", 3, ""), ("way", 99, ""), ("way", 1, ""), ("way", 5, "")],
                    "type=route",
                ),
                relation(3, [("way", 5, ""), ("way", 4, "")], "type=route"),
            ],
        },
        "relation_id ways missing_ways gaps length_m",
        [
            (1, 2, 0, 0, 2 * STEP_METRES),
            (2, 4, 1, 0, 8 * STEP_METRES),
            (3, 2, 0, 1, 8 * STEP_METRES),
        ],
    ),
    "top_k": QueryCase(
        {"bike_trips": REDELIVERED_TRIPS},
        "start_station_name trip_count",
        [("B", 2), ("A", 1)],
    ),
    "count_by_predicate": QueryCase(
        {
            "map_ways": [
                way(1, [], "building=yes"),
                way(1, [], version=2, doc="b.osm"),
                way(2, []),
                way(2, []),
            ]
        },
        "is_building n",
        [(False, 2)],
    ),
    "ways_broken_by_deletions": QueryCase(
        {
            "map_nodes": make_equator_nodes(1, 2, 3, 4),
            "map_ways": [way(1, [1, 2, 1, 3]), way(2, [4])],
            "map_edits": [
                *(
                    edit(
                        ref,
                        1,
                        "node",
                        node(ref, None, None, version=2),
                        "delete",
                        uid=7,
                    )
                    for ref in (1, 2, 4)
                ),
                edit(5, 0, "node", node(2, 0.0, 0.0, version=3), "create"),
                edit(6, 2, "node", node(3, None, None, version=1), "delete"),
                edit(7, 2, "way", way(2, [3], version=2)),
            ],
        },
        "way_id node_id edit_id uid",
        [(1, 1, 1, 7)],
    ),
    "edit_wars": QueryCase(
        {
            "map_edits": [
                edit(
                    10 * way_id + n,
                    9 - n,
                    "way",
                    way(way_id, [], *tags.split(), version=n),
                    uid=n % 2,
                )
                for way_id, history in (
                    (1, ["a=1 b=2", "a=3", "b=2 a=1"]),
                    (2, ["a=1", "a=1", "a=2"]),
                )
                for n, tags in enumerate(history, 1)
            ]
        },
        "id versions reverts editors",
        [(1, 3, 1, 2)],
    ),
    "way_shape_history": QueryCase(
        {
            "map_nodes": make_equator_nodes(0, 1),
            "map_ways": [way(1, [0, 1]), way(2, [0, 99, 1])],
            "map_edits": [
                edit(1, 1, "way", way(1, [0, 1], "name=Only a tag", version=2)),
                edit(2, 2, "node", node(1, 0.0, 0.005, version=3)),
                edit(3, 3, "node", node(1, 0.0, 0.007, version=2)),
                edit(4, 4, "way", way(1, [], version=3), "delete"),
                edit(5, 5, "way", way(1, [0, 8], version=4), "create"),
                edit(6, 5, "node", node(8, 0.0, 0.008), "create"),
            ],
        },
        "way_id shape_no valid_from valid_to version length_m",
        [
            (1, 1, None, at(2), 1, STEP_METRES),
            (1, 2, at(2), at(4), 2, 5 * STEP_METRES),
            (1, 3, at(5), None, 4, 8 * STEP_METRES),
            (2, 1, None, at(2), 1, 0.0),
            (2, 2, at(2), None, 1, 0.0),
        ],
    ),
    "unjoined_road_crossings": QueryCase(
        {
            "map_nodes": [
                node(1, 0.0, -40.0),
                node(2, 0.0, 40.0),
                node(3, -1.0, 1.0),
                node(4, 1.0, 3.0),
            ]
            + [node(5, 0.0, 9.0)],
            "map_ways": [
                way(1, [1, 2], "highway=road"),
                way(2, [None, 3, 4], "highway=road", "bridge=no"),
                way(3, [3, 4], "highway=road", "tunnel=yes"),
                way(4, [4, 5], "highway=road"),
                way(5, [3, 2], "highway=road"),
            ],
        },
        "way_a pos_a way_b pos_b lat lon",
        [(1, 0, 2, 1, 0.0, 2.0)],
    ),
    "read_typed_trip_files": QueryCase(
        {
            "trip_lines": make_line_rows(
                "a.csv", 'n,"a,b"\n007,007,surplus\n\n"",x\n-1', step=2**40
            )
        },
        "trip_no column_name integer_value text_value",
        [
            (1, "n", 7, None),
            (1, "a,b", None, "007"),
            (2, "a,b", None, "x"),
            (3, "n", -1, None),
        ],
    ),
    "legal_bike_routes/a ban via ways binds only who rides all of it": QueryCase(
        make_road_with_detour(
            make_turn_restriction(1, "no_straight_on", 10, [11, 12, 13], 14)
        ),
        *routes("01945", "0123", "12345", "543210"),
    ),
    "legal_bike_routes/a ban inside another's course still binds": QueryCase(
        make_road_with_detour(
            make_turn_restriction(1, "no_left_turn", 10, [11, 12, 13], 19),
            make_turn_restriction(2, "no_straight_on", 11, [12], 13),
        ),
        *routes("01945", "0123", "1945", "543210"),
    ),
    "legal_bike_routes/a mandatory course is followed and a broken one ignored": QueryCase(
        make_road_with_detour(
            make_turn_restriction(1, "only_left_turn", 14, [19], 10),
            make_turn_restriction(2, "only_straight_on", 10, [11, 13], 14),
        ),
        *routes("012345", "0123", "12345", "54910"),
    ),
    "legal_bike_routes/access does not open a lock": QueryCase(
        make_road_with_detour(gate=["barrier=gate", "locked=yes", "access=permissive"]),
        *routes("01945", "01943", "1945", "54910"),
    ),
    "legal_bike_routes/an unbuilt road cannot be ridden": QueryCase(
        make_road_with_detour(middle="highway=proposed bicycle=designated"),
        *routes("01945", "01943", "1945", "54910"),
    ),
    "signposted_bike_routes": QueryCase(
        make_road_with_detour()
        | {
            "survey_ways": [way(12, [2, 3], "highway=road", "oneway=yes", version=None)]
        },
        *routes("012345", "0123", "12345", "54910"),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases and return their futures, keyed by case name.

    Queries this small spend most of their time waiting, so they run concurrently.
    """

    def run_case(name, data_dir):
        query = discover_queries()[name.partition("/")[0]]
        return query(spark, write_data_folder(data_dir, CASES[name].tables)).toArrow()

    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp("case"))
            for name in case_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(
        results[name].result().select(CASES[name].columns.split()), CASES[name].rows
    )
