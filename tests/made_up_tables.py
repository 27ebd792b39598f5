"""Generate small test tables that are far dirtier than real data. All values, including corrupted text, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import quoteattr

from tests.support import node, make_line_rows, way

STREETS = ["Storgata"] * 9 + [
    "storgata",
    " Storgata",
    "Stor  gata",
    "Storgatan",
    "Stoorgata",
    "Torget",
    "Tørget",
    "",
]
STREETS += [
    "Åsen",
    "A\u030asen",
    "Øvre\u00a0vei",
    "Øvre vei",
    'The "A & B" <way>',
    "a\tb\nc",
    "🚲gata",
    " ",
    None,
]
TAG_VALUES = {
    "addr:street": STREETS,
    "name": STREETS,
    "addr:housenumber": [
        "1",
        "1 a",
        "1A",
        "007",
        "+5",
        " 2",
        "99999999999999999999",
        "",
        None,
    ],
    "addr:city": ["By", " by", None],
    "building": ["yes", "no", "house", "garage", "House", None],
    "highway": [
        "path",
        "service",
        "road",
        "unclassified",
        "primary",
        "residential",
        "residential",
        "path ",
        None,
    ],
    "barrier": ["lift_gate", "lift_gate", "gate", None],
    "traffic_calming": ["hump", "hump", "bump"],
    "maxspeed": ["30", "050", "20 mph"],
    "shop": ["bakery"],
    "amenity": ["cafe"],
    "Building": ["yes"],
    "": ["x"],
    None: ["hump", None],
}
START_TIME = datetime(2023, 11, 18, 22, tzinfo=UTC)
NODE_IDS = range(-5, 300)

# Random ways are too densely connected for a lift gate to affect reachability, so these are defined by hand.
GATE_NODES = [node(ref, 59.9, 0.03, "barrier=lift_gate") for ref in range(900, 906)]
GATED_ROADS = [
    way(1000, [1001, 1002, 900, 1003], "highway=road", "highway=tertiary"),
    *(
        way(way_id, refs, "highway=service")
        for way_id, refs in {
            1001: [1002, 1010, 901, 1011, 1012, 1011],
            1002: [1012, 902, 903, 1013],
            1003: [900, 1020],
            1004: [1001, 904, 1030, 1031],
            1005: [1031, 1003],
            1006: [1013, None, 1040, 905, 1041],
        }.items()
    ),
]


def generate_dirty_tables(seed):
    """Return rows by table name, with nulls, duplicate rows, duplicate keys and skewed keys."""
    rng = random.Random(seed)
    return {
        "extract_lines": [
            line for i in range(4) for line in _random_extract_lines(rng, i)
        ],
        "trip_lines": [line for i in range(4) for line in _random_trip_lines(rng, i)],
        "xml_records": [
            {"record_id": i, "doc": "a.osm", "xml_text": _random_record_text(rng)}
            for i in range(150)
        ],
        "map_nodes": _elements(rng, NODE_IDS, _random_position) + GATE_NODES,
        "map_ways": _elements(rng, range(120), _random_node_refs) + GATED_ROADS,
        "map_relations": _elements(rng, range(25), _random_members),
        "map_edits": _with_duplicates(rng, [_random_edit(rng, i) for i in range(400)]),
        "bike_stations": [
            {"station_id": i, **_random_position(rng)} for i in range(12)
        ],
        "bike_trips": _with_duplicates(rng, [_random_trip(rng, i) for i in range(500)]),
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 0.34 else rng.choice(values)


def _with_duplicates(rng, rows):
    rows = rows + [_skewed_choice(rng, rows) for _ in range(len(rows) // 2)]
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    return START_TIME + timedelta(
        minutes=10 * rng.randrange(400), microseconds=rng.choice([0, 0, 0, 1])
    )


def _random_tags(rng):
    keys = rng.choices(
        [*TAG_VALUES, "highway", "highway", "building", "addr:street"],
        k=rng.choice([0, 1, 3, 5, 8]),
    )
    return [{"k": key, "v": rng.choice(TAG_VALUES[key])} for key in keys]


def _random_position(rng):
    edge_cases = [
        (None, 0.0),
        (59.9, None),
        (95.0, 0.0),
        (0.0, 0.0),
        (-0.0, 0.0),
        (59.9, 181.0),
        (59.9, 0.001),
    ]
    lat, lon = (
        rng.choice(edge_cases)
        if rng.random() < 0.1
        else (rng.uniform(59.89, 59.91), rng.uniform(-0.02, 0.02))
    )
    return {"lat": lat, "lon": lon}


def _random_node_refs(rng):
    if rng.random() < 0.15:
        refs = rng.sample([10, 11, 12, 13], 4)
    else:
        refs = [
            rng.choice([None, 9999, 7]) if rng.random() < 0.08 else rng.choice(NODE_IDS)
            for _ in range(rng.randrange(7))
        ]
    return {"node_refs": refs + refs[: rng.randrange(2)]}


def _random_members(rng):
    kinds = ["node", "way", "relation", "relation", "Way", None]
    roles = ["outer", "inner", "", None]
    return {
        "members": [
            _maybe_null(
                rng,
                {
                    "kind": rng.choice(kinds),
                    "ref": _maybe_null(rng, rng.randrange(30)),
                    "role": rng.choice(roles),
                },
            )
            for _ in range(rng.randrange(12))
        ],
        "tags": [
            *_random_tags(rng),
            {"k": "type", "v": rng.choice(["route", "route", "network"])},
        ],
    }


def _random_changeset_fields(rng):
    tags = [_maybe_null(rng, tag) for tag in _random_tags(rng)]
    return {
        "changeset": _maybe_null(rng, rng.randrange(30)),
        "uid": _maybe_null(rng, _skewed_choice(rng, range(6))),
        "tags": tags,
    }


def _elements(rng, ids, make_fields):
    rows = [
        {
            "id": element_id,
            "doc": doc,
            "version": _maybe_null(rng, rng.randrange(1, 5)),
            "edited_at": _maybe_null(
                rng, datetime(rng.randrange(2019, 2023), 1, 1, tzinfo=UTC)
            ),
            **_random_changeset_fields(rng),
            **make_fields(rng),
        }
        for element_id in ids
        for doc in rng.sample(["a.osm", "B.osm", "ø.osm"], rng.choice([1, 1, 2, 3]))
    ]
    return _with_duplicates(rng, rows)


def _random_edit(rng, edit_id):
    return {
        "edit_id": edit_id,
        "published_at": _random_timestamp(rng),
        "change_type": rng.choice(["create", "modify", "modify", "delete", "revert"]),
        "kind": rng.choice(["node", "node", "way", "relation"]),
        "id": _skewed_choice(rng, range(90, 140)),
        "version": rng.choice([1, 2, 3, 4, 5, 6, 70_000, 70_001, 2**40]),
        "edited_at": _random_timestamp(rng),
        **_random_changeset_fields(rng),
        **_random_position(rng),
        **_random_node_refs(rng),
    }


def _random_trip(rng, trip_id):
    started_at = _random_timestamp(rng)
    return {
        "trip_id": trip_id,
        "published_at": started_at
        + timedelta(hours=rng.choice([1, 24, 24, 50]), microseconds=rng.randrange(2)),
        "started_at": _maybe_null(rng, started_at),
        "ended_at": _maybe_null(
            rng, started_at + timedelta(minutes=rng.choice([-10, 0, 10, 20, 600]))
        ),
        "duration": _maybe_null(rng, rng.choice([-5, 0, 60, 61, 300, 900, 10**6])),
        "start_station_id": _maybe_null(rng, _skewed_choice(rng, range(14))),
        "start_station_name": rng.choice(
            [name for name in STREETS if "\n" not in (name or "")]
            + ["Utenfor", "Trget"]
        ),
        "start_station_description": rng.choice(
            [None, None, None, None, "", "by the tram"]
        ),
        "end_station_id": _maybe_null(rng, rng.randrange(15)),
    }


def _random_xml_attributes(rng, values):
    attributes = [
        f" {name}={quoteattr(str(value))}"
        for name, value in values.items()
        if value is not None
    ]
    text = rng.choice(["", "", "", "\n", "\t"]).join(
        rng.sample(attributes, len(attributes))
    )
    return (
        text.encode("ascii", "xmlcharrefreplace").decode()
        if rng.random() < 0.3
        else text
    )


def random_xml_element(rng):
    """Return a randomly formatted node, way or relation as XML; about one in five is malformed."""
    kind = rng.choice(["node", "node", "way", "way", "relation"])
    element_id = rng.choice([None, "", "x", "+3", " 4", 2**63, *range(12)])
    children = [
        f"<tag{_random_xml_attributes(rng, tag)}{rng.choice(['/>', '/>', ' />', '></tag>'])}"
        for tag in _random_tags(rng)
    ]
    for _ in range(0 if kind == "node" else rng.randrange(6)):
        ref = _random_xml_attributes(rng, {"ref": rng.choice([None, "x", *range(12)])})
        child = f"<{'nd' if kind == 'way' else 'member'}{ref}/>"
        children.insert(rng.randrange(len(children) + 1), child)
    attributes = {
        "id": element_id,
        "version": rng.choice([None, "v", 0, 1, 2, 9, 10]),
        "user": rng.choice(["a/>b", "ø"]),
    }
    attributes |= {
        "lat": rng.choice(["1.5", "-2", "", "1e3"]),
        "timestamp": "2020-02-29T23:59:59Z",
    }
    start_tag = f"<{kind}{_random_xml_attributes(rng, attributes)}"
    separator = rng.choice(["", "\n  ", "\n\t", "\n\n"])
    text = (
        f"{start_tag}>{separator}{separator.join(children)}{separator}</{kind}>"
        if children
        else f"{start_tag}/>"
    )
    corruptions = [
        ('v="', 'v="A & '),
        ('"/>', "/>"),
        (f"</{kind}>", ""),
        (" id=", " visible=true id="),
    ]
    return text.replace(*rng.choice(corruptions), 1) if rng.random() < 0.25 else text


def _random_record_text(rng):
    text = random_xml_element(rng)
    return rng.choice(
        [text] * 12
        + [
            None,
            "",
            "timed out",
            text[:30],
            text + text,
            f"{text}\n",
            '<bounds id="1"/>',
        ]
    )


def _random_extract_lines(rng, file_index):
    body = "".join(
        rng.choice(["\n ", "\n", "", "\n   \n"]) + random_xml_element(rng)
        for _ in range(80 * file_index)
    )
    footer = "\n</osm>\n" if file_index != 2 else '\n <way id="1" ver'
    text = f'<?xml version="1.0"?>\n<osm>\n <nodes n="1"/>\n <waypoints/>{body}{footer}'
    lines = make_line_rows(
        f"{file_index}.osm", text, step=[1, 1, 700, 10**8][file_index]
    )
    return rng.sample(lines, len(lines))


def _random_trip_lines(rng, file_index):
    values_by_column = {
        "trip_id": ["1", "-2", "5000000000"],
        "duration": ["60", "", "7", "1.5" if file_index == 1 else "8"],
        "started_at": ["2023-10-29 02:30:00", "2023-03-12 02:30:00", '""'],
        "ended_at": [
            "2023-10-02 10:00:00",
            "2023-02-30 10:00:00" if file_index == 2 else "12",
        ],
        "start_station_id": ["11", " 12", "n/a", '"13"'],
        "start_station_name": [
            "Storgata",
            "Storgata",
            '"Torget"',
            "Åsen",
            " Storgata",
            "Utenfor",
            "",
            '""',
        ],
        "start_station_description": [
            "",
            '"north side, by the bank"',
            '"the ""old"" gate"',
            '""""',
        ],
        "bike_type": [""],
    }
    header = rng.sample(list(values_by_column), len(values_by_column) - file_index % 2)
    rows = [
        [rng.choice(values_by_column[name]) for name in header] + ["surplus"]
        for _ in range(40 * file_index)
    ]
    lines = [
        header,
        *(row[: rng.choice([0, 3, 99] + [len(header)] * 9)] for row in rows),
    ]
    return make_line_rows(f"{file_index}.csv", "\n".join(map(",".join, lines)), step=3)[
        ::-1
    ]
