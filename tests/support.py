"""Helpers for building small test tables and comparing results."""

import itertools
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

_INT = pa.int64()
_TEXT = pa.string()
_REAL = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_TAGS_TYPE = pa.list_(pa.struct({"k": _TEXT, "v": _TEXT}))
_LINE_FIELDS = {"doc": _TEXT, "line_no": _INT, "line": _TEXT}
_EDIT_FIELDS = {"edited_at": _TIME, "changeset": _INT, "uid": _INT}
_ELEMENT_FIELDS = {"id": _INT, "version": _INT, "doc": _TEXT, **_EDIT_FIELDS}
_POSITION_FIELDS = {"lat": _REAL, "lon": _REAL}

ARROW_SCHEMAS = {
    "extract_lines": _LINE_FIELDS,
    "trip_lines": _LINE_FIELDS,
    "xml_records": {"record_id": _INT, "doc": _TEXT, "xml_text": _TEXT},
    "map_nodes": {**_ELEMENT_FIELDS, **_POSITION_FIELDS, "tags": _TAGS_TYPE},
    "map_ways": {**_ELEMENT_FIELDS, "node_refs": pa.list_(_INT), "tags": _TAGS_TYPE},
    "map_relations": {
        **_ELEMENT_FIELDS,
        "members": pa.list_(pa.struct({"kind": _TEXT, "ref": _INT, "role": _TEXT})),
        "tags": _TAGS_TYPE,
    },
    "map_edits": {
        **{
            "edit_id": _INT,
            "published_at": _TIME,
            "change_type": _TEXT,
            "kind": _TEXT,
            "id": _INT,
            "version": _INT,
        },
        **{
            **_EDIT_FIELDS,
            **_POSITION_FIELDS,
            "node_refs": pa.list_(_INT),
            "tags": _TAGS_TYPE,
        },
    },
    "bike_stations": {
        "station_id": _INT,
        "station_name": _TEXT,
        **_POSITION_FIELDS,
        "capacity": _INT,
    },
    "bike_trips": {
        **{
            "trip_id": _INT,
            "published_at": _TIME,
            "started_at": _TIME,
            "ended_at": _TIME,
            "duration": _INT,
        },
        **{
            "start_station_id": _INT,
            "start_station_name": _TEXT,
            "start_station_description": _TEXT,
        },
        **{"end_station_id": _INT, "end_station_name": _TEXT},
    },
}
ARROW_SCHEMAS |= {
    f"survey_{kind}": ARROW_SCHEMAS[f"map_{kind}"]
    for kind in ("nodes", "ways", "relations")
}


def make_arrow_table(table, rows):
    """Build an Arrow table from dict rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), pa.schema(ARROW_SCHEMAS[table]))


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_data_folder(data_dir, tables):
    """Write every table as Parquet; those missing from `tables` are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for table in ARROW_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            f"{data_dir}/{table}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def latest_by_id(rows):
    """Map each id to its highest-version row, breaking ties by the smallest doc."""
    ranked = sorted(
        rows,
        key=lambda row: (row["version"] is None, -(row["version"] or 0), row["doc"]),
    )
    return {row["id"]: row for row in reversed(ranked)}


def get_tag_pairs(row):
    """Return an element's tags as `(k, v)` pairs, skipping null entries."""
    return [(tag["k"], tag["v"]) for tag in row["tags"] if tag]


def make_tags(*tag_strings):
    """Tags from texts such as "highway=path"."""
    return [
        dict(zip("kv", tag_string.split("=", 1), strict=False))
        for tag_string in tag_strings
    ]


def node(node_id, lat, lon, *tags, version=1, doc="a.osm"):
    return {
        "id": node_id,
        "version": version,
        "doc": doc,
        "lat": lat,
        "lon": lon,
        "tags": make_tags(*tags),
    }


def way(way_id, node_refs, *tags, version=1, doc="a.osm"):
    return {
        "id": way_id,
        "version": version,
        "doc": doc,
        "node_refs": list(node_refs),
        "tags": make_tags(*tags),
    }


def relation(relation_id, members, *tags):
    members = [{"kind": kind, "ref": ref, "role": role} for kind, ref, role in members]
    return {
        "id": relation_id,
        "version": 1,
        "doc": "a.osm",
        "members": members,
        "tags": make_tags(*tags),
    }


def make_line_rows(doc, text, step=1):
    return [
        {"doc": doc, "line_no": i * step, "line": line}
        for i, line in enumerate(text.split("\n"))
    ]


def has_valid_coordinates(row):
    return (
        row["lat"] is not None
        and row["lon"] is not None
        and abs(row["lat"]) <= 90
        and abs(row["lon"]) <= 180
    )


def haversine_metres(a, b):
    dlat = math.radians(b["lat"] - a["lat"])
    dlon = math.radians(b["lon"] - a["lon"])
    cos_product = math.cos(math.radians(a["lat"])) * math.cos(math.radians(b["lat"]))
    return (
        2
        * 6371000
        * math.asin(
            min(
                1,
                math.sqrt(
                    math.sin(dlat / 2) ** 2 + cos_product * math.sin(dlon / 2) ** 2
                ),
            )
        )
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in ARROW_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps converted to naive UTC."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(to_naive_utc, row))
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, applying a tolerance to floating-point columns only."""

    def sort_rows(rows):
        rows = rows if isinstance(rows, list) else collect_rows(rows)
        return sorted(
            rows,
            key=lambda row: (
                repr([value for value in row if not isinstance(value, float)]),
                repr(row),
            ),
        )

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-7, abs=1e-8, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    for actual_row, expected_row in itertools.zip_longest(
        sort_rows(actual), sort_rows(expected)
    ):
        assert actual_row == (
            expected_row and tuple(map(approx_if_float, expected_row))
        ), f"found {actual_row}, expected {expected_row}"


def read_part_files(output_dir):
    """Return the concatenated contents of a directory's part files, in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    )
