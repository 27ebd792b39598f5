"""Explicit schemas for the input tables."""

ELEMENT_KINDS = ("node", "way", "relation")

TAGS = "array<struct<k: string, v: string>>"
MEMBERS = "array<struct<kind: string, ref: bigint, role: string>>"

LINES = "doc string, line_no bigint, line string"
XML_RECORDS = "record_id bigint, doc string, xml_text string"

_COMMON_FIELDS = "id bigint, version bigint, doc string, edited_at timestamp, changeset bigint, uid bigint"
NODES = f"{_COMMON_FIELDS}, lat double, lon double, tags {TAGS}"
WAYS = f"{_COMMON_FIELDS}, node_refs array<bigint>, tags {TAGS}"
RELATIONS = f"{_COMMON_FIELDS}, members {MEMBERS}, tags {TAGS}"

COMMON_COLUMNS = ("id", "version", "doc", "edited_at", "changeset", "uid")
ELEMENT_COLUMNS = {
    "node": (*COMMON_COLUMNS, "lat", "lon", "tags"),
    "way": (*COMMON_COLUMNS, "node_refs", "tags"),
    "relation": (*COMMON_COLUMNS, "members", "tags"),
}

EDITS = (
    "edit_id bigint, published_at timestamp, change_type string, kind string, id bigint, version bigint, "
    f"edited_at timestamp, changeset bigint, uid bigint, lat double, lon double, node_refs array<bigint>, tags {TAGS}"
)

STATIONS = (
    "station_id bigint, station_name string, lat double, lon double, capacity bigint"
)
TRIPS = (
    "trip_id bigint, published_at timestamp, started_at timestamp, ended_at timestamp, duration bigint, "
    "start_station_id bigint, start_station_name string, start_station_description string, "
    "end_station_id bigint, end_station_name string"
)
