"""Test the on-disk output of the ingestion and maintenance jobs."""

import math
from collections import Counter
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import array_compact, col, expr

from kerbstone.filesystem import list_names, published
from kerbstone.operators.elements import union_elements, get_latest_elements
from kerbstone.plans.census.features import rank_all_highways
from kerbstone.plans.loading.ingest import ExtractWarehouse
from kerbstone.plans.upkeep.export import export_ways
from kerbstone.plans.upkeep.merge import merge_extracts
from kerbstone.plans.upkeep.stored_map import StoredMap
from kerbstone.plans.upkeep.tiles import read_tile, split_into_tiles
from kerbstone.sinks import tables as table_sinks
from kerbstone.sinks.xml import write_extract
from kerbstone.sources.lines import read_lines
from kerbstone.sources.tables import Tables
from kerbstone.sources.xml_parsing import scan_elements
from tests.support import (
    assert_same_rows,
    latest_by_id,
    make_df,
    has_valid_coordinates,
    node,
    read_rows,
    collect_rows,
    way,
    read_part_files,
)


@pytest.fixture
def tables(spark, dirty_dir):
    return Tables(spark, dirty_dir)


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(RuntimeError), published(
        spark, str(tmp_path / "out")
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise RuntimeError("stopped on purpose")
    assert list_names(spark, str(tmp_path)) == []


@pytest.mark.parametrize("rewrite_share", [0.25, 10])
def test_upsert_replaces_all_rows_per_key_and_ignores_replayed_batches(
    spark, tmp_path, monkeypatch, rewrite_share
):
    monkeypatch.setattr(table_sinks, "REWRITE_SHARE", rewrite_share)
    monkeypatch.setattr(table_sinks, "MAX_CHANGE_COMMITS", 2)
    table = table_sinks.KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"]
    )
    expected = []
    for batch_id, keys in enumerate(["aabc", "ad", "bbd", "a", "e"]):
        previous_rows, batch_rows = expected, [(key, batch_id) for key in keys]
        expected = [row for row in previous_rows if row[0] not in keys] + batch_rows
        table.upsert(batch_id, spark.createDataFrame(batch_rows, table.schema))
        table.upsert(batch_id, spark.createDataFrame([("replayed", 0)], table.schema))
        assert_same_rows(table.read(), expected)
        assert_same_rows(table.read(before=batch_id), previous_rows)


def test_truncated_file_is_reloaded_once_complete(spark, tmp_path):
    warehouse = ExtractWarehouse(spark, str(tmp_path))
    xml_text = '<osm><node id="1"/><node id="2"/></osm>'
    for content in (xml_text[:27], xml_text):
        warehouse.load(
            make_df(
                spark,
                "extract_lines",
                [{"doc": "a.osm", "line_no": 0, "line": content}],
            )
        )
    assert_same_rows(warehouse.table("nodes").select("id"), [(1,), (2,)])
    assert_same_rows(
        warehouse.table("ledger").select("loaded", "malformed", "file_closed"),
        [(2, 0, True)],
    )
    assert warehouse.table("quarantine").isEmpty()


def test_load_is_idempotent_and_ledger_matches_table_counts(spark, tables, tmp_path):
    bulk, incremental = (
        ExtractWarehouse(spark, str(tmp_path / name))
        for name in ("at-once", "in-steps")
    )
    bulk.load(tables.extract_lines)
    for lines_df in (
        tables.extract_lines.filter("doc = '2.osm'"),
        tables.extract_lines,
        tables.extract_lines,
    ):
        incremental.load(lines_df)
    for name in ("nodes", "ways", "relations", "quarantine", "ledger"):
        assert_same_rows(incremental.table(name), bulk.table(name))

    stored_counts = Counter(
        collect_rows(incremental.table("quarantine").select("doc", "kind", "reason"))
    )
    for kind in ("node", "way", "relation"):
        assert (
            incremental.table(f"{kind}s").schema == tables.read(f"map_{kind}s").schema
        )
        stored_counts.update(
            (row["doc"], kind, "loaded")
            for row in incremental.table(f"{kind}s").collect()
        )
    ledger_rows = incremental.table("ledger").collect()
    assert stored_counts == Counter(
        {
            (r["doc"], r["kind"], status): r[status]
            for r in ledger_rows
            for status in ("loaded", "malformed", "bad_id")
        }
    )


def test_merge_writes_data_folder_with_full_latest_rows(spark, tables, tmp_path):
    merged = Tables(spark, str(tmp_path / "merged"))
    merge_extracts(tables.nodes, tables.ways, tables.relations, merged.folder)
    for name in ("map_nodes", "map_ways", "map_relations"):
        expected = sorted(latest_by_id(read_rows(tables.folder, name)).items())
        assert merged.read(name).orderBy("id").toArrow().to_pylist() == [
            row for _, row in expected
        ]


def test_applying_edits_is_order_independent_and_idempotent(spark, tables, tmp_path):
    bulk, incremental = (
        StoredMap(spark, str(tmp_path / name)) for name in ("at-once", "in-steps")
    )
    bulk.start_from(tables.nodes, tables.ways)
    bulk.apply(tables.edits)
    for predicate in (
        "change_type = 'delete'",
        "edit_id < 200",
        "edit_id >= 200",
        "true",
    ):
        incremental.start_from(tables.nodes, tables.ways)
        incremental.apply(tables.edits.filter(predicate))
    for kind in ("node", "way"):
        assert_same_rows(incremental.table(kind), bulk.table(kind))


def test_full_map_round_trips_through_xml(spark, tables, tmp_path):
    write_extract(get_latest_elements(tables.elements), str(tmp_path / "xml"), files=3)
    roots = [
        ElementTree.parse(path).getroot() for path in (tmp_path / "xml").glob("part-*")
    ]
    assert [root.tag for root in roots] == ["osm"] * 3
    for kinds in ([child.tag for child in root] for root in roots):
        assert kinds == sorted(kinds, key=["node", "way", "relation"].index)

    lines_df = read_lines(spark, str(tmp_path / "xml"))
    # XML cannot represent nulls: null references are dropped, and null tags or members are read back with null fields.
    normalized_cols = {
        "node_refs": array_compact("node_refs"),
        "tags": expr("transform(tags, t -> struct(t.k, t.v))"),
        "members": expr("transform(members, m -> struct(m.kind, m.ref, m.role))"),
    }
    for kind in ("node", "way", "relation"):
        actual_df = scan_elements(lines_df, kind).drop("doc")
        source_df = get_latest_elements(tables.elements).filter(col("kind") == kind)
        assert_same_rows(
            actual_df, source_df.withColumns(normalized_cols).select(actual_df.columns)
        )


def test_xml_preserves_edge_case_floats_and_drops_only_illegal_characters(
    spark, tmp_path
):
    positions = [
        (1e-9, -0.0000841),
        (math.nan, math.inf),
        (1e30, 0.1 + 0.2),
        (0.0, 1e-7),
    ]
    nodes_df = make_df(
        spark,
        "map_nodes",
        [
            node(ref, *position, "a= \x00\r\n\x85\uffff&#9; ")
            for ref, position in enumerate(positions)
        ],
    )
    write_extract(
        union_elements(nodes_df, make_df(spark, "map_ways", [])), str(tmp_path / "xml")
    )
    actual_df = scan_elements(read_lines(spark, str(tmp_path / "xml")), "node").select(
        "id", "lat", "lon", "tags.v"
    )
    assert_same_rows(
        actual_df,
        [
            (ref, *position, [" \r\n\x85&#9; "])
            for ref, position in enumerate(positions)
        ],
    )


def test_export_filters_by_tag_values(spark, tmp_path):
    nodes_df = make_df(spark, "map_nodes", [node(ref, 1.0, 2.0) for ref in range(4)])
    ways = [
        way(1, [0, 1], "waterway", "waterway=river"),
        way(2, [1, 2], "waterway=ditch"),
        way(3, [3], "name=river"),
    ]
    export_ways(
        nodes_df,
        make_df(spark, "map_ways", ways),
        str(tmp_path / "xml"),
        "waterway",
        ["river", "canal"],
    )
    exported = [
        child
        for path in (tmp_path / "xml").glob("part-*")
        for child in ElementTree.parse(path).getroot()
    ]
    assert sorted((child.tag, child.get("id")) for child in exported) == [
        ("node", "0"),
        ("node", "1"),
        ("way", "1"),
    ]


def test_tile_contains_all_nodes_referenced_by_its_ways(spark, tables, tmp_path):
    summary_df = split_into_tiles(tables.nodes, tables.ways, str(tmp_path / "tiles"))
    nodes, ways = (
        latest_by_id(read_rows(tables.folder, name))
        for name in ("map_nodes", "map_ways")
    )
    extra_node_tiles_df = summary_df.filter("extra_nodes > 0").select(
        "tile_y", "tile_x"
    )
    for tile in collect_rows(extra_node_tiles_df.orderBy("tile_x", "tile_y").limit(3)):
        in_tile_ids = {
            ref
            for ref, n in nodes.items()
            if has_valid_coordinates(n)
            and (n["lat"] * 128 // 1, n["lon"] * 128 // 1) == tile
        }
        expected_ways = [
            (row["id"], row["node_refs"])
            for row in ways.values()
            if in_tile_ids & set(row["node_refs"])
        ]
        expected_node_ids = in_tile_ids | {
            ref for _, refs in expected_ways for ref in refs if ref in nodes
        }
        tile_nodes_df, tile_ways_df = read_tile(spark, str(tmp_path / "tiles"), *tile)
        assert_same_rows(tile_ways_df.select("id", "node_refs"), expected_ways)
        assert_same_rows(
            tile_nodes_df.select("id", "tags"),
            [(ref, nodes[ref]["tags"]) for ref in expected_node_ids],
        )


def test_ranking_is_globally_sorted_across_part_files(
    tables, tmp_path, many_partitions
):
    ranking_df = rank_all_highways(tables.ways, str(tmp_path / "ranking"))
    assert len(list((tmp_path / "ranking").glob("part-*"))) > 1
    expected_lines = [
        f"{way_id}\t{node_count}"
        for way_id, node_count, _ in collect_rows(ranking_df.orderBy("rank_no"))
    ]
    assert read_part_files(tmp_path / "ranking").splitlines() == expected_lines
