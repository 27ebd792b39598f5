"""Test sketch-based estimates against exact counts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, count_if, expr, lit, struct

from kerbstone.plans.sketches import estimates, queries
from kerbstone.plans.sketches.value_filter import ValueFilter
from tests.support import latest_by_id, read_rows, collect_rows, get_tag_pairs

MAP_TABLES = ("map_nodes", "map_ways", "map_relations")


@pytest.fixture(params=["sample_dir", "dirty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def explode_non_null_tags(rows):
    return [
        (row, *tag) for row in rows for tag in get_tag_pairs(row) if None not in tag
    ]


def test_distinct_tag_values(spark, folder):
    values_by_group = defaultdict(set)
    for row, k, v in explode_non_null_tags(
        row for table in MAP_TABLES for row in read_rows(folder, table)
    ):
        values_by_group[k, row["doc"]].add(v)
        values_by_group[k, None].add(v)
    actual = {
        (k, doc): estimate
        for k, doc, estimate in collect_rows(
            queries.approx_distinct_tag_values(spark, folder)
        )
    }
    assert actual == pytest.approx(
        {group: len(values) for group, values in values_by_group.items()}, rel=0.05
    )


def assert_frequent_tags(actual, exact_counts):
    total = exact_counts.total()
    assert {tag for tag, n in exact_counts.items() if n >= total / 200} <= {
        (k, v) for k, v, *_ in actual
    }
    for k, v, n, total_tags in actual:
        assert (
            exact_counts[k, v] >= total / 400
            and abs(n - exact_counts[k, v]) <= total / 1000
            and total_tags == total
        )


def test_frequent_tags(spark, folder):
    tags = explode_non_null_tags(
        row
        for table in MAP_TABLES
        for row in latest_by_id(read_rows(folder, table)).values()
    )
    assert_frequent_tags(
        collect_rows(queries.approx_frequent_tags(spark, folder)),
        Counter((k, v) for _, k, v in tags),
    )


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark, many_partitions):
    value_col = expr(
        "CASE WHEN id < 1000 THEN 'common' WHEN id < 1499 THEN 'too rare' ELSE string(id) END"
    )
    tags_col = array(struct(lit("a:b").alias("k"), value_col.alias("v")))
    elements_df = spark.range(200_000).withColumns(
        {"version": lit(1), "doc": lit("a.osm"), "tags": tags_col}
    )
    exact_counts = Counter(
        {("a:b", "common"): 1000, ("a:b", "too rare"): 499}
    ) + Counter(range(1499, 200_000))
    assert_frequent_tags(
        collect_rows(estimates.frequent_tags(elements_df)), exact_counts
    )


def test_way_size_quantiles(spark, folder):
    sizes_by_tag = defaultdict(list)
    for row in latest_by_id(read_rows(folder, "map_ways")).values():
        type_tags = {
            k: v
            for k, v in reversed(get_tag_pairs(row))
            if k in ("building", "highway")
        }
        for k, v in type_tags.items():
            sizes_by_tag[k, v].append(len(row["node_refs"]))
    for k, v, way_count, max_nodes, *quantiles in collect_rows(
        queries.approx_way_size_quantiles(spark, folder)
    ):
        sizes = sizes_by_tag.pop((k, v))
        assert (way_count, max_nodes) == (len(sizes), max(sizes)) and set(
            quantiles
        ) <= set(sizes)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                sum(size < value for size in sizes) <= (probability + 0.01) * way_count
            )
            assert (
                sum(size <= value for size in sizes) >= (probability - 0.01) * way_count
            )
    assert not sizes_by_tag


def test_weekly_edited_elements(spark, folder):
    edits = {edit["edit_id"]: edit for edit in read_rows(folder, "map_edits")}.values()
    actual = collect_rows(queries.approx_weekly_edited_elements(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(
        {edit["edited_at"].date() for edit in edits}
    )
    for week_end, edit_count, element_count, editor_count in actual:
        week_edits = [
            edit
            for edit in edits
            if 0 <= (week_end - edit["edited_at"].date()).days < 7
        ]
        assert edit_count == len(week_edits)
        assert element_count == pytest.approx(
            len({(edit["kind"], edit["id"]) for edit in week_edits}), rel=0.05
        )
        assert editor_count == pytest.approx(
            len({edit["uid"] for edit in week_edits} - {None}), rel=0.05
        )


def test_station_filter_has_no_false_negatives(spark, folder):
    tag_values = {
        v
        for table in MAP_TABLES
        for row in read_rows(folder, table)
        for _, v in get_tag_pairs(row)
    }
    trip_counts = Counter(
        {
            trip["trip_id"]: trip["start_station_name"]
            for trip in read_rows(folder, "bike_trips")
        }.values()
    )
    actual = collect_rows(queries.approx_stations_in_extract(spark, folder))
    assert {name: n for name, n, _ in actual} == {
        name: n for name, n in trip_counts.items() if name is not None
    }
    assert all(maybe_present for name, _, maybe_present in actual if name in tag_values)
    assert (
        sum(
            maybe_present for name, _, maybe_present in actual if name not in tag_values
        )
        <= 1
    )


def test_persisted_filter_has_low_false_positive_rate(spark, tmp_path):
    names_df = spark.range(100_000).select(
        (col("id") < 50_000).alias("known"), expr("'street ' || id").alias("name")
    )
    ValueFilter.build(names_df.filter("known"), "name", str(tmp_path / "filter"))
    flagged_df = ValueFilter.load(spark, str(tmp_path / "filter")).screen(
        names_df, "name"
    )
    positive_counts = dict(
        collect_rows(flagged_df.groupBy("known").agg(count_if("maybe_present")))
    )
    assert positive_counts[True] == 50_000 and positive_counts[False] < 250
