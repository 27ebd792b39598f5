"""Test properties that only matter at cluster scale by inspecting query plans."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha1

from kerbstone.catalog import discover_queries, get_reference_sql
from kerbstone.filesystem import exists
from kerbstone.operators.joins import (
    flag_refs_to_nodes,
    skew_safe_join,
    filter_refs_to_nodes,
)
from kerbstone.plans.loading import inference, splitting
from kerbstone.plans.reports import inputs
from kerbstone.sources.lines import read_markup
from kerbstone.workspace import delete_materialized, materialize, get_shared_folder
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_splits_hot_key_when_other_side_is_grouped_by_join_key(
    spark, spark_settings, capsys
):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).select(
        expr("IF(id % 3 = 0, 0, id) AS key"), sha1(F.bin("id"))
    )
    joined_df = skew_safe_join(
        skewed_df, spark.range(90_000).groupBy(F.abs("id").alias("key")).count(), "key"
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


@pytest.mark.parametrize(
    "name",
    [
        "top_highways_by_nodes",
        "most_updated_node",
        "top_ways_by_humps",
        "top_bike_start_places",
    ],
)
def test_rankings_from_raw_files_avoid_python_udfs_and_global_sorts(
    spark, dirty_dir, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, dirty_dir), capsys)
    assert "TakeOrderedAndProject" in plan
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|rangepartitioning|SinglePartition", plan
    )


def test_schemaless_xml_read_avoids_python_udfs(spark, dirty_dir, capsys, monkeypatch):
    monkeypatch.setattr(inference, "materialize", lambda df, label: df)
    for name in ("xml_extract", "infer_xml_schema"):
        assert not re.search(
            "Python|Arrow", get_query_plan(QUERIES[name](spark, dirty_dir), capsys)
        )


def test_schema_inference_trims_and_validates_each_record_once(
    spark, dirty_dir, capsys, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        inference, "materialize", lambda df, label: staged_dfs.append(df) or df
    )
    QUERIES["infer_xml_schema"](spark, dirty_dir)
    plan = get_query_plan(staged_dfs[0], capsys)
    # One rtrim is for records within a block, the other for records reassembled across block boundaries.
    assert plan.count("rtrim(") == 2
    assert not re.search("Condition.*from_xml", plan)


def test_reports_share_a_single_scan_of_the_extracts(
    spark, dirty_dir, capsys, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        inputs, "materialize", lambda df, label: staged_dfs.append(df) or df
    )
    shared_inputs = inputs.StagedInputs(spark, f"{dirty_dir}/extract_lines.parquet")
    for df in (
        shared_inputs.tags(None),
        shared_inputs.elements("node"),
        shared_inputs.elements("way"),
    ):
        assert df.columns and len(staged_dfs) == 1
    staged_dfs[0].toArrow()
    assert (
        get_query_plan(staged_dfs[0], capsys)
        .split("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


def test_each_record_is_parsed_once(spark, dirty_dir, capsys):
    assert (
        get_query_plan(QUERIES["scan_xml_ways"](spark, dirty_dir), capsys).count(
            "from_xml("
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "scan_xml_ways",
        "scan_xml_records",
        "export_highway_extract",
        "top_ways_by_humps",
    ],
)
def test_extract_text_is_scanned_and_shuffled_once(spark, dirty_dir, capsys, name):
    df = QUERIES[name](spark, dirty_dir)
    df.toArrow()
    final_plan = get_query_plan(df, capsys).split("== Initial Plan ==")[0]
    assert len(re.findall("Scan (?:parquet|text)", final_plan)) == 1


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_block_record_counts_are_computed_once(
    spark, dirty_dir, spark_settings, capsys, broadcast_limit
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    df = QUERIES["scan_xml_records"](spark, dirty_dir)
    df.toArrow()
    df.explain()
    assert (
        capsys.readouterr()
        .out.split("== Initial Plan ==")[0]
        .count("partial_max(place")
        == 1
    )


def test_split_outputs_are_read_with_partition_pruning(
    spark, mini_files, tmp_path, capsys
):
    original_max_writers = spark.conf.get(splitting._MAX_FILE_WRITERS_CONF)
    records_df = splitting.split_extracts(
        read_markup(spark, mini_files[0]), str(tmp_path / "out")
    )
    assert re.search(
        r"PartitionFilters: .*quarantined",
        get_query_plan(records_df.filter("status = 'quarantined'"), capsys),
    )
    assert spark.conf.get(splitting._MAX_FILE_WRITERS_CONF) == original_max_writers


@pytest.mark.parametrize(
    "name",
    ["resolve_way_nodes", "road_graph_edges", "unused_nodes", "top_ways_by_humps"],
)
def test_node_refs_are_not_broadcast_despite_small_size_estimate(
    spark, dirty_dir, capsys, name
):
    assert "Broadcast" not in get_query_plan(QUERIES[name](spark, dirty_dir), capsys)


@pytest.mark.parametrize(
    ("broadcast_limit", "is_shuffled"), [("10m", False), ("10b", True)]
)
def test_node_refs_are_shuffled_only_when_nodes_exceed_broadcast_threshold(
    spark, spark_settings, capsys, broadcast_limit, is_shuffled
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    refs_df = spark.range(1).selectExpr("explode(array(1L, 2L, 2L, NULL)) AS node_id")
    humps_df = spark.range(2, 4).toDF("node_id")
    filtered_df = filter_refs_to_nodes(refs_df, humps_df)
    flagged_df = flag_refs_to_nodes(refs_df, humps_df, "is_hump")
    assert all(
        ("hashpartitioning" in get_query_plan(df, capsys)) == is_shuffled
        for df in (filtered_df, flagged_df)
    )
    assert_same_rows(filtered_df, [(2,), (2,)])
    assert_same_rows(flagged_df, [(1, False), (2, True), (2, True), (None, False)])


def test_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, dirty_dir, capsys
):
    plan = get_query_plan(QUERIES["building_footprints"](spark, dirty_dir), capsys)
    assert plan.count("row_number(), 1, Partial") == 2
    assert (
        "ReadSchema: struct<id:bigint,version:bigint,doc:string,lat:double,lon:double>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "station_name_history",
        "rank_all_highways",
        "scan_xml_records",
        "nearest_road_to_station",
    ],
)
def test_results_match_sql_with_many_partitions_and_no_broadcast(
    spark, dirty_dir, spark_settings, many_partitions, name
):
    spark_settings(
        {
            "spark.sql.shuffle.partitions": "37",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_same_rows(
        QUERIES[name](spark, dirty_dir),
        run_sql(dirty_dir, get_reference_sql(QUERIES[name])),
    )


def test_materialize_uses_checkpoint_dir_and_delete_rejects_other_dataframes(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    files = materialized_df.inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )
    with pytest.raises(KeyError):
        delete_materialized(spark.read.parquet(*files))
    delete_materialized(materialized_df)
    assert not any(exists(spark, path) for path in files)


def test_cluster_without_checkpoint_dir_raises():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
