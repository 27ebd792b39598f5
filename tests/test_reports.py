"""End-to-end tests for the standard report jobs, from input files to written output."""

import json
from dataclasses import replace

import pytest

from kerbstone.plans.reports import jobs
from kerbstone.plans.reports.batch import run_reports
from kerbstone.plans.reports.jobs import REPORTS, run_report
from tests.mini_city import EXPECTED_RESULTS
from tests.support import assert_same_rows, collect_rows, read_part_files

EXPECTED_REPORT_LINES = {
    "building_count": ['k="building"\t4'],
    "building_token_split": ["buildingfalse: 226", "buildingtrue: 4"],
    "node_addr_tags_per_street": ["Storgata\t1", "Tøyengata\t1"],
    "most_updated_node_per_document": [
        "Node with id 2 has been updated most times. Numbers of updates: \t9"
    ],
    "highway_node_counts": ["12\t3", "13\t2", "14\t2", "15\t0"],
    "avg_building_nodes_truncated": [
        "The average number of nodes used to form the building ways is: \t3"
    ],
    "lift_gate_ways_by_type_ordered": [
        f"Number of ways of type highway={highway_type} with the tag barrier=lift_gate: \t{n}"
        for highway_type, n in EXPECTED_RESULTS["lift_gate_ways_by_type_ordered"]
    ],
}


@pytest.fixture(scope="module")
def full_run(spark, mini_files, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reports")
    return output_dir, collect_rows(run_reports(spark, *mini_files, str(output_dir)))


def test_full_run_returns_row_count_per_report(full_run):
    assert_same_rows(
        full_run[1], [(name, len(rows)) for name, rows in EXPECTED_RESULTS.items()]
    )


@pytest.mark.parametrize("name", REPORTS)
def test_stored_rows_match_expected_results(spark, full_run, name):
    assert_same_rows(
        spark.read.parquet(f"{full_run[0]}/{name}/rows"), EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize(
    "name", [name for name, report in REPORTS.items() if report.text]
)
def test_text_output_matches_expected_lines(full_run, name):
    assert (
        sorted(read_part_files(full_run[0] / name / "text").splitlines())
        == EXPECTED_REPORT_LINES[name]
    )


@pytest.mark.parametrize(
    "name", ["top_highways_by_nodes", "top_ways_by_humps", "top_bike_start_places"]
)
def test_rankings_are_sorted_by_rank(spark, mini_files, name):
    assert (
        collect_rows(run_report(spark, REPORTS[name], *mini_files))
        == EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize("name", ["top_bike_start_places", "bike_stations_in_extract"])
def test_station_key_restricts_name_matching_to_one_tag_key(spark, mini_files, name):
    result_df = run_report(spark, REPORTS[name], *mini_files, station_key="addr:street")
    assert_same_rows(
        result_df, [row for row in EXPECTED_RESULTS[name] if row[0] != "Torget"]
    )


def test_output_is_sorted_lexicographically_and_malformed_records_are_reported(
    spark, tmp_path, many_partitions
):
    # The unescaped ampersand is synthetic test data.
    malformed_way = '<way id="5"><tag k="name" v="A & B"/></way>'
    ways = [
        f'<way id="{way_id}"><nd/><tag k="highway"/></way>'
        for way_id in ("x", *range(120))
    ]
    (tmp_path / "in.osm").write_text(
        "\n".join(["<osm>", ways[0], malformed_way, *ways[1:], "</osm>"])
    )
    run_report(
        spark,
        jobs.HIGHWAY_NODE_COUNTS,
        str(tmp_path / "in.osm"),
        output=str(tmp_path / "out"),
    )

    assert read_part_files(tmp_path / "out").splitlines() == [
        f"{key}\t1" for key in ["", *sorted(map(str, range(120)))]
    ]
    assert (
        json.loads(read_part_files(tmp_path / "out" / jobs.SKIPPED_FOLDER))["xml_text"]
        == malformed_way
    )


def test_existing_output_dir_raises_and_is_not_modified(spark, mini_files, tmp_path):
    (tmp_path / "keep.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        run_report(spark, jobs.BUILDING_COUNT, mini_files[0], output=str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_rerun_skips_completed_reports_and_retries_failed_ones(
    spark, mini_files, tmp_path, monkeypatch
):
    names = ["building_count", "building_token_split"]
    with monkeypatch.context() as patch:
        failing_report = replace(
            jobs.BUILDING_TOKEN_SPLIT, text=jobs.TextFormat("no_such_column")
        )
        patch.setitem(REPORTS, "building_token_split", failing_report)
        with pytest.raises(ExceptionGroup, match="building_token_split"):
            run_reports(spark, *mini_files, str(tmp_path), names)
    assert not (tmp_path / "building_token_split").exists()
    completed_paths = sorted((tmp_path / "building_count").rglob("*"))

    assert_same_rows(
        run_reports(spark, *mini_files, str(tmp_path), names),
        [(names[0], 1), (names[1], 2)],
    )
    assert sorted((tmp_path / "building_count").rglob("*")) == completed_paths


def test_rerun_raises_when_options_or_input_files_change(spark, mini_files, tmp_path):
    extract_path = tmp_path / "in.osm"
    output_dir = str(tmp_path / "store")
    names = ["top_bike_start_places"]
    extract_path.write_text('<osm><node><tag k="name" v="Torget"/></node></osm>')
    run_reports(spark, str(extract_path), mini_files[1], output_dir, names)
    with pytest.raises(ValueError, match="other files or options"):
        run_reports(
            spark,
            str(extract_path),
            mini_files[1],
            output_dir,
            names,
            station_key="addr:street",
        )
    extract_path.write_text("<osm/>")
    with pytest.raises(ValueError, match="other files or options"):
        run_reports(spark, str(extract_path), mini_files[1], output_dir, names)
