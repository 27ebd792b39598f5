"""Test the command-line interface."""

import pytest

from kerbstone import cli
from tests.support import read_part_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def run(*args):
    return cli.main([str(arg) for arg in args])


def parse_printed_rows(capsys):
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]]


def test_report_writes_output_and_fails_if_it_already_exists(mini_files, tmp_path):
    args = (
        "building_count",
        "--master",
        "local[2]",
        "--extracts",
        mini_files[0],
        "--output",
        tmp_path / "out",
    )
    assert run(*args) == 0
    assert read_part_files(tmp_path / "out") == 'k="building"\t4\n'
    assert run(*args) == 1


def test_missing_input_fails(tmp_path):
    assert run("most_updated_node", "--extracts", tmp_path / "missing.osm") == 1


def test_prints_stations_sorted_by_place_and_description(mini_files, capsys):
    extracts, trips = mini_files
    assert (
        run(
            "bike_stations_in_extract",
            "--extracts",
            extracts,
            "--trips",
            trips,
            "--tag-key",
            "addr:street",
        )
        == 0
    )
    expected = [
        ["Storgata", "by the tram stop"],
        ["Storgata", "north side, by the bank"],
        ["Tøyengata", "NULL"],
    ]
    assert parse_printed_rows(capsys) == expected


def test_failed_report_exits_nonzero_without_blocking_other_reports(
    mini_files, tmp_path
):
    report_names = ("top_bike_start_places", "building_count")
    assert (
        run(
            "reports",
            "--extracts",
            mini_files[0],
            "--store",
            tmp_path,
            "--only",
            *report_names
        )
        == 1
    )
    assert [(tmp_path / name).exists() for name in report_names] == [False, True]


def test_raw_files_can_be_ingested_merged_and_queried(mini_files, tmp_path, capsys):
    assert (
        run("ingest", "--extracts", mini_files[0], "--store", tmp_path / "loads") == 0
    )
    assert sorted(map(" ".join, parse_printed_rows(capsys))) == [
        "node 5 0 0",
        "relation 1 0 0",
        "way 7 0 0",
    ]
    assert (
        run("merge", "--store", tmp_path / "loads", "--output", tmp_path / "map") == 0
    )
    assert run("query", "dangling_references", "--tables", tmp_path / "map") == 0
    assert parse_printed_rows(capsys) == [["way", "11", "2", "node", "99"]]


@pytest.mark.parametrize(
    "command",
    [
        "merge --output",
        "parse --output",
        "summarise_tags --output",
        "tiles --output",
        "rank_highways --output",
        "export --key building --values house garage --output",
        "apply_edits --store",
        "stream street_address_counts --store",
        "query way_defects --output",
    ],
)
def test_table_commands_write_part_files(dirty_dir, tmp_path, command):
    assert run(*command.split(), tmp_path / "result", "--tables", dirty_dir) == 0
    assert any((tmp_path / "result").rglob("part-*"))
