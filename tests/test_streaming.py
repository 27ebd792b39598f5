"""Test the streaming jobs with out-of-order rows, multiple micro-batches and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from kerbstone.catalog import discover_queries, get_reference_sql
from kerbstone.functions.tags import format_tags
from kerbstone.sinks import tables as table_sinks
from kerbstone.sources.tables import Tables
from kerbstone.streaming.edits import EditSessions, LatestElements, StreetAddressCounts
from kerbstone.streaming.extracts import BuildingCounts
from kerbstone.streaming.trips import HourlyDepartures, TopStartPlaces, TripIngest
from tests.support import assert_same_rows, run_sql

JOBS = {
    "stream_building_count": (BuildingCounts, "extract_lines", ()),
    "stream_trip_ingest": (TripIngest, "bike_trips", ()),
    "stream_top_start_places": (TopStartPlaces, "bike_trips", ("elements",)),
    "stream_hourly_departures": (HourlyDepartures, "bike_trips", ()),
    "stream_latest_elements": (LatestElements, "map_edits", ()),
    "stream_street_address_counts": (
        StreetAddressCounts,
        "map_edits",
        ("nodes", "ways"),
    ),
    "stream_edit_sessions": (EditSessions, "map_edits", ()),
}


class StreamReplayer:
    """Replay a table to a streaming job in batches. Each run creates a new job instance on the same directory."""

    def __init__(self, spark, name, data_dir, work_dir, parts):
        self.name = name
        self.folder = work_dir
        self.tables = Tables(spark, data_dir)
        self.job_type, self.feed, self.standing = JOBS[name]
        source_table = pq.read_table(self.tables.path(self.feed))
        shuffled_indices = random.Random(1).sample(
            range(len(source_table)), len(source_table)
        )
        self.parts = [
            source_table.take(shuffled_indices[start::parts]) for start in range(parts)
        ]
        (work_dir / f"{self.feed}.parquet").mkdir()

    def deliver(self):
        pq.write_table(
            self.parts.pop(),
            self.folder / f"{self.feed}.parquet" / f"{len(self.parts)}.parquet",
        )

    def run(self):
        spark = self.tables.spark
        static_dfs = [getattr(self.tables, name) for name in self.standing]
        job = self.job_type(spark, str(self.folder / "job"), *static_dfs)
        job.catch_up(
            Tables(spark, str(self.folder)).stream(self.feed, files_per_batch=1)
        )
        return job

    def assert_complete(self, job):
        expected = run_sql(
            self.tables.folder, get_reference_sql(discover_queries()[self.name])
        )
        result_df = job.result()
        flattened_df = (
            result_df.withColumn("tags", format_tags())
            if "tags" in result_df.columns
            else result_df
        )
        assert_same_rows(flattened_df.select(*expected.column_names), expected)


@pytest.fixture(scope="module", autouse=True)
def few_state_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def run_with_a_stop(replay):
    replay.deliver()
    replay.deliver()
    replay.run()
    # Simulate a crash after the last batch was written but before Spark committed it to the checkpoint.
    for commit_file in (replay.folder / "job" / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    replay.deliver()
    replay.deliver()
    return replay.run()


@pytest.fixture(scope="module")
def stopped_runs(spark, dirty_dir, tmp_path_factory):
    replays = [
        StreamReplayer(spark, name, dirty_dir, tmp_path_factory.mktemp(name), parts=4)
        for name in JOBS
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(table_sinks, "MAX_CHANGE_COMMITS", 2)
        return {
            replay.name: (replay, pool.submit(run_with_a_stop, replay))
            for replay in replays
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_restarts_and_replays(stopped_runs, name):
    replay, future = stopped_runs[name]
    replay.assert_complete(future.result())


def test_failure_between_upserts_in_one_batch_does_not_double_count(
    spark, dirty_dir, tmp_path, monkeypatch
):
    replay = StreamReplayer(
        spark, "stream_street_address_counts", dirty_dir, tmp_path, parts=2
    )
    original_upsert = table_sinks.KeyedTable.upsert

    def fail_on_elements_upsert(table, batch_id, df):
        if table.folder.endswith("elements"):
            raise RuntimeError("stopped on purpose")
        original_upsert(table, batch_id, df)

    replay.deliver()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(table_sinks.KeyedTable, "upsert", fail_on_elements_upsert)
        replay.run()
    replay.deliver()
    replay.assert_complete(replay.run())


def test_valid_trips_are_partitioned_by_date_and_invalid_trips_are_quarantined(
    spark, spark_settings, dirty_dir, tmp_path
):
    spark_settings({"spark.sql.shuffle.partitions": "6"})
    replay = StreamReplayer(spark, "stream_trip_ingest", dirty_dir, tmp_path, parts=1)
    assert replay.run().result().count() == 0
    replay.deliver()
    job = replay.run()
    columns = replay.tables.trips.columns
    assert_same_rows(
        job.trips().select(columns).union(job.quarantine().select(columns)),
        replay.tables.trips.distinct(),
    )
    assert (
        1
        <= len(
            list(
                (
                    tmp_path / "job" / "trips" / "status=ok" / "trip_date=2023-11-19"
                ).glob("part-*")
            )
        )
        <= 2
    )
