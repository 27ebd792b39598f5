"""Run each streaming job over all available data in a source table, storing state in a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions.tags import format_tags
from kerbstone.sources.tables import Tables
from kerbstone.streaming.edits import EditSessions, LatestElements, StreetAddressCounts
from kerbstone.streaming.extracts import BuildingCounts
from kerbstone.streaming.trips import HourlyDepartures, TopStartPlaces, TripIngest
from kerbstone.workspace import new_scratch_path


def stream_building_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count the buildings in each extract as its lines arrive."""
    job = BuildingCounts(spark, new_scratch_path(spark, "building-counts"))
    return job.catch_up(Tables(spark, data_dir).stream("extract_lines"))


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each trip exactly once, partitioning valid trips by date and quarantining invalid ones."""
    job = TripIngest(spark, new_scratch_path(spark, "trip-ingest"))
    trips_df = job.catch_up(Tables(spark, data_dir).stream("bike_trips"))
    return trips_df.select(
        "trip_id", "status", "trip_date", "start_station_name", "duration"
    )


def stream_top_start_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten mapped start places by trip count as trips arrive."""
    tables = Tables(spark, data_dir)
    job = TopStartPlaces(
        spark, new_scratch_path(spark, "top-start-places"), tables.elements
    )
    return job.catch_up(tables.stream("bike_trips"))


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and hour, counting late-arriving trips separately."""
    job = HourlyDepartures(spark, new_scratch_path(spark, "hourly-departures"))
    return job.catch_up(Tables(spark, data_dir).stream("bike_trips"))


def stream_latest_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state and distinct version count of each edited element."""
    job = LatestElements(spark, new_scratch_path(spark, "latest-elements"))
    return job.catch_up(Tables(spark, data_dir).stream("map_edits")).withColumn(
        "tags", format_tags()
    )


def stream_street_address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain address counts per street as edits add, move and delete addresses."""
    tables = Tables(spark, data_dir)
    job = StreetAddressCounts(
        spark, new_scratch_path(spark, "address-counts"), tables.nodes, tables.ways
    )
    return job.catch_up(tables.stream("map_edits"))


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each editor's edits into sessions."""
    job = EditSessions(spark, new_scratch_path(spark, "edit-sessions"))
    return job.catch_up(Tables(spark, data_dir).stream("map_edits"))
