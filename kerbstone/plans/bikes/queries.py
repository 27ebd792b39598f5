"""Entry points for the bike-share jobs, which read their tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.bikes import places, usage
from kerbstone.sources.tables import Tables


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination table, with origin shares, reverse trips and median duration."""
    return usage.station_flows(Tables(spark, data_dir).trips)


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily departures, arrivals and minimum starting bike inventory."""
    return usage.station_daily_balance(Tables(spark, data_dir).trips)


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the validity periods of each station's name and description from the trips."""
    return usage.station_name_history(Tables(spark, data_dir).trips)


def match_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match station names to street names, tolerating case, spacing and typos."""
    tables = Tables(spark, data_dir)
    return places.match_station_names(tables.trips, tables.elements)


def nearest_road_to_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each station to its nearest highway node."""
    tables = Tables(spark, data_dir)
    return places.nearest_road_to_station(tables.stations, tables.ways, tables.nodes)


def station_surroundings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's departures with nearby addresses, shops, amenities and speed humps."""
    tables = Tables(spark, data_dir)
    return places.station_surroundings(tables.stations, tables.trips, tables.nodes)
