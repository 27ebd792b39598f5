"""Queries that train and apply the models on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.models import ridership, tag_prediction
from kerbstone.sources.tables import Tables


def predict_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on footprints and tags, and predict the type of buildings tagged only yes."""
    tables = Tables(spark, data_dir)
    return tag_prediction.predict_building_type(tables.ways, tables.nodes)


def predict_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on other tags and speed humps, and predict missing or unparseable speed limits."""
    tables = Tables(spark, data_dir)
    return tag_prediction.predict_speed_limit(tables.ways, tables.nodes)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression model of trip duration between two stations, and apply it to later trips."""
    tables = Tables(spark, data_dir)
    return ridership.predict_trip_duration(tables.trips, tables.stations)


def forecast_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a week of daily departures for every station."""
    return ridership.forecast_station_demand(Tables(spark, data_dir).trips)


def cluster_station_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations by their hourly departure profiles."""
    return ridership.cluster_station_usage(Tables(spark, data_dir).trips)
