"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from kerbstone.operators.trips import count_trips
from kerbstone.plans.sketches import estimates
from kerbstone.plans.sketches.value_filter import ValueFilter
from kerbstone.sources.tables import Tables
from kerbstone.workspace import new_scratch_path


def approx_distinct_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct values each tag key has, per extract and overall."""
    return estimates.distinct_tag_values(Tables(spark, data_dir).elements)


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tags in the map, with bounded error on the counts."""
    return estimates.frequent_tags(Tables(spark, data_dir).elements)


def approx_way_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 of nodes per way for each building and highway type."""
    return estimates.way_size_quantiles(Tables(spark, data_dir).ways)


def approx_weekly_edited_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct edited elements and editors in each sliding 7-day window."""
    return estimates.weekly_edited_elements(Tables(spark, data_dir).edits)


def approx_stations_in_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check station names against a persisted Bloom filter of all tag values, with no false negatives."""
    tables = Tables(spark, data_dir)
    tag_values = tables.elements.select(explode("tags.v").alias("v"))
    stations = count_trips(tables.trips, "start_station_name").toDF(
        "station_name", "trips"
    )
    return ValueFilter.build(
        tag_values, "v", new_scratch_path(spark, "tag-values")
    ).screen(stations, "station_name")
