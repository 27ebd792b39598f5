"""Deduplicate and count trips. The feed may deliver a trip more than once, always as an exact duplicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

STATION_PAIR_COLUMNS = ("start_station_id", "end_station_id")


def distinct_trips(
    trips: DataFrame, *columns: Column | str, required: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated `trip_id` and `columns`, dropping trips with a null in any `required` column."""
    valid_trips = trips.dropna(subset=list(required)) if required else trips
    return valid_trips.select("trip_id", *columns).distinct()


def count_trips(trips: DataFrame, *keys: str) -> DataFrame:
    """Count distinct `trips` grouped by `keys`, excluding rows with a null key."""
    return (
        distinct_trips(trips, *keys, required=keys)
        .groupBy(*keys)
        .agg(count("*").alias("trips"))
    )


def count_trips_between_stations(trips: DataFrame) -> DataFrame:
    """Count distinct `trips` for each ordered pair of different stations."""
    return count_trips(
        trips.filter(col("start_station_id") != col("end_station_id")),
        *STATION_PAIR_COLUMNS
    )
