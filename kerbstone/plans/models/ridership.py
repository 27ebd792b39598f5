"""Ridership models: trip duration prediction, demand forecasting and station usage clustering."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from kerbstone.functions.geo import distance_m, has_valid_coordinates
from kerbstone.functions.rings import array_sum
from kerbstone.functions.times import is_weekend, utc_date, utc_hour
from kerbstone.operators.aggregates import argmax, total
from kerbstone.operators.joins import skew_safe_join
from kerbstone.operators.trips import STATION_PAIR_COLUMNS, distinct_trips
from kerbstone.parallelism import run_concurrently
from kerbstone.workspace import materialize

# Trips that start before this UTC date are used for training; the rest are held out for evaluation.
FIRST_FORECAST_DAY = date(2023, 11, 20)
# Durations outside this range are outliers caused by faults or unreturned bikes.
VALID_DURATION_RANGE_S = (1, 7200)

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7
# At about this many trips, a day-of-week mean gets the same weight as the working-day or weekend mean.
_WEEKDAY_SMOOTHING_TRIPS = 400
_KMEANS_RUNS = 3


def predict_trip_duration(
    trips: DataFrame, stations: DataFrame, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return `(trip_id, duration, predicted_duration)` for trips from `first_day` on between two geolocated stations.

    Log duration is regressed on straight-line distance, hour of day and a weekend indicator.
    The log transform keeps a few very slow trips from inflating the prediction for a typical one.
    """
    station_coords = stations.filter(has_valid_coordinates()).select(
        "station_id", "lat", "lon"
    )
    one_way_trips = trips.filter("start_station_id != end_station_id")
    rides = distinct_trips(
        one_way_trips,
        *STATION_PAIR_COLUMNS,
        "started_at",
        "duration",
        required=["started_at"]
    )
    rides = skew_safe_join(
        rides, station_coords.toDF("start_station_id", "lat", "lon"), "start_station_id"
    )
    rides = skew_safe_join(
        rides,
        station_coords.toDF("end_station_id", "end_lat", "end_lon"),
        "end_station_id",
    )
    ride_features = rides.select(
        "trip_id",
        "duration",
        log1p(distance_m("lat", "lon", "end_lat", "end_lon") / 100).alias("reach"),
        utc_date("started_at").alias("day"),
        utc_hour("started_at").alias("hour"),
    )
    hour_one_hot = transform(
        _hours_of_day(), lambda hour: (hour == col("hour")).cast("double")
    )
    features = concat(
        array("reach", col("reach") ** 2, is_weekend("day").cast("double")),
        hour_one_hot,
    )
    rides = materialize(ride_features, "rides").withColumn(
        "features", array_to_vector(features)
    )

    training = rides.filter(
        (col("day") < first_day) & col("duration").between(*VALID_DURATION_RANGE_S)
    )
    holdout = rides.filter(col("day") >= first_day)
    if training.isEmpty():
        return holdout.select(
            "trip_id", "duration", lit(None).cast("double").alias("predicted_duration")
        )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        training.withColumn("label", log("duration"))
    )
    min_duration, max_duration = VALID_DURATION_RANGE_S
    clamped_duration = least(
        greatest(exp("prediction"), lit(min_duration)), lit(max_duration)
    )
    return model.transform(holdout).select(
        "trip_id", "duration", clamped_duration.alias("predicted_duration")
    )


def _hours_of_day() -> Column:
    return sequence(lit(0), lit(_HOURS_PER_DAY - 1))


def _count_departures_by_period(
    trips: DataFrame, period_name: str, period: Column
) -> DataFrame:
    station_id = col("start_station_id").alias("station_id")
    departures = distinct_trips(
        trips,
        station_id,
        period.alias(period_name),
        required=["started_at", "start_station_id"],
    )
    return departures.groupBy("station_id", period_name).agg(
        count("*").alias("departures")
    )


def forecast_station_demand(
    trips: DataFrame, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return actual `departures` and a `forecast` for the 7 days from `first_day`, per station seen before then.

    The forecast blends the station's working-day or weekend mean with its mean for that day of the week,
    giving the latter more weight as the trip count grows. Days without trips count as 0.
    """
    daily = materialize(
        _count_departures_by_period(trips, "day", utc_date("started_at")),
        "daily-departures",
    )
    history = daily.filter(col("day") < first_day)
    history_days = datediff(lit(first_day), history.agg(F.min("day")).scalar())

    day_offset = pmod(datediff("day", lit(first_day)), _DAYS_PER_WEEK)
    weekday_totals = array(
        *(
            total(when(day_offset == offset, col("departures")))
            for offset in range(_DAYS_PER_WEEK)
        )
    )
    weekday_stats = (
        history.groupBy("station_id")
        .agg(weekday_totals.alias("sums"))
        .select("station_id", posexplode("sums"))
    )
    weekday_stats = weekday_stats.select(
        "station_id",
        date_add(lit(first_day), "pos").alias("trip_date"),
        col("col").alias("past_trips"),
        floor((history_days + col("pos")) / _DAYS_PER_WEEK).alias("past_days"),
    )

    def mean_over(*keys: Column | str) -> Column:
        window = Window.partitionBy("station_id", *keys)
        return try_divide(
            F.sum("past_trips").over(window), F.sum("past_days").over(window)
        )

    baseline = coalesce(mean_over(is_weekend("trip_date")), mean_over())
    expected_trips = baseline * col("past_days")
    forecast = (
        baseline
        * (col("past_trips") + _WEEKDAY_SMOOTHING_TRIPS)
        / (expected_trips + _WEEKDAY_SMOOTHING_TRIPS)
    )
    return (
        weekday_stats.withColumn("forecast", forecast)
        .join(
            daily.withColumnRenamed("day", "trip_date"),
            ["station_id", "trip_date"],
            "left",
        )
        .select(
            "station_id",
            "trip_date",
            coalesce("departures", lit(0)).alias("departures"),
            "forecast",
        )
    )


def cluster_station_usage(
    trips: DataFrame, num_clusters: int = 3, min_trips: int = 20
) -> DataFrame:
    """Cluster the stations with at least `min_trips` by k-means on their share of departures per UTC hour.

    Returns each station's `trips`, `peak_hour`, `cluster_id` and `distance` from the cluster centroid.
    The lowest-cost run of several seeds is kept, since a single run can converge to a poor local optimum.
    """
    departures_by_hour = map_from_entries(
        collect_list(struct("hour", "departures"))
    ).alias("by_hour")
    stations = (
        _count_departures_by_period(trips, "hour", utc_hour("started_at"))
        .groupBy("station_id")
        .agg(
            F.sum("departures").alias("trips"),
            argmax("hour", "departures").alias("peak_hour"),
            departures_by_hour,
        )
        .filter(col("trips") >= min_trips)
    )
    hourly_shares = transform(
        _hours_of_day(),
        lambda hour: zeroifnull(try_element_at("by_hour", hour)) / col("trips"),
    )
    profiles = materialize(
        stations.withColumn("profile", hourly_shares).drop("by_hour"), "profiles"
    )
    if profiles.isEmpty():
        return profiles.drop("profile").withColumns(
            {"cluster_id": lit(0), "distance": lit(0.0)}
        )

    assignments = _assign_clusters(profiles, num_clusters)
    centroid = array(*(avg(get("profile", hour)) for hour in range(_HOURS_PER_DAY)))
    distance = sqrt(
        array_sum(
            zip_with(
                "profile", "mean", lambda share, mean_share: (share - mean_share) ** 2
            )
        )
    )
    return skew_safe_join(
        assignments,
        assignments.groupBy("cluster_id").agg(centroid.alias("mean")),
        "cluster_id",
    ).select(
        "station_id", "trips", "peak_hour", "cluster_id", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    k_means = KMeans(k=num_clusters, maxIter=100, predictionCol="cluster_id")
    fit_tasks = (
        partial(k_means.fit, vectors, {k_means.seed: seed})
        for seed in range(_KMEANS_RUNS)
    )
    models = run_concurrently(profiles.sparkSession, *fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
