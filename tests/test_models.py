"""Test the models against naive baselines on held-out data, and check for data leakage."""

import statistics
from collections import Counter
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from kerbstone.plans.models import queries, ridership, tag_prediction
from kerbstone.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    latest_by_id,
    make_df,
    has_valid_coordinates,
    read_rows,
    collect_rows,
    way,
)

OLD = datetime(2020, 6, 1, tzinfo=UTC)
NEW = datetime(2022, 6, 1, tzinfo=UTC)
FIRST_DAY = date(2023, 11, 20)


def read_way_labels(data_dir, key, parse_label):
    """Return labels by way ID for the training set and for all other ways tagged with `key`."""
    train_labels, holdout_labels = {}, {}
    for row in latest_by_id(read_rows(data_dir, "map_ways")).values():
        for text in [tag["v"] for tag in row["tags"] if tag["k"] == key][:1]:
            label = parse_label(text)
            is_before_cutoff = (
                row["edited_at"] is not None and row["edited_at"].year < 2021
            )
            (
                train_labels
                if is_before_cutoff and label not in (None, "yes")
                else holdout_labels
            )[row["id"]] = label
    return train_labels, holdout_labels


def accuracy_gain_over_baseline(predictions, train_labels):
    majority_class = statistics.mode(train_labels.values())
    labelled = [
        (actual, predicted)
        for _, actual, predicted in predictions
        if actual not in (None, "yes")
    ]
    assert {predicted for *_, predicted in predictions} <= set(train_labels.values())
    return statistics.mean(
        (actual == predicted) - (actual == majority_class)
        for actual, predicted in labelled
    )


def test_building_type_model_beats_majority_class_baseline(spark, sample_dir):
    types = ("yes", *tag_prediction.BUILDING_TYPES)
    train_labels, holdout_labels = read_way_labels(
        sample_dir, "building", lambda text: text if text in types else None
    )
    predictions = collect_rows(queries.predict_building_type(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in predictions],
        [pair for pair in holdout_labels.items() if pair[1]],
    )
    assert accuracy_gain_over_baseline(predictions, train_labels) >= 0.2


def test_speed_limit_model_beats_majority_class_baseline(spark, sample_dir):
    train_labels, holdout_labels = read_way_labels(
        sample_dir,
        "maxspeed",
        lambda text: int(text) if (text or "").isdigit() else None,
    )
    highways = read_way_labels(sample_dir, "highway", lambda text: None)[1]
    predictions = collect_rows(queries.predict_speed_limit(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in predictions],
        [
            (way_id, holdout_labels.get(way_id))
            for way_id in highways
            if way_id not in train_labels
        ],
    )
    assert accuracy_gain_over_baseline(predictions, train_labels) >= 0.15


@pytest.mark.parametrize("trained_on", [[], ["30"], ["30"] * 40 + ["50"] * 10])
def test_speed_limit_model_has_no_target_leakage(spark, trained_on):
    # A session that has observed a metric can no longer be serialised, so the model must not serialise it.
    spark.range(1).observe(Observation(), count("*")).collect()
    limits = [(OLD, limit) for limit in trained_on] + [
        (NEW, "50"),
        (None, "050"),
        (OLD, "50 km/h"),
    ]
    ways = [
        {
            **way(
                way_id, [], "highway=road", f"maxspeed={limit}", f"Maxspeed ={limit}"
            ),
            "edited_at": edited_at,
        }
        for way_id, (edited_at, limit) in enumerate(limits)
    ]
    predictions = tag_prediction.predict_speed_limit(
        make_df(spark, "map_ways", ways), make_df(spark, "map_nodes", [])
    )
    expected_limit = 30 if trained_on else None
    assert_same_rows(
        predictions.drop("way_id"),
        [(50, expected_limit), (50, expected_limit), (None, expected_limit)],
    )


def read_started_trips(data_dir):
    trips = {
        trip["trip_id"]: trip for trip in read_rows(data_dir, "bike_trips")
    }.values()
    return [
        trip
        for trip in trips
        if trip["started_at"] is not None and trip["start_station_id"] is not None
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_predict_trip_duration(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_station_ids = {
        station["station_id"]
        for station in read_rows(data_dir, "bike_stations")
        if has_valid_coordinates(station)
    }
    trips = [
        trip
        for trip in read_started_trips(data_dir)
        if len({trip["start_station_id"], trip["end_station_id"]} & valid_station_ids)
        == 2
    ]
    holdout_trips = [
        (trip["trip_id"], trip["duration"])
        for trip in trips
        if trip["started_at"].date() >= FIRST_DAY
    ]
    predictions = collect_rows(queries.predict_trip_duration(spark, data_dir))
    assert_same_rows([row[:2] for row in predictions], holdout_trips)
    assert all(0 < predicted <= 7200 for *_, predicted in predictions)

    if tables == "sample_dir":
        train_durations = [
            trip["duration"] or 0
            for trip in trips
            if trip["started_at"].date() < FIRST_DAY
        ]
        median = statistics.median(
            duration for duration in train_durations if 1 <= duration <= 7200
        )
        eval_pairs = [
            (duration, predicted)
            for _, duration, predicted in predictions
            if 1 <= (duration or 0) <= 7200
        ]
        assert sum(
            abs(actual - predicted) for actual, predicted in eval_pairs
        ) <= 0.75 * sum(abs(actual - median) for actual, _ in eval_pairs)


def test_predicts_duration_from_single_training_trip(spark):
    stations = make_df(
        spark,
        "bike_stations",
        [
            {"station_id": station_id, "lat": 60.0, "lon": station_id / 100}
            for station_id in (1, 2)
        ],
    )
    base_trip = {"start_station_id": 1, "end_station_id": 2, "duration": 300}
    trips = [
        {"trip_id": 1, "started_at": OLD, **base_trip},
        {"trip_id": 2, "started_at": NEW.replace(year=2024), **base_trip},
    ]
    assert_same_rows(
        ridership.predict_trip_duration(make_df(spark, "bike_trips", trips), stations),
        [(2, 300, 300.0)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_forecast_station_demand(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    daily_counts = Counter(
        (trip["start_station_id"], trip["started_at"].date())
        for trip in read_started_trips(data_dir)
    )
    train_counts = Counter(
        station for station, day in daily_counts.elements() if day < FIRST_DAY
    )
    forecast_dates = [FIRST_DAY + timedelta(offset) for offset in range(7)]
    rows = collect_rows(queries.forecast_station_demand(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (station, day, daily_counts[station, day])
            for station in train_counts
            for day in forecast_dates
        ],
    )
    assert all(forecast >= 0 for *_, forecast in rows)

    train_df = Tables(spark, data_dir).trips.filter(
        col("started_at") < datetime(2023, 11, 20, tzinfo=UTC)
    )
    train_only_forecast_df = ridership.forecast_station_demand(train_df).drop(
        "departures"
    )
    assert_same_rows(
        train_only_forecast_df,
        [(station, day, forecast) for station, day, _, forecast in rows],
    )

    if tables == "sample_dir":
        train_days = (FIRST_DAY - min(day for _, day in daily_counts)).days
        error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
        assert error < sum(
            abs(actual - daily_counts[station, day - timedelta(7)])
            for station, day, actual, _ in rows
        )
        assert error < sum(
            abs(actual - train_counts[station] / train_days)
            for station, _, actual, _ in rows
        )


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_cluster_station_usage(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hourly_counts = Counter(
        (trip["start_station_id"], trip["started_at"].hour)
        for trip in read_started_trips(data_dir)
    )
    eligible_stations = [
        station
        for station, n in Counter(
            station for station, _ in hourly_counts.elements()
        ).items()
        if n >= 20
    ]
    result = queries.cluster_station_usage(spark, data_dir).toArrow()
    stations, trip_counts, peak_hours, clusters, distances = (
        column.to_numpy() for column in result.columns
    )
    assert sorted(stations) == sorted(eligible_stations)

    counts = np.array(
        [[hourly_counts[station, hour] for hour in range(24)] for station in stations]
    )
    assert (trip_counts == counts.sum(axis=1)).all() and (
        peak_hours == counts.argmax(axis=1)
    ).all()
    profiles = counts / trip_counts[:, None]
    centroid_distances = np.array(
        [
            np.linalg.norm(
                profiles - profiles[clusters == cluster_id].mean(axis=0), axis=1
            )
            for cluster_id in range(3)
        ]
    )
    assert (centroid_distances.argmin(axis=0) == clusters).all() and np.allclose(
        centroid_distances.min(axis=0), distances
    )
    if tables == "sample_dir":
        assert (distances**2).sum() <= 0.6 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()
