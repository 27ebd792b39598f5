"""Station usage metrics from the trip feed. Trips delivered more than once are deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from kerbstone.functions.times import utc_date, utc_hour
from kerbstone.operators.aggregates import sum_columns
from kerbstone.operators.joins import skew_safe_join
from kerbstone.operators.ordering import range_partition_and_sort
from kerbstone.operators.trips import STATION_PAIR_COLUMNS, distinct_trips


def station_flows(trips: DataFrame) -> DataFrame:
    """Compute `trips`, `origin_share`, `reverse_trips` and `median_duration` per origin-destination pair.

    The median is exact and covers positive durations only. It is computed from a histogram, so even
    the busiest pair needs only one row per distinct duration.
    """
    start_col, end_col = STATION_PAIR_COLUMNS
    duration = when(col("duration") > 0, col("duration")).alias("duration")
    unique_trips = distinct_trips(
        trips, start_col, end_col, duration, required=STATION_PAIR_COLUMNS
    )
    histogram = unique_trips.groupBy(start_col, end_col, "duration").agg(
        count("*").alias("n")
    )

    pair_window = Window.partitionBy(start_col, end_col).orderBy("duration")
    valid_count = when(isnotnull("duration"), col("n"))
    cumulative_count = F.sum(valid_count).over(
        pair_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum(valid_count).over(
        pair_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lower_median = F.min(when(col("past_half") >= 0, col("duration")))
    upper_median = F.min(when(col("past_half") > 0, col("duration")))
    flows = (
        histogram.withColumn("past_half", 2 * cumulative_count - total_count)
        .groupBy(start_col, end_col)
        .agg(
            F.sum("n").alias("trips"),
            (lower_median / 2 + upper_median / 2).alias("median_duration"),
        )
    )

    bidirectional_trips = F.sum("trips").over(
        Window.partitionBy(least(start_col, end_col), greatest(start_col, end_col))
    )
    reverse_trips = when(col(start_col) == col(end_col), col("trips")).otherwise(
        bidirectional_trips - col("trips")
    )
    return skew_safe_join(
        flows,
        histogram.groupBy(start_col).agg(F.sum("n").alias("departures")),
        start_col,
    ).select(
        start_col,
        end_col,
        "trips",
        (col("trips") / col("departures")).alias("origin_share"),
        reverse_trips.alias("reverse_trips"),
        "median_duration",
    )


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Compute `departures`, `arrivals`, `net` and `bikes_needed` per station and UTC date.

    `bikes_needed` is the inventory required at midnight: the peak cumulative net outflow. It is
    aggregated by hour and then by day to avoid sorting a busy station's whole day in one task.
    """
    trip_events = array(
        struct(
            col("start_station_id").alias("station_id"),
            col("started_at").alias("at"),
            lit(1).alias("out"),
        ),
        struct(
            col("end_station_id").alias("station_id"),
            col("ended_at").alias("at"),
            lit(0).alias("out"),
        ),
    )
    events = (
        distinct_trips(trips, *STATION_PAIR_COLUMNS, "started_at", "ended_at")
        .select(inline(trip_events))
        .dropna()
    )
    per_timestamp = events.groupBy("station_id", "at").agg(
        F.sum("out").alias("departures"),
        F.sum(1 - col("out")).alias("arrivals"),
        greatest(F.sum(2 * col("out") - 1), lit(0)).alias("bikes_needed"),
    )
    per_timestamp = per_timestamp.withColumns(
        {"trip_date": utc_date("at"), "hour": utc_hour("at")}
    )
    hourly = _merge_time_spans(per_timestamp, ["station_id", "trip_date", "hour"], "at")
    daily = _merge_time_spans(hourly, ["station_id", "trip_date"], "hour")
    net = (col("arrivals") - col("departures")).alias("net")
    return daily.select(
        "station_id", "trip_date", "departures", "arrivals", net, "bikes_needed"
    )


def _merge_time_spans(spans: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Roll up consecutive time spans, offsetting each span's `bikes_needed` by the net outflow before it."""
    net_outflow = col("departures") - col("arrivals")
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn(
            "need",
            F.sum(net_outflow).over(cumulative_window)
            - net_outflow
            + col("bikes_needed"),
        )
        .groupBy(*keys)
        .agg(
            *sum_columns("departures", "arrivals"), F.max("need").alias("bikes_needed")
        )
    )


def station_name_history(trips: DataFrame) -> DataFrame:
    """Return the validity periods of each station's name and description, numbered by `period_no`.

    A period is a maximal run of consecutive departures with the same label, valid from its first
    departure until the next period starts. Runs are detected within evenly sized range partitions and
    then merged across partition boundaries, which spreads a busy station over many tasks.
    """
    departures = distinct_trips(
        trips,
        col("start_station_id").alias("station_id"),
        "started_at",
        col("start_station_name").alias("station_name"),
        col("start_station_description").alias("description"),
        required=["start_station_id", "started_at", "start_station_name"],
    )
    runs = _find_runs_per_partition(
        range_partition_and_sort(departures, "station_id", "started_at", "trip_id")
    )
    return (
        runs.join(_compute_partition_boundaries(runs), ["station_id", "slice"])
        .withColumn("period_no", col("periods_before") + col("run_no"))
        .groupBy("station_id", "period_no", "station_name", "description")
        .agg(
            F.sum("trips").alias("trips"),
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("next_run_from", "next_slice_from"), "slice").alias(
                "valid_to"
            ),
        )
    )


def _station_label() -> Column:
    return struct("station_name", "description")


def _find_runs_per_partition(departures: DataFrame) -> DataFrame:
    partition_window = Window.partitionBy("station_id", "slice").orderBy("place")
    unbounded_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_run_start = ~_station_label().eqNullSafe(
        lag(_station_label()).over(partition_window)
    )
    flagged = departures.withColumns(
        {"starts_run": is_run_start, "end": F.max("place").over(unbounded_window) + 1}
    )
    return flagged.filter("starts_run").select(
        "station_id",
        "slice",
        "station_name",
        "description",
        row_number().over(partition_window).alias("run_no"),
        (coalesce(lead("place").over(partition_window), "end") - col("place")).alias(
            "trips"
        ),
        col("started_at").alias("valid_from"),
        lead("started_at").over(partition_window).alias("next_run_from"),
    )


def _compute_partition_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the period number offset and the next partition's start time per station and partition."""
    partition_stats = runs.groupBy("station_id", "slice").agg(
        count("*").alias("runs"),
        min_by(_station_label(), "run_no").alias("first_label"),
        max_by(_station_label(), "run_no").alias("last_label"),
        F.min("valid_from").alias("valid_from"),
    )
    station_window = Window.partitionBy("station_id").orderBy("slice")
    is_continuation = (
        col("first_label")
        .eqNullSafe(lag("last_label").over(station_window))
        .cast("int")
    )
    cumulative_periods = F.sum(col("runs") - is_continuation).over(
        station_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return partition_stats.select(
        "station_id",
        "slice",
        (cumulative_periods - col("runs")).alias("periods_before"),
        lead("valid_from").over(station_window).alias("next_slice_from"),
    )
