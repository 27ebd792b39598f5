"""Streaming jobs for bike trips. Trips are deduplicated by `trip_id`, however late they or their duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    pmod,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from kerbstone import schemas
from kerbstone.functions.times import DAY, to_micros, utc_date, utc_hour_start
from kerbstone.operators.aggregates import collapse_by_key, total
from kerbstone.operators.elements import get_latest_elements, union_all
from kerbstone.operators.ordering import ranked_top_k
from kerbstone.streaming.job import FeedJob, UpsertJob


class TripIngest(FeedJob):
    """Ingest each trip exactly once, partitioning valid trips by `trip_date` and quarantining invalid ones.

    Both outputs are `status` partitions of one file sink, so each batch commits to them atomically. At most
    `files_per_date` tasks write each date per batch; increase it if the writers cannot keep up with the stream.
    """

    def __init__(self, spark: SparkSession, folder: str, files_per_date: int = 2):
        super().__init__(spark, folder)
        self._files_per_date = files_per_date

    def trips(self) -> DataFrame:
        """Return the valid trips."""
        return self.result().filter(col("status") == "ok").drop("status")

    def quarantine(self) -> DataFrame:
        """Return the invalid trips, whose `status` is `no_start`, `no_end` or `bad_duration`."""
        return self.result().filter(col("status") != "ok")

    def result(self) -> DataFrame:
        schema = f"{schemas.TRIPS}, status string, trip_date date"
        stored_df = self.spark.read.schema(schema).parquet(f"{self.folder}/trips")
        return union_all(
            stored_df.filter(col("status") == "ok"),
            stored_df.filter(col("status") != "ok").withColumn(
                "trip_date", utc_date("started_at")
            ),
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        status = (
            when(
                isnull("started_at")
                | isnull("start_station_id")
                | isnull("start_station_name"),
                "no_start",
            )
            .when(isnull("ended_at") | isnull("end_station_id"), "no_end")
            .when((col("duration") > 0) & (col("ended_at") > col("started_at")), "ok")
            .otherwise("bad_duration")
        )
        # The quarantine is small, so it is not partitioned by date.
        trip_date = when(col("status") == "ok", utc_date("started_at"))
        classified_df = (
            stream_df.dropDuplicates(["trip_id"])
            .withColumn("status", status)
            .withColumn("trip_date", trip_date)
        )
        repartitioned_df = classified_df.repartition(
            "status", "trip_date", pmod(F.hash("trip_id"), self._files_per_date)
        )
        writer = repartitioned_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/trips"
        )
        return writer.partitionBy("status", "trip_date")


class TopStartPlaces(UpsertJob):
    """Maintain the top `k` start station names by trip count, among those matching a current element's tag value."""

    def __init__(
        self, spark: SparkSession, folder: str, elements_df: DataFrame, k: int = 10
    ):
        super().__init__(spark, folder)
        self._k = k
        self._ranking = self._table(
            "ranking", "place string, rank_no bigint, trip_count bigint", ["place"]
        )
        self._places = self._table("places", "place string", ["place"])
        tag_values_df = get_latest_elements(elements_df, col("tags.v").alias("values"))
        self._places.replace(
            0,
            tag_values_df.select(explode("values").alias("place")).dropna().distinct(),
        )

    def result(self) -> DataFrame:
        return self._ranking.read()

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        starts_df = stream_df.select(
            "trip_id", col("start_station_name").alias("place")
        ).dropna()
        return (
            starts_df.dropDuplicates(["trip_id"])
            .groupBy("place")
            .agg(count("*").alias("trip_count"))
        )

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        # Counts only increase, so the new top k must come from the previous top k and the places updated in this batch.
        candidates_df = union_all(
            self._places.read().join(changes_df, "place"),
            self._ranking.read(before=batch_id),
        )
        counts_df = collapse_by_key(candidates_df, "place", "trip_count")
        self._ranking.replace(
            batch_id, ranked_top_k(counts_df, "trip_count", "place", self._k)
        )


class HourlyDepartures(UpsertJob):
    """Aggregate `departures` and `ride_seconds` per start station and UTC hour, counting `late_trips` separately.

    A trip is late if it was published more than a day after it started.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "station_id bigint, hour_start timestamp, departures bigint, late_trips bigint, ride_seconds bigint"
        self._hours = self._table("hours", schema, ["station_id", "hour_start"])

    def result(self) -> DataFrame:
        return self._hours.read()

    def _changes(self, stream_df: DataFrame) -> DataFrame:
        starts_df = stream_df.dropna(subset=["started_at", "start_station_id"]).select(
            "trip_id",
            col("start_station_id").alias("station_id"),
            utc_hour_start("started_at").alias("hour_start"),
            (
                unix_micros("published_at") - unix_micros("started_at") > to_micros(DAY)
            ).alias("is_late"),
            "duration",
        )
        is_on_time = ~col("is_late")
        duration = col("duration")
        return (
            starts_df.dropDuplicates(["trip_id"])
            .groupBy("station_id", "hour_start")
            .agg(
                count_if(is_on_time).alias("departures"),
                count_if("is_late").alias("late_trips"),
                total(when(is_on_time & (duration > 0), duration)).alias(
                    "ride_seconds"
                ),
            )
        )

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_id, changes_df)
