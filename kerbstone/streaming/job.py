"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbstone.sinks.tables import KeyedTable
from kerbstone.workspace import cached


class FeedJob(ABC):
    """A streaming query that stores its checkpoint and output tables under `folder`.

    Jobs accept arbitrarily late data, so they set no watermark and state is never evicted. Use the
    RocksDB state store for large streams, as the CLI does.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "1 minute", or with `availableNow` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._writer(stream_df)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, including its transformations and sink."""


class UpsertJob(FeedJob):
    """A job that upserts each micro-batch into keyed tables.

    Commit IDs are derived from the batch ID, so replaying a batch after a restart is idempotent.
    """

    def _table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits query state only if the batch is evaluated, so force evaluation even if it is already stored.
        with cached(batch_df):
            self._store(batch_df, batch_id)

    @abstractmethod
    def _changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of changed rows."""

    @abstractmethod
    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changed rows to the tables."""
