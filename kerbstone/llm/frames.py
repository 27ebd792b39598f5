"""Shared DataFrame helpers for the corpus operators."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from kerbstone.llm.batches import MAX_BATCH_BYTES

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * MAX_BATCH_BYTES),
}


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`, so other columns are pruned and cannot collide with internal ones."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size `value` with its class definitions, so executors do not need them installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query and limit the Arrow batch size sent to Python.

    Intended for blocks in which every step materializes its result.
    """
    original_settings = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_SETTINGS}
    try:
        for key, value in _LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
