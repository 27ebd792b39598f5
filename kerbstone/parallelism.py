"""Helpers that keep all cores busy where Spark's default partition sizing or sequential jobs would not."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

MAX_CONCURRENT_STEPS = 6

Result = TypeVar("Result")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition `df` by `keys` into the full number of shuffle partitions, ahead of compute-heavy work.

    Spark sizes partitions by bytes, and would otherwise coalesce a small input into a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than the cluster has cores. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
