"""Helpers for caching intermediate tables and materializing them to the cluster's shared storage."""

import functools
import re
import tempfile
import weakref
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.filesystem import ManagedFolder, make_temporary_folder
from kerbstone.parallelism import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to the system temp directory."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


_session_folder = functools.cache(make_temporary_folder)
_folder_of_table: weakref.WeakKeyDictionary[DataFrame, ManagedFolder] = (
    weakref.WeakKeyDictionary()
)


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(spark, _session_folder(spark, get_shared_folder(spark)), label)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared directory. Data written there is retained until the application exits."""
    return _create_scratch_folder(spark, label).path


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Recursively read the Parquet files under zero or more `folders` into one DataFrame."""
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet to a new `path` and read them back, with the `partition_by` column, if any, last."""
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to the shared directory and return a DataFrame that reads them back.

    This computes the rows once, survives executor loss and truncates the lineage. Unlike a checkpoint,
    the table also gives the planner accurate size statistics, so it is broadcast only when it is small.
    Set `partition_by` to partition the files by that column, so filters on it use partition pruning.
    """
    folder = _create_scratch_folder(rows.sparkSession, label)
    materialized_df = write_table(rows, folder.path, partition_by)
    _folder_of_table[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `dfs`, which must come from `materialize` and must not be read again."""
    for df in dfs:
        _folder_of_table.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist them on exit. Unlike `materialize`, this leaves no files behind."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def materialize_all(**dfs_by_label: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently and return the results in argument order."""
    spark = next(iter(dfs_by_label.values())).sparkSession
    return run_concurrently(
        spark,
        *(
            functools.partial(materialize, rows, label)
            for label, rows in dfs_by_label.items()
        ),
    )
