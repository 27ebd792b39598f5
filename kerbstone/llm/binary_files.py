"""Read and write binary files through Spark.

This works on any file system that Spark supports, and task retries do not leave duplicate files.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, substr

from kerbstone.filesystem import ManagedFolder, list_names, rename

FILES_SCHEMA = "name string, content binary"
# Renames are I/O-bound, so run many concurrently.
MAX_CONCURRENT_RENAMES = 32


def write_files(files_df: DataFrame, folder: str, terminator: str) -> None:
    """Write each row of `files_df` to its own file in `folder`.

    Names must be unique and contain only letters, digits, dots and dashes. Each `content` must end
    with the ASCII character `terminator`. Spark's text writer passes bytes through unchanged but always
    appends a line separator, so the last byte is stripped and `terminator` is used as the separator.
    """
    spark = files_df.sparkSession
    staging = ManagedFolder(spark, folder, "_parts")
    output_df = files_df.select(
        "name",
        substr("content", lit(1), length("content") - 1).cast("string").alias("value"),
    )
    output_df.write.partitionBy("name").text(
        staging.path, compression="none", lineSep=terminator
    )

    def rename_part_file(partition: str) -> None:
        (part_file,) = list_names(spark, f"{staging.path}/{partition}")
        rename(
            spark,
            f"{staging.path}/{partition}/{part_file}",
            f"{folder}/{partition.removeprefix('name=')}",
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_part_file, list_names(spark, staging.path)))
    staging.remove()


def read_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return `(path, content)` for each file under `path` whose name matches the glob `pattern`."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(path)
        .select("path", "content")
    )
