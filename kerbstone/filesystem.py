"""File and folder operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file rather than a folder or glob pattern."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the output path exists, so a job can fail fast before computing its output."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder`, excluding those Spark treats as hidden. Empty if `folder` is missing."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file. Fails if the file already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text_file`, or return None if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under `parent` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/kerbstone-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


class ManagedFolder:
    """A folder under `parent` with a generated unique name, so deleting it cannot affect unrelated files."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the folder."""
        filesystem, hadoop_path = _resolve_path(self._spark, self.path)
        filesystem.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same file system."""
    filesystem, hadoop_path = _resolve_path(spark, source)
    if not filesystem.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def published(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging folder to write to, and rename it to `folder` if the block succeeds.

    This publishes the output atomically, so readers never see a partial write. A staging folder
    left by an interrupted run stays hidden and is never read. `folder` must not exist.
    """
    require_path_absent(spark, folder)
    filesystem, target = _resolve_path(spark, folder)
    staging = f"{filesystem.makeQualified(target).getParent().toString()}/_draft-{uuid.uuid4().hex}/{target.getName()}"
    yield staging
    require_path_absent(spark, folder)
    rename(spark, staging, folder)
    filesystem.delete(_resolve_path(spark, staging)[1].getParent(), False)
