"""Parquet tables with atomic commits, so that an interrupted job never exposes a partial write."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from kerbstone.filesystem import list_names, published
from kerbstone.operators.elements import union_all
from kerbstone.parallelism import run_concurrently
from kerbstone.workspace import read_parquet_folders

# After this many delta commits, the next commit compacts them, which bounds read amplification.
MAX_CHANGE_COMMITS = 16
# Compaction rewrites the full table only once the deltas reach this fraction of the snapshot's row count.
REWRITE_SHARE = 0.25


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each DataFrame to `<folder>/<name>` and read it back. The new folder is published atomically."""
    with published(spark, folder) as staging_path:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{staging_path}/{name}")
                for name, df in tables.items()
            ),
        )
    return {
        name: read_parquet_folders(spark, [f"{folder}/{name}"], df.schema)
        for name, df in tables.items()
    }


class _Commit(NamedTuple):
    number: int
    content: str

    @property
    def name(self) -> str:
        return f"{self.number:012d}-{self.content}"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table that supports upserts by key through numbered commits.

    Each commit is a subfolder containing a full snapshot (`whole`), a delta (`changes`) or all deltas
    since the last snapshot compacted into one (`merged`), so write cost is proportional to the upserted
    rows. Keys must not be null. Commits before the last snapshot are no longer read, but the table
    never deletes them.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]

    def last_commit(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return max((commit.number for commit in self._live_commits()), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before commit number `before`."""
        commits = self._live_commits(before)
        snapshot = self._scan(commits[:1])
        return (
            snapshot
            if len(commits) < 2
            else self._overlaid(snapshot, self._latest(commits[1:]))
        )

    def rows_for(self, wanted: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose keys are in `wanted`. If `wanted` is small, the table is scanned but not shuffled."""
        return self.read(before).join(
            wanted.select(*self.keys).distinct(), list(self.keys), "left_semi"
        )

    def replace(self, number: int, df: DataFrame) -> None:
        """Commit `df` as a full snapshot. Already committed numbers are ignored, so replays are idempotent."""
        self._commit(_Commit(number, "whole"), df)

    def upsert(self, number: int, df: DataFrame) -> None:
        """Replace all stored rows for each key in `df`, which may have several rows per key. Replays are ignored."""
        commits = self._live_commits()
        if not commits:
            self.replace(number, df)
        elif len(commits) <= MAX_CHANGE_COMMITS:
            self._commit(_Commit(number, "changes"), df)
        elif (
            self._scan(commits[1:]).count()
            < REWRITE_SHARE * self._scan(commits[:1]).count()
        ):
            self._commit(
                _Commit(number, "merged"), self._overlaid(self._latest(commits[1:]), df)
            )
        else:
            self.replace(number, self._overlaid(self.read(), df))

    def _latest(self, commits: Sequence[_Commit]) -> DataFrame:
        if len(commits) == 1:
            return self._scan(commits)
        versioned = union_all(
            *(
                self._scan([commit]).withColumn("_commit", lit(commit.number))
                for commit in commits
            )
        )
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("_commit"))
        )
        return (
            versioned.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_commit", "_age")
        )

    def _overlaid(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = base.join(changes, list(self.keys), "left_anti")
        return unchanged.select(*base.columns).unionByName(
            changes.select(*base.columns)
        )

    def _commit(self, commit: _Commit, df: DataFrame) -> None:
        if commit.number > self.last_commit():
            with published(self.spark, f"{self.folder}/{commit.name}") as staging_path:
                df.write.parquet(staging_path)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        return read_parquet_folders(
            self.spark,
            [f"{self.folder}/{commit.name}" for commit in commits],
            self.schema,
        )

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """Return the latest snapshot commit, followed by the delta commits to apply on top of it."""
        live_commits = []
        for name in list_names(self.spark, self.folder):
            number, commit_type = name.split("-")
            if before is None or int(number) < before:
                retained = {
                    "whole": [],
                    "merged": live_commits[:1],
                    "changes": live_commits,
                }[commit_type]
                live_commits = [*retained, _Commit(int(number), commit_type)]
        return live_commits
