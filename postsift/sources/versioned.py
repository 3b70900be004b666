"""A versioned Parquet table with immutable data files, so updates never disrupt readers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift import schemas
from postsift.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    ObservedMetrics,
    glob_paths,
    empty_df,
    stage,
)

_COMMIT_MARKER_RE = re.compile(r"(.*/v(\d+)-\d+-(full|changes))/_SUCCESS")


class _Commit(NamedTuple):
    version: int
    is_full: bool
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table where each write creates a new version folder, committed by Spark's ``_SUCCESS`` marker.

    Partial writes are therefore invisible to readers. A version is either a full snapshot or a delta:
    the rows of an ``append`` to an unkeyed table, or of an ``upsert`` to a keyed one. After
    ``max_changes`` deltas, the next upsert compacts the table into a snapshot to keep reads cheap.

    A streaming job passes its batch ID as ``version`` on write and ``before`` on read, so a replayed batch
    sees the same rows and supersedes its earlier attempt. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str = schemas.REPORTS
    key: Sequence[str] = ()
    max_changes: int = 16

    def next_version(self) -> int:
        commits = self._commits()
        return commits[-1].version + 1 if commits else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before version ``before`` was written."""
        commits = self._commits(before)
        if not commits:
            return empty_df(self.spark, self.schema)
        if not self.key:
            return self._scan(*commits)
        snapshot, *deltas = map(self._scan, commits)
        return self._overlay(snapshot, self._newest(deltas)) if deltas else snapshot

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the number appended."""
        if self.key:
            raise ValueError("A table with a key takes rows through upsert.")
        version = self.next_version()
        metrics = ObservedMetrics(rows=F.count("*"))
        self._write(metrics.over(rows), version, "changes" if version else "full")
        return metrics["rows"]

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``rows``, which may be derived from the table itself."""
        self._write(rows, self.next_version() if version is None else version, "full")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or update by key. Keys in ``rows`` must be unique and non-null."""
        if not self.key:
            raise ValueError("Only a table with a key can be updated by key.")
        version = self.next_version() if version is None else version
        num_commits = len(self._commits(version))
        if num_commits > self.max_changes:
            self._write(self._overlay(self.read(version), stage(rows)), version, "full")
        else:
            self._write(rows, version, "changes" if num_commits else "full")

    def _scan(self, *commits: _Commit) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(commit.path for commit in commits)
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            base_df.join(updates_df, list(self.key), "anti")
            .select(base_df.columns)
            .unionByName(updates_df)
        )

    def _newest(self, deltas: list[DataFrame]) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0]
        indexed_deltas = (
            delta.withColumn("_order", F.lit(index))
            for index, delta in enumerate(deltas)
        )
        latest_row = F.max_by(F.struct(deltas[0].columns), "_order").alias("row")
        return (
            reduce(DataFrame.unionByName, indexed_deltas)
            .groupBy(*self.key)
            .agg(latest_row)
            .select("row.*")
        )

    def _write(self, rows: DataFrame, version: int, commit_type: str) -> None:
        attempt = len(glob_paths(self.spark, self.path, f"v{version:010d}-*"))
        rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/v{version:010d}-{attempt:04d}-{commit_type}"
        )

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """Return the latest snapshot and subsequent deltas, using the last successful attempt of each version."""
        commits_by_version: dict[int, _Commit] = {}
        for marker in filter(
            None,
            map(
                _COMMIT_MARKER_RE.fullmatch,
                glob_paths(self.spark, self.path, "v*/_SUCCESS"),
            ),
        ):
            commit = _Commit(int(marker[2]), marker[3] == "full", marker[1])
            if before is None or commit.version < before:
                commits_by_version[commit.version] = commit
        snapshot_version = max(
            (
                commit.version
                for commit in commits_by_version.values()
                if commit.is_full
            ),
            default=0,
        )
        return [
            commit
            for commit in commits_by_version.values()
            if commit.version >= snapshot_version
        ]
