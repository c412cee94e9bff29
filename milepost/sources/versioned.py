"""Versioned Parquet tables with atomic, idempotent commits, for jobs that may be interrupted.

Each write is staged in its own folder and becomes visible only once it has a marker in ``_commits``.
Readers therefore never see a failed write, and a replayed version (e.g. after a restart) is
skipped. Each table supports a single writer. Files are never modified or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from milepost.sources.files import StoragePath

SCHEMA_FILE = "_schema.json"

_VERSION_COLUMN = "table_version"
# A commit's level is the number of times its rows have been merged. Compacted commits start at this level.
_COMPACTED_LEVEL = 100


class _Commit(NamedTuple):
    """Metadata for a data folder that covers versions ``first`` through ``last``."""

    last: int
    level: int
    first: int
    attempt: str


def _select_covering_commits(commits: list[_Commit]) -> list[_Commit]:
    """Select the highest-level commits that together cover each version exactly once. The input must be sorted."""
    selected = []
    for commit in reversed(commits):
        if not selected or commit.last < selected[0].first:
            selected.insert(0, commit)
    return selected


class VersionedTable:
    """An append-only table in which each write commits a new version.

    Every ``merge_every`` folders at one level are merged into a single folder at the next level, so
    read and write amplification grow only logarithmically with the number of versions. Files are
    sorted by ``sort_by`` to enable data skipping for filters on those columns.
    """

    merge_every = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)

    def declare(self, schema: StructType) -> None:
        """Persist the schema unless one is already stored, so that the table can be read while empty."""
        normalized_schema = StructType(
            [StructField(field.name, field.dataType) for field in schema]
        )
        StoragePath(self.spark, f"{self.path}/{SCHEMA_FILE}").write_once(
            normalized_schema.json()
        )

    def last_version(self) -> int | None:
        return max((commit.last for commit in self._commits()), default=None)

    def next_version(self) -> int:
        last_version = self.last_version()
        return 0 if last_version is None else last_version + 1

    def has(self, version: int) -> bool:
        """Return whether the table has reached ``version``. Versions increase monotonically but may have gaps."""
        last_version = self.last_version()
        return last_version is not None and version <= last_version

    def write(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as ``version``, or do nothing if the table has already reached that version."""
        if not self.has(version):
            self._merge_full_levels()
            self._commit(self._stage(df, version, version, level=0))

    def read(self) -> DataFrame:
        """Return a snapshot of the table as committed at the time of the call."""
        return self._resolve(self._live_commits())

    def changes(self, version: int) -> DataFrame:
        """Return the rows written in the given version."""
        return self._resolve(
            [
                commit
                for commit in self._commits()
                if (commit.last, commit.level) == (version, 0)
            ]
        )

    def compacted(self) -> DataFrame:
        return self._resolve(
            [
                commit
                for commit in self._live_commits()
                if commit.level >= _COMPACTED_LEVEL
            ]
        )

    def uncompacted(self) -> DataFrame:
        return self._resolve(self._uncompacted_commits())

    def compact(
        self, compacted_df: DataFrame, check: Callable[[DataFrame], None]
    ) -> None:
        """Replace the uncompacted rows, if there are any, with ``compacted_df``.

        ``check`` validates the staged data before readers can see it, and may raise to abort the commit.
        """
        if uncompacted_commits := self._uncompacted_commits():
            commit = self._stage(
                compacted_df,
                uncompacted_commits[0].first,
                uncompacted_commits[-1].last,
                _COMPACTED_LEVEL,
            )
            check(self._resolve([commit]))
            self._commit(commit)

    def superseded_paths(self) -> list[str]:
        """Return the marker and folder paths of superseded commits, for a retention policy to expire."""
        commits = self._commits()
        superseded_commits = sorted(
            set(commits) - set(_select_covering_commits(commits))
        )
        return [
            path
            for commit in superseded_commits
            for path in (self._marker(commit), self._folder(commit))
        ]

    def _merge_full_levels(self) -> None:
        while True:
            latest_commits = self._live_commits()[-self.merge_every :]
            if (
                len(latest_commits) < self.merge_every
                or len({commit.level for commit in latest_commits}) > 1
            ):
                return
            df = self._resolve(latest_commits).hint("rebalance", *self.partition_by)
            self._commit(
                self._stage(
                    df,
                    latest_commits[0].first,
                    latest_commits[-1].last,
                    latest_commits[0].level + 1,
                )
            )

    def _resolve(self, commits: list[_Commit]) -> DataFrame:
        return self._scan(commits).drop(_VERSION_COLUMN)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema_json = json.loads(
            StoragePath(self.spark, f"{self.path}/{SCHEMA_FILE}").read_text()
        )
        schema = StructType.fromJson(schema_json).add(_VERSION_COLUMN, "long")
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits)).select(schema.names)

    def _stage(
        self, df: DataFrame, first_version: int, last_version: int, level: int
    ) -> _Commit:
        self.declare(df.schema)
        commit = _Commit(last_version, level, first_version, f"a{uuid.uuid4().hex}")
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.partitionBy(*self.partition_by).parquet(self._folder(commit))
        return commit

    def _commit(self, commit: _Commit) -> None:
        StoragePath(self.spark, self._marker(commit)).write_once()

    def _commits(self) -> list[_Commit]:
        markers = (
            name.split(".")
            for name in StoragePath(self.spark, f"{self.path}/_commits").names()
        )
        return sorted(
            _Commit(*map(int, numeric_fields), attempt)
            for *numeric_fields, attempt in markers
        )

    def _live_commits(self) -> list[_Commit]:
        return _select_covering_commits(self._commits())

    def _uncompacted_commits(self) -> list[_Commit]:
        return [
            commit for commit in self._live_commits() if commit.level < _COMPACTED_LEVEL
        ]

    def _marker(self, commit: _Commit) -> str:
        return f"{self.path}/_commits/{'.'.join(map(str, commit))}"

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={commit.last}/attempt={commit.attempt}"


class KeyedTable(VersionedTable):
    """A table with one row per key, where each version is an upsert.

    Uses merge-on-read: an upsert writes only the changed rows, and readers select the latest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, sort_by=sort_by)
        self.keys = list(keys)

    def _resolve(self, commits: list[_Commit]) -> DataFrame:
        df = self._scan(commits)
        return (self._newest(df) if len(commits) > 1 else df).drop(_VERSION_COLUMN)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION_COLUMN))
        )
        return (
            df.withColumn("_age", version_rank).where(F.col("_age") == 1).drop("_age")
        )


class GroupedTable(KeyedTable):
    """A keyed table with any number of rows per non-null key; writing a key replaces all of its rows."""

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_versions = df.groupBy(*self.keys).agg(
            F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
        )
        return df.join(
            latest_versions, [*self.keys, _VERSION_COLUMN], "left_semi"
        ).select(df.columns)
