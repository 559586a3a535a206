"""Versioned Parquet tables with crash-safe appends and upserts.

Each write goes to its own versioned subfolder, and readers see only those that Spark committed.
Writes are therefore atomic, idempotent per version, and proportional in cost to the rows written.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice, takewhile
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.operators.lookup import SizedTable, join_on
from skipcast.runtime import files
from skipcast.sources.outputs import write_table

DELETED = "_deleted"

_VERSION = "_version"
_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(\d{{12}})-({_CHANGES}|{_MERGED}|{_SNAPSHOT})\Z"
)
# Group versions into bucket folders so that finding the latest does not list older buckets.
_VERSIONS_PER_BUCKET = 256
# Rewrite a snapshot only when the changes reach this fraction of its size in bytes.
_REWRITE_RATIO = 0.25
# Filtered scans read whole Parquet pages, so small pages keep lookups cheap.
_PAGE_ROWS = 256
# Spark pushes IN lists down to Parquet as individual values up to this length, then as a range.
_VALUES_PER_LIST = 10
_MAX_LISTED_VALUES = 500


@dataclass(frozen=True)
class _Commit:
    version: int
    kind: str
    folder: str


class _VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        latest = [
            *islice(self._finished(_SNAPSHOT), 1),
            *islice(self._finished(_CHANGES), 1),
        ]
        return max((commit.version for commit in latest), default=-1)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() >= 0

    def _begun(self, subfolder: str) -> Iterator[_Commit]:
        """Lazily list snapshots or change sets, newest first, including incomplete writes."""
        for bucket in reversed(
            files.list_names(self.spark, f"{self.path}/{subfolder}")
        ):
            parent = f"{self.path}/{subfolder}/{bucket}"
            for name in reversed(files.list_names(self.spark, parent)):
                if match := _VERSION_FOLDER_PATTERN.match(name):
                    yield _Commit(int(match[1]), match[2], f"{parent}/{name}")

    def _finished(self, subfolder: str, since: int = 0) -> Iterator[_Commit]:
        recent = takewhile(
            lambda commit: commit.version >= since, self._begun(subfolder)
        )
        return (
            commit for commit in recent if files.is_complete(self.spark, commit.folder)
        )

    def _folder(self, version: int, kind: str) -> str:
        subfolder = _SNAPSHOT if kind == _SNAPSHOT else _CHANGES
        return f"{self.path}/{subfolder}/{version // _VERSIONS_PER_BUCKET:09d}/{version:012d}-{kind}"

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return self.spark.read.parquet(*(commit.folder for commit in commits))


class AppendTable(_VersionedFolder):
    """An append-only table that writes each versioned batch exactly once."""

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` unless this version or a later one is already committed."""
        if version > self.version():
            write_table(df, self._folder(version, _CHANGES))

    def read(self, since: int = 0) -> DataFrame:
        """Read all rows from version ``since`` onwards."""
        return self._scan(list(self._finished(_CHANGES, since)))


class KeyedTable(_VersionedFolder):
    """A merge-on-read table with one row per key, stored as a snapshot plus later change sets.

    Once ``compact_after`` change sets accumulate, they are compacted into one, or into a new
    snapshot if they total at least a quarter of its size. Old folders are retained for active
    readers; ``obsolete_folders`` lists them for cleanup. Files are sorted by ``sort_by`` and have
    Bloom filters on the ``probed`` columns, so a ``build_pushdown_filter`` predicate on either
    skips most rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        probed: Sequence[str] = (),
        compact_after: int = 32,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.sort_by = list(sort_by)
        self.probed = list(probed)
        self.compact_after = compact_after

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Insert or replace one row per key, or delete it where a ``DELETED`` column is true.

        ``version`` defaults to the next version. The write is skipped if that version or a later
        one is already committed.
        """
        snapshot, change_sets = self._live_writes()
        latest_version = max(
            (commit.version for commit in snapshot + change_sets), default=-1
        )
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        if not snapshot:
            self._write(
                changes.filter(~F.col(DELETED)).drop(DELETED), version, _SNAPSHOT
            )
            return
        self._write(
            changes.withColumn(_VERSION, F.lit(version).cast("bigint")),
            version,
            _CHANGES,
        )
        if len(change_sets) + 1 >= self.compact_after:
            self._compact(version)

    def read(
        self,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, applying ``transform``, a row-wise filter or lookup.

        It runs before the snapshot is merged with the changes, so rows it drops are not shuffled.
        ``where`` must reference only key columns; it prunes both the snapshot and the changes.
        """
        where = F.lit(True) if where is None else where
        snapshot, change_sets = self._live_writes()
        snapshot_df = self._scan(snapshot).filter(where)
        if not change_sets:
            return transform(snapshot_df)
        changes_df = self._scan(change_sets).filter(where)
        changed_keys = SizedTable.of(changes_df.select(*self.key)).for_join()
        unchanged_df = join_on(
            transform(snapshot_df), changed_keys, self.key, "left_anti"
        )
        latest_df = self._newest(changes_df) if len(change_sets) > 1 else changes_df
        upserts_df = latest_df.filter(~F.col(DELETED)).select(*snapshot_df.columns)
        return unchanged_df.unionByName(transform(upserts_df))

    def obsolete_folders(self) -> list[str]:
        """List the committed folders that the current version no longer depends on."""
        commits = {*self._finished(_SNAPSHOT), *self._finished(_CHANGES)}
        return sorted(
            commit.folder for commit in commits.difference(*self._live_writes())
        )

    def _live_writes(self) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest snapshot, if any, and the change sets to apply on top of it."""
        snapshot = list(islice(self._finished(_SNAPSHOT), 1))
        change_sets = []
        for commit in (
            self._finished(_CHANGES, snapshot[0].version + 1) if snapshot else ()
        ):
            change_sets.append(commit)
            if commit.kind == _MERGED:
                break
        return snapshot, change_sets

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*changes.columns), _VERSION).alias("_newest")
        return changes.groupBy(*self.key).agg(latest_row).select("_newest.*")

    def _compact(self, version: int) -> None:
        snapshot, change_sets = self._live_writes()
        snapshot_bytes, change_bytes = (
            sum(files.total_bytes(self.spark, commit.folder) for commit in commits)
            for commits in (snapshot, change_sets)
        )
        if change_bytes >= _REWRITE_RATIO * snapshot_bytes:
            self._write(self.read(), version, _SNAPSHOT)
        else:
            self._write(self._newest(self._scan(change_sets)), version, _MERGED)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        options = {f"parquet.bloom.filter.enabled#{name}": True for name in self.probed}
        options["parquet.bloom.filter.adaptive.enabled"] = True
        if self.sort_by:
            df = df.sortWithinPartitions(self.sort_by)
            options["parquet.page.row.count.limit"] = _PAGE_ROWS
        write_table(df, self._folder(version, kind), **options)


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches every value of ``column`` in ``df``.

    Use IN lists for up to ``_MAX_LISTED_VALUES`` distinct values, and a min/max range otherwise.
    """
    col = F.col(column)
    values = [row[0] for row in df.select(col).distinct().take(_MAX_LISTED_VALUES + 1)]
    if len(values) > _MAX_LISTED_VALUES:
        return col.between(*df.agg(F.min(col), F.max(col)).first()) | col.isNull()
    non_null_values = [value for value in values if value is not None]
    offsets = range(0, len(non_null_values), _VALUES_PER_LIST)
    in_filters = (
        col.isin(non_null_values[start : start + _VALUES_PER_LIST]) for start in offsets
    )
    return reduce(or_, in_filters, col.isNull() if None in values else F.lit(False))
