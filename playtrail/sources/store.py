"""A directory of Parquet tables with atomic multi-table commits.

A sync writes plays, counters, snapshots and reports, and must not leave partial results if it fails
midway. Every write therefore goes to a new directory, and the job commits by saving a small JSON
manifest of the active directories. Readers follow the latest manifest, so they never see the output
of a failed job, and retrying that job is safe.

Nothing is overwritten, and data written by earlier runs is never deleted. A store supports one writer at a time.
"""

import json
import posixpath
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtrail.operators import joins
from playtrail.operators.joins import is_broadcastable, lookup_join
from playtrail.operators.selection import Selection
from playtrail.schemas import LISTENER_KEY
from playtrail.session import create_empty_df
from playtrail.sources import files, partitions
from playtrail.sources.partitions import DATE_PARTITION_PREFIX

_WRITE_DIR_PATTERN = re.compile(r"\w+/write=c(?P<commit>\d+)-\w+")

Keys = DataFrame | Selection | None


@dataclass(frozen=True)
class Table:
    """A table definition. If it has a ``key``, a commit's rows supersede all earlier rows with the same key.

    If the key starts with ``listener_id``, rows are bucketed by listener and sorted by key, or by ``order`` if set.
    A ``grouped`` table can have many rows per key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    grouped: bool = False

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return StructType.fromDDL(self.schema).names

    @property
    def stored_schema(self) -> str:
        """The physical schema, which adds a commit number and a tombstone flag for keyed tables."""
        return (
            f"{self.schema}, _commit BIGINT, _removed BOOLEAN"
            if self.key
            else self.schema
        )


@dataclass
class Version:
    """A snapshot of the store's tables as of one commit. ``marks`` holds the progress markers of its jobs."""

    spark: SparkSession
    root: str
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def read(
        self,
        table: Table,
        only: Keys = None,
        after: int = 0,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame before its first write.

        ``only`` is a materialized DataFrame with a subset of the key columns. Other listeners' buckets are pruned,
        and other keys are filtered out during the scan. ``after`` limits the read to data written since that commit.
        ``where`` is applied before deduplication, so if a row matches it, every row that supersedes it must too.
        """
        return self._current(table, only, after, where).select(*table.columns)

    def _current(
        self,
        table: Table,
        only: Keys = None,
        after: int = 0,
        where: Column | None = None,
    ) -> DataFrame:
        folders = [
            folder
            for folder in self.folders.get(table.name, [])
            if not after or _parse_commit_number(folder) > after
        ]
        selection = Selection.of(only) if folders and only is not None else None
        df = self._scan(table.stored_schema, folders, selection)
        if after and table.key:
            df = df.filter(F.col("_commit") > after)
        if where is not None:
            df = df.filter(where)
        if table.key and len(folders) > 1:
            df = _get_latest_records(df, table, selection)
        return df.filter("_removed IS NOT TRUE") if table.key else df

    def on_days(self, dates: Collection[str]) -> "Version":
        """Return a view with date partitions pruned to the ISO ``dates``, so reads do not even list the others."""
        folders = {
            name: [path for path in paths if _may_contain_dates(path, dates)]
            for name, paths in list(self.folders.items())
        }
        return Version(self.spark, self.root, self.number, folders, self.marks)

    def paths(self, table: Table) -> list[str]:
        """Return the absolute paths of the table's Parquet data."""
        return [self._absolute(folder) for folder in self.folders.get(table.name, [])]

    def _absolute(self, folder: str) -> str:
        return folder if _is_external(folder) else f"{self.root}/{folder}"

    def _scan(
        self, schema: str, folders: Sequence[str], only: Keys = None
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        selection = None if only is None else Selection.of(only)
        managed_paths = (
            self._absolute(folder) for folder in folders if not _is_external(folder)
        )
        # External data may have its own partitioning, so each external path is read separately.
        scans = [
            self.spark.read.schema(schema).parquet(folder)
            for folder in folders
            if _is_external(folder)
        ]
        scans += partitions.build_pruned_scans(
            self.spark, managed_paths, schema, selection
        )
        df = reduce(
            DataFrame.union,
            (scan.select(*StructType.fromDDL(schema).names) for scan in scans),
        )
        return selection.narrow(df) if selection else df


@dataclass
class Commit(Version):
    """An open transaction that builds the next version. Only its own job sees the writes until it commits."""

    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    written: set[str] = field(default_factory=set)

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet data in a table in place, without copying or modifying it."""
        if not files.exists(self.spark, path):
            raise FileNotFoundError(path)
        self._add(table, [files.qualify_path(self.spark, path)])

    def append(self, table: Table, df: DataFrame, by_date: bool = False) -> None:
        """Append rows to an unkeyed table, optionally partitioned by ``played_at_date``."""
        self._add(table, self._write(table, df.select(*table.columns), by_date))

    def clear(self, table: Table) -> None:
        """Truncate the table. Its files are retained for readers of earlier versions."""
        self.folders.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's entire contents with ``df``."""
        self.folders[table.name] = self._write(table, df.select(*table.columns))
        self.marks.pop(_compaction_marker_key(table), None)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        removed: DataFrame | None = None,
        backup: Table | None = None,
        size: int | None = None,
    ) -> None:
        """Upsert ``df`` by key, and delete any other keys listed in ``removed``.

        Only the changes are written, and a commit may change each key at most once. The ``backup`` table
        references the same output directory, so it retains every version of a row at no extra cost. Passing
        the approximate number of changed rows as ``size`` avoids an extra pass to count them.
        """
        bucketing_cols = (
            name for name in partitions.BUCKETING_COLUMNS if name in df.columns
        )
        changes_df = df.select(
            *table.columns, *bucketing_cols, F.lit(False).alias("_removed")
        )
        if removed is not None:
            tombstones_df = removed.select(*table.key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        new_folders = self._write(
            table,
            changes_df.withColumn("_commit", F.lit(self.number).cast("long")),
            size=size,
        )
        self._add(table, new_folders)
        if backup is not None:
            self._add(backup, new_folders)

    def last_written(self, table: Table) -> DataFrame:
        """Return only the rows in the table's most recent directory."""
        return self._scan(table.schema, self.folders[table.name][-1:])

    def rewrite_dates(
        self,
        table: Table,
        dates: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        by_date: bool = False,
        spare: Collection[str] = (),
    ) -> None:
        """Apply ``transform`` to the directories that may contain any of the ISO ``dates``, except those in ``spare``."""
        affected_folders, unaffected_folders = [], []
        for folder in self.folders.get(table.name, []):
            (
                affected_folders
                if _may_contain_dates(folder, dates) and folder not in spare
                else unaffected_folders
            ).append(folder)
        transformed_df = transform(self._scan(table.schema, affected_folders))
        self.folders[table.name] = unaffected_folders + self._write(
            table, transformed_df.select(*table.columns), by_date
        )

    def merge_recent(self, table: Table) -> None:
        """Compact the data added to an append-only table since the last compaction into one directory."""
        marker_key = _compaction_marker_key(table)
        folders = self.folders.get(table.name, [])
        num_compacted = self.marks.get(marker_key, 0)
        if len(folders) > num_compacted + 1:
            recent_df = self._scan(table.schema, folders[num_compacted:])
            folders[num_compacted:] = self._write(table, recent_df)
            self.marks[marker_key] = len(folders)

    def merge_updates(self, table: Table) -> None:
        """Compact a keyed table into one directory."""
        if len(folders := self.folders.get(table.name, [])) > 1:
            num_rows = self._scan(table.schema, folders).count()
            self.folders[table.name] = self._write(
                table, self._current(table), size=num_rows
            )

    def purge(self, table: Table, keys_df: DataFrame) -> None:
        """Rewrite a table without the rows matching the materialized ``keys_df``, if any of its directories has a match."""
        folders = self.folders.get(table.name, [])
        if self._scan(table.stored_schema, folders, keys_df).isEmpty():
            return
        current_df = self._current(table)
        retained_df = lookup_join(current_df, keys_df, keys_df.columns, "left_anti")
        num_rows = current_df.count() if table.key[:1] == LISTENER_KEY else None
        # Rows from a single write are already co-located by bucket, and a broadcast join preserves that.
        if (
            num_rows
            and len(folders) == 1
            and not _is_external(folders[0])
            and is_broadcastable(keys_df)
        ):
            retained_df = partitions.assign_buckets(retained_df, num_rows)
        self.folders[table.name] = self._write(table, retained_df, size=num_rows)
        self.marks.pop(_compaction_marker_key(table), None)

    def _add(self, table: Table, folders: Sequence[str]) -> None:
        self.folders.setdefault(table.name, []).extend(folders)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        by_date: bool = False,
        size: int | None = None,
    ) -> list[str]:
        path = f"{self.root}/{table.name}/write=c{self.number}-{uuid.uuid4().hex}"
        if table.key[:1] == LISTENER_KEY:
            path = partitions.write_bucketed(
                df, path, table.order or (partitions.HASH_COLUMN, *table.key), size
            )
            paths = [path]
        else:
            paths = partitions.write_unbucketed(df, path, by_date)
        self.written.add(path)
        return [output_path.removeprefix(f"{self.root}/") for output_path in paths]


class Store:
    """The tables under ``root``, on any file system that Spark supports. A missing store is treated as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._written: set[str] = set()

    def latest(self) -> Version:
        """Return the latest committed version, as a snapshot that later commits do not affect."""
        # Commit numbers are contiguous, so an exponential search finds the latest without listing them all.
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        commit_number = bisect_left(range(1, upper_bound), True, key=self._is_unused)
        manifest = (
            json.loads(files.read_text(self.spark, self._commit_file(commit_number)))
            if commit_number
            else {}
        )
        return Version(self.spark, self.root, commit_number, **manifest)

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest version."""
        return self.latest().read(table)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction and commit its writes if the block exits without an error.

        Raises ``FileExistsError`` if another writer has committed in the meantime.
        """
        base = self.latest()
        txn = Commit(
            self.spark,
            self.root,
            base.number + 1,
            deepcopy(base.folders),
            dict(base.marks),
        )
        yield txn
        if (txn.folders, txn.marks) != (base.folders, base.marks):
            manifest_json = json.dumps({"folders": txn.folders, "marks": txn.marks})
            files.create_text(self.spark, self._commit_file(txn.number), manifest_json)
        self._written |= txn.written

    def superseded_paths(self) -> list[str]:
        """Return the directories from finished or failed jobs that the latest version does not reference.

        Only readers of earlier versions need them, so a retention policy may delete them.
        """
        latest = self.latest()
        referenced = {
            folder for folders in latest.folders.values() for folder in folders
        }
        partly_referenced = {
            folder.partition(DATE_PARTITION_PREFIX)[0] for folder in referenced
        } - referenced
        table_dirs = self._list("") if latest.number else []
        matches = (
            _WRITE_DIR_PATTERN.fullmatch(folder)
            for table_dir in table_dirs
            for folder in self._list(table_dir)
        )
        # A higher commit number may belong to a job that is still running.
        finished_writes = [
            match[0]
            for match in matches
            if match and int(match["commit"]) <= latest.number
        ]
        folders = [
            folder
            for write in finished_writes
            for folder in (self._list(write) if write in partly_referenced else [write])
        ]
        return [
            f"{self.root}/{folder}" for folder in folders if folder not in referenced
        ]

    def discard_superseded(self) -> list[str]:
        """Delete the superseded directories written by this instance, and return the remaining superseded paths."""
        superseded = self.superseded_paths()
        for path in self._written.intersection(superseded):
            files.delete_dir(self.spark, path)
        return [path for path in superseded if path not in self._written]

    def _list(self, folder: str) -> list[str]:
        return [
            posixpath.join(folder, name)
            for name in files.list_names(self.spark, f"{self.root}/{folder}")
        ]

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number:012d}.json"

    def _is_unused(self, commit_number: int) -> bool:
        return not files.exists(self.spark, self._commit_file(commit_number))


def _get_latest_records(
    df: DataFrame, table: Table, selection: Selection | None
) -> DataFrame:
    """Return the rows from each key's latest commit. For many groups, a broadcast semi join avoids shuffling their rows."""
    if (
        table.grouped
        and selection
        and selection.ids is None
        and selection.count <= joins.BROADCAST_ROWS
    ):
        latest_commits_df = df.groupBy(*table.key).agg(
            F.max("_commit").alias("_commit")
        )
        return df.join(
            F.broadcast(latest_commits_df), latest_commits_df.columns, "left_semi"
        )
    latest_first_window = Window.partitionBy(*table.key).orderBy(
        F.desc("_commit"), "_removed"
    )
    return df.withColumn("_age", F.rank().over(latest_first_window)).filter("_age = 1")


def _compaction_marker_key(table: Table) -> str:
    return f"{table.name}/merged_folders"


def _may_contain_dates(folder: str, dates: Collection[str]) -> bool:
    return (
        DATE_PARTITION_PREFIX not in folder
        or folder.partition(DATE_PARTITION_PREFIX)[2] in dates
    )


def _parse_commit_number(folder: str) -> int:
    return (
        0 if _is_external(folder) else int(_WRITE_DIR_PATTERN.match(folder)["commit"])
    )


def _is_external(folder: str) -> bool:
    """Return whether a path is external. External paths are fully qualified; managed ones are relative to the root."""
    return ":" in folder
