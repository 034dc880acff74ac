"""Versioned, keyed Parquet tables that persist across runs and support atomic multi-table commits.

Data directories are immutable. Each numbered commit file lists every table's directories, or the remaining
files of a directory that a merge has partially rewritten. Readers use the latest commit, so a load that
fails before committing has no effect. A store assumes a single writer at a time.
"""

from __future__ import annotations

import copy
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.rows import holds
from ticketlake.functions.times import month_label, to_utc_date
from ticketlake.operators import merge
from ticketlake.operators.skew import is_broadcastable
from ticketlake.sources import files
from ticketlake.sources.tables import cluster_by_day, conform_to_schema, create_local_df


@dataclass(frozen=True)
class Table:
    """A table definition. Columns added to ``schema`` later are read as null from older files.

    A merge never updates the ``fixed`` columns of an existing row, or any column of an ``append_only``
    table. Data is partitioned by the month of ``time_column``, so merging recent rows does not rewrite
    older partitions. Updating a single row rewrites at most ``file_rows`` rows.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    fixed: tuple[str, ...] = ()
    time_column: str | None = None
    append_only: bool = False
    file_rows: int = 1_000_000


class Snapshot:
    """A view of all tables in a store as of one commit, with the commit metadata in ``notes``."""

    def __init__(self, store: Store, version: int) -> None:
        commit = files.read_json(store.spark, store.commit_path(version)) or {}
        self.store = store
        self.spark = store.spark
        self.version = version
        self.folders: dict[str, list[str]] = commit.get("folders", {})
        self.notes: dict[str, Any] = commit.get("notes", {})

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written."""
        return self._scan(table, self.folders.get(table.name, []))

    def during(
        self, date_ranges: Iterable[tuple[date | None, date | None]]
    ) -> Snapshot:
        """Return a snapshot pruned to the monthly partitions that overlap any of the inclusive date ranges.

        Pruned partitions are not even listed. Rows outside the ranges may remain, so filter by date as well.
        """
        months = {
            ((start or date.min).isoformat()[:7], (end or date.max).isoformat()[:7])
            for start, end in date_ranges
        }

        def should_scan(month: str) -> bool:
            return not month[:1].isdigit() or any(
                start <= month <= end for start, end in months
            )

        pruned = copy.copy(self)
        pruned.folders = {
            name: [
                path for path in paths if should_scan(path.partition("/month=")[2][:7])
            ]
            for name, paths in self.folders.items()
        }
        return pruned

    def _scan(self, table: Table, relative_paths: Iterable[str]) -> DataFrame:
        paths = [f"{self.store.root}/{table.name}/{path}" for path in relative_paths]
        if not paths:
            return create_local_df(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)


class Transaction(Snapshot):
    """Uncommitted changes on top of a snapshot. Different tables may be modified from different threads."""

    def base(self) -> Snapshot:
        """Return the snapshot that this transaction started from."""
        return Snapshot(self.store, self.version)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows without checking for duplicate keys, and return them read back from storage."""
        return self._scan(table, self._swap(table, [], rows))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._swap(table, self.folders.get(table.name, []), rows)

    def merge(self, table: Table, rows: DataFrame) -> None:
        """Upsert rows by key, rewriting only the files that contain a matching key.

        Rows with an ``arrival`` column may have duplicate keys and are applied in arrival order. The keys
        are read in a separate pass, so input that is expensive to compute should be materialized first.
        A batch with few keys is broadcast, which avoids shuffling the existing rows.
        """
        keys_df = rows.select(*table.key)
        if "arrival" in rows.columns:
            keys_df = keys_df.distinct()
            rows = merge.collapse_upserts(
                rows, table.key, rows.columns if table.append_only else table.fixed
            )
        rows = conform_to_schema(rows, table.schema)
        if not self.folders.get(table.name):
            self._swap(table, [], rows)
            return
        is_small = is_broadcastable(keys_df)
        if table.append_only:
            self._swap(
                table,
                [],
                merge.filter_new_keys(self.read(table), rows, table.key, few=is_small),
            )
            return
        lookup_df = F.broadcast(keys_df) if is_small else keys_df
        touched = self._files_of(
            table, lambda df: df.join(lookup_df, keys_df.columns, "left_semi")
        )
        merged = (
            merge.upsert(
                self._scan(table, touched), rows, table.key, table.fixed, few=is_small
            )
            if touched
            else rows
        )
        self._swap(table, touched, merged, is_clustered=is_small and bool(touched))

    def replace_where(self, table: Table, condition: Column, rows: DataFrame) -> None:
        """Replace all existing rows that match ``condition`` with ``rows``."""
        touched = self._files_of(table, lambda df: df.filter(condition))
        retained_df = self._scan(table, touched).filter(~holds(condition))
        self._swap(
            table, touched, retained_df.union(conform_to_schema(rows, table.schema))
        )

    def _files_of(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the relative paths of the files that contain rows selected by ``filter_fn``."""
        if not self.folders.get(table.name):
            return []
        matched_df = filter_fn(
            self.read(table).withColumn("file", F.col("_metadata.file_path"))
        )
        relative_path = F.regexp_extract(
            "file", r"/([0-9a-f]{32}(/month=[^/]+)?/[^/]+)$", 1
        )
        return [row[0] for row in matched_df.select(relative_path).distinct().collect()]

    def _without(self, table: Table, removed: set[str]) -> Iterator[str]:
        """Yield the table's paths except ``removed``, expanding partially removed directories to their other files."""
        affected_dirs = set(map(posixpath.dirname, removed))
        for entry in self.folders.get(table.name, []):
            if entry in affected_dirs:
                names = files.list_dir(
                    self.spark, f"{self.store.root}/{table.name}/{entry}"
                )
                yield from (
                    file for name in names if (file := f"{entry}/{name}") not in removed
                )
            elif entry not in removed:
                yield entry

    def _swap(
        self,
        table: Table,
        removed: list[str],
        rows: DataFrame,
        *,
        is_clustered: bool = False,
    ) -> list[str]:
        retained_paths = list(self._without(table, set(removed)))
        new_paths = self._write(
            table, conform_to_schema(rows, table.schema), is_clustered
        )
        self.folders[table.name] = retained_paths + new_paths
        return new_paths

    def _write(self, table: Table, rows: DataFrame, is_clustered: bool) -> list[str]:
        dir_name = uuid.uuid4().hex
        path = f"{self.store.root}/{table.name}/{dir_name}"
        if table.time_column is None:
            rows.write.option("maxRecordsPerFile", table.file_rows).parquet(path)
            return [dir_name]
        is_date = dict(rows.dtypes)[table.time_column] == "date"
        day = F.col(table.time_column) if is_date else to_utc_date(table.time_column)
        rows = rows if is_clustered else cluster_by_day(rows, day)
        writer = rows.withColumn("month", month_label(day)).write.option(
            "maxRecordsPerFile", table.file_rows
        )
        writer.partitionBy("month").parquet(path)
        return [f"{dir_name}/{name}" for name in files.list_dir(self.spark, path)]


class Store:
    """A collection of versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._known_version = 0

    def commit_path(self, version: int) -> str:
        """Return the path of a version's commit file. Version 0 is the empty store and has no such file."""
        return f"{self.root}/_commits/{version:010d}.json"

    def version(self) -> int:
        """Return the latest committed version."""
        if not self._known_version:
            names = files.list_dir(self.spark, f"{self.root}/_commits")
            self._known_version = int(names[-1].removesuffix(".json")) if names else 0
        while files.exists(self.spark, self.commit_path(self._known_version + 1)):
            self._known_version += 1
        return self._known_version

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, for consistent reads across tables."""
        return Snapshot(self, self.version())

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it on exit, unless the block raises or another writer committed first."""
        txn = Transaction(self, self.version())
        yield txn
        commit = {"folders": txn.folders, "notes": txn.notes}
        files.write_json_atomic(self.spark, self.commit_path(txn.version + 1), commit)

    def unused_folders(self) -> list[str]:
        """Return the orphaned directories left by superseded versions and failed loads.

        The store never deletes data. These are safe to remove while no load or reader of an older snapshot is running.
        """
        referenced = {
            (table_name, path.partition("/")[0])
            for table_name, paths in self.snapshot().folders.items()
            for path in paths
        }
        return [
            f"{self.root}/{table_name}/{dir_name}"
            for table_name in files.list_dir(self.spark, self.root)
            for dir_name in files.list_dir(self.spark, f"{self.root}/{table_name}")
            if (table_name, dir_name) not in referenced
        ]
