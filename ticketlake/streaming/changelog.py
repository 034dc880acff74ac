"""Merge-on-read changelog tables, which let each micro-batch append only the rows it changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.merge import last_per_key
from ticketlake.operators.skew import broadcast_if_small
from ticketlake.sources.store import Snapshot, Table, Transaction


@dataclass(frozen=True)
class ChangeLog:
    """A table of change records, with an optional ``fold`` function that reduces them to one current row per key.

    By default the row with the highest ``version`` wins; that column is populated on append.
    If ``max_batches`` is set, the log is compacted once it exceeds that many appends.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame] | None = None
    max_batches: int | None = 24

    def current(
        self, snapshot: Snapshot, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row per key, optionally filtered by ``keys_df``, which has some or all key columns."""
        df = snapshot.read(self.table)
        if keys_df is not None:
            df = df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")
        return (
            self.fold(df) if self.fold else last_per_key(df, self.table.key, "version")
        )

    def add(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Append a micro-batch's changes, and return them read back from storage."""
        appended_df = txn.append(
            self.table, df.withColumn("version", F.lit(txn.version))
        )
        if self.max_batches:
            self.compact(txn, self.max_batches)
        return appended_df

    def compact(self, txn: Transaction, max_batches: int = 1) -> None:
        """Overwrite the log with its current rows if it exceeds ``max_batches`` appends. This requires a full scan."""
        if len(txn.folders.get(self.table.name, ())) > max_batches:
            txn.replace(self.table, self.current(txn))
