"""Per-run output datasets, stored under ``<root>/<name>/run_id=<id>/``.

The run ID is the top-level partition, so a rerun overwrites all of its own partitions and nothing else.
A completion marker is written last; directories without one are not read.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.times import to_utc_date
from ticketlake.session import get_shuffle_partitions
from ticketlake.sources import files
from ticketlake.sources.tables import (
    cluster_by_day,
    conform_to_schema,
    create_local_df,
    table_path,
)

COMPLETION_MARKER = "_COMPLETE.json"

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": False,
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


class IncompleteDatasetError(RuntimeError):
    """Raised when a run's dataset is partially written or has been invalidated."""


def get_partition_dir(root: str, column: str, value: str) -> str:
    """Return the path ``<root>/<column>=<value>``, rejecting values that could resolve to another location."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", value):
        raise ValueError(
            f"a {column.replace('_', ' ')} may only hold letters, digits, '.', '_' and '-': {value!r}"
        )
    return f"{root}/{column}={value}"


def get_run_dir(root: str, run_id: str) -> str:
    """Return the run's partition directory under ``root``."""
    return get_partition_dir(root, "run_id", run_id)


def by_size(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Rebalance to avoid small files. Use when many tasks each hold only a few rows."""
    return rows.hint("rebalance")


def by_time(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Cluster into evenly sized files spanning few days. Use for large monthly partitions sorted by timestamp."""
    return cluster_by_day(rows, to_utc_date(dataset.sort_by[0]))


def by_range(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Range-partition on the sort order, at the cost of a sampling pass. Use for many skewed partitions."""
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    # The source partition ID splits up even large groups of identical rows, and is stable across retries.
    return rows.repartitionByRange(
        num_tasks, *dataset.partition_by, *dataset.sort_by, F.spark_partition_id()
    )


def by_partition(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Repartition to one file per partition. Use for aggregates, whose partitions do not grow with the input."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *dataset.partition_by
    )


@dataclass(frozen=True)
class Dataset:
    """The name, schema and file layout of a run's output dataset.

    ``spread`` is an optional repartitioning strategy applied before writing. ``delivered_as`` names a plain
    Parquet table under the root to fall back to when an external system produced this dataset.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    spread: Callable[[DataFrame, Dataset], DataFrame] | None = None
    delivered_as: str | None = None

    def path(self, root: str, run_id: str) -> str:
        """Return the dataset's directory for the given run."""
        return get_run_dir(f"{root}/{self.name}", run_id)

    def write(
        self,
        rows: DataFrame,
        root: str,
        run_id: str,
        file_format: str = "parquet",
        **metadata: Any,
    ) -> int:
        """Add the ``run_id`` column, write the rows and return the row count.

        The completion marker records the row count, the range of ``day`` if present, and any ``metadata``.
        """
        path = self.path(root, run_id)
        options = FORMAT_OPTIONS[file_format]
        metrics = Observation()
        rows = conform_to_schema(rows.withColumn("run_id", F.lit(run_id)), self.schema)
        bounds = (
            (F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            if "day" in rows.columns
            else ()
        )
        # Observe after the shuffle so that the count stays exact when upstream stages are retried.
        rows = (self.spread(rows, self) if self.spread else rows).observe(
            metrics, F.count("*").alias("rows"), *bounds
        )
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        rows.write.save(
            path,
            file_format,
            "overwrite",
            list(self.partition_by),
            partitionOverwriteMode="static",
            **options,
        )
        marker = {
            "format": file_format,
            "written_at": datetime.now(UTC),
            **metrics.get,
            **metadata,
        }
        files.write_json_atomic(
            rows.sparkSession, f"{path}/{COMPLETION_MARKER}", marker
        )
        return marker["rows"]

    def save(self, rows: DataFrame, root: str, run_id: str) -> DataFrame:
        """Write the rows and read them back, so that downstream steps do not recompute them."""
        self.write(rows, root, run_id)
        return self.read(rows.sparkSession, root, run_id)

    def marker(
        self, spark: SparkSession, root: str, run_id: str
    ) -> dict[str, Any] | None:
        """Return the run's completion marker, or None if the write never finished or was invalidated."""
        marker = files.read_json(
            spark, f"{self.path(root, run_id)}/{COMPLETION_MARKER}"
        )
        return None if marker is None or "withdrawn_at" in marker else marker

    def withdraw(self, spark: SparkSession, root: str, run_id: str) -> None:
        """Invalidate the run's output, if any, until it is rewritten. Data files are not deleted."""
        if files.exists(
            spark, path := f"{self.path(root, run_id)}/{COMPLETION_MARKER}"
        ):
            files.write_json(spark, path, {"withdrawn_at": datetime.now(UTC)})

    def complete_runs(
        self, spark: SparkSession, root: str
    ) -> dict[str, dict[str, Any]]:
        """Return the markers of all runs that completed this dataset, keyed by run ID, newest first."""
        run_ids = (
            name.removeprefix("run_id=")
            for name in files.list_dir(spark, f"{root}/{self.name}")
        )
        completed = [
            (run_id, marker)
            for run_id in run_ids
            if (marker := self.marker(spark, root, run_id))
        ]
        return dict(
            sorted(completed, key=lambda entry: entry[1]["written_at"], reverse=True)
        )

    def read(
        self, spark: SparkSession, root: str, run_id: str, *, missing_ok: bool = False
    ) -> DataFrame:
        """Read a run's output. With ``missing_ok``, return an empty DataFrame if no write was ever started."""
        path = self.path(root, run_id)
        reader = spark.read.schema(self.schema)
        if marker := self.marker(spark, root, run_id):
            return conform_to_schema(
                reader.load(path, marker["format"], **FORMAT_OPTIONS[marker["format"]]),
                self.schema,
            )
        if files.exists(spark, path):
            raise IncompleteDatasetError(
                f"{path} is only partly written, or left from an earlier attempt"
            )
        if self.delivered_as and files.exists(
            spark, table_path(root, self.delivered_as)
        ):
            return reader.parquet(table_path(root, self.delivered_as))
        if missing_ok:
            return create_local_df(spark, self.schema)
        raise FileNotFoundError(f"{path} has not been written")
