"""Landing zone: store every input line unchanged so that any run can be replayed."""

from __future__ import annotations

from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.numbers import zero_if_null
from ticketlake.functions.text import default_if_empty
from ticketlake.session import get_shuffle_partitions
from ticketlake.sources import files
from ticketlake.sources.datasets import get_run_dir
from ticketlake.sources.raw import read_lines
from ticketlake.sources.tables import create_local_df

MIXED_SOURCE = "mixed"
PARTITION_STATS_SCHEMA = "source string, day date, run_id string, line_count bigint, byte_count bigint, path string"


def get_landing_glob(raw_dir: str, run_id: str) -> str:
    """Return a glob matching a run's landed partitions, usable as input to any job that reads raw lines."""
    return get_run_dir(f"{raw_dir}/source=*/day=*", run_id)


def land(
    spark: SparkSession,
    input_path: str,
    raw_dir: str,
    run_id: str,
    day: date | None = None,
    source: str | None = None,
) -> DataFrame:
    """Run ``land_raw_lines``, read the partitions back, add their statistics to the manifest and return them."""
    manifest = land_raw_lines(spark, input_path, raw_dir, run_id, day, source)
    written_keys = {
        (partition["source"], partition["day"]) for partition in manifest["folders"]
    }
    stats_rows = (
        _read_partition_stats(spark, raw_dir, run_id).collect() if written_keys else []
    )
    partition_stats = [
        row.asDict()
        for row in sorted(stats_rows)
        if (row.source, row.day) in written_keys
    ]
    files.write_json(
        spark, _manifest_path(raw_dir, run_id), manifest | {"folders": partition_stats}
    )
    return create_local_df(spark, PARTITION_STATS_SCHEMA, partition_stats)


def land_raw_lines(
    spark: SparkSession,
    input_path: str,
    raw_dir: str,
    run_id: str,
    day: date | None = None,
    source: str | None = None,
) -> dict[str, Any]:
    """Copy an input batch as text to ``source=/day=/run_id=`` partitions, then write and return its manifest.

    ``day`` is the delivery date, not the event date, and defaults to today. Retries reuse the day and
    source of the run's first attempt, so they overwrite its lines instead of duplicating them.
    """
    metadata_path = get_run_dir(f"{raw_dir}/_deliveries", run_id) + ".json"
    stored_metadata = files.read_json(spark, metadata_path)
    metadata = stored_metadata or {
        "day": (day or datetime.now(UTC).date()).isoformat(),
        "source": source,
    }
    lines = read_lines(
        spark, input_path, date.fromisoformat(metadata["day"]), metadata["source"]
    ).select(
        "line_no",
        "line",
        default_if_empty("source", MIXED_SOURCE).alias("source"),
        F.col("batch_day").alias("day"),
    )
    if not stored_metadata:
        files.write_json_atomic(spark, metadata_path, metadata)
    write_metrics = _write(lines.withColumn("run_id", F.lit(run_id)), raw_dir)
    manifest = {
        "run_id": run_id,
        "input": input_path,
        "path": get_landing_glob(raw_dir, run_id),
        **write_metrics,
    }
    files.write_json(spark, _manifest_path(raw_dir, run_id), manifest)
    return manifest


def _manifest_path(raw_dir: str, run_id: str) -> str:
    return get_run_dir(f"{raw_dir}/_manifests", run_id) + ".json"


def _write(lines: DataFrame, raw_dir: str) -> dict[str, Any]:
    """Write with dynamic partition overwrite. Return the written partitions and the total line and byte counts."""
    partition_columns = ["source", "day", "run_id"]
    observation = Observation()
    # Range partitioning preserves line order and splits a skewed source and day across tasks.
    repartitioned = lines.repartitionByRange(
        get_shuffle_partitions(lines.sparkSession), *partition_columns, "line_no"
    )
    observed = repartitioned.observe(
        observation,
        F.count("*").alias("line_count"),
        zero_if_null(F.sum(F.octet_length("line"))).alias("byte_count"),
        F.sort_array(F.collect_set(F.struct("source", "day"))).alias("folders"),
    )
    sorted_lines = observed.sortWithinPartitions(*partition_columns, "line_no").drop(
        "line_no"
    )
    sorted_lines.write.save(
        raw_dir,
        "text",
        "overwrite",
        partition_columns,
        partitionOverwriteMode="dynamic",
    )
    return observation.get | {
        "folders": [
            {"source": source, "day": day} for source, day in observation.get["folders"]
        ]
    }


def _read_partition_stats(spark: SparkSession, raw_dir: str, run_id: str) -> DataFrame:
    """Return the line count and byte count, excluding line terminators, of each landed partition."""
    reader = spark.read.schema(
        "value string, source string, day date, run_id string"
    ).option("basePath", raw_dir)
    file_stats = (
        reader.text(get_landing_glob(raw_dir, run_id))
        .select("source", "day", "run_id", "_metadata.file_path", "_metadata.file_size")
        .groupBy("source", "day", "run_id", "file_path", "file_size")
        .count()
    )
    return file_stats.groupBy("source", "day", "run_id").agg(
        F.sum("count").alias("line_count"),
        F.sum(F.col("file_size") - F.col("count")).alias("byte_count"),
        F.regexp_replace(F.min("file_path"), "/[^/]+$", "").alias("path"),
    )
