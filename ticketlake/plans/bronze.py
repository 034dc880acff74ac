"""Raw to Bronze: write valid events and quarantine rejected lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.domain import CHANNELS, UNKNOWN
from ticketlake.functions.times import timestamp_literal, to_utc_date
from ticketlake.operators import bronze
from ticketlake.plans.layout import BRONZE_EVENTS, REJECTED_LINES
from ticketlake.session import cached
from ticketlake.sources.raw import read_lines
from ticketlake.sources.tables import repartition_if_small


def write_bronze(
    lines: DataFrame, bronze_dir: str, reject_dir: str, run_id: str
) -> dict[str, int]:
    """Validate and write numbered lines. Return the counts of non-blank lines, events and rejects."""
    validated = bronze.select_storage_columns(bronze.validate_lines(lines))
    # Unrecognised channels keep their value in the rows but share one partition, to limit the partition count.
    channel = F.when(
        F.col("source_channel").isin(*CHANNELS), F.col("source_channel")
    ).otherwise(UNKNOWN)
    metadata_columns = {
        "channel": channel,
        "day": to_utc_date("ts"),
        "ingested_at": timestamp_literal(),
    }
    with cached(validated, StorageLevel.DISK_ONLY):
        event_count = BRONZE_EVENTS.write(
            bronze.accepted(validated).withColumns(metadata_columns), bronze_dir, run_id
        )
        rejected_count = REJECTED_LINES.write(
            bronze.rejected(validated), reject_dir, run_id
        )
    return {
        "lines": event_count + rejected_count,
        "events": event_count,
        "rejected": rejected_count,
    }


def raw_to_bronze(
    spark: SparkSession, input_path: str, bronze_dir: str, reject_dir: str, run_id: str
) -> dict[str, int]:
    """Read an input batch and apply ``write_bronze``. Malformed lines never fail the run."""
    return write_bronze(
        repartition_if_small(read_lines(spark, input_path)),
        bronze_dir,
        reject_dir,
        run_id,
    )
