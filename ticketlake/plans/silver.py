"""Bronze to Silver: split a run's stored events into one dataset per entity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticketlake.functions.times import month_label, to_utc_date
from ticketlake.operators import bronze, silver
from ticketlake.plans import layout
from ticketlake.session import run_concurrently
from ticketlake.sources.datasets import Dataset

_BUILDERS = {
    layout.SILVER_TICKETS: silver.tickets,
    layout.SILVER_MESSAGES: silver.messages,
    layout.SILVER_STATUS_EVENTS: silver.status_events,
    layout.SILVER_PREDICTIONS: silver.preclassification,
    layout.SILVER_REQUESTS: silver.requests,
    layout.SILVER_ATTACHMENTS: silver.attachments,
}


def write_silver(
    events: DataFrame,
    dataset: Dataset,
    silver_dir: str,
    run_id: str,
    file_format: str = "parquet",
) -> int:
    """Build and write one Silver dataset. Each event's line number is stored in the ``arrival`` column."""
    df = _BUILDERS[dataset](events).withColumnRenamed("line_no", "arrival")
    month = month_label(to_utc_date(dataset.sort_by[0]))
    return dataset.write(df.withColumn("month", month), silver_dir, run_id, file_format)


def bronze_to_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    run_id: str,
    file_format: str = "parquet",
    datasets: Sequence[Dataset] = layout.SILVER,
) -> dict[str, int]:
    """Write the run's Silver datasets as ``parquet`` or ``json`` lines. Returns each dataset's row count."""
    events = bronze.with_payload(layout.BRONZE_EVENTS.read(spark, bronze_dir, run_id))
    write = partial(
        write_silver,
        events,
        silver_dir=silver_dir,
        run_id=run_id,
        file_format=file_format,
    )
    return {
        dataset.name: count
        for dataset, count in run_concurrently(spark, write, datasets).items()
    }
