"""Streaming ingestion of raw lines into Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketlake.functions.times import timestamp_literal
from ticketlake.operators import bronze
from ticketlake.plans import layout
from ticketlake.session import cached
from ticketlake.sources import files
from ticketlake.sources.store import Store, Table, Transaction
from ticketlake.streaming.runner import batch_run_id, read_parquet_stream

EVENTS = Table(
    "bronze_events", layout.BRONZE_EVENT_SCHEMA, key=("line_no",), time_column="ts"
)
REJECTED_LINES = Table("rejected_lines", layout.REJECTED_LINES.schema, key=("line_no",))


def ingest(changes: Transaction, lines: DataFrame) -> DataFrame:
    """Append a micro-batch's valid events and rejected lines, and return the events read back from storage."""
    audit_cols = {"ingested_at": timestamp_literal(), "run_id": batch_run_id(changes)}
    with cached(
        bronze.select_storage_columns(bronze.validate_lines(lines))
    ) as validated_df:
        changes.append(
            REJECTED_LINES,
            bronze.rejected(validated_df).withColumns(audit_cols).hint("rebalance"),
        )
        return changes.append(
            EVENTS, bronze.accepted(validated_df).withColumns(audit_cols)
        )


def read_event_stream(store: Store) -> DataFrame:
    """Stream the events that ``ingest`` appends to a store, with their payloads, for downstream queries.

    Delivery is at least once: a retried micro-batch may produce duplicate events with the same line numbers.
    """
    events_dir = f"{store.root}/{EVENTS.name}"
    files.make_dir(store.spark, events_dir)
    return bronze.with_payload(
        read_parquet_stream(store.spark, events_dir, EVENTS.schema)
    )
