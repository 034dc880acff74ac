"""Data lake layout: layer directories, per-run datasets and serving tables."""

from __future__ import annotations

from dataclasses import dataclass, fields

from ticketlake import schemas
from ticketlake.operators import kpis
from ticketlake.sources.datasets import (
    Dataset,
    by_partition,
    by_range,
    by_size,
    by_time,
)
from ticketlake.sources.store import Table


@dataclass(frozen=True)
class Lake:
    """The root directory of each layer."""

    raw: str
    bronze: str
    silver: str
    gold: str
    serving: str
    quarantine: str
    reports: str
    models: str
    streams: str

    @classmethod
    def under(cls, base: str) -> Lake:
        """Build the default layout, with a subdirectory of ``base`` named after each layer."""
        return cls(*(f"{base.rstrip('/')}/{layer.name}" for layer in fields(cls)))


BRONZE_EVENT_SCHEMA = """
    line_no bigint, event_id string, ticket_id string, event_type string, ts timestamp,
    source_channel string, data string, ingested_at timestamp, run_id string"""

# Sorting by event type lets each Silver dataset skip the other types' row groups.
BRONZE_EVENTS = Dataset(
    "events",
    f"{BRONZE_EVENT_SCHEMA}, channel string, day date",
    partition_by=("channel", "day"),
    sort_by=("event_type", "line_no"),
    spread=by_range,
)
REJECTED_LINES = Dataset(
    "rejected_lines",
    "line_no bigint, line string, reason string, run_id string",
    spread=by_size,
)


def _monthly_dataset(
    name: str, schema: str, time_column: str, delivered_as: str | None = None
) -> Dataset:
    return Dataset(
        name,
        f"{schema}, month string",
        ("month",),
        (time_column,),
        by_time,
        delivered_as,
    )


SILVER_TICKETS = _monthly_dataset("tickets", schemas.TICKETS, "created_at", "tickets")
SILVER_MESSAGES = _monthly_dataset(
    "messages", f"{schemas.MESSAGES}, event_id string, arrival bigint", "ts", "messages"
)
SILVER_STATUS_EVENTS = _monthly_dataset(
    "status_events", schemas.STATUS_EVENTS, "ts", "status_events"
)
SILVER_PREDICTIONS = _monthly_dataset(
    "preclassification", f"{schemas.PREDICTIONS}, ts timestamp", "ts", "predictions"
)
SILVER = (SILVER_TICKETS, SILVER_MESSAGES, SILVER_STATUS_EVENTS, SILVER_PREDICTIONS)

SILVER_REQUESTS = _monthly_dataset(
    "requests",
    "ticket_id string, created_at timestamp, subject string, body string, run_id string",
    "created_at",
)
SILVER_ATTACHMENTS = _monthly_dataset(
    "attachments",
    """attachment_id string, ticket_id string, ts timestamp, file_type string, size_kb bigint,
    source_channel string, run_id string""",
    "ts",
)

GOLD = {
    kpi: Dataset(
        kpi.name, f"{kpi.schema}, run_id string", ("day",), kpi.keys, by_partition
    )
    for kpi in kpis.GOLD_TABLES
}

TICKETS = Table(
    "tickets",
    f"{schemas.TICKETS}, region_name string",
    key=("ticket_id",),
    fixed=("external_id", "created_at", "radicated_at", "run_id"),
    time_column="created_at",
)
MESSAGES = Table(
    "messages",
    schemas.MESSAGES,
    key=("message_id",),
    time_column="ts",
    append_only=True,
)
STATUS_EVENTS = Table(
    "status_events",
    schemas.STATUS_EVENTS,
    key=("event_id",),
    time_column="ts",
    append_only=True,
)
PREDICTIONS = Table(
    "predictions",
    schemas.PREDICTIONS,
    key=("ticket_id", "run_id", "model_version"),
    fixed=("model_type",),
)
KPI_TABLES = {
    kpi: Table(
        kpi.name,
        f"{kpi.schema}, run_id string, calculated_at timestamp",
        ("day", *kpi.keys),
        time_column="day",
    )
    for kpi in kpis.GOLD_TABLES
}

# Maps each Silver dataset to its target serving table.
ENTITY_TABLES = dict(
    zip(SILVER, (TICKETS, MESSAGES, STATUS_EVENTS, PREDICTIONS), strict=True)
)
