"""Test data builders and DataFrame helpers. All people, places and messages in the tests are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from ticketlake.sources.tables import INPUT_SCHEMAS, create_local_df

Row = dict[str, Any]


def at(day: int, hour: float = 0) -> datetime:
    """Return the UTC timestamp for the given day and hour, where day 1 is 1 January 2026."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hour)


def january_date(day: int) -> date:
    return at(day).date()


def table(spark: SparkSession, name: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame with the named input schema. Missing columns are null, and rows are numbered in order."""
    numbered_rows = (
        {"arrival": n, "line_no": n, "row_no": n} | row
        for n, row in enumerate(rows, start=1)
    )
    return create_local_df(spark, INPUT_SCHEMAS[name], numbered_rows)


def records(rows: DataFrame) -> list[Row]:
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the rows in DataFrame order as tuples, or as scalars if exactly one column is requested."""
    tuples = [
        tuple(row.values())
        for row in records(rows.select(*columns) if columns else rows)
    ]
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def index_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    collected = values(rows, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected
    }
    assert len(values_by_key) == len(collected), f"{key} repeats"
    return values_by_key


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: Iterable
) -> list:
    """Evaluate a column expression on each input. Inputs are tuples if the schema has multiple columns."""
    input_df = create_local_df(
        spark,
        schema,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
    )
    return values(input_df.select(expression.alias("result")), "result")


def ticket(ticket_id: str, **columns: Any) -> Row:
    defaults = {
        "source_channel": "email",
        "pqrs_type": "P",
        "priority": "media",
        "current_status": "RECEIVED",
        "region": "Norte",
        "department_name": "Norte",
        "dane_city_code": "05001",
        "created_at": at(1, 10),
        "run_id": "run-a",
    }
    return {"ticket_id": ticket_id, **defaults, **columns}


SAMPLE_TICKETS = [
    ticket("t1", created_at=at(1, 10), sla_due_at=at(5, 10), closed_at=at(5, 10)),
    ticket("t2", created_at=at(1, 11), sla_due_at=at(3, 23), closed_at=at(5, 11)),
    ticket("t3", created_at=at(1, 12), closed_at=at(5, 12), source_channel="chat"),
    ticket("t4", created_at=at(2, 9), sla_due_at=at(10, 9), closed_at=at(2, 18)),
    ticket("t5", created_at=at(8, 9), sla_due_at=at(12, 9)),
]


def change(
    event_id: str,
    ticket_id: str,
    status_to: str | None,
    ts: datetime | None,
    **columns: Any,
) -> Row:
    defaults = {"actor_role": "AGENT", "run_id": "run-a"}
    return {
        "event_id": event_id,
        "ticket_id": ticket_id,
        "status_to": status_to,
        "ts": ts,
        **defaults,
        **columns,
    }


def build_status_history(ticket_id: str, *transitions: tuple[str, float]) -> list[Row]:
    """Build a ticket's status events from ``(status, hour)`` transitions on 1 January, starting from RECEIVED."""
    return [
        change(f"{ticket_id}-{n}", ticket_id, status, at(1, hour), status_from=previous)
        for n, ((previous, _), (status, hour)) in enumerate(
            pairwise([("RECEIVED", 0), *transitions])
        )
    ]


def line(
    event_id: Any,
    ticket_id: Any,
    event_type: Any,
    ts: Any = "2026-01-01T10:00:00Z",
    **data: Any,
) -> str:
    return json.dumps(
        {
            "event_id": event_id,
            "ticket_id": ticket_id,
            "event_type": event_type,
            "ts": ts,
            "data": data,
        }
    )


def created(
    event_id: str, ticket_id: str, ts: str = "2026-01-01T10:00:00Z", **data: Any
) -> str:
    return line(
        event_id, ticket_id, "TICKET_CREATED", ts, **{"source_channel": "email", **data}
    )


def moved(
    event_id: str, ticket_id: str, status_to: Any, ts: str = "2026-01-02T10:00:00Z"
) -> str:
    return line(
        event_id,
        ticket_id,
        "STATUS_CHANGED",
        ts,
        status_from="RECEIVED",
        status_to=status_to,
    )


def event_log(spark: SparkSession, *lines: str) -> DataFrame:
    return table(
        spark,
        "event_log",
        [{"line": text, "batch_day": january_date(1)} for text in lines],
    )


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(path)


def read_files_recursively(directory: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }
