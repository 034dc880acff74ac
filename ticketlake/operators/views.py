"""Semantic views over the serving tables, used by dashboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.domain import DEFAULT_TYPE
from ticketlake.functions.numbers import rounded_ratio
from ticketlake.functions.times import (
    HOUR,
    calendar_days_between,
    timestamp_literal,
    micros_between,
    whole_days,
)
from ticketlake.operators.kpis import PLACE_COLUMNS

AT_RISK_HOURS = 48


def _now(as_of: datetime | None) -> Column:
    return timestamp_literal(as_of) if as_of else F.current_timestamp()


def sla_risk(now: Column) -> Column:
    """Classify an open ticket as OVERDUE, AT_RISK or HEALTHY. A null due time counts as HEALTHY."""
    remaining_micros = micros_between(now, "sla_due_at")
    return (
        F.when(remaining_micros < 0, "OVERDUE")
        .when(remaining_micros < AT_RISK_HOURS * HOUR, "AT_RISK")
        .otherwise("HEALTHY")
    )


def open_tickets(tickets: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return open tickets with their age and SLA risk, most urgent first.

    Without ``as_of``, the current timestamp is re-evaluated each time the result is computed.
    """
    now = _now(as_of)
    return (
        tickets.filter(F.col("closed_at").isNull())
        .select(
            "ticket_id",
            "external_id",
            "source_channel",
            "pqrs_type",
            "priority",
            "created_at",
            "current_status",
            "region",
            "sla_due_at",
            calendar_days_between("created_at", now).alias("days_open"),
            sla_risk(now).alias("sla_status"),
        )
        .orderBy(F.asc_nulls_last("sla_due_at"), "ticket_id")
    )


def sla_summary(tickets: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute closure rate and average days to close per request type. Open tickets use their current age."""
    now = _now(as_of)
    total_count = F.count("*")
    closed_count = F.count("closed_at")
    return tickets.groupBy(
        F.coalesce("pqrs_type", F.lit(DEFAULT_TYPE)).alias("pqrs_type")
    ).agg(
        total_count.alias("total_tickets"),
        closed_count.alias("closed_tickets"),
        (total_count - closed_count).alias("open_tickets"),
        rounded_ratio(closed_count * 100, total_count, "away").alias("closure_pct"),
        F.avg(
            whole_days(micros_between("created_at", F.coalesce("closed_at", now)))
        ).alias("avg_days_to_close"),
    )


def build_geo_daily(volume: DataFrame, backlog: DataFrame, sla: DataFrame) -> DataFrame:
    """Left join backlog and SLA metrics to the geographic volume table on day, location and type.

    Backlog and SLA values repeat for every channel and are missing where there were no new tickets,
    so their sums over this view can rank locations but are not ticket counts.
    """
    join_keys = ["day", *PLACE_COLUMNS, "pqrs_type"]
    return (
        volume.select(*join_keys, "channel", "tickets_count")
        .join(backlog.select(*join_keys, "backlog_count"), join_keys, "left")
        .join(
            sla.select(
                *join_keys, "within_sla_pct", "overdue_count", "avg_overdue_days"
            ),
            join_keys,
            "left",
        )
    )
