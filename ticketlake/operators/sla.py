"""SLA tracking: business-day deadlines, and SLA clocks whose running and paused states come from a state catalogue."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake import domain
from ticketlake.domain import DEFAULT_CATALOGUE, StateCatalogue
from ticketlake.functions.numbers import zero_if_null, rounded_ratio
from ticketlake.functions.rows import holds
from ticketlake.functions.text import map_to_constants, default_if_empty
from ticketlake.functions.times import (
    SECOND,
    add_weekdays,
    calendar_days_between,
    timestamp_literal,
    micros_between,
    to_utc_date,
    whole_days,
)
from ticketlake.operators.history import History, with_prior_total
from ticketlake.operators.kpis import with_labels

SlaDaysByType = Mapping[str, int]


def _sla_days(days_by_type: SlaDaysByType) -> Column:
    return map_to_constants("pqrs_type", days_by_type, domain.DEFAULT_SLA_DAYS)


def compute_deadlines(
    tickets: DataFrame, days_by_type: SlaDaysByType = domain.SLA_DAYS
) -> DataFrame:
    """Compute each ticket's legal deadline and how many days later the recorded deadline is."""
    due_at = add_weekdays("radicated_at", F.col("sla_days"))
    deadlines = tickets.withColumn("sla_days", _sla_days(days_by_type)).withColumn(
        "computed_due_at", due_at
    )
    days_later = calendar_days_between("computed_due_at", "sla_due_at")
    return deadlines.select(
        "ticket_id",
        "sla_days",
        "computed_due_at",
        days_later.alias("recorded_days_later"),
    )


def objective_compliance(
    tickets: DataFrame,
    slo_buffer_days: int = 2,
    days_by_type: SlaDaysByType = domain.SLA_DAYS,
) -> DataFrame:
    """Compute compliance with the legal SLA and the internal SLO, by closing day and type."""

    def pct_closed_within(weekdays: Column) -> Column:
        on_time_count = F.count_if(
            F.col("closed_at") <= add_weekdays("radicated_at", weekdays)
        )
        return rounded_ratio(on_time_count * 100, F.count("*"))

    return (
        with_labels(tickets.dropna(subset=["radicated_at", "closed_at"]))
        .withColumn("term", _sla_days(days_by_type))
        .groupBy(to_utc_date("closed_at").alias("day"), "pqrs_type")
        .agg(
            F.count("*").alias("closed_count"),
            pct_closed_within(F.col("term")).alias("within_sla_pct"),
            pct_closed_within(F.col("term") - slo_buffer_days).alias("within_slo_pct"),
        )
    )


def _micros_in_states(states: Sequence[str], until: Column) -> Column:
    """Return the microseconds from a history row's event to ``until`` if its status is in ``states``, else 0."""
    return zero_if_null(
        F.when(
            F.col("event.status_to").isin(list(states)),
            micros_between("event.ts", until),
        )
    )


def _sla_status() -> Column:
    return F.when(
        F.col("sla_days_elapsed") <= F.col("sla_days_target"), "IN_TIME"
    ).otherwise("LATE")


def _aggregate_clock_micros(
    status_events: DataFrame, now: Column, catalogue: StateCatalogue
) -> DataFrame:
    """Aggregate each ticket's running and paused microseconds, hold count and latest event."""
    until = F.coalesce("next.ts", now)
    is_last = F.col("next").isNull()
    return (
        History.by_time(status_events, now)
        .rows.groupBy("ticket_id")
        .agg(
            F.sum(_micros_in_states(catalogue.running(), until)).alias("running"),
            F.sum(_micros_in_states(catalogue.paused(), until)).alias("paused"),
            F.count_if(F.col("event.status_to").isin(catalogue.paused())).alias(
                "holds"
            ),
            F.max("event.ts").alias("last_ts"),
            F.max(F.when(is_last, F.col("event.status_to"))).alias("last_status"),
        )
    )


def compute_sla_clocks(
    status_events: DataFrame,
    as_of: datetime | None = None,
    catalogue: StateCatalogue = DEFAULT_CATALOGUE,
) -> DataFrame:
    """Compute the running seconds, paused seconds and hold count of each ticket's SLA clock."""
    return _aggregate_clock_micros(
        status_events, timestamp_literal(as_of), catalogue
    ).select(
        "ticket_id",
        (F.col("running") / SECOND).alias("running_seconds"),
        (F.col("paused") / SECOND).alias("paused_seconds"),
        "holds",
    )


def evaluate_sla_clocks(
    tickets: DataFrame,
    status_events: DataFrame,
    as_of: datetime | None = None,
    days_by_type: SlaDaysByType = domain.SLA_DAYS,
    catalogue: StateCatalogue = DEFAULT_CATALOGUE,
) -> DataFrame:
    """Return each ticket's SLA status and its running and paused seconds (0 if it has no status history)."""
    return (
        tickets.join(
            _aggregate_clock_micros(status_events, timestamp_literal(as_of), catalogue),
            "ticket_id",
            "left",
        )
        .withColumns(
            {
                "sla_days_target": _sla_days(days_by_type),
                "sla_days_elapsed": whole_days(zero_if_null("running")),
            }
        )
        .select(
            "ticket_id",
            *(
                (zero_if_null(name) / SECOND).alias(f"{name}_seconds")
                for name in ("running", "paused")
            ),
            _sla_status().alias("sla_status"),
        )
    )


def snapshot(
    tickets: DataFrame,
    status_events: DataFrame,
    as_of: datetime | None = None,
    days_by_type: SlaDaysByType = domain.SLA_DAYS,
    catalogue: StateCatalogue = DEFAULT_CATALOGUE,
) -> DataFrame:
    """Rebuild each ticket's point-in-time status and SLA status from its history."""
    now = timestamp_literal(as_of)
    existing_tickets = tickets.filter(
        F.col("created_at").isNull() | (F.col("created_at") <= now)
    )
    return (
        existing_tickets.join(
            _aggregate_clock_micros(status_events, now, catalogue), "ticket_id", "left"
        )
        .select(
            "ticket_id",
            default_if_empty("last_status", domain.INITIAL_STATE).alias(
                "current_status"
            ),
            F.coalesce("last_ts", "created_at").alias("last_update_ts"),
            _sla_days(days_by_type).alias("sla_days_target"),
            whole_days(zero_if_null("running")).alias("sla_days_elapsed"),
        )
        .withColumn("sla_status", _sla_status())
    )


def standings(
    tickets: DataFrame,
    status_events: DataFrame,
    days_by_type: SlaDaysByType = domain.SLA_DAYS,
    catalogue: StateCatalogue = DEFAULT_CATALOGUE,
) -> DataFrame:
    """Return the SLA status at each status change. ``ends_day`` flags a ticket's last change of the day."""
    targets = tickets.select(
        "ticket_id", _sla_days(days_by_type).alias("sla_days_target")
    )
    events = History.by_time(status_events, extra=["event_id"]).of_tickets(targets)
    day = to_utc_date("event.ts")
    return (
        with_prior_total(
            events, "running", _micros_in_states(catalogue.running(), F.col("next.ts"))
        )
        .select(
            "ticket_id",
            "event.event_id",
            "event.ts",
            "event.status_to",
            day.alias("day"),
            (~holds(to_utc_date("next.ts") == day)).alias("ends_day"),
            "sla_days_target",
            whole_days(F.col("running")).alias("sla_days_elapsed"),
        )
        .withColumn("sla_status", _sla_status())
    )


def daily_sla_status_counts(event_sla_statuses: DataFrame) -> DataFrame:
    """Count on-time and late tickets per day, among those whose status changed that day."""
    return (
        event_sla_statuses.filter("ends_day")
        .groupBy("day", "sla_status")
        .agg(F.count("*").alias("tickets_count"))
    )


def build_daily_summaries(
    status_events: DataFrame,
    running_states: Sequence[str],
    until: datetime | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Aggregate deduplicated events per ticket and day, so a late-arriving event only requires recomputing its day.

    Passing a known ``row_count`` for the events avoids a scan.
    """
    day = to_utc_date("event.ts")
    next_same_day_ts = F.when(to_utc_date("next.ts") == day, F.col("next.ts"))
    return (
        History.by_time(
            status_events,
            timestamp_literal(until) if until else None,
            distinct=True,
            row_count=row_count,
        )
        .rows.groupBy("ticket_id", day.alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.min("event.ts").alias("first_ts"),
            F.max("event.ts").alias("last_ts"),
            F.max(F.when(next_same_day_ts.isNull(), F.col("event.status_to"))).alias(
                "last_status"
            ),
            F.sum(_micros_in_states(running_states, next_same_day_ts)).alias("running"),
        )
    )


def _running_time_until(end_ts: Column, running_states: Sequence[str]) -> Column:
    """Return a summary's running time, extended from its last event to ``end_ts`` if the clock is still running."""
    is_still_running = F.col("last_status").isin(list(running_states)) & (
        end_ts > F.col("last_ts")
    )
    return F.col("running") + F.when(
        is_still_running, micros_between("last_ts", end_ts)
    ).otherwise(0)


def merge_daily_summaries(
    summaries: DataFrame, running_states: Sequence[str]
) -> DataFrame:
    """Merge the output of ``build_daily_summaries`` into one summary per ticket, ending at its last event."""
    next_event_ts = F.lead("first_ts").over(
        Window.partitionBy("ticket_id").orderBy("day")
    )
    return (
        summaries.withColumn(
            "running", _running_time_until(next_event_ts, running_states)
        )
        .groupBy("ticket_id")
        .agg(
            F.sum("events").alias("events"),
            F.sum("running").alias("running"),
            F.max_by("last_status", "day").alias("last_status"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def running_seconds_as_of(
    merged_summaries: DataFrame,
    running_states: Sequence[str],
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute each ticket's running seconds at ``as_of``, which is assumed to follow its last event."""
    seconds = (
        _running_time_until(timestamp_literal(as_of), running_states) / SECOND
    ).alias("running_seconds")
    return merged_summaries.select(
        "ticket_id", "events", seconds, "last_status", "last_ts"
    )
