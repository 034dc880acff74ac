"""Service quality metrics: response times, backlog aging, SLA risk and alerts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.domain import UNKNOWN
from ticketlake.functions.numbers import percent
from ticketlake.functions.text import label
from ticketlake.functions.times import (
    HOUR,
    calendar_days_between,
    timestamp_literal,
    micros_between,
    explode_periods,
    to_utc_date,
)
from ticketlake.operators.kpis import with_labels
from ticketlake.operators.merge import union_all
from ticketlake.operators.skew import salted_join
from ticketlake.operators.views import sla_risk

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000
# The relative standard error of distinct counts.
DISTINCT_COUNT_ERROR = 0.01


def _hours_since_creation(timestamp_col: str) -> Column:
    """Return the hours since ticket creation, or null for an earlier timestamp (a clock or data entry error)."""
    return F.when(
        F.col(timestamp_col) >= F.col("created_at"),
        micros_between("created_at", timestamp_col) / HOUR,
    )


def response_times(tickets: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the mean hours to first agent reply and to closure, by type and channel."""
    keys = ["pqrs_type", "channel"]
    dated_tickets = with_labels(tickets).filter(F.col("created_at").isNotNull())
    replies = messages.filter(F.col("role") == "AGENT").select(
        "message_id", "ticket_id", "ts"
    )
    first_responses = (
        salted_join(replies, dated_tickets, ["ticket_id"], ["message_id"], "inner")
        .groupBy("ticket_id", *keys)
        .agg(F.min(_hours_since_creation("ts")).alias("wait"))
    )
    resolutions = dated_tickets.select(
        *keys, "created_at", _hours_since_creation("closed_at").alias("resolution")
    )
    return (
        union_all([resolutions, first_responses])
        .groupBy(*keys)
        .agg(
            F.count("created_at").alias("tickets_count"),
            F.count("wait").alias("responded_count"),
            F.avg("wait").alias("avg_first_response_hours"),
            F.count("resolution").alias("resolved_count"),
            F.avg("resolution").alias("avg_resolution_hours"),
        )
    )


def active_tickets(status_events: DataFrame, messages: DataFrame) -> DataFrame:
    """Count events and approximate distinct tickets per day, week and month.

    HyperLogLog sketches are mergeable, so only one sketch per task and period is shuffled, not the ids.
    """
    activity = union_all(
        df.select("ticket_id", "ts") for df in (status_events, messages)
    )
    return (
        activity.filter(F.col("ts").isNotNull())
        .select("ticket_id", explode_periods(to_utc_date("ts")))
        .groupBy("grain", "period_start")
        .agg(
            F.count("*").alias("activity_count"),
            F.approx_count_distinct("ticket_id", DISTINCT_COUNT_ERROR).alias(
                "active_tickets"
            ),
        )
    )


def resolution_quantiles(tickets: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 hours to closure using mergeable sketches of bounded size."""
    resolved = (
        with_labels(tickets)
        .withColumn("hours", _hours_since_creation("closed_at"))
        .dropna(subset=["hours"])
    )
    estimates = F.percentile_approx(
        "hours", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        resolved.groupBy("department_name", "pqrs_type")
        .agg(F.count("*").alias("closed_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def backlog_aging(tickets: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Count open tickets by status, priority and age bucket in calendar days."""
    now = timestamp_literal(as_of)
    age = calendar_days_between("created_at", now)
    bucket = (
        F.when(age <= 3, "0-3")
        .when(age <= 7, "4-7")
        .when(age <= 15, "8-15")
        .when(age > 15, ">15")
    )
    return (
        tickets.filter(F.col("closed_at").isNull())
        .groupBy(
            label("current_status").alias("current_status"),
            label("priority").alias("priority"),
            bucket.otherwise(UNKNOWN).alias("age_bucket"),
        )
        .agg(
            F.count("*").alias("tickets_count"),
            F.count_if(F.col("sla_due_at") < now).alias("overdue_count"),
        )
    )


def sla_risk_by_place(tickets: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Count open, overdue and at-risk tickets per city."""
    risk = F.col("risk")
    return (
        with_labels(tickets.filter(F.col("closed_at").isNull()))
        .withColumn("risk", sla_risk(timestamp_literal(as_of)))
        .groupBy("department_name", "dane_city_code")
        .agg(
            F.count("*").alias("open_count"),
            F.count_if(risk == "OVERDUE").alias("overdue_count"),
            F.count_if(risk == "AT_RISK").alias("at_risk_count"),
            percent(F.count_if(risk != "HEALTHY"), F.count("*")).alias(
                "endangered_pct"
            ),
        )
    )


@dataclass(frozen=True)
class AlertThresholds:
    """Minimum SLA percentages for green and amber status, and the maximum backlog for green."""

    sla_green: float = 90
    sla_amber: float = 80
    max_backlog: int = 100


def build_alerts(
    sla_daily: DataFrame,
    backlog_daily: DataFrame,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Assign a red/amber/green status to each daily SLA metric and each regional and national backlog."""
    sla = sla_daily.select(
        F.lit("sla").alias("kpi"),
        "day",
        "pqrs_type",
        F.lit("all").alias("region"),
        F.col("within_sla_pct").alias("observed"),
    )
    keys = ["day", "pqrs_type", "region"]
    backlog = backlog_daily.groupingSets([keys, keys[:-1]], *keys).agg(
        F.when(F.grouping("region") == 1, "national_backlog")
        .otherwise("backlog")
        .alias("kpi"),
        F.sum("backlog_count").cast("double").alias("observed"),
    )
    observed = F.col("observed")
    sla_status = F.when(observed >= thresholds.sla_green, "GREEN").when(
        observed >= thresholds.sla_amber, "AMBER"
    )
    backlog_status = F.when(observed <= thresholds.max_backlog, "GREEN")
    return sla.withColumn("light", sla_status.otherwise("RED")).unionByName(
        backlog.fillna({"region": "all"}).withColumn(
            "light", backlog_status.otherwise("RED")
        )
    )
