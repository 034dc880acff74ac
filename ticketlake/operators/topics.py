"""Topic reports, based on the topic of each ticket's latest prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.numbers import percent
from ticketlake.functions.rows import record, unpivot_values
from ticketlake.functions.times import to_utc_date, week_start
from ticketlake.operators import anomalies
from ticketlake.operators.kpis import breached, with_labels
from ticketlake.operators.series import fill_gaps
from ticketlake.session import materialize


def with_topic(tickets: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add the ``topic`` of each ticket's latest prediction, dropping tickets without one."""
    latest_topics = predictions.groupBy("ticket_id").agg(
        F.max_by("explanation.topic", "arrival").alias("topic")
    )
    return tickets.join(latest_topics.filter(F.col("topic").isNotNull()), "ticket_id")


def top_topics(tickets: DataFrame, count: int = 3) -> DataFrame:
    """Return the top topics per department and per channel. Expects tickets with a ``topic``."""
    segment_columns = {
        "department": F.col("department_name"),
        "channel": F.col("channel"),
    }
    counts = (
        with_labels(tickets)
        .select("topic", unpivot_values(segment_columns, "dimension", "segment"))
        .groupBy("dimension", "segment", "topic")
        .agg(F.count("*").alias("tickets_count"))
    )
    segment_window = Window.partitionBy("dimension", "segment")
    return counts.select(
        "dimension",
        "segment",
        F.row_number()
        .over(segment_window.orderBy(F.desc("tickets_count"), "topic"))
        .alias("ranking"),
        "topic",
        "tickets_count",
        percent("tickets_count", F.sum("tickets_count").over(segment_window)).alias(
            "share_pct"
        ),
    ).filter(F.col("ranking") <= count)


def claims_by_channel(tickets: DataFrame) -> DataFrame:
    """Compute each topic's claim rate per channel and its share of that channel's claims."""
    counts = (
        with_labels(tickets)
        .groupBy("channel", "topic")
        .agg(
            F.count("*").alias("tickets_count"),
            F.count_if(F.col("pqrs_type") == "R").alias("claims_count"),
        )
    )
    channel_claims = F.sum("claims_count").over(Window.partitionBy("channel"))
    return counts.withColumns(
        {
            "claim_pct": percent("claims_count", "tickets_count"),
            "share_pct": percent("claims_count", channel_claims),
        }
    )


def emerging(tickets: DataFrame) -> DataFrame:
    """Compute each topic's weekly volume and growth, and flag the week it first appeared."""
    weekly = materialize(
        tickets.filter(F.col("created_at").isNotNull())
        .groupBy(week_start(to_utc_date("created_at")).alias("day"), "topic")
        .agg(F.count("*").alias("tickets_count"))
    )
    topic_window = Window.partitionBy("topic").orderBy("day")
    count = F.col("tickets_count")
    previous_count = F.lag("tickets_count").over(topic_window)
    return fill_gaps(weekly, ["topic"], step_days=7).select(
        F.col("day").alias("week_start"),
        "topic",
        count,
        previous_count.alias("previous_count"),
        percent(count - previous_count, previous_count).alias("growth_pct"),
        ((count > 0) & (F.sum(count).over(topic_window) == count)).alias("is_new"),
    )


def bursts(tickets: DataFrame) -> DataFrame:
    """Count new tickets per topic and day, and detect bursts where a topic's share doubles."""
    dated_tickets = tickets.filter(F.col("created_at").isNotNull())
    daily = dated_tickets.groupBy("topic", to_utc_date("created_at").alias("day")).agg(
        F.count("*").alias("tickets_count")
    )
    return anomalies.detect_bursts(daily, "topic")


def breach_correlation(tickets: DataFrame) -> DataFrame:
    """Compute each topic's SLA breach rate and the phi coefficient between the topic and a breach."""
    counts = materialize(
        tickets.dropna(subset=["closed_at", "sla_due_at"])
        .groupBy("topic")
        .agg(
            F.count("*").alias("tickets_count"),
            F.count_if(breached()).alias("breach_count"),
        )
    )
    # Cast to double because products of counts overflow 64-bit integers on large tables.
    ticket_count = F.col("tickets_count").cast("double")
    breach_count = F.col("breach_count").cast("double")
    totals = counts.agg(
        record(size=F.sum(ticket_count), late=F.sum(breach_count))
    ).scalar()
    denominator = F.sqrt(
        ticket_count
        * (totals["size"] - ticket_count)
        * totals["late"]
        * (totals["size"] - totals["late"])
    )
    phi = F.try_divide(
        breach_count * totals["size"] - ticket_count * totals["late"], denominator
    )
    return counts.withColumns({"breach_rate": breach_count / ticket_count, "phi": phi})
