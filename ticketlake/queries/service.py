"""Queries for response times, backlog aging, ticket activity and topics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import service, topics
from ticketlake.queries import sql
from ticketlake.queries.defaults import AS_OF
from ticketlake.sources.tables import read_table

_TICKETS_WITH_TOPIC_SQL = f"""(
    SELECT * FROM {sql.TICKETS} JOIN (
        SELECT ticket_id, explanation.topic FROM predictions
        QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY arrival DESC) = 1) USING (ticket_id)
    WHERE topic IS NOT NULL)"""


def _read_tickets_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.with_topic(
        read_table(spark, data_dir, "tickets"),
        read_table(spark, data_dir, "predictions"),
    )


def response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean time to first agent response and to resolution, by type and channel."""
    return service.response_times(
        read_table(spark, data_dir, "tickets"), read_table(spark, data_dir, "messages")
    )


RESPONSE_TIMES_SQL = f"""
    SELECT pqrs_type, channel, count(*) AS tickets_count, count(replied_at) AS responded_count,
           avg({sql.micros_between("created_at", "replied_at")}) / 3.6e9 AS avg_first_response_hours,
           count(*) FILTER (closed_at >= created_at) AS resolved_count,
           avg({sql.micros_between("created_at", "closed_at")}) FILTER (closed_at >= created_at) / 3.6e9 AS avg_resolution_hours
    FROM (SELECT *, (SELECT min(ts) FROM messages
                     WHERE messages.ticket_id = ticket.ticket_id AND role = 'AGENT' AND ts >= created_at) AS replied_at
          FROM {sql.CREATED_TICKETS} AS ticket)
    GROUP BY 1, 2"""


def resolution_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail quantiles of resolution time by department and type."""
    return service.resolution_quantiles(read_table(spark, data_dir, "tickets"))


def active_tickets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of active tickets per day, week and month."""
    return service.active_tickets(
        read_table(spark, data_dir, "status_events"),
        read_table(spark, data_dir, "messages"),
    )


def backlog_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count open tickets by status, priority and age bucket."""
    return service.backlog_aging(read_table(spark, data_dir, "tickets"), as_of)


BACKLOG_AGING_SQL = f"""
    SELECT {sql.label("current_status")} AS current_status, {sql.label("priority")} AS priority,
           CASE WHEN age IS NULL THEN 'unknown' WHEN age > 15 THEN '>15' WHEN age > 7 THEN '8-15'
                WHEN age > 3 THEN '4-7' ELSE '0-3' END AS age_bucket,
           count(*) AS tickets_count, count(*) FILTER (sla_due_at < {sql.AS_OF}) AS overdue_count
    FROM (SELECT *, DATE '2026-03-01' - {sql.day("created_at")} AS age FROM tickets WHERE closed_at IS NULL)
    GROUP BY 1, 2, 3"""


def sla_risk_by_place(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count open tickets that are overdue or due within two days, by department and city."""
    return service.sla_risk_by_place(read_table(spark, data_dir, "tickets"), as_of)


SLA_RISK_BY_PLACE_SQL = f"""
    SELECT department_name, dane_city_code, count(*) AS open_count, count(*) FILTER (hours_left < 0) AS overdue_count,
           count(*) FILTER (hours_left >= 0 AND hours_left < 48) AS at_risk_count,
           100 * (overdue_count + at_risk_count) / open_count AS endangered_pct
    FROM (SELECT *, {sql.micros_between(sql.AS_OF, "sla_due_at")} / 3.6e9 AS hours_left FROM {sql.TICKETS})
    WHERE closed_at IS NULL GROUP BY 1, 2"""


def dominant_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three topics for each department and each channel."""
    return topics.top_topics(_read_tickets_with_topic(spark, data_dir))


DOMINANT_TOPICS_SQL = f"""
    SELECT dimension, segment, (row_number() OVER (peers ORDER BY count(*) DESC, topic))::INT AS ranking, topic,
           count(*) AS tickets_count, 100 * count(*) / sum(count(*)) OVER peers AS share_pct
    FROM (SELECT topic, unnest(['department', 'channel']) AS dimension, unnest([department_name, channel]) AS segment
          FROM {_TICKETS_WITH_TOPIC_SQL})
    GROUP BY dimension, segment, topic WINDOW peers AS (PARTITION BY dimension, segment) QUALIFY ranking <= 3"""


def claim_topics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim counts and rates by channel and topic."""
    return topics.claims_by_channel(_read_tickets_with_topic(spark, data_dir))


CLAIM_TOPICS_BY_CHANNEL_SQL = f"""
    SELECT *, 100 * claims_count / tickets_count AS claim_pct,
           100 * claims_count / nullif(sum(claims_count) OVER (PARTITION BY channel), 0) AS share_pct
    FROM (SELECT channel, topic, count(*) AS tickets_count, count(*) FILTER (pqrs_type = 'R') AS claims_count
          FROM {_TICKETS_WITH_TOPIC_SQL} GROUP BY 1, 2)"""


def emerging_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth in ticket volume for each topic."""
    return topics.emerging(_read_tickets_with_topic(spark, data_dir))


EMERGING_TOPICS_SQL = f"""
    WITH weekly AS MATERIALIZED (
        SELECT date_trunc('week', day)::DATE AS day, topic, count(*) AS found FROM {_TICKETS_WITH_TOPIC_SQL}
        WHERE day IS NOT NULL GROUP BY 1, 2)
    SELECT day AS week_start, topic, coalesce(found, 0) AS tickets_count,
           lag(coalesce(found, 0)) OVER (PARTITION BY topic ORDER BY day) AS previous_count,
           100 * (tickets_count - previous_count) / nullif(previous_count, 0) AS growth_pct, day = first_week AS is_new
    FROM (SELECT topic, min(day) AS first_week FROM weekly GROUP BY 1) CROSS JOIN {sql.date_spine("weekly", 7)}
    LEFT JOIN weekly USING (topic, day)"""


def topic_breach_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation (phi coefficient) between each topic and SLA breaches."""
    return topics.breach_correlation(_read_tickets_with_topic(spark, data_dir))


TOPIC_BREACH_CORRELATION_SQL = f"""
    WITH population AS MATERIALIZED (
        SELECT topic, (closed_at > sla_due_at)::INT AS breach FROM {_TICKETS_WITH_TOPIC_SQL} WHERE breach IS NOT NULL)
    SELECT topic, count(*) AS tickets_count, sum(breach)::BIGINT AS breach_count, avg(breach) AS breach_rate,
           (SELECT nullif(corr((other.topic = own.topic)::INT, other.breach), 'NaN') FROM population AS other) AS phi
    FROM population AS own GROUP BY topic"""
