"""Statistical queries: survival analysis of wait times, regional benchmarks, change-point and burst detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import benchmark, survival, territory, topics
from ticketlake.queries import sql
from ticketlake.queries.defaults import AS_OF
from ticketlake.sources.tables import read_table

HORIZON_HOURS = 30 * 24

_CURVE_KEYS = ["measure", "pqrs_type"]


def _build_wait_times(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    tickets = read_table(spark, data_dir, "tickets")
    messages = read_table(spark, data_dir, "messages")
    return survival.compute_wait_times(
        tickets, messages, ["pqrs_type", "department_name"], as_of
    )


_WAIT_TIMES = f"""(
    SELECT measure, pqrs_type, department_name, ended_at IS NOT NULL AS ended,
           ceil({sql.micros_between("created_at", f"coalesce(ended_at, closed, {sql.AS_OF})")} / 3.6e9)::BIGINT AS hours
    FROM (SELECT *, unnest(['closure', 'first_response']) AS measure,
                 unnest([closed, if(replied > closed, NULL, replied)]) AS ended_at
          FROM (SELECT *, if(closed_at <= {sql.AS_OF}, closed_at, NULL) AS closed,
                       (SELECT min(ts) FROM messages WHERE messages.ticket_id = ticket.ticket_id AND role = 'AGENT'
                                                       AND ts BETWEEN created_at AND {sql.AS_OF}) AS replied
                FROM {sql.TICKETS} AS ticket WHERE created_at <= {sql.AS_OF})
          WHERE closed IS NULL OR closed >= created_at))"""


def waiting_time_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute hourly Kaplan-Meier curves of time to first response and time to closure for each ticket type."""
    return survival.kaplan_meier_curves(
        _build_wait_times(spark, data_dir, as_of), _CURVE_KEYS
    )


WAITING_TIME_SURVIVAL_SQL = f"""
    WITH waits AS MATERIALIZED {_WAIT_TIMES},
    steps AS (
        SELECT measure, pqrs_type, wait_hours, count(*) AS at_risk,
               count(*) FILTER (hours = wait_hours AND ended) AS event_count,
               count(*) FILTER (hours = wait_hours AND NOT ended) AS censored_count
        FROM (SELECT DISTINCT measure, pqrs_type, hours AS wait_hours FROM waits) JOIN waits USING (measure, pqrs_type)
        WHERE hours >= wait_hours GROUP BY 1, 2, 3)
    SELECT *, min(wait_hours) FILTER (round(waiting_share, 9) <= 0.5) OVER (PARTITION BY measure, pqrs_type)
                  AS median_hours
    FROM (SELECT *, product(1 - event_count / at_risk) OVER (PARTITION BY measure, pqrs_type ORDER BY wait_hours)
                        AS waiting_share
          FROM steps)"""


def waiting_time_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize wait times by type: median, p90, 30-day survival, and restricted mean vs. uncensored-only mean."""
    return survival.summaries(
        waiting_time_survival(spark, data_dir, as_of), _CURVE_KEYS, HORIZON_HOURS
    )


WAITING_TIME_SUMMARY_SQL = f"""
    SELECT * EXCLUDE (error), greatest(horizon_share * (1 - error), 0) AS low_share,
           least(horizon_share * (1 + error), 1) AS high_share
    FROM (SELECT measure, pqrs_type, max(at_risk) AS tickets_count, sum(censored_count)::BIGINT AS censored_count,
                 max(median_hours) AS median_hours,
                 min(wait_hours) FILTER (round(waiting_share, 9) <= 0.1) AS p90_hours,
                 min(capped) + sum(waiting_share * (next_capped - capped)) AS mean_hours,
                 sum(event_count * capped) / nullif(sum(event_count), 0) AS naive_mean_hours,
                 coalesce(arg_max(waiting_share, wait_hours) FILTER (capped = wait_hours), 1) AS horizon_share,
                 1.96 * sqrt(coalesce(sum(event_count / at_risk / nullif(at_risk - event_count, 0))
                                      FILTER (capped = wait_hours), 0)) AS error
          FROM (SELECT *, least(wait_hours, {HORIZON_HOURS}) AS capped,
                       lead(capped, 1, {HORIZON_HOURS}) OVER (PARTITION BY measure, pqrs_type ORDER BY wait_hours)
                           AS next_capped
                FROM ({WAITING_TIME_SURVIVAL_SQL}))
          GROUP BY 1, 2)"""


def department_wait_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each department's response and closure times with the rest, using a log-rank test stratified by type."""
    return survival.log_rank_test(
        _build_wait_times(spark, data_dir, as_of), "department_name", ["pqrs_type"]
    )


DEPARTMENT_WAIT_COMPARISON_SQL = f"""
    WITH waits AS MATERIALIZED {_WAIT_TIMES},
    moments AS (
        SELECT measure, department_name, count(*) FILTER (hours = moment) AS leaving,
               count(*) FILTER (hours = moment AND ended) AS own_events, sum(count(*)) OVER pooled AS at_risk,
               sum(count(*) FILTER (hours = moment AND ended)) OVER pooled AS events, count(*) / at_risk AS share
        FROM (SELECT DISTINCT measure, pqrs_type, hours AS moment FROM waits) JOIN waits USING (measure, pqrs_type)
        WHERE hours >= moment GROUP BY measure, pqrs_type, moment, department_name
        WINDOW pooled AS (PARTITION BY measure, pqrs_type, moment))
    SELECT measure, department_name, sum(leaving)::BIGINT AS tickets_count, sum(own_events)::BIGINT AS ended_count,
           sum(events * share) AS expected_count,
           (ended_count - expected_count) / sqrt(nullif(
               sum(events * share * (1 - share) * (at_risk - events) / nullif(at_risk - 1, 0)), 0)) AS z_score,
           CASE WHEN z_score <= -3 THEN 'slower' WHEN z_score >= 3 THEN 'faster' ELSE 'typical' END AS verdict
    FROM moments GROUP BY 1, 2"""


def regional_sla_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark department and city SLA compliance against the national rate.

    Empirical Bayes shrinkage keeps small samples from dominating the ranking.
    """
    return benchmark.sla_compliance(read_table(spark, data_dir, "tickets"))


REGIONAL_SLA_BENCHMARK_SQL = f"""
    WITH areas AS (
        SELECT geo_level, area, count(*) AS n, avg(in_time) AS r,
               sum(sum(in_time)) OVER peers / sum(count(*)) OVER peers AS p
        FROM (SELECT unnest(['department', 'city']) AS geo_level, unnest([department_name, dane_city_code]) AS area,
                     coalesce(closed_at <= sla_due_at, false)::INT AS in_time
              FROM {sql.TICKETS} WHERE closed_at IS NOT NULL)
        GROUP BY 1, 2 WINDOW peers AS (PARTITION BY geo_level)),
    priors AS (
        SELECT geo_level, if(count(*) = 1, 0, greatest(
                   0, (sum(n * (r - p) ^ 2) - (count(*) - 1) * p * (1 - p)) / (sum(n) - sum(n * n) / sum(n)))) AS t
        FROM areas GROUP BY geo_level, p)
    SELECT geo_level, area, n AS closed_count, r AS observed_rate, p + w * (r - p) AS shrunk_rate,
           greatest(shrunk_rate - 1.96 * sqrt(t * (1 - w)), 0) AS low_rate,
           least(shrunk_rate + 1.96 * sqrt(t * (1 - w)), 1) AS high_rate,
           CASE WHEN round(high_rate, 9) < round(p, 9) THEN 'below' WHEN round(low_rate, 9) > round(p, 9) THEN 'above'
                ELSE 'typical' END AS verdict,
           (row_number() OVER (PARTITION BY geo_level ORDER BY round(shrunk_rate, 9), area))::INT AS ranking
    FROM (SELECT *, if(t = 0, 0, t / (t + p * (1 - p) / n)) AS w FROM areas JOIN priors USING (geo_level))"""


def volume_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment national and per-department daily volume at its change points."""
    return territory.volume_shifts(read_table(spark, data_dir, "tickets"))


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily tickets per topic and flag bursts, where a topic's share of the volume is unusually high."""
    tickets = read_table(spark, data_dir, "tickets")
    predictions = read_table(spark, data_dir, "predictions")
    return topics.bursts(topics.with_topic(tickets, predictions))
