"""Queries for ticket status histories, SLA clocks and deadlines."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.domain import DEFAULT_CATALOGUE, State
from ticketlake.operators import kpis, lifecycle, sla
from ticketlake.plans.layout import Lake
from ticketlake.plans.lifecycle import seed_catalogue
from ticketlake.plans.quality import check_transitions
from ticketlake.plans.sla import restate, write_snapshot, write_sla_statuses
from ticketlake.queries import sql
from ticketlake.queries.defaults import AS_OF, RUN_ID
from ticketlake.session import new_workspace
from ticketlake.sources.store import Store
from ticketlake.sources.tables import read_table

SNAPSHOT_AT = datetime(2026, 2, 15, tzinfo=UTC)

OLD_CATALOGUE = DEFAULT_CATALOGUE.amended("old")
# In the new catalogue, the SLA clock pauses in RESPONDED and runs in ESCALATED.
NEW_CATALOGUE = OLD_CATALOGUE.amended(
    "new",
    State("IN_PROGRESS", False, "RUN", ("ESCALATED", "ON_HOLD", "RESPONDED")),
    State("ESCALATED", False, "RUN", ("IN_PROGRESS",)),
    State("RESPONDED", False, "PAUSE", ("CLOSED",)),
)

_SNAPSHOT_AT_LITERAL = "TIMESTAMPTZ '2026-02-15 00:00:00+00'"
_HAPPY_PATH_STATUSES = "['RECEIVED', 'RADICATED', 'CLASSIFIED', 'ASSIGNED', 'IN_PROGRESS', 'RESPONDED', 'CLOSED', 'ARCHIVED']"


def _read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_events")


def history_sql(as_of: str = "NULL::TIMESTAMPTZ") -> str:
    """Build a subquery of timestamped events up to ``as_of``, each with its duration and next status."""
    return f"""(
        SELECT *, {sql.day("ts")} AS day, lead(arrival) OVER in_order IS NULL AS is_last,
               lead(status_to) OVER in_order AS next_status,
               {sql.micros_between("ts", f"coalesce(lead(ts) OVER in_order, {as_of})")} AS lasts,
               if(status_to IN {sql.RUNNING}, lasts, 0) AS running
        FROM {sql.DISTINCT_EVENTS} WHERE ts <= coalesce({as_of}, ts)
        WINDOW in_order AS (PARTITION BY ticket_id ORDER BY ts, arrival))"""


def invalid_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transitions that violate the state machine, and log their count as a quality check."""
    invalid_df, _ = check_transitions(
        _events(spark, data_dir), new_workspace(spark), RUN_ID
    )
    return invalid_df.drop("run_id")


INVALID_TRANSITIONS_SQL = f"""
    WITH allowed AS (
        SELECT unnest({_HAPPY_PATH_STATUSES}[1:7]) AS status_from, unnest({_HAPPY_PATH_STATUSES}[2:8]) AS status_to
        UNION ALL VALUES ('IN_PROGRESS', 'ON_HOLD'), ('ON_HOLD', 'IN_PROGRESS'), ('CLOSED', 'REOPENED'),
                         ('REOPENED', 'IN_PROGRESS')),
    states AS (SELECT status_from FROM allowed UNION SELECT status_to FROM allowed)
    SELECT event_id, ticket_id, ts, status_from, status_to,
           if(status_from IN (FROM states) AND status_to IN (FROM states), 'forbidden_change', 'unknown_state')
               AS problem
    FROM {sql.DISTINCT_EVENTS} ANTI JOIN allowed USING (status_from, status_to)"""


def lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each ticket's initial status, event order, continuity, actor roles and terminal status."""
    return lifecycle.audit_histories(
        _read_tickets(spark, data_dir), _events(spark, data_dir)
    )


LIFECYCLE_AUDIT_SQL = f"""
    SELECT ticket_id, count(arrival) AS events,
           count(*) FILTER (earlier IS NULL AND status_from = 'RECEIVED') > 0 AS starts_received,
           count(*) FILTER (status_to = 'RADICATED') > 0 AS was_radicated,
           count(*) FILTER (is_last AND status_to IN ('CLOSED', 'ARCHIVED')) > 0 AS ends_terminal,
           count(earlier) FILTER (status_from IS NOT DISTINCT FROM earlier.status_from
                                  AND status_to IS NOT DISTINCT FROM earlier.status_to) AS repeated_changes,
           count(earlier) FILTER (status_from IS DISTINCT FROM earlier.status_to) AS chain_breaks,
           count(*) FILTER (ts < earlier.ts) AS time_reversals,
           count(*) FILTER (actor_role NOT IN ('SYSTEM', 'AGENT', 'CITIZEN', 'ADMIN')) AS unknown_actors,
           starts_received AND was_radicated AND ends_terminal
               AND repeated_changes + chain_breaks + time_reversals + unknown_actors = 0 AS passed
    FROM tickets LEFT JOIN (
        SELECT *, lag(struct_pack(status_from, status_to, ts)) OVER in_order AS earlier,
               lead(arrival) OVER in_order IS NULL AS is_last
        FROM {sql.DISTINCT_EVENTS} WINDOW in_order AS (PARTITION BY ticket_id ORDER BY arrival)) USING (ticket_id)
    GROUP BY ticket_id"""


def sla_clock(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute each ticket's elapsed SLA time. The clock pauses on hold and stops at closure."""
    return sla.compute_sla_clocks(_events(spark, data_dir), as_of)


SLA_CLOCK_SQL = f"""
    SELECT ticket_id, sum(running) / 1e6 AS running_seconds,
           sum(if(status_to = 'ON_HOLD', lasts, 0)) / 1e6 AS paused_seconds,
           count(*) FILTER (status_to = 'ON_HOLD') AS holds
    FROM {history_sql(sql.AS_OF)} GROUP BY 1"""


def ticket_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Write and return a point-in-time snapshot of each ticket's status and SLA status."""
    snapshot_df = write_snapshot(
        _read_tickets(spark, data_dir),
        _events(spark, data_dir),
        new_workspace(spark),
        RUN_ID,
        as_of,
    )
    return snapshot_df.drop("run_id")


TICKET_SNAPSHOT_SQL = f"""
    SELECT ticket_id, coalesce(nullif(max(status_to) FILTER (is_last), ''), 'RECEIVED') AS current_status,
           coalesce(max(ts), created_at) AS last_update_ts, {sql.SLA_DAYS} AS sla_days_target,
           (coalesce(sum(running), 0) // {sql.DAY_MICROS})::INT AS sla_days_elapsed,
           if(sla_days_elapsed <= sla_days_target, 'IN_TIME', 'LATE') AS sla_status
    FROM tickets LEFT JOIN {history_sql(_SNAPSHOT_AT_LITERAL)} USING (ticket_id)
    WHERE created_at IS NULL OR created_at <= {_SNAPSHOT_AT_LITERAL} GROUP BY ticket_id, created_at, pqrs_type"""


def etl_sla_restatement(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write two state catalogue versions and each ticket's SLA clock under both, flagging SLA status changes."""
    lake_paths = Lake.under(new_workspace(spark))
    input_dfs = (_read_tickets(spark, data_dir), _events(spark, data_dir))
    for catalogue in (OLD_CATALOGUE, NEW_CATALOGUE):
        seed_catalogue(Store(spark, lake_paths.serving), catalogue)
    return restate(
        *input_dfs,
        lake_paths,
        OLD_CATALOGUE.version,
        NEW_CATALOGUE.version,
        as_of,
        RUN_ID,
    ).drop("run_id")


ETL_SLA_RESTATEMENT_SQL = f"""
    SELECT ticket_id, catalogue, ran / 1e6 AS running_seconds, paused / 1e6 AS paused_seconds,
           if(ran // {sql.DAY_MICROS} <= {sql.SLA_DAYS}, 'IN_TIME', 'LATE') AS sla_status,
           count(DISTINCT sla_status) OVER (PARTITION BY ticket_id) > 1 AS changed
    FROM (SELECT ticket_id, pqrs_type, catalogue,
                 coalesce(sum(CASE catalogue || ' ' || status_to WHEN 'new ESCALATED' THEN lasts
                                   WHEN 'new RESPONDED' THEN 0 ELSE running END), 0) AS ran,
                 sum(if(status_to = 'ON_HOLD' OR catalogue = 'new' AND status_to = 'RESPONDED', lasts, 0)) AS paused
          FROM tickets LEFT JOIN {history_sql(sql.AS_OF)} USING (ticket_id), unnest(['old', 'new']) AS each (catalogue)
          GROUP BY 1, 2, 3)"""


def sla_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SLA status at each transition, and count on-time and late tickets per day."""
    sla_statuses_df = write_sla_statuses(
        _read_tickets(spark, data_dir),
        _events(spark, data_dir),
        new_workspace(spark),
        RUN_ID,
    )
    return sla.daily_sla_status_counts(sla_statuses_df)


SLA_STATUS_DAILY_SQL = f"""
    SELECT day, if(coalesce(elapsed, 0) // {sql.DAY_MICROS} <= {sql.SLA_DAYS}, 'IN_TIME', 'LATE') AS sla_status,
           count(*) AS tickets_count
    FROM (SELECT day, pqrs_type, sum(running) OVER (PARTITION BY ticket_id ORDER BY ts, arrival
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS elapsed
          FROM {history_sql()} JOIN tickets USING (ticket_id)
          QUALIFY row_number() OVER (PARTITION BY ticket_id, day ORDER BY ts DESC, arrival DESC) = 1)
    GROUP BY ALL"""


def _deadline_sql(business_days: str) -> str:
    """Build a deadline expression by enumerating the weekdays after ``radicated_at``."""
    offsets = (
        f"[n FOR n IN range(1, 40) IF isodow({sql.day('radicated_at')} + n::INT) < 6]"
    )
    return f"(radicated_at + to_hours(24 * {offsets}[{business_days}]))"


def sla_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's legal deadline in business days and compare it with the recorded due date."""
    return sla.compute_deadlines(_read_tickets(spark, data_dir))


SLA_DEADLINES_SQL = f"""
    SELECT * EXCLUDE (sla_due_at), ({sql.day("sla_due_at")} - {sql.day("computed_due_at")})::INT AS recorded_days_later
    FROM (SELECT ticket_id, sla_due_at, {sql.SLA_DAYS} AS sla_days, {_deadline_sql(sql.SLA_DAYS)} AS computed_due_at
          FROM tickets)"""


def slo_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compliance rates for the legal SLA and for an SLO two business days shorter."""
    return sla.objective_compliance(_read_tickets(spark, data_dir))


SLO_COMPLIANCE_SQL = f"""
    SELECT day, pqrs_type, closed_count, {sql.rounded_ratio("100 * legal", "closed_count")} AS within_sla_pct,
           {sql.rounded_ratio("100 * objective", "closed_count")} AS within_slo_pct
    FROM (SELECT closed_day AS day, pqrs_type, count(*) AS closed_count,
                 count(*) FILTER (closed_at <= {_deadline_sql(sql.SLA_DAYS)}) AS legal,
                 count(*) FILTER (closed_at <= {_deadline_sql(f"{sql.SLA_DAYS} - 2")}) AS objective
          FROM {sql.TICKETS} WHERE radicated_at IS NOT NULL AND closed_at IS NOT NULL GROUP BY 1, 2)"""


def status_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the end-of-day backlog for each open status."""
    return lifecycle.status_backlog(_events(spark, data_dir))


STATUS_BACKLOG_DAILY_SQL = f"""
    WITH day_ends AS MATERIALIZED (
        SELECT ticket_id, day, coalesce(nullif(status_to, ''), 'RECEIVED') AS status FROM {history_sql()}
        QUALIFY row_number() OVER (PARTITION BY ticket_id, day ORDER BY ts DESC, arrival DESC) = 1)
    SELECT grid.day, status, count(*) AS backlog_count
    FROM (FROM (SELECT DISTINCT ticket_id FROM day_ends) CROSS JOIN {sql.date_spine("day_ends")}) AS grid
    ASOF JOIN day_ends ON grid.ticket_id = day_ends.ticket_id AND grid.day >= day_ends.day
    WHERE status NOT IN ('CLOSED', 'ARCHIVED') GROUP BY ALL"""


def backlog_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog by type and region, deriving closures from the status history."""
    return lifecycle.backlog_from_history(
        _read_tickets(spark, data_dir),
        _events(spark, data_dir),
        kpis.BACKLOG_DAILY.keys,
    )


BACKLOG_FROM_HISTORY_SQL = f"""
    WITH known AS MATERIALIZED {sql.CREATED_TICKETS},
    day_ends AS MATERIALIZED (
        SELECT ticket_id, day, last(status_to ORDER BY ts, arrival) AS status FROM {history_sql()} GROUP BY 1, 2),
    ticket_days AS (
        SELECT reported.day, ticket_id, pqrs_type, region, closed_day
        FROM (SELECT DISTINCT day FROM known) AS reported JOIN known ON known.day <= reported.day)
    SELECT ticket_days.day, pqrs_type, region, count(*) AS backlog_count
    FROM ticket_days ASOF LEFT JOIN day_ends USING (ticket_id, day)
    WHERE if(ticket_id IN (SELECT ticket_id FROM day_ends), coalesce(status, '') NOT IN ('CLOSED', 'ARCHIVED'),
             coalesce(closed_day > ticket_days.day, true))
    GROUP BY ALL"""


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per transition and compute their share of all tickets leaving the source status."""
    return lifecycle.transition_funnel(_events(spark, data_dir))


STATUS_FUNNEL_SQL = f"""
    SELECT status_from, status_to, count(*) AS events_count, count(DISTINCT ticket_id) AS tickets_count,
           100 * tickets_count / max(leaving) AS share_pct
    FROM (SELECT *, count(DISTINCT ticket_id) OVER (PARTITION BY status_from) AS leaving
          FROM (SELECT ticket_id, coalesce(nullif(status_from, ''), 'unknown') AS status_from,
                       coalesce(nullif(status_to, ''), 'unknown') AS status_to FROM {sql.DISTINCT_EVENTS}))
    GROUP BY 1, 2"""


def reopen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reopen rate of closed tickets by department and type."""
    return lifecycle.reopen_rates(
        _read_tickets(spark, data_dir), _events(spark, data_dir)
    )


REOPEN_RATES_SQL = f"""
    SELECT department_name, pqrs_type, count(*) AS tickets_count, count(*) FILTER (closed) AS closed_count,
           count(*) FILTER (closed AND reopened) AS reopened_count,
           100 * reopened_count / nullif(closed_count, 0) AS reopen_pct
    FROM (SELECT *, ticket_id IN (SELECT ticket_id FROM status_events WHERE status_to = 'CLOSED') AS closed,
                 ticket_id IN (SELECT ticket_id FROM status_events WHERE status_to = 'REOPENED') AS reopened
          FROM {sql.TICKETS})
    GROUP BY 1, 2"""


def closure_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual closure by ticket type and status, accounting for cycles."""
    return lifecycle.closure_probabilities(
        _read_tickets(spark, data_dir), _events(spark, data_dir)
    )


CLOSURE_OUTLOOK_SQL = f"""
    WITH RECURSIVE moves AS MATERIALIZED (
        SELECT pqrs_type, coalesce(nullif(status_to, ''), 'unknown') AS status,
               if(is_last, NULL, coalesce(nullif(next_status, ''), 'unknown')) AS target, count(*) AS taken
        FROM {history_sql()} JOIN {sql.TICKETS} USING (ticket_id) GROUP BY ALL),
    walk AS (
        SELECT 0 AS step, pqrs_type, status, sum(taken)::BIGINT AS visits, (status = 'CLOSED')::DOUBLE AS close_chance
        FROM moves GROUP BY pqrs_type, status
        UNION ALL
        SELECT here.step + 1, here.pqrs_type, here.status, here.visits,
               if(here.status = 'CLOSED', 1, coalesce(sum(taken * there.close_chance), 0) / here.visits)
        FROM walk AS here JOIN moves USING (pqrs_type, status)
        LEFT JOIN walk AS there ON there.pqrs_type = here.pqrs_type AND there.status = moves.target
        WHERE here.step < 50 GROUP BY here.step, here.pqrs_type, here.status, here.visits)
    SELECT * EXCLUDE (step) FROM walk WHERE step = 50"""
