"""Pipelines built on the lake layers: canonical IDs, the lifecycle quality gate, classification and dashboard SQL."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.plans import (
    bronze,
    classification,
    flow,
    gold,
    identity,
    layout,
    lifecycle,
    registry,
    serving,
)
from ticketlake.plans.layout import Lake
from ticketlake.plans.quality import QualityGateError
from ticketlake.queries import events, sql
from ticketlake.queries.defaults import AS_OF, RUN_ID
from ticketlake.queries.geography import read_dimension
from ticketlake.queries.kpis import (
    GEO_DAILY_SQL,
    KPI_VOLUME_DEPT_DAILY_SQL,
    KPI_VOLUME_NATIONAL_DAILY_SQL,
)
from ticketlake.queries.lifecycle import INVALID_TRANSITIONS_SQL
from ticketlake.queries.models import keyword_classification_sql
from ticketlake.session import new_workspace
from ticketlake.sources.store import Store
from ticketlake.sources.tables import read_table, table_path


def canonical_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze, normalise its IDs to canonical UUIDs, and return each line's IDs and ticket-linking outcome."""
    lake = Lake.under(new_workspace(spark))
    bronze.raw_to_bronze(
        spark, table_path(data_dir, "event_log"), lake.bronze, lake.quarantine, RUN_ID
    )
    outcomes_df = identity.canonicalise_ids(spark, lake.bronze, lake.quarantine, RUN_ID)
    return outcomes_df.select("line_no", "event_id", "ticket_id", "outcome")


def _canonical_uuid_sql(id_expr: str) -> str:
    hex_digits = f"replace(trim(replace(replace({id_expr}, 'urn:', ''), 'uuid:', ''), '{{}}'), '-', '')"
    return f"if(regexp_full_match({hex_digits}, '[0-9a-fA-F]{{32}}'), TRY_CAST({hex_digits} AS UUID)::VARCHAR, NULL)"


CANONICAL_EVENT_IDS_SQL = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, line_no = min(line_no) FILTER (ticket IS NOT NULL) OVER (PARTITION BY event) AS is_first
        FROM (SELECT line_no, event_type, ticket_id AS sent, {_canonical_uuid_sql("event_id")} AS event,
                     {_canonical_uuid_sql("ticket_id")} AS ticket FROM {events.EVENTS})),
    creations AS (FROM lines WHERE is_first AND event IS NOT NULL AND event_type = 'TICKET_CREATED')
    SELECT line_no, event AS event_id, ticket AS ticket_id,
           CASE WHEN event IS NULL OR ticket IS NULL THEN 'bad_id' WHEN NOT is_first THEN 'duplicate'
                WHEN sent IN (SELECT sent FROM creations) THEN 'linked'
                WHEN ticket IN (SELECT ticket FROM creations) THEN 'relinked' ELSE 'orphan' END AS outcome
    FROM lines"""


def etl_lifecycle_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline to Gold with the lifecycle quality gate and return the check results, even if the gate fails."""
    lake = Lake.under(new_workspace(spark))
    event_log_path = table_path(data_dir, "event_log")
    with suppress(QualityGateError):
        flow.run_flow(
            spark,
            event_log_path,
            lake,
            RUN_ID,
            land_raw=False,
            load=False,
            gate=["lifecycle"],
        )
    run_df = (
        Store(spark, lake.serving).read(registry.RUNS).filter(F.col("run_id") == RUN_ID)
    )
    return lifecycle.LIFECYCLE_CHECKS.read(spark, lake.reports, RUN_ID).select(
        "check_name",
        "checked_count",
        F.col("observed").cast("long").alias("failed_count"),
        "result",
        run_df.select("status").scalar().alias("run_status"),
    )


ETL_LIFECYCLE_GATE_SQL = f"""
    WITH status_events AS MATERIALIZED (SELECT *, line_no AS arrival FROM ({events.SILVER_STATUS_EVENTS_SQL})),
    judged AS MATERIALIZED (
        SELECT firsts.*, problem,
               firsts.ts < lag(firsts.ts) OVER (PARTITION BY firsts.ticket_id ORDER BY arrival) AS is_reversed
        FROM {sql.DISTINCT_EVENTS} AS firsts LEFT JOIN ({INVALID_TRANSITIONS_SQL}) USING (event_id)),
    courses AS (
        SELECT first(status_from ORDER BY arrival) AS began, bool_or(status_to = 'RADICATED') AS radicated,
               last(status_to ORDER BY arrival) AS ended
        FROM ({events.SILVER_TICKETS_SQL}) LEFT JOIN judged USING (ticket_id) GROUP BY ticket_id),
    counts(check_name, checked_count, failed_count, severity) AS (
        SELECT 'unknown_state', count(*), count(*) FILTER (problem = 'unknown_state'), 'FAIL' FROM judged
        UNION ALL SELECT 'forbidden_change', count(*), count(*) FILTER (problem = 'forbidden_change'), 'FAIL'
                  FROM judged
        UNION ALL SELECT 'time_reversal', count(*), count(*) FILTER (is_reversed), 'FAIL' FROM judged
        UNION ALL SELECT 'bad_start', count(*), count(*) FILTER (began IS DISTINCT FROM 'RECEIVED'), 'WARN' FROM courses
        UNION ALL SELECT 'never_radicated', count(*), count(*) FILTER (radicated IS NOT TRUE), 'WARN' FROM courses
        UNION ALL SELECT 'not_terminal', count(*), count(*) FILTER ((ended IN ('CLOSED', 'ARCHIVED')) IS NOT TRUE),
                         'WARN' FROM courses)
    SELECT *, CASE WHEN bool_or(result = 'FAIL') OVER () THEN 'FAILED' WHEN bool_or(result = 'WARN') OVER () THEN 'WARN'
                   ELSE 'SUCCESS' END AS run_status
    FROM (SELECT * EXCLUDE (severity), if(failed_count = 0, 'PASS', severity) AS result FROM counts)"""


def etl_classification_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticket in the event log using all of its citizen-written text and return the stored daily metrics."""
    return classification.run_classification(
        spark, table_path(data_dir, "event_log"), new_workspace(spark), RUN_ID
    )


_CITIZEN_TEXTS = f"""(
    SELECT ts, if(json_type(doc, '$.data.subject') = 'VARCHAR', doc ->> '$.data.subject', '') AS subject,
           concat_ws(' ', if(json_type(doc, '$.data.text') = 'VARCHAR', doc ->> '$.data.text', ''), said) AS body
    FROM (SELECT * FROM {events.EVENTS} WHERE event_type = 'TICKET_CREATED'
          QUALIFY line_no = max(line_no) OVER (PARTITION BY ticket_id))
    LEFT JOIN (SELECT ticket_id, string_agg(text, ' ') FILTER (role = 'CITIZEN') AS said
               FROM (FROM ({events.SILVER_MESSAGES_SQL}) QUALIFY line_no = min(line_no) OVER (PARTITION BY event_id))
               GROUP BY 1) USING (ticket_id))"""

ETL_CLASSIFICATION_RUN_SQL = f"""
    SELECT {sql.day("ts")} AS day, predicted_type, predicted_priority, count(*) AS predictions_count,
           avg(score) AS avg_score, 'run-001' AS run_id
    FROM {keyword_classification_sql(_CITIZEN_TEXTS)} WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""


_SELECTION_FILTER = """
    day BETWEEN coalesce(:first_day, day) AND coalesce(:last_day, day)
    AND (size(:types) = 0 OR array_contains(:types, pqrs_type))
    AND (size(:channels) = 0 OR array_contains(:channels, channel))"""
_DEPARTMENT_FILTER = (
    "(size(:departments) = 0 OR array_contains(:departments, department_name))"
)

# Parameterised Spark SQL, as a dashboard would send it: metrics per request type for one filter selection.
TYPE_OVERVIEW = f"""
    SELECT :selection AS selection, pqrs_type, national_tickets, coalesce(department_tickets, 0) AS department_tickets,
           coalesce(overdue_count, 0) AS overdue_count, coalesce(open_overdue, 0) AS open_overdue, closure_pct
    FROM (SELECT pqrs_type, sum(tickets_count) AS national_tickets FROM v_timeseries_national_daily
          WHERE {_SELECTION_FILTER} GROUP BY pqrs_type)
    LEFT JOIN (SELECT pqrs_type, sum(tickets_count) AS department_tickets FROM v_timeseries_department_daily
               WHERE {_SELECTION_FILTER} AND {_DEPARTMENT_FILTER} GROUP BY pqrs_type) USING (pqrs_type)
    LEFT JOIN (SELECT pqrs_type, sum(overdue_count) AS overdue_count FROM v_geo_daily
               WHERE {_SELECTION_FILTER} AND {_DEPARTMENT_FILTER} GROUP BY pqrs_type) USING (pqrs_type)
    LEFT JOIN (SELECT pqrs_type, count(*) AS open_overdue FROM v_tickets_open
               WHERE sla_status = 'OVERDUE' GROUP BY pqrs_type) USING (pqrs_type)
    LEFT JOIN v_sla_summary USING (pqrs_type)"""

_NO_FILTER = {
    "first_day": None,
    "last_day": None,
    "types": [],
    "channels": [],
    "departments": [],
}
_LAST_QUARTER = {"first_day": date(2025, 10, 1), "last_day": date(2025, 12, 31)}
SELECTIONS = (
    _NO_FILTER | {"selection": "all"},
    _NO_FILTER
    | _LAST_QUARTER
    | {"selection": "quarter", "types": ["Q", "R"], "channels": ["email", "webform"]},
    _NO_FILTER | {"selection": "quoted", "departments": ["x' OR '1'='1"]},
)


def serving_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tickets and their KPIs once, then run ``TYPE_OVERVIEW`` against the views for each of ``SELECTIONS``."""
    lake = Lake.under(new_workspace(spark))
    tickets_df = read_table(spark, data_dir, "tickets")
    store = Store(spark, lake.serving)
    geo_dimension_df = read_dimension(spark, data_dir)
    with store.transaction() as txn:
        serving.merge_entities(
            txn, {layout.TICKETS: tickets_df}, lake.quarantine, RUN_ID, geo_dimension_df
        )
        serving.merge_kpis(txn, gold.build_gold(tickets_df), RUN_ID)
    return serving.query_views(store, TYPE_OVERVIEW, *SELECTIONS, as_of=AS_OF)


def _selection_totals_sql(subquery: str, metric_col: str, include_quoted: bool) -> str:
    return f"""(
        SELECT selection, pqrs_type, sum({metric_col})::BIGINT AS total
        FROM ({subquery}), unnest(['all', 'quarter', 'quoted']) AS selections(selection)
        WHERE CASE selection WHEN 'all' THEN true WHEN 'quoted' THEN {include_quoted}
                   ELSE day BETWEEN DATE '2025-10-01' AND DATE '2025-12-31' AND pqrs_type IN ('Q', 'R')
                        AND channel IN ('email', 'webform') END
        GROUP BY 1, 2)"""


SERVING_SQL_SQL = f"""
    SELECT selection, pqrs_type, nation_wide.total AS national_tickets,
           coalesce(departments.total, 0) AS department_tickets,
           coalesce(places.total, 0) AS overdue_count, coalesce(open_overdue, 0) AS open_overdue, closure_pct
    FROM {_selection_totals_sql(KPI_VOLUME_NATIONAL_DAILY_SQL, "tickets_count", True)} AS nation_wide
    LEFT JOIN {_selection_totals_sql(KPI_VOLUME_DEPT_DAILY_SQL, "tickets_count", False)} AS departments
        USING (selection, pqrs_type)
    LEFT JOIN {_selection_totals_sql(GEO_DAILY_SQL, "overdue_count", False)} AS places USING (selection, pqrs_type)
    LEFT JOIN (SELECT pqrs_type, count(*) FILTER (closed_at IS NULL AND sla_due_at < {sql.AS_OF}) AS open_overdue,
                      {sql.rounded_ratio("100 * count(closed_at)", "count(*)", "away")} AS closure_pct
               FROM tickets WHERE source_channel IS NOT NULL AND created_at IS NOT NULL GROUP BY 1) USING (pqrs_type)"""
