"""Queries for the dashboard's tiles, tables and maps, computed directly from the tickets table."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import dashboard, kpis, maps, views
from ticketlake.operators.dashboard import NO_FILTERS, Selection
from ticketlake.queries import kpis as gold
from ticketlake.queries import sql
from ticketlake.queries.defaults import AS_OF
from ticketlake.queries.geography import GEO_DIMENSION_SQL, read_dimension
from ticketlake.session import materialize
from ticketlake.sources.tables import read_table

SCORECARD_SELECTION = Selection(
    date(2025, 10, 1), date(2026, 1, 31), pqrs_types=("P", "Q", "R")
)
DETAIL_SELECTION = Selection(
    date(2025, 10, 1), date(2026, 2, 28), channels=("email", "webform", "chat")
)

_NATIONAL_SUBQUERY = f"({gold.KPI_VOLUME_NATIONAL_DAILY_SQL})"
_GEO_SUBQUERY = f"({gold.GEO_DAILY_SQL})"
_KPI_AGGREGATES = f"""
    sum(tickets_count)::BIGINT AS tickets_count, coalesce(sum(backlog_count), 0)::BIGINT AS backlog_count,
    {sql.rounded_mean("coalesce(within_sla_pct, 0)")} AS within_sla_pct"""
_OVERDUE_AGGREGATE = "coalesce(sum(overdue_count), 0)::BIGINT AS overdue_count"


def _build_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per day and filter dimension, for tiles that do not need gap filling."""
    return kpis.volume_from_tickets(
        read_table(spark, data_dir, "tickets"), kpis.VOLUME_DEPT_DAILY.keys
    )


def _top_20_sql(subquery: str, order_by: str) -> str:
    return f"SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS ranking, * FROM ({subquery}) QUALIFY ranking <= 20"


def open_tickets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return open tickets with their age and SLA status, most urgent first."""
    return views.open_tickets(read_table(spark, data_dir, "tickets"), as_of)


OPEN_TICKETS_SQL = f"""
    SELECT ticket_id, external_id, source_channel, pqrs_type, priority, created_at, current_status, region,
           sla_due_at, (DATE '2026-03-01' - {sql.day("created_at")})::INT AS days_open,
           CASE WHEN sla_due_at < {sql.AS_OF} THEN 'OVERDUE'
                WHEN sla_due_at < {sql.AS_OF} + INTERVAL 48 HOUR THEN 'AT_RISK' ELSE 'HEALTHY' END AS sla_status
    FROM tickets WHERE closed_at IS NULL ORDER BY sla_due_at NULLS LAST, ticket_id"""


def sla_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the closure rate and average days to close per request type."""
    return views.sla_summary(read_table(spark, data_dir, "tickets"), as_of)


SLA_SUMMARY_SQL = f"""
    SELECT coalesce(pqrs_type, 'P') AS pqrs_type, count(*) AS total_tickets, count(closed_at) AS closed_tickets,
           count(*) - count(closed_at) AS open_tickets,
           {sql.rounded_ratio("100 * count(closed_at)", "count(*)", "away")} AS closure_pct,
           avg({sql.micros_between("created_at", f"coalesce(closed_at, {sql.AS_OF})")} // {sql.DAY_MICROS}) AS avg_days_to_close
    FROM tickets GROUP BY 1"""


def filter_catalogs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the dashboard's filter options: date range, request types, channels and departments."""
    return dashboard.get_filter_options(
        _build_daily_volume(spark, data_dir), as_of.date()
    )


FILTER_CATALOGS_SQL = f"""
    WITH created AS {sql.CREATED_TICKETS}
    SELECT *, (row_number() OVER (PARTITION BY catalog_name ORDER BY entry))::INT AS ordinal
    FROM (SELECT 'pqrs_type' AS catalog_name, pqrs_type AS entry FROM created
          UNION SELECT 'channel', channel FROM created
          UNION SELECT 'department', department_name FROM created
          UNION SELECT 'min_day', coalesce(min(day)::VARCHAR, '2025-09-02') FROM created
          UNION SELECT 'max_day', coalesce(max(day)::VARCHAR, '2026-03-01') FROM created)"""


def executive_kpis(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Return the executive scorecard, by default for ``SCORECARD_SELECTION`` and the first six departments."""
    totals_df = materialize(
        kpis.daily_totals_from_tickets(
            read_table(spark, data_dir, "tickets"), kpis.VOLUME_GEO_DAILY.keys
        )
    )
    if selection is None:
        departments = dashboard.default_departments(
            kpis.volume(totals_df, ["department_name"])
        )
        selection = replace(SCORECARD_SELECTION, departments=departments)
    national_df = kpis.VOLUME_NATIONAL_DAILY.from_movements(totals_df)
    return dashboard.executive_kpis(national_df, kpis.geo_daily(totals_df), selection)


def _national_scorecard_sql(predicate: str = "true") -> str:
    return f"""
        WITH chosen AS MATERIALIZED (SELECT * FROM {_NATIONAL_SUBQUERY} WHERE {predicate})
        SELECT coalesce(sum(tickets_count), 0)::BIGINT AS national_tickets,
               {sql.rounded_mean("pct_vs_prev_day")} AS avg_pct_vs_prev_day,
               coalesce(round(sum(pct_vs_prev_day) FILTER (day = (SELECT max(day) FROM chosen)), 2), 0)
                   AS latest_pct_vs_prev_day
        FROM chosen"""


def _department_scorecard_sql(predicate: str = "true") -> str:
    return f"""
        SELECT coalesce(sum(tickets_count), 0)::BIGINT AS department_tickets,
               coalesce(sum(backlog_count), 0)::BIGINT AS backlog_total,
               {sql.rounded_mean("within_sla_pct")} AS avg_within_sla_pct
        FROM {_GEO_SUBQUERY} WHERE {predicate}"""


_SCORECARD_FILTER = "day BETWEEN DATE '2025-10-01' AND DATE '2026-01-31' AND pqrs_type IN ('P', 'Q', 'R')"
_FIRST_SIX_DEPARTMENTS_FILTER = f"department_name IN (SELECT DISTINCT department_name FROM {sql.CREATED_TICKETS} ORDER BY 1 LIMIT 6)"

EXECUTIVE_KPIS_SQL = f"""
    SELECT national_tickets, department_tickets, backlog_total, coalesce(avg_within_sla_pct, 0) AS avg_within_sla_pct,
           avg_pct_vs_prev_day, latest_pct_vs_prev_day
    FROM ({_national_scorecard_sql(_SCORECARD_FILTER)}), ({_department_scorecard_sql(f"{_SCORECARD_FILTER} AND {_FIRST_SIX_DEPARTMENTS_FILTER}")})"""


def national_scorecard(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return total national volume with its mean and latest day-over-day change."""
    return dashboard.national_scorecard(
        gold.kpi_volume_national_daily(spark, data_dir), selection
    )


NATIONAL_SCORECARD_SQL = _national_scorecard_sql()


def department_scorecard(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return total volume, accumulated backlog and mean SLA compliance from the daily geographic view."""
    return dashboard.department_scorecard(gold.geo_daily(spark, data_dir), selection)


DEPARTMENT_SCORECARD_SQL = _department_scorecard_sql()


def national_series(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return gap-filled national volume by day and request type."""
    return dashboard.national_series(
        gold.kpi_volume_national_daily(spark, data_dir), selection
    )


NATIONAL_SERIES_SQL = gold.gap_filled_volume_sql("pqrs_type")


def national_series_by_type(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return gap-filled national daily volume, pivoted to one column per request type."""
    return dashboard.national_series_by_type(
        gold.kpi_volume_national_daily(spark, data_dir), selection
    )


NATIONAL_SERIES_BY_TYPE_SQL = f"""
    WITH created AS {sql.CREATED_TICKETS}
    SELECT day, count(*) FILTER (pqrs_type = 'P') AS petitions, count(*) FILTER (pqrs_type = 'Q') AS complaints,
           count(*) FILTER (pqrs_type = 'R') AS claims, count(*) FILTER (pqrs_type = 'S') AS suggestions,
           count(*) FILTER (pqrs_type NOT IN ('P', 'Q', 'R', 'S')) AS other_types
    FROM {sql.date_spine("created")} LEFT JOIN created USING (day) GROUP BY day ORDER BY day"""


def department_series(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return gap-filled daily volume per department, along with the national total."""
    return dashboard.department_series(
        gold.kpi_volume_dept_daily(spark, data_dir), selection
    )


DEPARTMENT_SERIES_SQL = f"""
    SELECT *, (sum(tickets_count) OVER (PARTITION BY day))::BIGINT AS national_count
    FROM ({gold.gap_filled_volume_sql("department_name")})"""


def type_composition(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return total volume per request type."""
    return dashboard.type_composition(gold.kpi_volume_daily(spark, data_dir), selection)


TYPE_COMPOSITION_SQL = f"SELECT pqrs_type, count(*) AS tickets_count FROM {sql.CREATED_TICKETS} GROUP BY 1 ORDER BY 1"


def volume_mix(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return volume by request type and channel, with each type's total and share."""
    return dashboard.volume_mix(gold.kpi_volume_daily(spark, data_dir), selection)


VOLUME_MIX_SQL = f"""
    SELECT *, (sum(tickets_count) OVER (PARTITION BY pqrs_type))::BIGINT AS type_count,
           100 * type_count / sum(tickets_count) OVER () AS type_share_pct
    FROM (SELECT pqrs_type, channel, count(*) AS tickets_count FROM {sql.CREATED_TICKETS} GROUP BY ALL)"""


def executive_detail(
    spark: SparkSession, data_dir: str, selection: Selection = DETAIL_SELECTION
) -> DataFrame:
    """Return the scorecard's detail table: KPIs by day, department, type and channel, newest first."""
    return dashboard.executive_detail(gold.geo_daily(spark, data_dir), selection)


EXECUTIVE_DETAIL_SQL = f"""
    SELECT day, department_name, pqrs_type, channel, {_KPI_AGGREGATES} FROM {_GEO_SUBQUERY}
    WHERE day BETWEEN DATE '2025-10-01' AND DATE '2026-02-28' AND channel IN ('email', 'webform', 'chat')
    GROUP BY 1, 2, 3, 4 ORDER BY 1 DESC, 2, 3, 4"""


def recent_kpi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent rows of the daily volume KPI."""
    return dashboard.get_recent_rows(
        gold.kpi_volume_daily(spark, data_dir), kpis.VOLUME_DAILY.keys
    )


RECENT_KPI_ROWS_SQL = _top_20_sql(
    gold.KPI_VOLUME_DAILY_SQL, "day DESC, channel, pqrs_type"
)


def top_departments_volume(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the 20 departments with the most tickets."""
    return dashboard.top_departments_by_volume(
        _build_daily_volume(spark, data_dir), selection
    )


TOP_DEPARTMENTS_VOLUME_SQL = _top_20_sql(
    f"SELECT department_name, count(*) AS tickets_count FROM {sql.CREATED_TICKETS} GROUP BY 1",
    "tickets_count DESC, department_name",
)


def top_departments_backlog(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the 20 departments with the largest accumulated backlog."""
    return dashboard.top_departments_by_backlog(
        gold.geo_daily(spark, data_dir), selection
    )


TOP_DEPARTMENTS_BACKLOG_SQL = _top_20_sql(
    f"SELECT department_name, sum(backlog_count)::BIGINT AS backlog_count FROM {_GEO_SUBQUERY} GROUP BY 1",
    "backlog_count DESC NULLS FIRST, department_name",
)


def worst_departments_sla(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the 20 departments with the lowest mean SLA compliance."""
    return dashboard.worst_departments_by_sla(
        gold.geo_daily(spark, data_dir), selection
    )


WORST_DEPARTMENTS_SLA_SQL = _top_20_sql(
    f"SELECT department_name, {sql.rounded_mean('within_sla_pct')} AS within_sla_pct FROM {_GEO_SUBQUERY} GROUP BY 1",
    "within_sla_pct NULLS LAST, department_name",
)


def department_map(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return pin map data: each department's KPIs at the centroid of its municipalities."""
    return maps.pins(
        gold.geo_daily(spark, data_dir), read_dimension(spark, data_dir), selection
    )


DEPARTMENT_MAP_SQL = f"""
    SELECT * FROM (
        SELECT department_name, avg(latitude) AS lat, avg(longitude) AS lon FROM ({GEO_DIMENSION_SQL})
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1)
    JOIN (SELECT department_name, {_KPI_AGGREGATES}, {_OVERDUE_AGGREGATE} FROM {_GEO_SUBQUERY} GROUP BY 1) USING (department_name)"""


def geo_metrics_map(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTERS,
    metric: str = "tickets_count",
) -> DataFrame:
    """Return bubble map data: each department's KPIs at the centroid of its activity, sized by ``metric``."""
    geo_daily_df = gold.geo_daily(spark, data_dir)
    return maps.bubbles(
        geo_daily_df, read_dimension(spark, data_dir), selection, metric
    ).drop("color")


GEO_METRICS_MAP_SQL = f"""
    WITH departments AS MATERIALIZED (
        SELECT geo.department_name, avg(latitude) AS lat, avg(longitude) AS lon, {_KPI_AGGREGATES}, {_OVERDUE_AGGREGATE},
               lat IS NOT NULL AND lon IS NOT NULL AS mapped
        FROM {_GEO_SUBQUERY} AS geo LEFT JOIN ({GEO_DIMENSION_SQL}) USING (dane_city_code) GROUP BY 1)
    SELECT departments.*, if(mapped, (tickets_count - lowest) / greatest(highest - lowest, 1), NULL) AS intensity,
           20000 + 70000 * intensity AS radius
    FROM departments,
         (SELECT min(tickets_count) AS lowest, max(tickets_count) AS highest FROM departments WHERE mapped)"""


def unmapped_departments(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the departments omitted from the bubble map for lack of coordinates, with their ticket counts."""
    unmapped_df = geo_metrics_map(spark, data_dir, selection).filter(~F.col("mapped"))
    return unmapped_df.select("department_name", "tickets_count")


UNMAPPED_DEPARTMENTS_SQL = f"SELECT department_name, tickets_count FROM ({GEO_METRICS_MAP_SQL}) WHERE NOT mapped"
