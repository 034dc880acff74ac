"""Queries for the eight Gold KPI tables and their derived time series, computed directly from the tickets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import kpis, periods, series, service
from ticketlake.queries import sql
from ticketlake.queries.defaults import AS_OF
from ticketlake.session import materialize
from ticketlake.sources.tables import read_table


def _read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickets")


def volume_sql(keys: str, tickets: str = sql.TICKETS) -> str:
    """Return SQL that counts new tickets by day and ``keys``."""
    return f"SELECT day, {keys}, count(*) AS tickets_count FROM {tickets} WHERE day IS NOT NULL GROUP BY ALL"


def backlog_sql(
    keys: str,
    tickets: str = sql.TICKETS,
    days: str = "(SELECT DISTINCT day FROM known)",
) -> str:
    """Return SQL that counts open tickets by day and ``keys``, using a range join of days to tickets."""
    return f"""
        WITH known AS MATERIALIZED (SELECT * FROM {tickets})
        SELECT reported.day, {keys}, count(*) AS backlog_count
        FROM {days} AS reported
        JOIN known ON known.day <= reported.day AND coalesce(closed_day, DATE '9999-12-31') > reported.day
        GROUP BY ALL"""


def sla_sql(keys: str, tickets: str = sql.TICKETS) -> str:
    """Return SQL for SLA compliance by closing day and ``keys``."""
    return f"""
        SELECT day, {keys}, {sql.rounded_ratio("100 * on_time", "closed")} AS within_sla_pct, late AS overdue_count,
               coalesce({sql.rounded_ratio("delay", f"late::HUGEINT * {sql.DAY_MICROS}")}, 0) AS avg_overdue_days
        FROM (SELECT closed_day AS day, {keys}, count(*) AS closed,
                     count(*) FILTER (closed_at <= sla_due_at) AS on_time,
                     count(*) FILTER (closed_at > sla_due_at) AS late,
                     sum({sql.micros_between("sla_due_at", "closed_at")}) FILTER (closed_at > sla_due_at) AS delay
              FROM {tickets} WHERE closed_at IS NOT NULL GROUP BY ALL)"""


def gap_filled_volume_sql(keys: str, tickets: str = sql.TICKETS) -> str:
    """Return SQL for daily volume per observed combination of ``keys``, with missing days filled with zero."""
    return f"""
        WITH counts AS MATERIALIZED ({volume_sql(keys, tickets)})
        SELECT day, {keys}, coalesce(tickets_count, 0) AS tickets_count
        FROM (SELECT DISTINCT {keys} FROM counts) CROSS JOIN {sql.date_spine("counts")}
        LEFT JOIN counts USING (day, {keys})"""


def series_sql(keys: str, tickets: str = sql.TICKETS) -> str:
    """Return SQL for gap-filled volume with a 7-day moving average and day-over-day and week-over-week changes."""
    return f"""
        SELECT day, {keys}, tickets_count, {sql.rounded_ratio("week_total", "week_days")} AS tickets_mavg_7d,
               coalesce({sql.rounded_ratio("100 * (tickets_count - day_before)", "day_before")}, 0) AS pct_vs_prev_day,
               coalesce({sql.rounded_ratio("100 * (tickets_count - week_before)", "week_before")}, 0) AS pct_vs_prev_week
        FROM (SELECT *, sum(tickets_count) OVER (days ROWS 6 PRECEDING) AS week_total,
                     count(*) OVER (days ROWS 6 PRECEDING) AS week_days,
                     lag(tickets_count) OVER days AS day_before, lag(tickets_count, 7) OVER days AS week_before
              FROM ({gap_filled_volume_sql(keys, tickets)}) WINDOW days AS (PARTITION BY {keys} ORDER BY day))"""


def gold_sql(tickets: str = sql.TICKETS) -> dict[str, str]:
    """Return the SQL for all eight Gold tables over the given normalized tickets, keyed by table name."""
    return {
        "kpi_volume_daily": volume_sql("channel, pqrs_type", tickets),
        "kpi_backlog_daily": backlog_sql("pqrs_type, region", tickets),
        "kpi_sla_daily": sla_sql("pqrs_type", tickets),
        "kpi_volume_geo_daily": volume_sql(
            f"{sql.LOCATION_COLUMNS}, pqrs_type, channel", tickets
        ),
        "kpi_backlog_geo_daily": backlog_sql(
            f"{sql.LOCATION_COLUMNS}, pqrs_type", tickets
        ),
        "kpi_sla_geo_daily": sla_sql(f"{sql.LOCATION_COLUMNS}, pqrs_type", tickets),
        "kpi_volume_dept_daily": series_sql(
            "department_name, pqrs_type, channel", tickets
        ),
        "kpi_volume_national_daily": series_sql("pqrs_type, channel", tickets),
    }


def kpi_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new tickets by day, channel and type."""
    return kpis.VOLUME_DAILY.from_tickets(_read_tickets(spark, data_dir))


KPI_VOLUME_DAILY_SQL = gold_sql()["kpi_volume_daily"]


def kpi_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets still open at the end of each day, by type and region."""
    return kpis.BACKLOG_DAILY.from_tickets(_read_tickets(spark, data_dir))


KPI_BACKLOG_DAILY_SQL = gold_sql()["kpi_backlog_daily"]


def kpi_sla_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SLA compliance and overdue metrics by closing day and type."""
    return kpis.SLA_DAILY.from_tickets(_read_tickets(spark, data_dir))


KPI_SLA_DAILY_SQL = gold_sql()["kpi_sla_daily"]


def kpi_volume_geo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new tickets by day, location, type and channel."""
    return kpis.VOLUME_GEO_DAILY.from_tickets(_read_tickets(spark, data_dir))


KPI_VOLUME_GEO_DAILY_SQL = gold_sql()["kpi_volume_geo_daily"]


def kpi_backlog_geo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets still open at the end of each day, by location and type."""
    return kpis.BACKLOG_GEO_DAILY.from_tickets(_read_tickets(spark, data_dir))


KPI_BACKLOG_GEO_DAILY_SQL = gold_sql()["kpi_backlog_geo_daily"]


def kpi_sla_geo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SLA compliance and overdue metrics by closing day, location and type."""
    return kpis.SLA_GEO_DAILY.from_tickets(_read_tickets(spark, data_dir))


KPI_SLA_GEO_DAILY_SQL = gold_sql()["kpi_sla_geo_daily"]


def kpi_volume_dept_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily volume and trend metrics by department, type and channel."""
    return kpis.VOLUME_DEPT_DAILY.from_tickets(_read_tickets(spark, data_dir))


KPI_VOLUME_DEPT_DAILY_SQL = gold_sql()["kpi_volume_dept_daily"]


def kpi_volume_national_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled national daily volume and trend metrics by type and channel."""
    return kpis.VOLUME_NATIONAL_DAILY.from_tickets(_read_tickets(spark, data_dir))


KPI_VOLUME_NATIONAL_DAILY_SQL = gold_sql()["kpi_volume_national_daily"]


def geo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily volume by location, type and channel with the matching backlog and SLA metrics."""
    return kpis.geo_daily(kpis.movements(_read_tickets(spark, data_dir)))


GEO_DAILY_SQL = f"""
    SELECT * FROM ({KPI_VOLUME_GEO_DAILY_SQL})
    LEFT JOIN ({KPI_BACKLOG_GEO_DAILY_SQL}) USING (day, {sql.LOCATION_COLUMNS}, pqrs_type)
    LEFT JOIN ({KPI_SLA_GEO_DAILY_SQL}) USING (day, {sql.LOCATION_COLUMNS}, pqrs_type)"""


def backlog_every_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog by type and region for every calendar day, including days with no new tickets."""
    keys = kpis.BACKLOG_DAILY.keys
    return kpis.backlog(
        kpis.movements(_read_tickets(spark, data_dir), keys), keys, every_day=True
    )


BACKLOG_EVERY_DAY_SQL = backlog_sql(
    "pqrs_type, region",
    days=sql.date_spine("(SELECT unnest([day, closed_day]) AS day FROM known)"),
)


def volume_by_channel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by channel and type, including those with no creation date."""
    tickets = kpis.with_labels(_read_tickets(spark, data_dir))
    return tickets.groupBy("channel", "pqrs_type").agg(
        F.count("*").alias("tickets_count")
    )


VOLUME_BY_CHANNEL_TYPE_SQL = f"SELECT channel, pqrs_type, count(*) AS tickets_count FROM {sql.TICKETS} GROUP BY ALL"


def daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily opened and closed ticket counts and the net change, by department and type."""
    keys = ["department_name", "pqrs_type"]
    return kpis.flow(kpis.movements(_read_tickets(spark, data_dir), keys), keys)


DAILY_FLOW_SQL = f"""
    SELECT day, department_name, pqrs_type, count(*) FILTER (change > 0) AS opened_count,
           count(*) FILTER (change < 0) AS closed_count, sum(change)::BIGINT AS net_change
    FROM (SELECT unnest([day, closed_day]) AS day, unnest([1, -1]) AS change, department_name, pqrs_type
          FROM {sql.TICKETS})
    WHERE day IS NOT NULL GROUP BY ALL"""


def _build_gap_filled_volume(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> DataFrame:
    return series.fill_gaps(
        kpis.volume_from_tickets(_read_tickets(spark, data_dir), keys), keys
    )


def period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date and year-to-date volume by department and type."""
    keys = ["department_name", "pqrs_type"]
    return series.with_period_totals(
        _build_gap_filled_volume(spark, data_dir, keys), keys
    )


PERIOD_TO_DATE_SQL = f"""
    SELECT *, (sum(tickets_count) OVER (PARTITION BY department_name, pqrs_type, year(day), month(day) ORDER BY day)
              )::BIGINT AS mtd_count,
           (sum(tickets_count) OVER (PARTITION BY department_name, pqrs_type, year(day) ORDER BY day)
           )::BIGINT AS ytd_count
    FROM ({gap_filled_volume_sql("department_name, pqrs_type")})"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in each department's daily volume against a trailing 28-day baseline."""
    keys = ["department_name"]
    return series.with_spikes(_build_gap_filled_volume(spark, data_dir, keys), keys)


VOLUME_SPIKES_SQL = f"""
    SELECT day, department_name, tickets_count,
           if(week_mean = 0, 0, 100 * (tickets_count - week_mean) / week_mean) AS pct_vs_mavg_7d,
           list_aggregate(baseline, 'quantile_cont', 0.25) AS p25,
           list_aggregate(baseline, 'quantile_cont', 0.75) AS p75,
           (tickets_count - list_avg(baseline)) / nullif(list_stddev_samp(baseline), 0) AS z_score,
           coalesce(round(z_score, 6) >= 3, false) AS is_spike
    FROM (SELECT *, avg(tickets_count) OVER (days ROWS 6 PRECEDING) AS week_mean,
                 if(row_number() OVER days > 28,
                    list(tickets_count) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), NULL) AS baseline
          FROM ({gap_filled_volume_sql("department_name")}) WINDOW days AS (PARTITION BY department_name ORDER BY day))"""


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a red/amber/green alert status to each daily SLA and backlog metric."""
    return service.build_alerts(
        kpi_sla_daily(spark, data_dir), kpi_backlog_daily(spark, data_dir)
    )


KPI_ALERTS_SQL = f"""
    WITH backlog AS ({KPI_BACKLOG_DAILY_SQL}), figures AS (
        SELECT 'sla' AS kpi, day, pqrs_type, 'all' AS region, within_sla_pct AS observed FROM ({KPI_SLA_DAILY_SQL})
        UNION ALL SELECT 'backlog', day, pqrs_type, region, backlog_count FROM backlog
        UNION ALL SELECT 'national_backlog', day, pqrs_type, 'all', sum(backlog_count) FROM backlog GROUP BY ALL)
    SELECT *, CASE WHEN kpi <> 'sla' THEN if(observed > 100, 'RED', 'GREEN')
                   WHEN observed >= 90 THEN 'GREEN' WHEN observed >= 80 THEN 'AMBER' ELSE 'RED' END AS light
    FROM figures"""


def spike_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each spike in a department's volume to ticket types by their share of the excess."""
    volume_by_type = materialize(
        _build_gap_filled_volume(spark, data_dir, ["department_name", "pqrs_type"])
    )
    return series.attribute_spikes(volume_by_type, ["department_name"], "pqrs_type")


SPIKE_CAUSES_SQL = f"""
    SELECT *, 100 * (tickets_count - usual_count)
              / sum(tickets_count - usual_count) OVER (PARTITION BY day, department_name) AS excess_share_pct
    FROM (SELECT *, avg(tickets_count) OVER (PARTITION BY department_name, pqrs_type ORDER BY day
                                             ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_count
          FROM ({gap_filled_volume_sql("department_name, pqrs_type")}))
    SEMI JOIN (SELECT * FROM ({VOLUME_SPIKES_SQL}) WHERE is_spike) USING (day, department_name)"""


def backlog_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each department's backlog at ``as_of`` and its change over the previous 7 and 28 days."""
    keys = ["department_name"]
    return kpis.backlog_trend(
        kpis.movements(_read_tickets(spark, data_dir), keys), keys, as_of.date()
    )


def _open_count_sql(day: str) -> str:
    return f"count(*) FILTER (day <= DATE '{day}' AND coalesce(closed_day > DATE '{day}', true))"


BACKLOG_TREND_SQL = f"""
    SELECT department_name, {_open_count_sql("2026-03-01")} AS backlog_count,
           backlog_count - {_open_count_sql("2026-02-22")} AS change_7d, backlog_count - {_open_count_sql("2026-02-01")} AS change_28d
    FROM {sql.TICKETS} GROUP BY 1 HAVING backlog_count <> 0 OR change_7d <> 0 OR change_28d <> 0"""


def period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, end-of-period backlog and SLA compliance by day, week and month.

    Metrics are reported nationally and by department and priority.
    """
    return periods.period_kpis(_read_tickets(spark, data_dir))


PERIOD_KPIS_SQL = f"""
    WITH placed AS MATERIALIZED (
        SELECT grain, geo_level, closed_at, sla_due_at,
               date_trunc(grain, day)::DATE AS created_in, date_trunc(grain, closed_day)::DATE AS closed_in,
               if(geo_level = 'national', 'all', department_name) AS department_name,
               if(geo_level = 'national', 'all', {sql.label("priority")}) AS priority
        FROM {sql.TICKETS}, unnest(['day', 'week', 'month']) AS grains(grain),
             unnest(['department', 'national']) AS levels(geo_level))
    SELECT * EXCLUDE (on_time), {sql.rounded_ratio("100 * on_time", "closed_count")} AS within_sla_pct
    FROM (SELECT grain, period_start, geo_level, department_name, priority,
                 count(*) FILTER (created_in = period_start) AS tickets_count,
                 count(*) FILTER (closed_in = period_start) AS closed_count,
                 count(*) FILTER (created_in <= period_start AND coalesce(closed_in > period_start, true))
                     AS backlog_count,
                 count(*) FILTER (closed_in = period_start AND closed_at > sla_due_at) AS overdue_count,
                 count(*) FILTER (closed_in = period_start AND closed_at <= sla_due_at) AS on_time
          FROM (SELECT DISTINCT grain, unnest([created_in, closed_in]) AS period_start FROM placed)
          JOIN placed USING (grain) GROUP BY ALL)
    WHERE tickets_count + closed_count + backlog_count > 0"""
