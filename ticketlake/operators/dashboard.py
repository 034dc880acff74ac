"""Queries for the executive dashboard: scorecards, time series, rankings and detail tables.

All queries read Gold tables, never ticket-level data. ``national`` and ``departments`` are the two gap-filled
volume series, ``geo`` is the geographic view, and ``volume`` is any table of daily counts with the required keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.domain import REQUEST_TYPES
from ticketlake.functions.numbers import (
    to_hundredths,
    zero_if_null,
    percent,
    rounded_mean,
    rounded_ratio,
)
from ticketlake.functions.rows import unpivot_values
from ticketlake.operators.merge import union_all
from ticketlake.operators.series import total_by

DEFAULT_RANGE = timedelta(days=180)
DEFAULT_DEPARTMENT_COUNT = 6
RANKING_LENGTH = 20


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. The date range is inclusive, and an empty list disables that filter."""

    first_day: date | None = None
    last_day: date | None = None
    pqrs_types: Sequence[str] = ()
    channels: Sequence[str] = ()
    departments: Sequence[str] = ()
    priorities: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the filters. The department filter is ignored for national tables."""
        if self.first_day:
            df = df.filter(F.col("day") >= self.first_day)
        if self.last_day:
            df = df.filter(F.col("day") <= self.last_day)
        if self.pqrs_types:
            df = df.filter(F.col("pqrs_type").isin(*self.pqrs_types))
        if self.channels:
            df = df.filter(F.col("channel").isin(*self.channels))
        if self.departments and "department_name" in df.columns:
            df = df.filter(F.col("department_name").isin(*self.departments))
        if self.priorities:
            if "priority" not in df.columns:
                raise ValueError(
                    "the daily KPI tables are not kept by priority; use a report on the tickets"
                )
            df = df.filter(F.col("priority").isin(*self.priorities))
        return df


NO_FILTERS = Selection()


def get_filter_options(volume: DataFrame, today: date | None = None) -> DataFrame:
    """Return the sorted options for each filter and the date range (the last 180 days if there is no data)."""
    today = today or datetime.now(UTC).date()
    columns = {
        "pqrs_type": F.col("pqrs_type"),
        "channel": F.col("channel"),
        "department": F.col("department_name"),
    }
    options_df = volume.select(
        unpivot_values(columns, "catalog_name", "entry")
    ).distinct()
    date_range_df = volume.agg(
        F.coalesce(F.min("day"), F.lit(today - DEFAULT_RANGE))
        .cast("string")
        .alias("min_day"),
        F.coalesce(F.max("day"), F.lit(today)).cast("string").alias("max_day"),
    ).unpivot([], None, "catalog_name", "entry")
    ordinal = F.row_number().over(Window.partitionBy("catalog_name").orderBy("entry"))
    return options_df.unionByName(date_range_df).withColumn("ordinal", ordinal)


def default_departments(
    volume: DataFrame, count: int = DEFAULT_DEPARTMENT_COUNT
) -> list[str]:
    """Return the dashboard's default selection: the first ``count`` departments sorted by name."""
    names_df = volume.select("department_name").distinct().orderBy("department_name")
    return [row.department_name for row in names_df.take(count)]


def national_scorecard(
    national: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return one row with total volume, mean daily change across series, and their summed change on the latest day."""
    daily_df = (
        selection.apply(national)
        .groupBy("day")
        .agg(
            F.sum("tickets_count").alias("tickets"),
            F.sum(to_hundredths(F.col("pct_vs_prev_day"))).alias("change"),
            F.count("pct_vs_prev_day").alias("series"),
        )
    )
    return daily_df.agg(
        zero_if_null(F.sum("tickets")).alias("national_tickets"),
        rounded_ratio(F.sum("change"), F.sum("series") * 100, "away").alias(
            "avg_pct_vs_prev_day"
        ),
        zero_if_null(F.max_by("change", "day") / 100).alias("latest_pct_vs_prev_day"),
    )


def department_scorecard(
    geo: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return one row with the volume, summed backlog and mean SLA compliance of the selected departments."""
    return selection.apply(geo).agg(
        zero_if_null(F.sum("tickets_count")).alias("department_tickets"),
        zero_if_null(F.sum("backlog_count")).alias("backlog_total"),
        rounded_mean(F.col("within_sla_pct")).alias("avg_within_sla_pct"),
    )


def executive_kpis(
    national: DataFrame, geo: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Combine the national and department scorecards into one row."""
    combined_df = union_all(
        [
            national_scorecard(national, selection),
            department_scorecard(geo, selection).fillna(0),
        ]
    )
    kpi_columns = (
        "national_tickets",
        "department_tickets",
        "backlog_total",
        "avg_within_sla_pct",
        "avg_pct_vs_prev_day",
        "latest_pct_vs_prev_day",
    )
    return combined_df.agg(*(F.max(name).alias(name) for name in kpi_columns))


def national_series(
    national: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return daily volume per request type in long format."""
    return total_by(selection.apply(national), ["day", "pqrs_type"]).orderBy(
        "day", "pqrs_type"
    )


def national_series_by_type(
    national: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return daily volume with one column per request type, plus one for all unknown types."""
    conditions = {
        name: F.col("pqrs_type") == code for code, name in REQUEST_TYPES.items()
    }
    conditions["other_types"] = ~F.col("pqrs_type").isin(*REQUEST_TYPES)
    sums = (
        F.sum(F.when(cond, F.col("tickets_count")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    return selection.apply(national).groupBy("day").agg(*sums).orderBy("day")


def department_series(
    departments: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return daily volume per selected department, along with the total across all departments."""
    national_filters = replace(selection, departments=())
    totals_df = total_by(
        national_filters.apply(departments), ["day", "department_name"]
    )
    comparison_df = totals_df.withColumn(
        "national_count", F.sum("tickets_count").over(Window.partitionBy("day"))
    )
    return Selection(departments=selection.departments).apply(comparison_df)


def department_series_wide(departments: DataFrame, selection: Selection) -> DataFrame:
    """Pivot daily volume to one column per selected department, falling back to ``default_departments``."""
    department_names = list(selection.departments) or default_departments(departments)
    pivoted = (
        selection.apply(departments)
        .groupBy("day")
        .pivot("department_name", department_names)
    )
    return pivoted.agg(F.sum("tickets_count")).fillna(0).orderBy("day")


def type_composition(volume: DataFrame, selection: Selection = NO_FILTERS) -> DataFrame:
    """Return total volume per request type."""
    return total_by(selection.apply(volume), ["pqrs_type"]).orderBy("pqrs_type")


def volume_mix(volume: DataFrame, selection: Selection = NO_FILTERS) -> DataFrame:
    """Return volume per type and channel, with each type's total and its share of the overall volume."""
    totals_df = total_by(selection.apply(volume), ["pqrs_type", "channel"]).filter(
        F.col("tickets_count") > 0
    )
    return totals_df.withColumn(
        "type_count", F.sum("tickets_count").over(Window.partitionBy("pqrs_type"))
    ).withColumn(
        "type_share_pct",
        percent("type_count", totals_df.agg(F.sum("tickets_count")).scalar()),
    )


def summed_metrics() -> list[Column]:
    """Return aggregate expressions for the four metrics of the geographic view, treating nulls as 0."""
    return [
        F.sum("tickets_count").alias("tickets_count"),
        F.sum(zero_if_null("backlog_count")).alias("backlog_count"),
        rounded_mean(zero_if_null("within_sla_pct")).alias("within_sla_pct"),
        F.sum(zero_if_null("overdue_count")).alias("overdue_count"),
    ]


def executive_detail(geo: DataFrame, selection: Selection = NO_FILTERS) -> DataFrame:
    """Return volume, backlog and SLA compliance by day, department, type and channel, newest first."""
    group_keys = ("department_name", "pqrs_type", "channel")
    detail_df = (
        selection.apply(geo)
        .groupBy("day", *group_keys)
        .agg(*summed_metrics())
        .drop("overdue_count")
    )
    return detail_df.orderBy(F.desc("day"), *group_keys)


def _ranked(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Rank the top ``count`` rows. The limit runs first, so only those rows reach the single-partition window."""
    ranking = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(ranking.alias("ranking"), "*")


def top_departments_by_volume(
    volume: DataFrame, selection: Selection = NO_FILTERS, count: int = RANKING_LENGTH
) -> DataFrame:
    """Return the departments with the most tickets."""
    totals_df = total_by(selection.apply(volume), ["department_name"])
    return _ranked(totals_df, [F.desc("tickets_count"), "department_name"], count)


def top_departments_by_backlog(
    geo: DataFrame, selection: Selection = NO_FILTERS, count: int = RANKING_LENGTH
) -> DataFrame:
    """Return the departments with the largest summed backlog, with nulls first."""
    totals_df = (
        selection.apply(geo)
        .groupBy("department_name")
        .agg(F.sum("backlog_count").alias("backlog_count"))
    )
    return _ranked(
        totals_df, [F.desc_nulls_first("backlog_count"), "department_name"], count
    )


def worst_departments_by_sla(
    geo: DataFrame, selection: Selection = NO_FILTERS, count: int = RANKING_LENGTH
) -> DataFrame:
    """Return the departments with the lowest mean SLA compliance, with nulls last."""
    mean_sla = rounded_mean(F.col("within_sla_pct")).alias("within_sla_pct")
    sla_df = selection.apply(geo).groupBy("department_name").agg(mean_sla)
    return _ranked(
        sla_df, [F.asc_nulls_last("within_sla_pct"), "department_name"], count
    )


def get_recent_rows(
    df: DataFrame, sort_keys: Sequence[str], count: int = RANKING_LENGTH
) -> DataFrame:
    """Return the most recent rows of any KPI table, for spot-checking a load."""
    return _ranked(df, [F.desc("day"), *sort_keys], count)
