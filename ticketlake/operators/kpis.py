"""Daily volume, backlog and SLA compliance.

Each ticket produces at most two *movements* (delta rows): one for its creation and one for its closure.
Movement measures are additive, and every KPI is derived from their sums. One scan of the tickets can
therefore feed all eight Gold tables, and a streaming job can update the sums incrementally.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.domain import DEFAULT_TYPE
from ticketlake.functions.numbers import zero_if_null, rounded_ratio
from ticketlake.functions.rows import holds
from ticketlake.functions.text import normalize_city_code, label, default_if_empty
from ticketlake.functions.times import DAY, micros_between, to_utc_date
from ticketlake.operators import series

PLACE_COLUMNS = ("region_name", "department_name", "dane_city_code")
# Maps each label (a dimension that reports group by) to its source columns in the tickets table.
LABEL_SOURCES = {
    "region": ("region",),
    "region_name": ("region_name", "region"),
    "department_name": ("department_name", "region"),
    "dane_city_code": ("dane_city_code",),
    "pqrs_type": ("pqrs_type",),
    "channel": ("source_channel",),
}
LABELS = tuple(LABEL_SOURCES)
MEASURES = ("opened", "backlog_change", "closed", "on_time", "late", "late_micros")


# Static expressions in this module are cached. Every Column operation is a JVM call, and a
# streaming job would otherwise repeat thousands of them in each micro-batch.
@cache
def _label_columns(has_region_name: bool) -> dict[str, Column]:
    region = label("region")
    return {
        "region": region,
        "region_name": (
            label(F.coalesce(default_if_empty("region_name"), "region"))
            if has_region_name
            else region
        ),
        "department_name": label(
            F.coalesce(default_if_empty("department_name"), "region")
        ),
        "dane_city_code": normalize_city_code("dane_city_code"),
        "pqrs_type": label("pqrs_type", DEFAULT_TYPE),
        "channel": label("source_channel"),
    }


def with_labels(tickets: DataFrame) -> DataFrame:
    """Add or replace the normalised ``LABELS`` columns. Missing place names fall back to ``region``."""
    return tickets.withColumns(_label_columns("region_name" in tickets.columns))


def breached() -> Column:
    """Return whether a ticket closed after its SLA deadline, or null if either timestamp is missing."""
    return F.col("closed_at") > F.col("sla_due_at")


@cache
def _movement_columns() -> list[Column]:
    is_creation = F.col("is_creation")
    is_closure = ~F.col("is_creation")
    created_date = to_utc_date("created_at")
    closed_date = to_utc_date("closed_at")
    enters_backlog = created_date.isNotNull() & (
        closed_date.isNull() | (closed_date > created_date)
    )
    is_late = is_closure & holds(breached())
    # Cast to decimal: ten million late tickets would overflow a 64-bit sum of microseconds.
    late_micros = (
        F.when(is_late, micros_between("sla_due_at", "closed_at"))
        .otherwise(0)
        .cast("decimal(18,0)")
    )
    return [
        F.when(is_creation, created_date).otherwise(closed_date).alias("day"),
        is_creation.cast("long").alias("opened"),
        (enters_backlog.cast("long") * F.when(is_creation, 1).otherwise(-1)).alias(
            "backlog_change"
        ),
        is_closure.cast("long").alias("closed"),
        (is_closure & holds(~breached())).cast("long").alias("on_time"),
        is_late.cast("long").alias("late"),
        late_micros.alias("late_micros"),
    ]


def _build_movements(
    tickets: DataFrame, labels: Sequence[str], is_creation: Column
) -> DataFrame:
    # Normalising costs more than aggregating, so pre-aggregate and normalise only each day's distinct raw values.
    source_columns = {
        source for name in labels for source in LABEL_SOURCES.get(name, (name,))
    }
    raw_columns = [name for name in tickets.columns if name in source_columns]
    movements_df = tickets.withColumn("is_creation", is_creation).select(
        *raw_columns, *_movement_columns()
    )
    totals_df = daily_totals(movements_df.filter(F.col("day").isNotNull()), raw_columns)
    label_exprs = _label_columns("region_name" in raw_columns)
    return totals_df.select(
        "day",
        *(label_exprs.get(name, label(name)).alias(name) for name in labels),
        *MEASURES,
    )


def movements(tickets: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return partially aggregated creations and closures from one scan: ``day``, labels and ``MEASURES``.

    In addition to ``LABELS``, any string column of the tickets, such as ``priority``, can be used as a label.
    """
    return _build_movements(
        tickets, labels, F.explode(F.array(F.lit(True), F.lit(False)))
    )


def creations(tickets: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return only the creation movements, which are sufficient for volume metrics."""
    return _build_movements(tickets, labels, F.lit(True))


def closures(tickets: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return only the closure movements, which are sufficient for SLA metrics."""
    return _build_movements(tickets, labels, F.lit(False))


@cache
def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURES]


def daily_totals(moves: DataFrame, keys: Sequence[str] = LABELS) -> DataFrame:
    """Sum movements by day and ``keys``. The result can be used wherever movements are expected."""
    return moves.groupBy("day", *keys).agg(*_sum_measures())


def daily_totals_from_tickets(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``daily_totals`` directly from tickets."""
    return daily_totals(movements(tickets, keys), keys)


def negate_movements(moves: DataFrame) -> DataFrame:
    """Negate every measure, producing retractions for the given movements."""
    return moves.withColumns({name: -F.col(name) for name in MEASURES})


def volume(moves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count new tickets by day and ``keys``."""
    created_df = moves.filter(F.col("opened") > 0)
    return created_df.groupBy("day", *keys).agg(F.sum("opened").alias("tickets_count"))


def volume_from_tickets(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``volume`` directly from tickets."""
    return volume(creations(tickets, keys), keys)


def volume_series(moves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return gap-filled ``volume`` with its 7-day moving average and day-over-day and week-over-week change."""
    return series.with_trends(series.fill_gaps(volume(moves, keys), keys), keys)


def backlog(
    moves: DataFrame, keys: Sequence[str], *, every_day: bool = False
) -> DataFrame:
    """Count tickets open at the end of each day, using a running sum to avoid joining days to tickets.

    By default, only days on which a ticket was created are reported. With ``every_day``, all days
    up to the last creation or closure are reported.
    """
    is_creation_day = F.col("opened") > 0
    relevant_df = moves.filter(is_creation_day | (F.col("backlog_change") != 0))
    deltas_df = daily_totals(relevant_df, keys)
    if every_day:
        return series.running_balance(deltas_df, keys, moves.agg(F.max("day")).scalar())
    calendar_df = relevant_df.groupBy("day").agg(
        F.bool_or(is_creation_day).alias("is_reported")
    )
    backlog_df = series.forward_fill_backlog(deltas_df, keys, calendar_df)
    return backlog_df.filter(F.col("backlog_count") > 0).select(
        "day", *keys, "backlog_count"
    )


def backlog_trend(moves: DataFrame, keys: Sequence[str], as_of_date: date) -> DataFrame:
    """Return the backlog at the end of ``as_of_date`` and its change over the trailing 7 and 28 days."""
    delta = F.col("backlog_change")
    age_days = F.datediff(F.lit(as_of_date), "day")
    metrics = {
        "backlog_count": F.sum(delta),
        **{
            f"change_{days}d": F.sum(F.when(age_days < days, delta).otherwise(0))
            for days in (7, 28)
        },
    }
    trends_df = (
        moves.filter(age_days >= 0)
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    return trends_df.filter(F.greatest(*map(F.abs, metrics)) > 0)


@cache
def _sla_metrics() -> list[Column]:
    closed_count = F.col("closed")
    late_count = F.col("late")
    avg_overdue_days = zero_if_null(
        rounded_ratio(F.col("late_micros"), late_count.cast("decimal(19,0)") * DAY)
    )
    return [
        rounded_ratio(F.col("on_time") * 100, closed_count).alias("within_sla_pct"),
        F.when(closed_count > 0, late_count).alias("overdue_count"),
        F.when(closed_count > 0, avg_overdue_days).alias("avg_overdue_days"),
    ]


def sla(moves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute SLA metrics by closure date. A ticket without a deadline is neither on time nor late."""
    return daily_totals(moves.filter(F.col("closed") > 0), keys).select(
        "day", *keys, *_sla_metrics()
    )


def flow(moves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return daily opened and closed ticket counts and the net change."""
    return daily_totals(moves, keys).select(
        "day",
        *keys,
        F.col("opened").alias("opened_count"),
        F.col("closed").alias("closed_count"),
        (F.col("opened") - F.col("closed")).alias("net_change"),
    )


def geo_daily(moves: DataFrame) -> DataFrame:
    """Return daily volume by location, type and channel, with backlog and SLA metrics by location and type.

    Equivalent to ``views.build_geo_daily`` over the three geographic Gold tables, but uses one window
    instead of a backlog row for every day and two joins.
    """
    keys = (*PLACE_COLUMNS, "pqrs_type")
    cumulative_window = Window.partitionBy(*keys).orderBy("day")
    same_day_window = cumulative_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    all_channel_totals = {
        name: F.sum(name).over(same_day_window)
        for name in ("closed", "on_time", "late", "late_micros")
    }
    return (
        daily_totals(moves, (*keys, "channel"))
        .withColumns(
            {
                "balance": F.sum("backlog_change").over(cumulative_window),
                **all_channel_totals,
            }
        )
        .filter(F.col("opened") > 0)
        .select(
            "day",
            *keys,
            "channel",
            F.col("opened").alias("tickets_count"),
            F.when(F.col("balance") > 0, F.col("balance")).alias("backlog_count"),
            *_sla_metrics(),
        )
    )


@dataclass(frozen=True)
class Metric:
    """A metric's aggregation function, the function that builds its input movements, and its output column DDL."""

    summarise: Callable[[DataFrame, Sequence[str]], DataFrame]
    needs: Callable[[DataFrame, Sequence[str]], DataFrame]
    columns: str


VOLUME = Metric(volume, creations, "tickets_count bigint")
BACKLOG = Metric(backlog, movements, "backlog_count bigint")
SLA = Metric(
    sla,
    closures,
    "within_sla_pct double, overdue_count bigint, avg_overdue_days double",
)
SERIES = Metric(
    volume_series,
    creations,
    "tickets_count bigint, tickets_mavg_7d double, pct_vs_prev_day double, pct_vs_prev_week double",
)


@dataclass(frozen=True)
class KpiTable:
    """A Gold table definition: one metric aggregated by ``day`` and ``keys``."""

    name: str
    metric: Metric
    keys: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["day date", *(f"{key} string" for key in self.keys), self.metric.columns]
        )

    def from_movements(self, moves: DataFrame) -> DataFrame:
        return self.metric.summarise(moves, self.keys)

    def from_tickets(self, tickets: DataFrame) -> DataFrame:
        return self.from_movements(self.metric.needs(tickets, self.keys))


VOLUME_DAILY = KpiTable("kpi_volume_daily", VOLUME, ("channel", "pqrs_type"))
BACKLOG_DAILY = KpiTable("kpi_backlog_daily", BACKLOG, ("pqrs_type", "region"))
SLA_DAILY = KpiTable("kpi_sla_daily", SLA, ("pqrs_type",))
VOLUME_GEO_DAILY = KpiTable(
    "kpi_volume_geo_daily", VOLUME, (*PLACE_COLUMNS, "pqrs_type", "channel")
)
BACKLOG_GEO_DAILY = KpiTable(
    "kpi_backlog_geo_daily", BACKLOG, (*PLACE_COLUMNS, "pqrs_type")
)
SLA_GEO_DAILY = KpiTable("kpi_sla_geo_daily", SLA, (*PLACE_COLUMNS, "pqrs_type"))
VOLUME_DEPT_DAILY = KpiTable(
    "kpi_volume_dept_daily", SERIES, ("department_name", "pqrs_type", "channel")
)
VOLUME_NATIONAL_DAILY = KpiTable(
    "kpi_volume_national_daily", SERIES, ("pqrs_type", "channel")
)

GOLD_TABLES = (
    VOLUME_DAILY,
    BACKLOG_DAILY,
    SLA_DAILY,
    VOLUME_GEO_DAILY,
    BACKLOG_GEO_DAILY,
    SLA_GEO_DAILY,
    VOLUME_DEPT_DAILY,
    VOLUME_NATIONAL_DAILY,
)


def get_required_labels(tables: Sequence[KpiTable]) -> list[str]:
    """Return the labels that daily totals must retain to build all of the given tables."""
    return [name for name in LABELS if any(name in table.keys for table in tables)]
