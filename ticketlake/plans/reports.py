"""Named dashboard reports and statistical analyses, computed from the serving tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ticketlake.operators import (
    benchmark,
    dashboard,
    maps,
    periods,
    survival,
    territory,
    topics,
)
from ticketlake.operators.dashboard import NO_FILTERS, Selection
from ticketlake.plans import layout
from ticketlake.plans.serving import KPI_VIEWS
from ticketlake.sources.store import Snapshot, Store

NATIONAL = "v_timeseries_national_daily"
DEPARTMENTS = "v_timeseries_department_daily"
GEO = "v_geo_daily"
TICKETS = layout.TICKETS.name

# Maps each report name to its builder function and the views or table that it reads.
REPORTS = {
    "executive_kpis": (dashboard.executive_kpis, NATIONAL, GEO),
    "executive_detail": (dashboard.executive_detail, GEO),
    "national_scorecard": (dashboard.national_scorecard, NATIONAL),
    "national_series": (dashboard.national_series, NATIONAL),
    "national_series_by_type": (dashboard.national_series_by_type, NATIONAL),
    "department_scorecard": (dashboard.department_scorecard, GEO),
    "department_series": (dashboard.department_series, DEPARTMENTS),
    "department_series_wide": (dashboard.department_series_wide, DEPARTMENTS),
    "type_composition": (dashboard.type_composition, NATIONAL),
    "volume_mix": (dashboard.volume_mix, NATIONAL),
    "top_departments_volume": (dashboard.top_departments_by_volume, DEPARTMENTS),
    "top_departments_backlog": (dashboard.top_departments_by_backlog, GEO),
    "worst_departments_sla": (dashboard.worst_departments_by_sla, GEO),
    "period_kpis": (periods.period_kpis, TICKETS),
}
MAPS = {
    "department_map": (maps.pins, GEO),
    "geo_metrics_map": (maps.bubbles, GEO),
    "municipality_map": (maps.municipalities, TICKETS),
}


def _build_wait_times(snapshot: Snapshot) -> DataFrame:
    return survival.compute_wait_times(
        snapshot.read(layout.TICKETS),
        snapshot.read(layout.MESSAGES),
        ["pqrs_type", "department_name"],
    )


def _read_tickets_with_topic(snapshot: Snapshot) -> DataFrame:
    return topics.with_topic(
        snapshot.read(layout.TICKETS), snapshot.read(layout.PREDICTIONS)
    )


# These analyses compare each place, day or topic with all the others, so they do not accept filters.
ANALYSES: dict[str, Callable[[Snapshot], DataFrame]] = {
    "waiting_time_survival": lambda snapshot: survival.kaplan_meier_curves(
        _build_wait_times(snapshot), ["measure", "pqrs_type"]
    ),
    "department_wait_comparison": lambda snapshot: survival.log_rank_test(
        _build_wait_times(snapshot), "department_name", ["pqrs_type"]
    ),
    "regional_sla_benchmark": lambda snapshot: benchmark.sla_compliance(
        snapshot.read(layout.TICKETS)
    ),
    "volume_level_shifts": lambda snapshot: territory.volume_shifts(
        snapshot.read(layout.TICKETS)
    ),
    "topic_bursts": lambda snapshot: topics.bursts(_read_tickets_with_topic(snapshot)),
}


def report(
    store: Store,
    name: str,
    filters: Selection = NO_FILTERS,
    geo_dimension: DataFrame | None = None,
) -> DataFrame:
    """Build one of the ``REPORTS`` or ``MAPS`` from the latest load. Maps require the geography dimension.

    KPI table reads are pruned to the months in the filtered date range.
    """
    if name in MAPS and geo_dimension is None:
        raise ValueError(f"{name} needs a gazetteer")
    snapshot = store.snapshot()
    pruned_snapshot = snapshot.during([(filters.first_day, filters.last_day)])
    build_report, *sources = (REPORTS | MAPS)[name]
    inputs = [
        (
            snapshot.read(layout.TICKETS)
            if source == TICKETS
            else KPI_VIEWS[source](pruned_snapshot)
        )
        for source in sources
    ]
    return (
        build_report(*inputs, geo_dimension, filters)
        if name in MAPS
        else build_report(*inputs, filters)
    )
