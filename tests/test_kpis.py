"""Test the KPI tables, views and dashboard queries against hand-computed cases."""

from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.build import (
    SAMPLE_TICKETS,
    at,
    index_by_key,
    january_date,
    records,
    table,
    ticket,
    values,
)
from tests.compare import assert_same_rows
from ticketlake.operators import dashboard, geography, kpis, maps, service, views
from ticketlake.operators.dashboard import Selection
from ticketlake.sources.tables import read_table


@pytest.fixture(scope="module")
def five(spark):
    return table(spark, "tickets", SAMPLE_TICKETS)


@pytest.fixture(scope="module")
def two_departments(spark):
    south_fields = {
        "region": "Sur. Alto",
        "department_name": "Sur. Alto",
        "dane_city_code": "11001",
        "pqrs_type": "Q",
    }
    return table(
        spark,
        "tickets",
        [*SAMPLE_TICKETS, ticket("s1", created_at=at(2), **south_fields)],
    )


def test_daily_volume(five):
    expected = [
        (january_date(1), "chat", 1),
        (january_date(1), "email", 2),
        (january_date(2), "email", 1),
        (january_date(8), "email", 1),
    ]
    assert (
        sorted(values(kpis.VOLUME_DAILY.from_tickets(five).drop("pqrs_type")))
        == expected
    )


def test_backlog_is_reported_only_on_creation_days_unless_every_day_is_set(five):
    assert index_by_key(
        kpis.BACKLOG_DAILY.from_tickets(five), "day", "backlog_count"
    ) == {january_date(1): 3, january_date(2): 3, january_date(8): 1}
    every_day_df = kpis.backlog(kpis.movements(five), ["region"], every_day=True)
    assert index_by_key(every_day_df, "day", "backlog_count") == {
        january_date(1): 3,
        january_date(2): 3,
        january_date(3): 3,
        january_date(4): 3,
        january_date(8): 1,
    }


days = st.one_of(st.none(), st.integers(1, 12))


@given(st.lists(st.tuples(days, days, st.sampled_from("PQ")), min_size=3, max_size=30))
def test_backlog_matches_brute_force_count_of_open_tickets(spark, ticket_spans):
    rows = [
        ticket(
            f"t{n}",
            created_at=start and at(start, 20),
            closed_at=end and at(end, 3),
            pqrs_type=pqrs_type,
        )
        for n, (start, end, pqrs_type) in enumerate(ticket_spans)
    ]
    expected = Counter(
        (january_date(day), pqrs_type)
        for day in {start for start, _, _ in ticket_spans if start}
        for start, end, pqrs_type in ticket_spans
        if start and start <= day < (end or 99)
    )
    actual = values(
        kpis.BACKLOG_DAILY.from_tickets(table(spark, "tickets", rows)),
        "day",
        "pqrs_type",
        "backlog_count",
    )
    assert sorted(actual) == sorted((*key, count) for key, count in expected.items())


def test_daily_sla(five):
    actual = index_by_key(
        kpis.SLA_DAILY.from_tickets(five),
        "day",
        "within_sla_pct",
        "overdue_count",
        "avg_overdue_days",
    )
    assert actual == {
        january_date(2): (100.0, 0, 0.0),
        january_date(5): (33.33, 1, 1.5),
    }


def test_sla_rounds_half_to_even_and_handles_large_delays(spark):
    distant_past = at(1) - timedelta(days=700_000, hours=3)
    rows = [
        ticket(f"t{n}", closed_at=at(1), sla_due_at=distant_past if n % 32 else at(1))
        for n in range(320)
    ]
    assert values(kpis.SLA_DAILY.from_tickets(table(spark, "tickets", rows))) == [
        (january_date(1), "P", 3.12, 310, 700_000.12)
    ]


def test_time_series_fills_gaps_and_computes_rolling_mean_and_pct_change(five):
    email_df = (
        kpis.VOLUME_NATIONAL_DAILY.from_tickets(five)
        .filter("channel = 'email'")
        .orderBy("day")
    )
    counts, rolling_means, daily_changes, weekly_changes = zip(
        *(row[3:] for row in values(email_df)), strict=True
    )
    assert counts == (2, 1, 0, 0, 0, 0, 0, 1)
    assert rolling_means == (2.0, 1.5, 1.0, 0.75, 0.6, 0.5, 0.43, 0.29)
    assert daily_changes == (0, -50, -100, 0, 0, 0, 0, 0)
    assert weekly_changes == (0, 0, 0, 0, 0, 0, 0, -50)


@pytest.mark.parametrize("kpi", kpis.GOLD_TABLES, ids=lambda kpi: kpi.name)
def test_kpi_from_preaggregated_totals_matches_kpi_from_tickets(
    spark, awkward_dir, kpi
):
    tickets = read_table(spark, awkward_dir, "tickets")
    totals = kpis.daily_totals_from_tickets(tickets.repartition(5), kpis.LABELS)
    assert_same_rows(kpi.from_movements(totals), kpi.from_tickets(tickets))


def test_geo_daily_from_gold_matches_geo_daily_from_tickets(spark, awkward_dir):
    tickets = read_table(spark, awkward_dir, "tickets")
    gold_dfs = (
        kpi.from_tickets(tickets)
        for kpi in (kpis.VOLUME_GEO_DAILY, kpis.BACKLOG_GEO_DAILY, kpis.SLA_GEO_DAILY)
    )
    assert_same_rows(
        views.build_geo_daily(*gold_dfs), kpis.geo_daily(kpis.movements(tickets))
    )


def test_enriched_tickets_are_grouped_by_natural_region(spark, five):
    codes = {"codigo_departamento": "5", "codigo_municipio": "5001"}
    municipality = codes | {"nombre_departamento": "N", "nombre_municipio": "V"}
    enriched_df = geography.enrich(
        five, geography.dimension(table(spark, "municipalities", [municipality]))
    )
    assert set(
        values(kpis.VOLUME_GEO_DAILY.from_tickets(enriched_df), *kpis.PLACE_COLUMNS)
    ) == {("Andina", "N", "05001")}


def test_sla_summary_and_open_tickets_views(five):
    assert values(views.sla_summary(five, at(11))) == [("P", 5, 4, 1, 80.0, 2.8)]
    status_by_time = {
        as_of: values(views.open_tickets(five, as_of), "days_open", "sla_status")[0]
        for as_of in (at(10, 9), at(12, 9), at(12, 10))
    }
    assert list(status_by_time.values()) == [
        (2, "HEALTHY"),
        (4, "AT_RISK"),
        (4, "OVERDUE"),
    ]


def test_executive_kpis_count_backlog_once_per_channel(five):
    national_df = kpis.VOLUME_NATIONAL_DAILY.from_tickets(five)
    geo_df = kpis.geo_daily(kpis.movements(five))
    assert values(dashboard.executive_kpis(national_df, geo_df)) == [
        (5, 5, 10, 100.0, -15.63, 0.0)
    ]
    assert values(
        dashboard.executive_kpis(national_df, geo_df, Selection(channels=["call"]))
    ) == [(0, 0, 0, 0.0, None, 0.0)]
    unmatched_filters = Selection(last_day=january_date(2), departments=["Sur"])
    assert values(dashboard.executive_kpis(national_df, geo_df, unmatched_filters)) == [
        (4, 0, 0, 0.0, -37.5, -150.0)
    ]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), 6),
        (Selection(january_date(2), january_date(2)), 2),
        (Selection(first_day=january_date(8)), 1),
        (Selection(pqrs_types=["Q", "R"]), 1),
        (Selection(channels=["email"], departments=["Norte"]), 4),
    ],
)
def test_dashboard_filters(two_departments, selection, expected):
    filtered_df = selection.apply(kpis.VOLUME_GEO_DAILY.from_tickets(two_departments))
    assert sum(values(filtered_df, "tickets_count")) == expected


def test_department_series_compares_filtered_departments_with_national_total(
    two_departments,
):
    series_df = kpis.VOLUME_DEPT_DAILY.from_tickets(two_departments)
    south_filters = Selection(last_day=january_date(2), departments=["Sur. Alto"])
    assert sorted(values(dashboard.department_series(series_df, south_filters))) == [
        (january_date(1), "Sur. Alto", 0, 3),
        (january_date(2), "Sur. Alto", 1, 2),
    ]
    wide_df = dashboard.department_series_wide(
        series_df,
        Selection(january_date(2), january_date(2), departments=["Sur. Alto", "Otro"]),
    )
    assert records(wide_df) == [{"day": january_date(2), "Sur. Alto": 1, "Otro": 0}]
    assert dashboard.department_series_wide(series_df, Selection()).columns == [
        "day",
        "Norte",
        "Sur. Alto",
    ]


def test_map_bubbles_are_scaled_by_selected_metric(spark, two_departments):
    common_fields = {
        "nombre_departamento": "D",
        "nombre_municipio": "V",
        "latitud": "4",
        "longitud": "-74",
    }
    municipalities_df = table(
        spark,
        "municipalities",
        [common_fields | {"codigo_municipio": code} for code in ("05001", "11001")],
    )
    geo_df = kpis.geo_daily(kpis.movements(two_departments))
    dimension_df = geography.dimension(municipalities_df)
    bubble_styles = index_by_key(
        maps.bubbles(geo_df, dimension_df, metric="within_sla_pct"),
        "department_name",
        "radius",
        "color",
    )
    assert bubble_styles == {
        "Norte": (90_000, [230, 30, 20, 180]),
        "Sur. Alto": (20_000, [250, 180, 60, 180]),
    }
    north_only_df = maps.bubbles(
        geo_df, dimension_df.filter(F.col("dane_city_code") == "05001")
    )
    assert index_by_key(north_only_df, "mapped", "within_sla_pct", "intensity") == {
        True: (25.0, 0.0),
        False: (0.0, None),
    }
    with pytest.raises(ValueError, match="metric"):
        maps.bubbles(geo_df, dimension_df, metric="lat")


def test_alert_thresholds_are_inclusive(five):
    kpi_dfs = (kpis.SLA_DAILY.from_tickets(five), kpis.BACKLOG_DAILY.from_tickets(five))
    alerts = service.build_alerts(
        *kpi_dfs, service.AlertThresholds(sla_green=100, sla_amber=33.33, max_backlog=1)
    )
    assert set(values(alerts, "observed", "light")) == {
        (100, "GREEN"),
        (33.33, "AMBER"),
        (3, "RED"),
        (1, "GREEN"),
    }
