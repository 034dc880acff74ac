"""Tests for reports on small datasets with hand-calculated expected values."""

import math
from datetime import date

import pytest

from tests.build import (
    SAMPLE_TICKETS,
    at,
    index_by_key,
    build_status_history,
    january_date,
    table,
    ticket,
    values,
)
from ticketlake.models import evaluation
from ticketlake.operators import (
    kpis,
    lifecycle,
    maps,
    periods,
    quality,
    series,
    service,
    sla,
    territory,
    topics,
)
from ticketlake.operators.dashboard import Selection
from ticketlake.operators.geography import dimension
from ticketlake.sources.tables import create_local_df


def assert_rows(df, *expected):
    actual = sorted(values(df), key=str)
    assert len(actual) == len(expected), actual
    for actual_row, expected_row in zip(actual, sorted(expected, key=str), strict=True):
        assert actual_row == tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        )


def counts(spark, key_column, rows):
    return create_local_df(
        spark, f"day date, {key_column} string, tickets_count bigint", rows
    )


@pytest.fixture
def five(spark):
    return table(spark, "tickets", SAMPLE_TICKETS)


@pytest.fixture
def gazetteer(spark):
    codes = {
        "codigo_departamento": "05",
        "codigo_municipio": "05001",
        "longitud": "-75.5",
        "latitud": "6.25",
    }
    names = {"nombre_departamento": "Norte", "nombre_municipio": "Villa"}
    return dimension(table(spark, "municipalities", [codes | names]))


@pytest.fixture
def with_topics(spark):
    late, on_time = ({"sla_due_at": at(20), "closed_at": at(day)} for day in (21, 19))
    tickets = [
        ticket("a", pqrs_type="R", created_at=at(5), **late),
        ticket("b", pqrs_type="R", created_at=at(12), **late),
        ticket("c", created_at=at(13), **on_time),
        ticket("d", pqrs_type="R", created_at=at(14), **on_time),
        ticket("unpredicted"),
    ]
    predicted_topics = [
        ("a", "superseded"),
        ("a", "water"),
        ("b", "water"),
        ("c", "water"),
        ("d", "roads"),
    ]
    predictions = [
        {"ticket_id": ticket_id, "explanation": {"topic": topic}}
        for ticket_id, topic in predicted_topics
    ]
    return topics.with_topic(
        table(spark, "tickets", tickets), table(spark, "predictions", predictions)
    )


def test_detects_spike_against_baseline(spark):
    daily_df = counts(
        spark,
        "place",
        [(january_date(n + 1), "x", count) for n, count in enumerate([1, 2, 3, 10])],
    )
    result = series.with_spikes(daily_df, ["place"], baseline_days=3).drop("place")
    third_day, fourth_day = values(result.orderBy("day"))[2:]
    assert third_day == (january_date(3), 3, 50, None, None, None, False)
    assert fourth_day == (january_date(4), 10, 150, 1.5, 2.5, 8, True)


def test_spike_excess_is_attributed_by_category(spark):
    counts_by_type = {"P": [1, 1, 1, 3], "Q": [0, 1, 2, 7]}
    daily_df = counts(
        spark,
        "kind",
        [
            (january_date(n + 1), kind, counts_by_type[kind][n])
            for kind in counts_by_type
            for n in range(4)
        ],
    )
    assert_rows(
        series.attribute_spikes(daily_df, [], "kind", 3),
        (january_date(4), "P", 3, 1.0, 25.0),
        (january_date(4), "Q", 7, 1.0, 75.0),
    )


def test_period_totals_reset_each_month_and_year(spark):
    daily_df = counts(
        spark,
        "place",
        [
            (january_date(0), "x", 1),
            (january_date(1), "x", 2),
            (january_date(31), "x", 4),
            (january_date(32), "x", 8),
        ],
    )
    totals = series.with_period_totals(daily_df, ["place"]).orderBy("day")
    assert values(totals, "mtd_count", "ytd_count") == [(1, 1), (2, 2), (6, 6), (8, 14)]


def test_backlog_trend(five):
    assert_rows(
        kpis.backlog_trend(kpis.movements(five), ["region"], january_date(8)),
        ("Norte", 1, -2, 1),
    )


def test_daily_inflow_and_outflow(five):
    expected = (
        (january_date(1), 3, 0, 3),
        (january_date(2), 1, 1, 0),
        (january_date(5), 0, 3, -3),
        (january_date(8), 1, 0, 1),
    )
    assert_rows(kpis.flow(kpis.movements(five), []), *expected)


@pytest.mark.parametrize(
    "kpi", [kpis.BACKLOG_DAILY, kpis.BACKLOG_GEO_DAILY], ids=lambda kpi: kpi.name
)
def test_sentinel_date_adds_one_day_without_gap_filling(spark, kpi):
    # Filling every day up to the sentinel date would produce six billion rows for these 2,000 regions.
    rows = [ticket(f"t{n}", region=f"r{n}") for n in range(2_000)]
    rows.append(ticket("far", created_at=at(1).replace(year=9999)))
    daily_backlog = (
        kpi.from_tickets(table(spark, "tickets", rows))
        .groupBy("day")
        .sum("backlog_count")
    )
    assert_rows(daily_backlog, (january_date(1), 2_000), (date(9999, 1, 1), 2_001))


def test_backlog_excludes_ticket_between_close_and_reopen(spark):
    transitions = (
        ("IN_PROGRESS", 11),
        ("CLOSED", 4 * 24),
        ("REOPENED", 19 * 24),
        ("CLOSED", 24 * 24),
        ("ARCHIVED", 26 * 24),
    )
    tickets = [
        ticket("twice", closed_at=at(5)),
        ticket("silent", pqrs_type="Q", closed_at=at(11)),
    ]
    tickets += [
        ticket(f"on {day}", created_at=at(day), closed_at=at(day))
        for day in (10, 20, 25, 28)
    ]
    events = table(spark, "status_events", build_status_history("twice", *transitions))
    backlog = lifecycle.backlog_from_history(
        table(spark, "tickets", tickets), events, ["pqrs_type"]
    )
    assert_rows(
        backlog,
        (january_date(1), "P", 1),
        (january_date(20), "P", 1),
        (january_date(1), "Q", 1),
        (january_date(10), "Q", 1),
    )


def test_municipality_map_counts_undated_tickets_and_filters_by_priority(
    spark, gazetteer
):
    tickets = table(
        spark,
        "tickets",
        [*SAMPLE_TICKETS, ticket("undated", created_at=None, priority=" alta")],
    )
    place = ("05001", "Norte", "Villa", 6.25, -75.5)
    assert_rows(maps.municipalities(tickets, gazetteer), (*place, 6, 2, 50.0, 1))
    assert_rows(
        maps.municipalities(tickets, gazetteer, Selection(priorities=["alta"])),
        (*place, 1, 1, None, 0),
    )


def test_kpis_by_week_and_month(five):
    result = periods.period_kpis(five).filter(
        "geo_level = 'national' AND grain != 'day'"
    )
    assert_rows(
        result.drop("geo_level", "department_name", "priority"),
        ("week", date(2025, 12, 29), 4, 1, 3, 0, 100.0),
        ("week", january_date(5), 1, 3, 1, 1, 33.33),
        ("month", january_date(1), 5, 4, 1, 1, 50.0),
    )


def test_date_range_filter_still_counts_older_open_tickets(spark):
    excluded_tickets = [
        ticket("low", priority="baja"),
        ticket("claim", pqrs_type="R"),
        ticket("south", department_name="Sur"),
    ]
    filters = Selection(
        january_date(2), january_date(4), ["P"], ["email"], ["Norte"], ["media"]
    )
    assert_rows(
        periods.period_kpis(
            table(spark, "tickets", SAMPLE_TICKETS + excluded_tickets), filters
        ),
        ("day", january_date(2), "department", "Norte", "media", 1, 1, 2, 0, 100.0),
        ("day", january_date(2), "national", "all", "all", 1, 1, 2, 0, 100.0),
    )


def test_drilldown_by_department(spark, gazetteer):
    volume = counts(
        spark,
        "dane_city_code",
        [
            (january_date(4), "05001", 2),
            (january_date(5), "05001", 1),
            (january_date(6), "99999", 3),
        ],
    )
    result = territory.drilldown(volume, gazetteer).filter(
        "geo_level = 'department' AND grain != 'day'"
    )
    assert_rows(
        result.drop("geo_level"),
        ("week", date(2025, 12, 29), "Norte", 2, 100.0),
        ("week", january_date(5), "Norte", 1, 25.0),
        ("week", january_date(5), "unknown", 3, 75.0),
        ("month", january_date(1), "Norte", 3, 50.0),
        ("month", january_date(1), "unknown", 3, 50.0),
    )


def test_volume_per_100k_inhabitants(spark):
    volume = counts(
        spark,
        "dane_city_code",
        [
            (january_date(1), "05001", 2),
            (january_date(2), "05001", 3),
            (january_date(2), "05002", 1),
        ],
    )
    population_by_city = {"05001": 50_000, "05002": 0, "05003": 150_000}
    population = create_local_df(
        spark, "dane_city_code string, inhabitants bigint", population_by_city.items()
    )
    assert_rows(
        territory.volume_per_100k(volume, population),
        (january_date(1), "city", "05001", 5, 50_000, 10.0),
        (january_date(1), "city", "05002", 1, None, None),
        (january_date(1), "department", "05", 6, 200_000, 3.0),
    )


def test_response_times_use_first_agent_reply_after_creation(spark, five):
    messages = [
        ("t1", "AGENT", 9),
        ("t1", "CITIZEN", 11),
        ("t1", "AGENT", 12),
        ("t1", "AGENT", 20),
        ("t2", "AGENT", 15),
    ]
    rows = [
        {
            "message_id": str(hour),
            "ticket_id": ticket_id,
            "role": role,
            "ts": at(1, hour),
        }
        for ticket_id, role, hour in messages
    ]
    result = service.response_times(five, table(spark, "messages", rows))
    assert_rows(
        result, ("P", "email", 4, 2, 3.0, 3, 67.0), ("P", "chat", 1, 0, None, 1, 96.0)
    )


def test_open_tickets_by_age_bucket(spark):
    ages = (3, 4, 7, 8, 15, 16)
    rows = [
        ticket(str(age), created_at=at(20 - age, 23), sla_due_at=at(27 - age))
        for age in ages
    ]
    tickets = table(
        spark, "tickets", [*rows, ticket("undated", created_at=None), SAMPLE_TICKETS[0]]
    )
    actual = index_by_key(
        service.backlog_aging(tickets, at(20)),
        "age_bucket",
        "tickets_count",
        "overdue_count",
    )
    assert actual == {
        "0-3": (1, 0),
        "4-7": (2, 0),
        "8-15": (2, 2),
        ">15": (1, 1),
        "unknown": (1, 0),
    }


def test_sla_risk_boundary_values(spark):
    rows = [ticket(str(hours), sla_due_at=at(10, hours)) for hours in (-1, 0, 47, 48)]
    tickets = table(spark, "tickets", [*rows, ticket("no deadline"), SAMPLE_TICKETS[1]])
    assert_rows(
        service.sla_risk_by_place(tickets, at(10)), ("Norte", "05001", 5, 1, 2, 60.0)
    )


def test_slo_deadline_is_two_business_days_before_sla_deadline(spark):
    # The SLA deadlines (8 business days) are 15, 16 and 20 January; the SLO deadlines (6) are 13, 14 and 16 January.
    rows = [
        ticket(str(day), pqrs_type="R", radicated_at=at(day), closed_at=at(16))
        for day in (5, 6, 8)
    ]
    assert_rows(
        sla.objective_compliance(table(spark, "tickets", rows)),
        (january_date(16), "R", 3, 66.67, 33.33),
    )


def test_funnel_counts_ticket_once_per_repeated_transition(spark):
    cyclic_history = build_status_history(
        "a", ("ON_HOLD", 1), ("RECEIVED", 2), ("ON_HOLD", 3)
    )
    events = table(
        spark,
        "status_events",
        [*cyclic_history, cyclic_history[0], *build_status_history("b", ("CLOSED", 1))],
    )
    assert_rows(
        lifecycle.transition_funnel(events),
        ("RECEIVED", "ON_HOLD", 2, 1, 50.0),
        ("RECEIVED", "CLOSED", 1, 1, 50.0),
        ("ON_HOLD", "RECEIVED", 1, 1, 100.0),
    )


def test_reopen_rate_is_computed_over_closed_tickets(spark, five):
    reopened_twice = build_status_history(
        "t1", ("CLOSED", 1), ("REOPENED", 2), ("CLOSED", 3), ("REOPENED", 4)
    )
    events = table(
        spark,
        "status_events",
        [
            *reopened_twice,
            *build_status_history("t2", ("CLOSED", 1)),
            *build_status_history("t3", ("REOPENED", 1)),
        ],
    )
    assert_rows(lifecycle.reopen_rates(five, events), ("Norte", "P", 5, 2, 1, 50.0))


def test_compares_observed_and_expected_distributions(spark, five):
    city_probabilities = create_local_df(
        spark,
        "dane_city_code string, probability double",
        [("05001", 0.8), ("05002", 0.2)],
    )
    assert_rows(
        quality.compare_distributions(
            five, city_probabilities, {"source_channel": {"email": 0.4}}
        ),
        ("source_channel", "email", 4, 0.8, 0.4, 2.0),
        ("source_channel", "chat", 1, 0.2, 0.0, None),
        ("dane_city_code", "05001", 5, 1.0, 0.8, 1.25),
        ("dane_city_code", "05002", 0, 0.0, 0.2, 0.0),
    )


def test_prediction_metrics_use_latest_prediction_and_valid_scores(spark, five):
    predictions = [
        ("t1", "Q", 0.1),
        ("t1", "P", 0.4),
        ("t2", "P", 0.8),
        ("t3", "P", 70),
        ("t4", None, None),
        ("?", "P", 1),
    ]
    rows = [
        {"ticket_id": ticket_id, "predicted_type": label, "score": score, "run_id": "r"}
        for ticket_id, label, score in predictions
    ]
    result = evaluation.daily_metrics(table(spark, "predictions", rows), five)
    assert_rows(
        result,
        (january_date(1), "P", "unknown", "r", 3, 0.6),
        (january_date(2), "unknown", "unknown", "r", 1, None),
    )


def test_prediction_drift_against_baseline_week(spark, five):
    rows = [
        {"ticket_id": f"t{n + 1}", "predicted_type": label, "model_version": "v"}
        for n, label in enumerate("PPPQQ")
    ]
    result = evaluation.drift(table(spark, "predictions", rows), five, baseline_weeks=1)
    assert_rows(
        result, ("v", date(2025, 12, 29), 4, 0.0), ("v", january_date(5), 1, 0.75)
    )


def test_top_topics(with_topics):
    expected = ("department", "Norte", 1, "water", 3, 75.0), (
        "channel",
        "email",
        1,
        "water",
        3,
        75.0,
    )
    assert_rows(topics.top_topics(with_topics, count=1), *expected)


def test_claims_by_channel(with_topics):
    expected = ("email", "water", 3, 2, 200 / 3, 200 / 3), (
        "email",
        "roads",
        1,
        1,
        100.0,
        100 / 3,
    )
    assert_rows(topics.claims_by_channel(with_topics), *expected)


def test_emerging_topics(with_topics):
    assert_rows(
        topics.emerging(with_topics),
        (january_date(5), "water", 1, None, None, True),
        (january_date(12), "water", 2, 1, 100.0, False),
        (january_date(5), "roads", 0, None, None, False),
        (january_date(12), "roads", 1, 0, None, True),
    )


def test_topic_breach_correlation(with_topics):
    phi = 1 / math.sqrt(3)
    assert_rows(
        topics.breach_correlation(with_topics),
        ("water", 3, 2, 2 / 3, phi),
        ("roads", 1, 0, 0.0, -phi),
    )
