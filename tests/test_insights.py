"""Test survival analysis and shrinkage estimates of SLA compliance against hand-computed cases."""

import math

import pytest

from tests.build import at, index_by_key, records, table, ticket, values
from ticketlake.operators import benchmark, survival
from ticketlake.sources.tables import create_local_df


def make_durations_df(spark, rows):
    schema = (
        "measure string, office string, kind string, wait_hours long, has_ended boolean"
    )
    return create_local_df(spark, schema, [("closure", *row) for row in rows])


def test_wait_times_are_marked_observed_or_censored(spark):
    close_times = {
        "open": None,
        "unanswered": at(1, 2.5),
        "at once": at(1),
        "later": at(9),
        "backwards": at(0),
    }
    tickets = [
        ticket(name, pqrs_type=name, created_at=at(1), closed_at=ts)
        for name, ts in close_times.items()
    ]
    tickets += [ticket("undated", created_at=None), ticket("future", created_at=at(3))]
    replies = [
        ("open", at(0)),
        ("open", at(1, 0.1)),
        ("unanswered", at(1, 4)),
        ("at once", at(1)),
        ("later", at(3)),
    ]
    messages = [
        {"message_id": "m", "ticket_id": name, "ts": ts, "role": "AGENT"}
        for name, ts in replies
    ]
    waits_df = survival.compute_wait_times(
        table(spark, "tickets", tickets),
        table(spark, "messages", messages),
        ["pqrs_type"],
        at(2),
    )
    closure_df, response_df = (
        waits_df.filter(waits_df["measure"] == measure)
        for measure in ("closure", "first_response")
    )
    expected = {
        "open": (24, False),
        "unanswered": (3, True),
        "at once": (0, True),
        "later": (24, False),
    }
    assert index_by_key(closure_df, "pqrs_type", "wait_hours", "has_ended") == expected
    expected |= {"open": (1, True), "unanswered": (3, False)}
    assert index_by_key(response_df, "pqrs_type", "wait_hours", "has_ended") == expected


def test_kaplan_meier_curves_and_summary_statistics(spark):
    rows = [
        ("a", "P", *wait)
        for wait in [(1, True), (2, True), (2, False), (4, True), (9, False)]
    ]
    curves = survival.kaplan_meier_curves(
        make_durations_df(spark, [*rows, ("b", "P", 5, False)]), ["office"]
    )
    assert values(curves.orderBy("office", "wait_hours")) == [
        ("a", 1, 5, 1, 0, pytest.approx(0.8), 4),
        ("a", 2, 4, 1, 1, pytest.approx(0.6), 4),
        ("a", 4, 2, 1, 0, pytest.approx(0.3), 4),
        ("a", 9, 1, 0, 1, pytest.approx(0.3), 4),
        ("b", 5, 1, 0, 1, 1, None),
    ]
    margin = 1.96 * 0.3 * math.sqrt(1 / 20 + 1 / 12 + 1 / 2)
    summary_a, summary_b = values(
        survival.summaries(curves, ["office"], 8).orderBy("office").drop("office")
    )
    assert summary_a == pytest.approx(
        (5, 2, 4, None, 1 + 0.8 + 2 * 0.6 + 4 * 0.3, 7 / 3, 0.3, 0, 0.3 + margin)
    )
    assert summary_b == (1, 1, None, None, 8, None, 1, 1, 1)


def test_log_rank_accounts_for_censoring_and_stratifies_by_ticket_type(spark):
    def make_observed_waits(office, ticket_type, max_hours):
        return [
            (office, ticket_type, hour, True)
            for hour in range(max_hours - 40, max_hours)
        ]

    rows = (
        make_observed_waits("usual", "P", 40) * 9
        + make_observed_waits("usual", "S", 400) * 9
        + make_observed_waits("specialised", "S", 400)
    )
    rows += [("idle", "P", 0, True)] * 2 + [("idle", "P", 50, False)] * 20
    verdicts = index_by_key(
        survival.log_rank_test(make_durations_df(spark, rows), "office", ["kind"]),
        "office",
        "verdict",
    )
    assert (verdicts["idle"], verdicts["specialised"]) == ("slower", "typical")


def closed_tickets(spark, **counts_by_department):
    rows = [
        ticket(name, department_name=name, sla_due_at=at(5), closed_at=at(day))
        for name, (on_time, late) in counts_by_department.items()
        for day in [5] * on_time + [6] * late
    ]
    return table(spark, "tickets", rows)


def test_shrinkage_keeps_single_late_ticket_from_ranking_department_worst(spark):
    tickets = closed_tickets(
        spark, tiny=(0, 1), poor=(130, 70), middling=(160, 40), good=(190, 10)
    )
    departments = benchmark.sla_compliance(tickets).filter("geo_level = 'department'")
    assert index_by_key(departments, "area", "ranking", "verdict") == {
        "poor": (1, "below"),
        "tiny": (2, "typical"),
        "middling": (3, "typical"),
        "good": (4, "above"),
    }
    interval_widths = {
        row["area"]: row["high_rate"] - row["low_rate"] for row in records(departments)
    }
    assert interval_widths["tiny"] > 4 * interval_widths["poor"]


def test_rates_shrink_to_national_rate_when_differences_are_within_sampling_noise(
    spark,
):
    compliance_df = benchmark.sla_compliance(
        closed_tickets(spark, b=(4, 1), a=(5, 2))
    ).orderBy("geo_level", "ranking")
    assert values(compliance_df, "area") == ["05001", "a", "b"]
    assert set(
        values(compliance_df, "low_rate", "shrunk_rate", "high_rate", "verdict")
    ) == {(0.75, 0.75, 0.75, "typical")}
