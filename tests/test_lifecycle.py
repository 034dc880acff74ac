"""Test lifecycle audits, SLA clocks and deadlines against hand-computed status histories."""

import pytest

from tests.build import (
    at,
    index_by_key,
    change,
    build_status_history,
    january_date,
    table,
    ticket,
    values,
)
from tests.compare import assert_same_rows
from ticketlake.operators import lifecycle, sla

START = (("RADICATED", 0), ("CLASSIFIED", 1), ("ASSIGNED", 2), ("IN_PROGRESS", 3))
CLOSING_STEPS = (("RESPONDED", 35), ("CLOSED", 40))
HISTORIES = {
    "normal": (*START, *CLOSING_STEPS, ("ARCHIVED", 100)),
    "held": (*START, ("ON_HOLD", 10), ("IN_PROGRESS", 30), *CLOSING_STEPS),
    "reopened": (
        *START,
        *CLOSING_STEPS,
        ("REOPENED", 50),
        ("IN_PROGRESS", 51),
        ("RESPONDED", 52),
        ("CLOSED", 410),
    ),
    "skipped": (("RADICATED", 0), ("CLOSED", 1)),
    "backward": (*START, ("RESPONDED", 2.5), ("CLOSED", 40)),
    "stalled": START,
}


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        row
        for ticket_id, steps in HISTORIES.items()
        for row in build_status_history(ticket_id, *steps)
    ]
    duplicate_event = change("normal-0", "normal", "ON_HOLD", at(1, 5))
    return table(spark, "status_events", [*rows, duplicate_event])


@pytest.fixture(scope="module")
def tickets(spark):
    rows = [
        ticket(ticket_id, created_at=at(1), closed_at=at(2))
        for ticket_id in (*HISTORIES, "silent")
    ]
    return table(spark, "tickets", rows)


def test_invalid_transitions_flags_only_skipped_states(events):
    assert values(lifecycle.invalid_transitions(events), "event_id", "problem") == [
        ("skipped-1", "forbidden_change")
    ]


def test_audit_histories(tickets, events):
    assert index_by_key(
        lifecycle.audit_histories(tickets, events),
        "ticket_id",
        "events",
        "time_reversals",
        "passed",
    ) == {
        "normal": (7, 0, True),
        "held": (8, 0, True),
        "reopened": (10, 0, True),
        "skipped": (2, 0, True),
        "backward": (6, 1, False),
        "stalled": (4, 0, False),
        "silent": (0, 0, False),
    }


def test_sla_clock_pauses_on_hold_and_resumes_on_reopen(events):
    clocks = index_by_key(
        sla.compute_sla_clocks(events, at(1, 60)),
        "ticket_id",
        "running_seconds",
        "paused_seconds",
        "holds",
    )
    hours = {
        ticket_id: (running / 3600, paused / 3600, holds)
        for ticket_id, (running, paused, holds) in clocks.items()
    }
    assert hours["normal"] == (40, 0, 0)
    assert hours["held"] == (20, 20, 1)
    assert hours["reopened"] == (50, 0, 0)
    assert hours["stalled"] == (60, 0, 0)


def test_snapshot_ignores_events_after_as_of_time(tickets, events):
    snapshot_df = sla.snapshot(tickets, events, at(17))
    actual = index_by_key(
        snapshot_df, "ticket_id", "current_status", "sla_days_elapsed", "sla_status"
    )
    assert actual["reopened"] == ("RESPONDED", 15, "IN_TIME")
    assert actual["stalled"] == ("IN_PROGRESS", 16, "LATE")
    assert actual["silent"] == ("RECEIVED", 0, "IN_TIME")


def test_ticket_is_counted_once_per_day_with_a_status_change(tickets, events):
    assert sorted(
        values(sla.daily_sla_status_counts(sla.standings(tickets, events)))
    ) == [
        (january_date(1), "IN_TIME", 6),
        (january_date(2), "IN_TIME", 4),
        (january_date(3), "IN_TIME", 1),
        (january_date(5), "IN_TIME", 1),
        (january_date(18), "LATE", 1),
    ]


def test_reopened_ticket_reenters_status_backlog(events):
    responded_df = lifecycle.status_backlog(events).filter("status = 'RESPONDED'")
    assert index_by_key(responded_df, "day", "backlog_count") == {
        january_date(day): 1 for day in range(3, 18)
    }


def test_closure_probabilities_account_for_cycles(spark):
    histories = {
        "a": (("IN_PROGRESS", 0), ("ON_HOLD", 1), ("IN_PROGRESS", 2), ("CLOSED", 3)),
        "b": (("IN_PROGRESS", 0),),
    }
    events_df = table(
        spark,
        "status_events",
        [
            row
            for ticket_id in histories
            for row in build_status_history(ticket_id, *histories[ticket_id])
        ],
    )
    tickets_df = table(spark, "tickets", map(ticket, histories))
    long_run_probs = index_by_key(
        lifecycle.closure_probabilities(tickets_df, events_df), "status", "close_chance"
    )
    assert long_run_probs == pytest.approx(
        {"IN_PROGRESS": 0.5, "ON_HOLD": 0.5, "CLOSED": 1}
    )
    one_step_probs = index_by_key(
        lifecycle.closure_probabilities(tickets_df, events_df, max_moves=1),
        "status",
        "close_chance",
    )
    assert one_step_probs == pytest.approx(
        {"IN_PROGRESS": 1 / 3, "ON_HOLD": 0, "CLOSED": 1}
    )


def test_closure_probabilities_are_unchanged_when_chain_exceeds_single_row_limit(
    tickets, events, monkeypatch
):
    expected_df = lifecycle.closure_probabilities(tickets, events, max_moves=3)
    monkeypatch.setattr(lifecycle, "MAX_CHAIN_TRANSITIONS", 0)
    assert_same_rows(
        lifecycle.closure_probabilities(tickets, events, max_moves=3), expected_df
    )


def test_compute_deadlines_accepts_custom_sla_days(spark):
    saturday_ticket_df = table(
        spark, "tickets", [ticket("t1", radicated_at=at(3, 9), sla_due_at=at(4))]
    )
    assert values(sla.compute_deadlines(saturday_ticket_df, {"P": 1})) == [
        ("t1", 1, at(5, 9), -1)
    ]
