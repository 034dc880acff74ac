"""Tests for ID canonicalisation, the lifecycle quality gate, classification and safe reruns, using handwritten input."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.build import (
    at,
    index_by_key,
    created,
    read_files_recursively,
    build_status_history,
    january_date,
    line,
    records,
    table,
    ticket,
    values,
    write_lines,
)
from ticketlake.domain import DEFAULT_CATALOGUE, State, StateCatalogue
from ticketlake.models.keywords import DEFAULT_RULES
from ticketlake.operators import kpis
from ticketlake.plans import (
    classification,
    flow,
    gold,
    identity,
    landing,
    layout,
    lifecycle,
    registry,
    sla,
)
from ticketlake.plans.bronze import raw_to_bronze
from ticketlake.plans.quality import QualityGateError
from ticketlake.sources import files
from ticketlake.sources.datasets import IncompleteDatasetError
from ticketlake.sources.raw import read_lines


def uuid(number):
    return f"abcdef00-0000-4000-8000-{number:012}"


def step(event_id, ticket_id, status_from, status_to, day):
    data = {"status_from": status_from, "status_to": status_to}
    return line(
        event_id, ticket_id, "STATUS_CHANGED", f"{january_date(day)}T00:00:00Z", **data
    )


def test_canonicalisation_links_differently_formatted_ids_to_their_ticket(
    spark, lake, tmp_path
):
    outcome_by_line = {
        line(
            uuid(1), f"urn:uuid:{{{uuid(100).upper()}}}", "MESSAGE_ADDED", text="early"
        ): "relinked",
        created(uuid(2), f" {uuid(100)}"): "bad_id",
        created(uuid(2), uuid(100)): "linked",
        created(uuid(2).replace("-", ""), uuid(200)): "duplicate",
        line(uuid(3), uuid(200).upper(), "MESSAGE_ADDED"): "orphan",
        line(f"URN:UUID:{uuid(4)}", uuid(100), "MESSAGE_ADDED"): "bad_id",
    }
    raw_to_bronze(
        spark,
        write_lines(tmp_path / "a.jsonl", *outcome_by_line),
        lake.bronze,
        lake.quarantine,
        "a",
    )
    outcomes_df = identity.canonicalise_ids(spark, lake.bronze, lake.quarantine, "a")
    assert values(outcomes_df.orderBy("line_no"), "outcome") == list(
        outcome_by_line.values()
    )
    stored = index_by_key(
        identity.CANONICAL_EVENTS.read(spark, lake.bronze, "a"),
        "event_id",
        "ticket_id",
        "data",
    )
    assert stored == {
        uuid(1): (uuid(100), '{"text":"early"}'),
        uuid(2): (uuid(100), '{"source_channel":"email"}'),
    }
    quarantined = index_by_key(
        identity.UNLINKED_EVENTS.read(spark, lake.quarantine, "a"),
        "ticket_id",
        "reason",
    )
    assert quarantined == {
        f" {uuid(100)}": "bad_id",
        uuid(200).upper(): "orphan",
        uuid(100): "bad_id",
    }


def test_lifecycle_gate_fails_run_until_new_catalogue_allows_transitions(
    spark, lake, store, tmp_path
):
    lines = (
        created("e1", "t1"),
        created("e2", "t2"),
        *[step("e3", "t1", "RECEIVED", "CLOSED", 2)] * 2,
    )
    input_path = write_lines(
        tmp_path / "a.jsonl", *lines, step("e4", "t1", "CLOSED", "SHREDDED", 3)
    )

    def run_gated_flow(catalogue=None):
        options = {
            "land_raw": False,
            "load": False,
            "gate": ["lifecycle"],
            "catalogue": catalogue,
        }
        return flow.run_flow(spark, input_path, lake, "a", **options)

    def read_checks():
        checks_df = lifecycle.LIFECYCLE_CHECKS.read(spark, lake.reports, "a")
        return index_by_key(
            checks_df, "check_name", "checked_count", "observed", "result"
        )

    with pytest.raises(QualityGateError, match="forbidden_change, unknown_state"):
        run_gated_flow()
    assert read_checks() == {
        "unknown_state": (2, 1, "FAIL"),
        "forbidden_change": (2, 1, "FAIL"),
        "time_reversal": (2, 0, "PASS"),
        "bad_start": (2, 1, "WARN"),
        "never_radicated": (2, 2, "WARN"),
        "not_terminal": (2, 2, "WARN"),
    }
    invalid_events = index_by_key(
        lifecycle.INVALID_STATUS_EVENTS.read(spark, lake.quarantine, "a"),
        "event_id",
        "problems",
    )
    assert invalid_events == {"e3": ["forbidden_change"], "e4": ["unknown_state"]}
    [failed_run] = records(store.read(registry.RUNS))
    assert (failed_run["status"], failed_run["raw_rows"], Path(lake.gold).exists()) == (
        "FAILED",
        5,
        False,
    )

    states = [
        ("RECEIVED", False, "RUN", ("CLOSED",)),
        ("CLOSED", False, "STOP", ("SHREDDED",)),
        ("SHREDDED", True, "NONE", ()),
    ]
    assert (
        "gold"
        in run_gated_flow(
            StateCatalogue("v2", frozenset(State(*state) for state in states))
        )["stages"]
    )
    assert (read_checks()["unknown_state"], read_checks()["not_terminal"]) == (
        (2, 0, "PASS"),
        (2, 1, "WARN"),
    )
    [passed_run] = records(store.read(registry.RUNS))
    assert (
        passed_run["status"] == "WARN"
        and passed_run["config_hash"] != failed_run["config_hash"]
    )


@pytest.mark.parametrize("resumes", [False, True], ids=["new input", "same input"])
def test_rerun_that_fails_quality_gate_invalidates_gold(
    spark, lake, store, tmp_path, resumes
):
    lines = created("e1", "t1"), step("e2", "t1", "RECEIVED", "CLOSED", 2)
    input_path = write_lines(tmp_path / "a.jsonl", *lines[: 1 + resumes])
    summary = flow.run_flow(spark, input_path, lake, "a", land_raw=False, load=False)
    if resumes:
        files.write_json(
            spark, flow.get_summary_path(lake, "a"), summary | {"status": "FAILED"}
        )
    else:
        write_lines(Path(input_path), *lines)
    with pytest.raises(QualityGateError):
        flow.run_flow(
            spark, input_path, lake, "a", land_raw=False, load=False, gate=["lifecycle"]
        )
    [run] = values(
        store.read(registry.RUNS), "status", "raw_rows", "gold_rows", "date_max"
    )
    assert run == ("FAILED", 2, None, None)
    assert gold.read_current(spark, lake.gold, kpis.VOLUME_DAILY).isEmpty()
    for dataset in layout.GOLD.values():
        with pytest.raises(IncompleteDatasetError, match="earlier attempt"):
            dataset.read(spark, lake.gold, "a")


def test_restatement_counts_sla_changes_in_both_directions_and_preserves_previous_snapshot(
    spark, lake, store
):
    amended_states = State("RESPONDED", False, "PAUSE", ("CLOSED",)), State(
        "ESCALATED", False, "RUN", ()
    )
    for catalogue in (
        DEFAULT_CATALOGUE.amended("v1"),
        DEFAULT_CATALOGUE.amended("v2", *amended_states),
    ):
        lifecycle.seed_catalogue(store, catalogue)
    events = build_status_history(
        "responded", ("RADICATED", 0), ("RESPONDED", 1)
    ) + build_status_history("escalated", ("ESCALATED", 0))
    tickets_df = table(
        spark, "tickets", map(ticket, ["responded", "escalated", "idle"])
    )
    input_dfs = tickets_df, table(spark, "status_events", events)
    sla.write_sla_clocks(*input_dfs, lake, "v1", at(17), "a")
    files_before = read_files_recursively(lake.gold)
    for as_of in (at(17), None):
        snapshots_df = sla.restate(*input_dfs, lake, "v1", "v2", as_of, "a")
    assert files_before.items() <= read_files_recursively(lake.gold).items()
    elapsed_seconds = 16 * 86_400
    assert sorted(values(snapshots_df.drop("run_id"))) == [
        ("escalated", "v1", 0, 0, "IN_TIME", True),
        ("escalated", "v2", elapsed_seconds, 0, "LATE", True),
        ("idle", "v1", 0, 0, "IN_TIME", False),
        ("idle", "v2", 0, 0, "IN_TIME", False),
        ("responded", "v1", elapsed_seconds, 0, "LATE", True),
        ("responded", "v2", 3600, elapsed_seconds - 3600, "IN_TIME", True),
    ]
    assert values(sla.restatements_dataset("v2").read(spark, lake.reports, "a")) == [
        ("v1", "v2", 3, 1, 1, "a")
    ]
    for version, as_of, error in (
        ("v2", at(18), ValueError),
        ("v3", None, FileNotFoundError),
    ):
        with pytest.raises(error):
            sla.restate(*input_dfs, lake, "v1", version, as_of, "a")
    with pytest.raises(ValueError, match="behaviour"):
        DEFAULT_CATALOGUE.amended("v3", State("CLOSED", True, "HALT", ()))


def test_catalogue_seeding_is_idempotent_and_versions_are_immutable(
    spark, store, tmp_path
):
    for _ in range(2):
        assert lifecycle.seed_catalogue(store, DEFAULT_CATALOGUE) == DEFAULT_CATALOGUE
    assert (
        store.version(),
        len(DEFAULT_CATALOGUE.names()),
        len(DEFAULT_CATALOGUE.transitions()),
    ) == (1, 10, 11)
    state = {
        "name": "DONE",
        "is_terminal": True,
        "sla_behaviour": "STOP",
        "next_states": [],
    }
    path = write_lines(
        tmp_path / "states.json", json.dumps({"version": "v2", "states": [state]})
    )
    new_catalogue = lifecycle.seed_catalogue(
        store, lifecycle.read_catalogue_file(spark, path)
    )
    assert lifecycle.seed_catalogue(store) == new_catalogue
    with pytest.raises(ValueError, match="other content"):
        lifecycle.seed_catalogue(
            store, replace(new_catalogue, version=DEFAULT_CATALOGUE.version)
        )


def test_classification_uses_latest_creation_event_and_citizen_messages(
    spark, lake, tmp_path
):
    input_path = write_lines(
        tmp_path / "a.jsonl",
        created("e1", "t1", subject="sugiero una idea"),
        created("e2", "t1", subject="Queja", text=["reclamo"]),
        *[line("e3", "t1", "MESSAGE_ADDED", text="cobro urgente en la factura")] * 2,
        line("e4", "t1", "MESSAGE_ADDED", role="agent", text="queja queja queja"),
        line("e5", "unknown", "MESSAGE_ADDED", text="queja"),
        created("e6", "undated", ts="pendiente"),
    )
    metrics_df = classification.run_classification(spark, input_path, lake, "a")
    assert values(metrics_df) == [
        (january_date(1), "R", "alta", 1, pytest.approx(2 / 3), "a")
    ]
    predictions = classification.predictions_dataset(DEFAULT_RULES.version)
    actual = index_by_key(
        predictions.read(spark, lake.silver, "a"),
        "ticket_id",
        "predicted_type",
        "matched_keywords",
    )
    assert actual == {
        "t1": ("R", ["cobro", "factura", "queja", "urgente"]),
        "undated": ("P", []),
    }

    files_before = read_files_recursively(predictions.path(lake.silver, "a"))
    rules = replace(DEFAULT_RULES, version="v2", types={"Q": ["queja"]})
    assert values(
        classification.run_classification(spark, input_path, lake, "a", rules),
        "predicted_type",
    ) == ["Q"]
    assert read_files_recursively(predictions.path(lake.silver, "a")) == files_before


def test_landing_same_run_on_different_days_is_idempotent(spark, lake, tmp_path):
    input_path = write_lines(tmp_path / "a.jsonl", "one", "two")
    for day, source in (
        (january_date(1), None),
        (january_date(2), "web"),
        (None, None),
    ):
        assert values(
            landing.land(spark, input_path, lake.raw, "a", day, source),
            "day",
            "line_count",
        ) == [(january_date(1), 2)]
    assert sorted(
        values(read_lines(spark, landing.get_landing_glob(lake.raw, "a")), "line")
    ) == ["one", "two"]


def test_record_run_upsert_preserves_omitted_counts(store):
    for counts in (
        {"raw_rows": 9, "bronze_rows": 8, "silver_rows": 1},
        {"silver_rows": 7},
    ):
        with store.transaction() as txn:
            registry.record_run(txn, "a", "SUCCESS", **counts)
    assert values(
        store.read(registry.RUNS), "raw_rows", "bronze_rows", "silver_rows"
    ) == [(9, 8, 7)]
