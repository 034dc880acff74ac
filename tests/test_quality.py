"""Tests for quality gates, checksums and approximate aggregations with no exact SQL equivalent."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.build import (
    SAMPLE_TICKETS,
    at,
    index_by_key,
    change,
    records,
    table,
    ticket,
    values,
)
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from ticketlake.operators import constraints, geography, kpis, quality, service
from ticketlake.operators.quality import Check, run_checks
from ticketlake.plans import quality as gates
from ticketlake.queries import sql
from ticketlake.queries.quality import run_manifest
from ticketlake.queries.service import active_tickets_approx, resolution_time_quantiles
from ticketlake.sources.tables import read_table


def test_only_failed_critical_checks_abort_run(spark):
    df, row_count = spark.range(3), F.count("*")
    non_blocking_checks = [
        Check("at_most", row_count, threshold=3),
        Check("at_least", row_count, threshold=3, at_least=True),
        Check("warning", row_count, critical=False),
        Check("unknown", F.max(F.lit(None).cast("int"))),
    ]
    assert values(run_checks("rows", df, non_blocking_checks), "result") == [
        "PASS",
        "PASS",
        "WARN",
        "SKIPPED",
    ]
    gates.require_passed(run_checks("rows", df, non_blocking_checks))
    with pytest.raises(gates.QualityGateError, match="failed: too_many$"):
        gates.require_passed(
            run_checks("rows", df, [*non_blocking_checks, Check("too_many", row_count)])
        )


def test_rerun_overwrites_only_its_own_results(spark, lake):
    for run_id, size in (("a", 1), ("b", 2), ("a", 3)):
        results = run_checks("rows", spark.range(size), [Check("size", F.count("*"))])
        gates.record_checks(results, "sizes", lake.reports, run_id)
    assert index_by_key(
        spark.read.parquet(f"{lake.reports}/checks"), "run_id", "observed"
    ) == {"a": 3, "b": 2}


def test_gold_silver_reconciliation_fails_on_mismatch(spark, lake):
    tickets = table(spark, "tickets", SAMPLE_TICKETS)
    gold_dfs = (
        kpis.VOLUME_DAILY.from_tickets(tickets),
        kpis.SLA_DAILY.from_tickets(tickets),
    )
    _, match_result = gates.check_gold(tickets, *gold_dfs, lake.reports, "a")
    _, mismatch_result = gates.check_gold(
        tickets.filter("ticket_id <> 't2'"), *gold_dfs, lake.reports, "b"
    )
    assert values(match_result.union(mismatch_result), "observed", "result") == [
        (0, "PASS"),
        (2, "FAIL"),
    ]


def test_invalid_transitions_are_logged_as_warning(spark, lake):
    events = table(spark, "status_events", [change("e1", "t1", "ESCALATED", at(1))])
    _, result = gates.check_transitions(events, lake.reports, "a")
    assert values(result, "check_name", "observed", "result", "run_id") == [
        ("invalid_transitions", 1, "WARN", "a")
    ]


def test_duplicate_gazetteer_entry_violates_unique_key(spark):
    place = {
        "codigo_departamento": "05",
        "nombre_departamento": "Norte",
        "nombre_municipio": "Villa",
    }
    rows = [place | {"codigo_municipio": code} for code in ("05001", "050010")]
    violations = constraints.find_violations(
        {"dim_geo": geography.dimension(table(spark, "municipalities", rows))}
    )
    assert values(violations.drop("dataset")) == [
        ("2", "dane_city_code", "too_long"),
        ("2", "key", "repeated_key"),
    ]


def test_checksums_depend_only_on_content(spark):
    def make_prediction(**overrides):
        return {
            "ticket_id": "t1",
            "predicted_type": "P",
            "explanation": {"matched_keywords": ["a", None]},
        } | overrides

    other = make_prediction(ticket_id="t2")
    rows_by_run = {
        "original": [make_prediction(), other],
        "reordered": [other, make_prediction()],
        "changed": [make_prediction(score=0.5), other],
        "empty for null": [make_prediction(predicted_priority=""), other],
        "moved": [make_prediction(predicted_type=None, predicted_priority="P"), other],
        "moved inside": [
            make_prediction(explanation={"matched_keywords": [None, "a"]}),
            other,
        ],
        "dropped": [make_prediction()],
        "repeated twice": [make_prediction(), other, other, other],
    }
    df = table(
        spark,
        "predictions",
        [
            row | {"run_id": run_id}
            for run_id, rows in rows_by_run.items()
            for row in rows
        ],
    )
    checksums = index_by_key(
        quality.summarise_runs({"predictions": df.repartition(3)}), "run_id", "checksum"
    )
    assert checksums.pop("reordered") == checksums["original"]
    assert len(set(checksums.values())) == len(checksums)


def test_writes_json_manifest_per_run(spark, lake):
    tickets = table(spark, "tickets", [*SAMPLE_TICKETS, ticket("t6", run_id="run-b")])
    summary_df = gates.write_manifests(
        {"tickets": tickets}, {"tickets": "silver/tickets"}, lake.reports, {"seed": 42}
    )
    [manifest_path] = Path(lake.reports).glob("manifests/run_id=run-a/*.json")
    entry = {
        "dataset": "tickets",
        "path": "silver/tickets",
        "row_count": 5,
        "ticket_count": 5,
    }
    checksum = index_by_key(summary_df, "run_id", "checksum")["run-a"]
    assert json.loads(manifest_path.read_text()) == {
        "parameters": {"seed": 42},
        "datasets": [entry | {"checksum": checksum}],
    }


def test_manifest_counts_match_sql(spark, awkward_dir):
    statement = " UNION ALL ".join(
        f"""SELECT '{name}' AS dataset, run_id, count(*) AS row_count, count(DISTINCT ticket_id) AS ticket_count
            FROM {name} GROUP BY run_id"""
        for name in ("tickets", "messages", "status_events", "predictions")
    )
    assert_matches_sql(
        run_manifest(spark, awkward_dir).drop("checksum"), statement, awkward_dir
    )


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_quantile_rank_error_is_within_half_percent(spark, data_dir):
    statement = f"""
        SELECT department_name, pqrs_type, list_sort(list({sql.micros_between("created_at", "closed_at")} / 3.6e9)) AS hours
        FROM {sql.TICKETS} WHERE closed_at >= created_at GROUP BY 1, 2"""
    groups = run_sql(statement, data_dir).to_pylist()
    hours_by_group = {
        (group["department_name"], group["pqrs_type"]): group["hours"]
        for group in groups
    }
    for row in records(resolution_time_quantiles(spark, data_dir)):
        hours = hours_by_group.pop((row["department_name"], row["pqrs_type"]))
        assert row["closed_count"] == len(hours)
        for name, quantile in service.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(hours)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(hours)) + 1, len(hours))
            assert hours[min_rank - 1] <= row[name] <= hours[max_rank - 1]
    assert not hours_by_group


def test_active_ticket_estimates_are_within_five_percent(spark, data_dir):
    statement = f"""
        SELECT grain, date_trunc(grain, {sql.day("ts")})::DATE, count(*), count(DISTINCT ticket_id)
        FROM (SELECT ticket_id, ts FROM status_events UNION ALL SELECT ticket_id, ts FROM messages),
             (VALUES ('day'), ('week'), ('month')) AS grains (grain)
        WHERE ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    exact_rows = [
        tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()
    ]
    for approx_row, (*key, exact_count) in zip(
        sorted(values(active_tickets_approx(spark, data_dir))), exact_rows, strict=True
    ):
        assert approx_row == (*key, pytest.approx(exact_count, rel=0.05, abs=3))


def test_duplicate_events_do_not_change_active_ticket_estimates(spark, sample_dir):
    events, messages = (
        read_table(spark, sample_dir, name) for name in ("status_events", "messages")
    )
    baseline_df, duplicated_df = (
        service.active_tickets(df, messages)
        for df in (events, events.union(events).repartition(3))
    )
    assert_same_rows(
        duplicated_df.drop("activity_count"), baseline_df.drop("activity_count")
    )
