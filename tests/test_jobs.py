"""Test batch job side effects: storage layout, reruns, failure recovery and the run registry."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.build import (
    SAMPLE_TICKETS,
    at,
    index_by_key,
    created,
    read_files_recursively,
    january_date,
    line,
    moved,
    records,
    table,
    ticket,
    values,
    write_lines,
)
from tests.compare import assert_same_rows
from ticketlake.operators import bronze, kpis, silver
from ticketlake.plans import dimensions, flow, gold, landing, layout, registry, serving
from ticketlake.plans.bronze import raw_to_bronze
from ticketlake.plans.quality import QualityGateError
from ticketlake.plans.silver import bronze_to_silver
from ticketlake.sources.datasets import IncompleteDatasetError
from ticketlake.sources.raw import read_lines
from ticketlake.sources.tables import create_local_df, read_table, table_path

SAMPLE_EVENTS = (
    created(
        "e1",
        "t1",
        external_id="first",
        sla_due_at="2026-01-05T00:00:00Z",
        closed_at="2026-01-03T00:00:00Z",
    ),
    created("e2", "t2"),
    created("e3", "no-channel", source_channel=None),
    moved("e4", "t1", "RADICATED"),
    moved("e4", "t1", "RADICATED"),
    moved("e5", "no-channel", "RADICATED"),
    line("e6", "t1", "MESSAGE_ADDED", text="hola"),
    "",
    "this line is broken on purpose",
)


@pytest.fixture
def delivery(tmp_path):
    return write_lines(tmp_path / "delivery.jsonl", *SAMPLE_EVENTS)


def load_to_silver(spark, lake, path, run_id):
    raw_to_bronze(spark, path, lake.bronze, lake.quarantine, run_id)
    bronze_to_silver(spark, lake.bronze, lake.silver, run_id)


def load(spark, lake, run_id):
    return serving.load_serving(
        spark, lake.silver, lake.gold, lake.serving, lake.quarantine, run_id
    )


def read_runs_by_id(store):
    return {run["run_id"]: run for run in records(store.read(registry.RUNS))}


def test_landing_is_replayable_and_reruns_do_not_modify_other_runs(
    spark, lake, delivery
):
    landing.land(spark, delivery, lake.raw, "b", january_date(5))
    other_run_files = read_files_recursively(
        f"{lake.raw}/source=mixed/day=2026-01-05/run_id=b"
    )
    for _ in range(2):
        landing.land(spark, delivery, lake.raw, "a", january_date(5))
    assert values(
        read_lines(spark, landing.get_landing_glob(lake.raw, "a")).orderBy("line_no"),
        "line",
    ) == list(SAMPLE_EVENTS)
    assert (
        other_run_files
        and other_run_files.items() <= read_files_recursively(lake.raw).items()
    )
    [folder] = json.loads(Path(lake.raw, "_manifests", "run_id=a.json").read_text())[
        "folders"
    ]
    assert (folder["line_count"], folder["byte_count"]) == (
        len(SAMPLE_EVENTS),
        sum(map(len, SAMPLE_EVENTS)),
    )
    assert folder["path"].endswith("source=mixed/day=2026-01-05/run_id=a")


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_silver_from_stored_bronze_matches_silver_from_raw_lines(
    spark, lake, awkward_dir, file_format
):
    counts = raw_to_bronze(
        spark, table_path(awkward_dir, "event_log"), lake.bronze, lake.quarantine, "a"
    )
    assert (
        layout.REJECTED_LINES.read(spark, lake.quarantine, "a").count()
        == counts["rejected"]
        > 0
    )
    bronze_to_silver(spark, lake.bronze, lake.silver, "a", file_format)
    events = bronze.events(read_table(spark, awkward_dir, "event_log"))
    builders = (
        silver.tickets,
        silver.messages,
        silver.status_events,
        silver.preclassification,
    )
    for dataset, build in zip(layout.SILVER, builders, strict=True):
        expected = (
            build(events)
            .withColumnRenamed("line_no", "arrival")
            .withColumn("run_id", F.lit("a"))
        )
        assert_same_rows(
            dataset.read(spark, lake.silver, "a").select(*expected.columns), expected
        )


def test_gold_is_partitioned_by_run_and_day_and_sorted_by_key(spark, lake, awkward_dir):
    kpi = kpis.VOLUME_GEO_DAILY
    gold.write_gold(read_table(spark, awkward_dir, "tickets"), lake.gold, "a", [kpi])
    paths = list(Path(lake.gold).glob(f"{kpi.name}/run_id=a/day=*/*.parquet"))
    assert len(paths) == len({path.parent for path in paths}) > 1
    for path in paths:
        keys = [
            tuple(row.values())
            for row in pq.ParquetFile(path).read(list(kpi.keys)).to_pylist()
        ]
        assert keys == sorted(keys)


def test_backfill_replaces_date_range_including_days_with_no_rows(spark, lake):
    kpi = kpis.BACKLOG_DAILY
    gold.write_gold(table(spark, "tickets", SAMPLE_TICKETS), lake.gold, "z", [kpi])
    first_run_files = read_files_recursively(lake.gold)
    corrected_df = table(
        spark,
        "tickets",
        [ticket("old", created_at=at(1)), ticket("new", created_at=at(3))],
    )
    for _ in range(2):
        assert gold.backfill(
            corrected_df, lake.gold, "a", january_date(2), january_date(5), [kpi]
        ) == {kpi.name: 1}
    current = index_by_key(
        gold.read_current(spark, lake.gold, kpi), "day", "backlog_count", "run_id"
    )
    assert current == {
        january_date(1): (3, "z"),
        january_date(3): (2, "a"),
        january_date(8): (1, "z"),
    }
    assert first_run_files.items() <= read_files_recursively(lake.gold).items()
    with pytest.raises(ValueError, match="range"):
        gold.backfill(corrected_df, lake.gold, "b", january_date(5), january_date(2))


def test_incremental_loads_upsert_quarantine_and_recover_from_failure(
    spark, lake, store, delivery, tmp_path
):
    load_to_silver(spark, lake, delivery, "a")
    counts = load(spark, lake, "a")
    assert counts["tickets"] == serving.LoadCounts(
        offered_rows=3, refused_rows=1, stored_rows=2
    )
    assert counts["status_events"] == serving.LoadCounts(
        offered_rows=3, refused_rows=1, stored_rows=1
    )
    assert counts["kpi_sla_daily"] == serving.LoadCounts(
        offered_rows=0, refused_rows=0, stored_rows=0
    )
    assert load(spark, lake, "a") == counts
    rejected_df = serving.quarantine_dataset(layout.STATUS_EVENTS).read(
        spark, lake.quarantine, "a"
    )
    assert values(rejected_df, "event_id", "refusal") == [("e5", "unknown_ticket")]

    second_batch = (
        created("e7", "t1", external_id="second", priority="alta"),
        moved("e8", "t2", "RADICATED"),
        SAMPLE_EVENTS[6],
    )
    load_to_silver(
        spark, lake, write_lines(tmp_path / "later.jsonl", *second_batch), "b"
    )
    Path(layout.GOLD[kpis.SLA_DAILY].path(lake.gold, "b")).mkdir(parents=True)
    with pytest.raises(IncompleteDatasetError):
        load(spark, lake, "b")
    assert index_by_key(store.read(layout.TICKETS), "ticket_id", "closed_at") == {
        "t1": at(3),
        "t2": None,
    }
    assert read_runs_by_id(store)["b"]["status"] == "FAILED"

    gold.silver_to_gold(spark, lake.silver, lake.gold, "b")
    counts = load(spark, lake, "b")
    assert [
        counts[name].stored_rows
        for name in ("messages", "status_events", "predictions")
    ] == [1, 2, 3]
    merged = index_by_key(
        store.read(layout.TICKETS),
        "ticket_id",
        "external_id",
        "priority",
        "closed_at",
        "run_id",
    )
    assert merged["t1"] == ("first", "alta", None, "a")
    assert (
        read_runs_by_id(store)["b"]["status"],
        read_runs_by_id(store)["b"]["date_min"],
    ) == ("SUCCESS", january_date(1))
    assert {view: spark.table(view).count() for view in serving.VIEWS} == dict.fromkeys(
        serving.VIEWS, 1
    ) | {"v_tickets_open": 2}


def test_failed_flow_resumes_after_last_completed_stage(
    spark, lake, store, delivery, monkeypatch
):
    def write_partial_gold_and_fail(*_):
        gold.write_gold(
            table(spark, "tickets", SAMPLE_TICKETS), lake.gold, "a", [kpis.VOLUME_DAILY]
        )
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(flow, "silver_to_gold", write_partial_gold_and_fail)
        flow.run_flow(spark, delivery, lake, "a", land_raw=False, load=False, seed=42)
    failed_run = read_runs_by_id(store)["a"]
    silver_files = read_files_recursively(lake.silver)
    assert (
        failed_run["status"],
        failed_run["bronze_rows"],
        failed_run["gold_rows"],
    ) == ("FAILED", 7, None)

    summary = flow.run_flow(spark, delivery, lake, "a", land_raw=False, load=False)
    resumed_run = read_runs_by_id(store)["a"]
    assert (resumed_run["status"], resumed_run["started_at"], resumed_run["seed"]) == (
        "SUCCESS",
        failed_run["started_at"],
        42,
    )
    assert read_files_recursively(lake.silver) == silver_files
    assert (
        sum(
            values(
                layout.GOLD[kpis.VOLUME_DAILY].read(spark, lake.gold, "a"),
                "tickets_count",
            )
        )
        == 3
    )
    assert json.loads(Path(flow.get_summary_path(lake, "a")).read_text()) == summary
    assert not Path(lake.raw).exists()
    assert store.read(layout.TICKETS).isEmpty()


def test_quality_gate_fails_flow_and_corrected_input_is_fully_reprocessed(
    spark, lake, store, delivery
):
    with pytest.raises(QualityGateError, match="duplicate_events"):
        flow.run_flow(spark, delivery, lake, "a", land_raw=False, load=False, gate=True)
    assert not Path(lake.gold).exists()
    write_lines(Path(delivery), *SAMPLE_EVENTS[:2])
    summary = flow.run_flow(
        spark, delivery, lake, "a", land_raw=False, load=False, gate=True
    )
    assert summary["stages"]["bronze"] == {"lines": 2, "events": 2, "rejected": 0}


def test_reregistering_run_upserts_and_preserves_started_at(spark, store):
    for finished_at in (at(20), at(21)):
        with store.transaction() as txn:
            registry.register_finished_runs(
                txn, table(spark, "tickets", SAMPLE_TICKETS), finished_at
            )
    columns = (
        "run_id",
        "started_at",
        "finished_at",
        "date_min",
        "date_max",
        "silver_rows",
    )
    assert values(store.read(registry.RUNS), *columns) == [
        ("run-a", at(20), at(21), january_date(1), january_date(8), 5)
    ]


def test_seeding_preserves_edits_and_baseline_reset_restores_sla_days(spark, store):
    with store.transaction() as txn:
        edited_rows = [("P", "Solicitud", 99), ("D", "Denuncia", 30)]
        txn.append(
            dimensions.DIM_PQRS_TYPE,
            create_local_df(spark, dimensions.DIM_PQRS_TYPE.schema, edited_rows),
        )
    for _ in range(2):
        dimensions.seed_dimensions(store)
    assert [store.read(dimension).count() for dimension in dimensions.SEED_ROWS] == [
        5,
        5,
        3,
        10,
        4,
    ]
    assert (
        index_by_key(store.read(dimensions.DIM_PQRS_TYPE), "pqrs_type", "sla_days")["P"]
        == 99
    )
    dimensions.reset_to_baseline(store)
    pqrs_types = index_by_key(
        store.read(dimensions.DIM_PQRS_TYPE), "pqrs_type", "pqrs_name", "sla_days"
    )
    assert (pqrs_types["P"], pqrs_types["D"]) == (("Solicitud", 15), ("Denuncia", 30))
    assert store.read(dimensions.DIM_CHANNEL).count() == 5
