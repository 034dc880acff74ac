"""Tests that streaming results match the batch jobs regardless of micro-batch boundaries and input order."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.build import (
    at,
    index_by_key,
    change,
    created,
    event_log,
    build_status_history,
    january_date,
    moved,
    table,
    values,
    write_lines,
)
from tests.compare import assert_same_rows
from tests.reads import rows_read
from tests.settings import changed_settings
from ticketlake.domain import DEFAULT_CATALOGUE, State
from ticketlake.operators import bronze, kpis, merge, silver, skew, sla
from ticketlake.plans.layout import KPI_TABLES
from ticketlake.sources.store import Snapshot
from ticketlake.sources.tables import INPUT_SCHEMAS, read_table
from ticketlake.streaming import flow, runner, sla_clock, tickets
from ticketlake.streaming.bronze import EVENTS, REJECTED_LINES, ingest
from ticketlake.streaming.kpis import keep_kpis
from ticketlake.streaming.state import deduplicate_stream, track_record_changes


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that appends rows to the source directory, restarts the stream and awaits termination."""

    def run(table_name, df, start_query):
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = runner.read_parquet_stream(
            spark, str(tmp_path / "inbox"), INPUT_SCHEMAS[table_name]
        )
        query = start_query(stream, store, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        return query

    return run


@pytest.fixture
def replay(spark, awkward_dir, deliver):
    """Return a function that streams a table in three out-of-order batches, restarting the query for each."""

    def run(table_name, start_query):
        df = read_table(spark, awkward_dir, table_name)
        for bucket in range(3):
            deliver(
                table_name,
                df.filter(F.pmod(F.hash(*df.columns), F.lit(3)) == bucket),
                start_query,
            )
        return df

    return run


def keep_bronze(lines, store, checkpoint_dir):
    return runner.start(lines, store, ingest, checkpoint_dir)


def keep_tickets(lines, *where):
    return tickets.keep_tickets(bronze.events(lines), *where)


def make_kpi_writer(*tables):
    return lambda lines, *where: keep_kpis(
        silver.ticket_versions(bronze.events(lines)), *where, tables=tables
    )


def stored(store, kpi):
    return store.read(KPI_TABLES[kpi]).drop("run_id", "calculated_at")


def feed(store, process_batch, *batches):
    for batch_id, batch_df in enumerate(batches):
        runner.apply_once(store, process_batch, "test", batch_df, batch_id)


def test_bronze_ingests_each_line_exactly_once(store, replay):
    validated_df = bronze.validate_lines(replay("event_log", keep_bronze))
    columns = (*bronze.ENVELOPE_COLUMNS, "data")
    assert_same_rows(
        store.read(EVENTS).select(*columns),
        bronze.accepted(validated_df).select(*columns),
    )
    assert_same_rows(
        store.read(REJECTED_LINES).drop("run_id"), bronze.rejected(validated_df)
    )


def test_tickets_match_batch_in_table_and_state_store(spark, store, replay, tmp_path):
    expected = silver.tickets(bronze.events(replay("event_log", keep_tickets)))
    assert_same_rows(tickets.read_current_tickets(store.snapshot()), expected)
    assert_same_rows(
        tickets.read_tickets_from_state(spark, str(tmp_path / "checkpoint")), expected
    )


def test_kpis_match_batch(store, replay):
    tables = (kpis.VOLUME_DAILY, kpis.SLA_DAILY, kpis.VOLUME_NATIONAL_DAILY)
    expected = silver.tickets(
        bronze.events(replay("event_log", make_kpi_writer(*tables)))
    )
    for kpi in tables:
        assert_same_rows(stored(store, kpi), kpi.from_tickets(expected))


def test_backlog_matches_batch_after_updates(
    spark, store, awkward_dir, deliver, replay
):
    kpi = kpis.BACKLOG_DAILY
    existing = read_table(spark, awkward_dir, "tickets")
    deliver("ticket_updates", existing, partial(keep_kpis, tables=[kpi]))
    assert_same_rows(stored(store, kpi), kpi.from_tickets(existing))
    updates = replay("ticket_updates", partial(keep_kpis, tables=[kpi]))
    assert_same_rows(
        stored(store, kpi),
        kpi.from_tickets(merge.apply_ticket_updates(existing, updates)),
    )
    with pytest.raises(ValueError, match="new store"):
        deliver("ticket_updates", existing, keep_kpis)


@pytest.mark.parametrize(
    "most_broadcast", [skew.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_sla_clocks_match_batch(store, replay, monkeypatch, most_broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    events = replay("status_events", partial(sla_clock.keep_clocks, until=at(46)))
    columns = ("ticket_id", "running_seconds")
    clocks = sla_clock.read_current_clocks(store.snapshot(), at(46))
    assert_same_rows(
        clocks.select(*columns), sla.compute_sla_clocks(events, at(46)).select(*columns)
    )


def test_earlier_duplicate_can_retract_only_event_of_ticket(spark, store, deliver):
    later_duplicate = change("e1", "t1", "RADICATED", at(1), arrival=9)
    earlier_duplicate = change("e1", "t2", "RADICATED", at(2), arrival=1)
    for row in (later_duplicate, earlier_duplicate, earlier_duplicate):
        deliver(
            "status_events", table(spark, "status_events", [row]), sla_clock.keep_clocks
        )
    assert values(sla_clock.read_current_clocks(store.snapshot(), at(2, 1))) == [
        ("t2", 1, 3600.0, "RADICATED", at(2))
    ]


def test_catalogue_change_recomputes_sla_clocks_to_match_batch(spark, store, deliver):
    amended_catalogue = DEFAULT_CATALOGUE.amended(
        "v2", State("RESPONDED", False, "PAUSE", ("CLOSED",))
    )
    transitions = ("RADICATED", 0), ("RESPONDED", 10), ("CLOSED", 60)
    events = table(
        spark,
        "status_events",
        build_status_history("t1", *transitions)
        + build_status_history("t2", *transitions[:2]),
    )
    for ticket_id, catalogue, hours in (
        ("t1", DEFAULT_CATALOGUE, [60]),
        ("t2", amended_catalogue, [10, 10]),
    ):
        batch_df = events.filter(F.col("ticket_id") == ticket_id)
        deliver(
            "status_events",
            batch_df,
            partial(sla_clock.keep_clocks, catalogue=catalogue),
        )
        assert values(
            sla_clock.read_current_clocks(store.snapshot(), at(9)), "running_seconds"
        ) == [3600 * h for h in hours]
    assert values(
        sla.compute_sla_clocks(events, at(9), amended_catalogue), "running_seconds"
    ) == [36_000, 36_000]


def test_batch_scans_partitions_only_back_to_previous_event_per_ticket(
    spark, store, deliver, monkeypatch
):
    old_events = [
        change(f"e{n}", "busy", "ON_HOLD" if n % 2 else "ASSIGNED", at(n), arrival=n)
        for n in range(1, 100)
    ]
    # The second record is a duplicate, so it registers a day on which the ticket has no event.
    old_events += [
        change("q", "quiet", "RADICATED", at(day), arrival=100 + day)
        for day in (70, 95)
    ]
    new_events = [
        change("a", "busy", "CLOSED", at(96, 5), arrival=300),
        change("b", "quiet", "CLOSED", at(97), arrival=301),
    ]
    deliver(
        "status_events",
        table(spark, "status_events", old_events),
        sla_clock.keep_clocks,
    )

    scanned_months = set()
    original_scan = Snapshot._scan

    def recording_scan(self, target, folders):
        scanned_months.update(
            folder.partition("/month=")[2]
            for folder in folders
            if folder in existing_folders.get(target.name, ())
        )
        return original_scan(self, target, folders)

    existing_folders = store.snapshot().folders
    monkeypatch.setattr(Snapshot, "_scan", recording_scan)
    deliver(
        "status_events",
        table(spark, "status_events", new_events),
        sla_clock.keep_clocks,
    )
    assert scanned_months == {f"{at(day):%Y-%m}" for day in (70, 95)}

    sla_clock.compact(store)
    columns = ("ticket_id", "running_seconds")
    expected = index_by_key(
        sla.compute_sla_clocks(
            table(spark, "status_events", old_events + new_events), at(110)
        ),
        *columns,
    )
    assert (
        index_by_key(sla_clock.read_current_clocks(store.snapshot(), at(110)), *columns)
        == expected
    )


@pytest.fixture
def tables_read(monkeypatch):
    table_names, original_read = [], Snapshot.read
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda self, target: table_names.append(target.name)
        or original_read(self, target),
    )
    return table_names


def test_ticket_update_is_applied_once_when_batch_is_replayed(
    spark, store, deliver, tmp_path, tables_read
):
    events = [
        created(
            f"e{day}", "t1", f"{january_date(day)}T00:00:00Z", source_channel=f"c{day}"
        )
        for day in (1, 2, 3, 4)
    ]
    lines = event_log(spark, *events)
    start_query = make_kpi_writer(kpis.VOLUME_DAILY)
    deliver("event_log", lines.filter("line_no = 1"), start_query)
    deliver("event_log", lines.filter("line_no = 3"), start_query)
    # Simulate a crash between the store commit and Spark's checkpoint commit.
    for name in ("1", ".1.crc"):
        Path(tmp_path, "checkpoint", "commits", name).unlink()
    deliver("event_log", lines.filter("line_no = 2"), start_query)
    assert set(tables_read) == {"kpi_volume_daily_totals"}
    assert values(stored(store, kpis.VOLUME_DAILY)) == [(january_date(3), "c3", "P", 1)]
    deliver("event_log", lines, start_query)
    assert values(stored(store, kpis.VOLUME_DAILY)) == [(january_date(4), "c4", "P", 1)]


def test_late_batch_updates_only_its_own_tickets(
    spark, store, deliver, tmp_path, tables_read
):
    late_event = moved("e", "t7", "ON_HOLD", "1999-01-01T00:00:00Z")
    lines = event_log(
        spark, *(created(f"e{n}", f"t{n}") for n in range(50)), *[late_event] * 500
    )
    deliver("event_log", lines.filter("line_no <= 50"), keep_tickets)
    [state] = deliver(
        "event_log", lines.filter("line_no > 50"), keep_tickets
    ).lastProgress["stateOperators"]
    assert (state["numRowsTotal"], state["numRowsUpdated"], tables_read) == (50, 1, [])
    assert "rocksdbPutCount" in state["customMetrics"]
    assert store.read(tickets.FACTS.table).count() == 51
    for batch_id, status in ((0, "RECEIVED"), (1, "ON_HOLD")):
        state_df = tickets.read_tickets_from_state(
            spark, str(tmp_path / "checkpoint"), batch_id
        )
        assert index_by_key(state_df, "ticket_id", "current_status")["t7"] == status


def test_replayed_batch_is_skipped(spark, store):
    for _ in range(2):
        feed(store, ingest, event_log(spark, created("e1", "t1")))
    assert store.read(EVENTS).count() == 1


def test_line_numbers_increase_across_batches_and_failed_batch_is_retried(
    spark, tmp_path, monkeypatch
):
    run = partial(
        flow.run_streams,
        spark,
        str(tmp_path / "inbox"),
        str(tmp_path),
        tables=[kpis.VOLUME_DAILY],
    )
    stores = flow.create_stores(spark, str(tmp_path))

    def ingest_then_fail(txn, lines):
        ingest(txn, lines)
        raise OSError("the cluster went away")

    write_lines(
        tmp_path / "inbox" / "z.jsonl",
        created("e1", "t1"),
        moved("e2", "t1", "RADICATED"),
    )
    run()
    write_lines(
        tmp_path / "inbox" / "a.jsonl",
        moved("e3", "t1", "CLASSIFIED"),
        created("e4", "t2"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(flow, "ingest", ingest_then_fail)
        run()
    assert stores.bronze.read(EVENTS).count() == 2
    run()
    assert values(stores.bronze.read(EVENTS).orderBy("line_no"), "event_id") == [
        "e1",
        "e2",
        "e3",
        "e4",
    ]
    current_df = tickets.read_current_tickets(stores.tickets.snapshot())
    assert index_by_key(current_df, "ticket_id", "current_status") == {
        "t1": "CLASSIFIED",
        "t2": "RECEIVED",
    }
    assert values(stored(stores.kpis, kpis.VOLUME_DAILY)) == [
        (january_date(1), "email", "P", 2)
    ]


def test_chained_streams_with_interval_trigger_propagate_data_and_stop_together(
    spark, tmp_path
):
    write_lines(tmp_path / "inbox" / "a.jsonl", created("e1", "t1"))
    root = str(tmp_path)
    kpi = kpis.VOLUME_DAILY
    deadline = time.monotonic() + 120
    stores = flow.create_stores(spark, root)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            flow.run_streams, spark, f"{root}/inbox", root, "1 second", [kpi]
        )
        while not (
            future.done() or time.monotonic() > deadline or stores.kpis.version()
        ):
            time.sleep(0.5)
        for query in spark.streams.active[:1]:
            query.stop()
        assert (future.result(), spark.streams.active) == (1, [])
    assert values(stored(stores.kpis, kpi)) == [(january_date(1), "email", "P", 1)]


def test_change_log_is_compacted_at_max_batches(spark, store):
    change_log = replace(tickets.FACTS, max_batches=2)
    versions = [("t2", "old"), ("t2", "kept"), ("t1", "late"), ("t1", "kept")]
    lines = event_log(
        spark,
        *(created("e", ticket_id, external_id=name) for ticket_id, name in versions),
    )
    feed(
        store,
        change_log.add,
        *(
            silver.ticket_facts(bronze.events(lines.filter(f"line_no = {n}")))
            for n in (4, 1, 2, 3)
        ),
    )
    assert len(store.snapshot().folders[change_log.table.name]) == 2
    assert index_by_key(
        change_log.current(store.snapshot()), "ticket_id", "creation.external_id"
    ) == {"t1": "kept", "t2": "kept"}


def test_change_tracking_uses_native_aggregate_with_one_state_update_per_key(
    spark, deliver
):
    output_batches = []

    def start_query(records, store, checkpoint_dir):
        changes_df = track_record_changes(
            records.select("ticket_id", "arrival", "region"), "ticket_id"
        )
        regions_df = changes_df.selectExpr(
            "before.region AS before", "after.region AS after"
        )
        return runner.start(
            regions_df,
            store,
            lambda _, batch_df: output_batches.append(set(values(batch_df))),
            checkpoint_dir,
        )

    first = [
        ("late", 9, "a"),
        ("same", None, "b"),
        (None, 1, "c"),
        *(("busy", n, f"d{n}") for n in range(500)),
    ]
    second = [
        ("late", 8, "e"),
        ("same", 1, "b"),
        (None, 2, "f"),
        ("busy", 600, "g"),
        ("busy", 700, "h"),
    ]
    for batch in (first, second, first + second):
        rows = [
            dict(zip(("ticket_id", "arrival", "region"), row, strict=True))
            for row in batch
        ]
        query = deliver(
            "ticket_updates",
            table(spark, "ticket_updates", rows).coalesce(1),
            start_query,
        )
    assert output_batches == [
        {(None, "a"), (None, "b"), (None, "c"), (None, "d499")},
        {("c", "f"), ("d499", "h")},
        set(),
    ]
    [state] = query.lastProgress["stateOperators"]
    assert (state["operatorName"], state["numRowsTotal"], state["numRowsUpdated"]) == (
        "stateStoreSave",
        4,
        4,
    )


def test_sla_compliance_reflects_updates_without_python_state_operator(
    spark, store, awkward_dir, deliver
):
    existing, updates = (
        read_table(spark, awkward_dir, name) for name in ("tickets", "ticket_updates")
    )
    kpi = kpis.SLA_DAILY
    for df in (existing, updates):
        query = deliver("ticket_updates", df, partial(keep_kpis, tables=[kpi]))
    assert_same_rows(
        stored(store, kpi),
        kpi.from_tickets(merge.apply_ticket_updates(existing, updates)),
    )
    assert [
        state["operatorName"] for state in query.lastProgress["stateOperators"]
    ] == ["stateStoreSave"]


def test_state_store_memory_is_bounded_with_many_tickets(spark, deliver):
    long_ticket_id = F.repeat(F.md5(F.col("id").cast("string")), 50).alias("ticket_id")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        query = deliver(
            "ticket_updates",
            spark.range(25_000).select(long_ticket_id),
            partial(keep_kpis, tables=[kpis.SLA_DAILY]),
        )
    [state] = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 25_000 and state["memoryUsedBytes"] < 30 << 20


def test_earlier_duplicate_permanently_supersedes_event_without_rewriting_files(
    spark, store, deliver
):
    first = [
        change(f"e{n}", "t1", "ASSIGNED", at(1, n), arrival=10 + n) for n in (1, 2)
    ]
    second = [change("e2", "t1", "ON_HOLD", at(1, 4), arrival=1)]
    third = [change("e3", "t1", "CLOSED", at(1, 6), arrival=20)]
    folders = []
    for batch in (first, second, third):
        deliver(
            "status_events", table(spark, "status_events", batch), sla_clock.keep_clocks
        )
        folders.append(set(store.snapshot().folders[sla_clock.EVENTS.name]))
    assert folders[0] < folders[1] < folders[2]
    assert values(sla_clock.read_current_clocks(store.snapshot(), at(2))) == [
        ("t1", 3, 3 * 3600.0, "CLOSED", at(1, 6))
    ]


def test_lookup_days_are_emitted_only_for_previously_seen_tickets(spark, deliver):
    output_batches = []

    def start_query(events, store, checkpoint_dir):
        dated_df = events.select(
            "event_id", "arrival", "ticket_id", F.to_date("ts").alias("day")
        )
        seen_tickets_df = deduplicate_stream(dated_df, "event_id", "ticket_id").filter(
            "days IS NOT NULL"
        )
        counts_df = seen_tickets_df.select("ticket_id", F.size("days").alias("days"))
        return runner.start(
            counts_df,
            store,
            lambda _, batch_df: output_batches.append(values(batch_df)),
            checkpoint_dir,
        )

    for day, ticket_ids in ((1, ["old", "gone"]), (2, ["old", "new"])):
        rows = [
            change(f"{ticket_id}{day}", ticket_id, "ASSIGNED", at(day), arrival=day)
            for ticket_id in ticket_ids
        ]
        deliver("status_events", table(spark, "status_events", rows), start_query)
    assert output_batches == [[], [("old", 2)]]


def test_sla_clock_batch_needs_no_extra_scan_for_row_count(spark, store, deliver):
    for day, max_rows_read in ((1, 6_500), (2, 9_000)):
        rows = [
            change(f"e{day}-{n}", f"t{n % 10}", "ASSIGNED", at(day, n / 100))
            for n in range(1_000)
        ]
        with rows_read(spark) as read_counter:
            deliver(
                "status_events",
                table(spark, "status_events", rows).coalesce(1),
                sla_clock.keep_clocks,
            )
        assert 1_000 < read_counter.total < max_rows_read
    assert (
        values(sla_clock.read_current_clocks(store.snapshot()), "events") == [200] * 10
    )


@pytest.mark.parametrize(
    "most_broadcast", [skew.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_sla_clocks_handle_null_keys_duplicates_and_empty_batches(
    spark, store, deliver, monkeypatch, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    first = [
        change("undated", "t1", "CLOSED", None, arrival=10),
        change("ownerless", None, "ASSIGNED", at(1), arrival=11),
        change(None, "t1", "ASSIGNED", at(1), arrival=12),
        *[change("twice", "t2", "ASSIGNED", at(1), arrival=13)] * 2,
        change("twice", "t2", "CLOSED", at(3), arrival=14),
    ]
    # These belong to a new ticket and supersede only events that did not count toward any SLA clock.
    second = [
        change(event_id, "t3", "ASSIGNED", at(4, n), arrival=n)
        for n, event_id in enumerate(["undated", "ownerless"])
    ]
    third = [
        change("blank", "t2", None, at(4), arrival=20),
        change(None, "t1", "CLOSED", at(2), arrival=21),
    ]
    for batch in ([], first, second, [], third):
        deliver(
            "status_events", table(spark, "status_events", batch), sla_clock.keep_clocks
        )
    assert index_by_key(
        sla_clock.read_current_clocks(store.snapshot(), at(5)),
        "ticket_id",
        "events",
        "running_seconds",
    ) == {
        "t1": (1, 4 * 86_400.0),
        "t2": (2, 3 * 86_400.0),
        "t3": (2, 86_400.0),
    }
