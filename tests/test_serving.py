"""Tests for the serving load: number of input scans and handling of invalid or duplicate rows."""

from tests.build import at, index_by_key, change, table, ticket, values
from tests.reads import rows_read
from ticketlake.functions.times import month_label, to_utc_date
from ticketlake.plans import layout, serving
from ticketlake.sources.tables import table_path

MANY_CHANGES = [change(f"e{n}", "t1", "ASSIGNED", at(1)) for n in range(2_000)]
EDGE_CASE_CHANGES = [
    change("twice", "t1", "ASSIGNED", at(1)),
    change("twice", "t1", "CLOSED", at(2)),
    change("undated", "t1", "CLOSED", None),
    change("ownerless", None, "CLOSED", at(2)),
    change("stray", "t2", "CLOSED", at(2)),
]


def write_silver_tables(spark, lake, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(table_path(lake.silver, name))


def write(spark, lake, dataset, rows):
    dataset.write(
        table(spark, dataset.name, rows).withColumn(
            "month", month_label(to_utc_date("ts"))
        ),
        lake.silver,
        "a",
    )


def load(spark, lake):
    return serving.load_serving(
        spark, lake.silver, lake.gold, lake.serving, lake.quarantine, "a"
    )


def test_externally_written_history_is_counted_once(spark, lake):
    write_silver_tables(spark, lake, tickets=[ticket("t1")], status_events=MANY_CHANGES)
    with rows_read(spark) as read_counter:
        counts = load(spark, lake)
    assert counts["status_events"] == serving.LoadCounts(2_000, 0, 2_000)
    # Four scans: count the rows, detect hot ticket keys, load, and read back.
    assert read_counter.total // len(MANY_CHANGES) == 4


def test_load_quarantines_invalid_rows_deduplicates_and_counts_empty_tables(
    spark, lake, store
):
    write_silver_tables(
        spark,
        lake,
        tickets=[ticket("t1"), ticket("t2", pqrs_type=None)],
        status_events=EDGE_CASE_CHANGES,
        messages=[],
    )
    counts = load(spark, lake)
    assert counts["status_events"] == serving.LoadCounts(
        offered_rows=5, refused_rows=3, stored_rows=1
    )
    assert counts["messages"] == counts["predictions"] == serving.LoadCounts(0, 0, 0)
    assert values(store.read(layout.STATUS_EVENTS), "status_to") == ["ASSIGNED"]
    quarantined_df = serving.quarantine_dataset(layout.STATUS_EVENTS).read(
        spark, lake.quarantine, "a"
    )
    assert index_by_key(quarantined_df, "event_id", "refusal") == {
        "undated": "missing_ts",
        "ownerless": "unknown_ticket",
        "stray": "unknown_ticket",
    }


def test_history_written_by_same_run_is_not_recounted(spark, lake):
    write_silver_tables(spark, lake, tickets=[ticket("t1")])
    write(spark, lake, layout.SILVER_STATUS_EVENTS, MANY_CHANGES)
    with rows_read(spark) as read_counter:
        counts = load(spark, lake)
    assert (counts["tickets"].offered_rows, counts["status_events"].offered_rows) == (
        1,
        2_000,
    )
    assert read_counter.total // len(MANY_CHANGES) == 3


def test_input_count_of_overwritten_history_includes_invalid_and_duplicate_rows(
    spark, lake
):
    write_silver_tables(spark, lake, tickets=[ticket("t1")])
    write(spark, lake, layout.SILVER_MESSAGES, [])
    for rows in (MANY_CHANGES, EDGE_CASE_CHANGES):
        write(spark, lake, layout.SILVER_STATUS_EVENTS, rows)
    counts = load(spark, lake)
    assert counts["status_events"] == serving.LoadCounts(
        offered_rows=5, refused_rows=3, stored_rows=1
    )
    assert counts["messages"] == counts["predictions"] == serving.LoadCounts(0, 0, 0)
