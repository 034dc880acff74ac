"""Tests for keyed tables: upserts, atomic commits, schema evolution and the equivalent JDBC merges."""

import uuid
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.build import at, index_by_key, read_files_recursively, table, values
from tests.compare import assert_same_rows
from ticketlake.operators import merge
from ticketlake.plans import layout
from ticketlake.sources.jdbc import Database
from ticketlake.sources.store import Table
from ticketlake.sources.tables import conform_to_schema, create_local_df, read_table

CASES = Table(
    "cases",
    "id string, opened timestamp, state string",
    ("id",),
    fixed=("opened",),
    time_column="opened",
)
NOTES = Table("notes", CASES.schema, ("id",), append_only=True)


def cases(spark, *rows):
    return create_local_df(spark, CASES.schema, rows)


def load(store, target, rows):
    with store.transaction() as txn:
        txn.merge(target, rows)


versions = st.lists(
    st.tuples(*map(st.sampled_from, ["abcd", [None, 1, 2], [None, "x", "y"]]))
)


@given(versions, versions)
def test_batch_upsert_matches_row_by_row_upsert(spark, first_batch, second_batch):
    expected = {}
    for key, fixed, state in first_batch + second_batch:
        expected[key] = (expected.get(key, (fixed,))[0], state)

    def collapse_batch(rows):
        numbered_rows = [(arrival, *row) for arrival, row in enumerate(rows)]
        updates = create_local_df(
            spark, "arrival bigint, id string, fixed int, state string", numbered_rows
        )
        return merge.collapse_upserts(updates, ["id"], ["fixed"])

    merged_df = merge.upsert(
        collapse_batch(first_batch), collapse_batch(second_batch), ["id"], ["fixed"]
    )
    assert index_by_key(merged_df, "id", "fixed", "state") == expected
    assert (
        index_by_key(
            merge.upsert(merged_df, collapse_batch(second_batch), ["id"], ["fixed"]),
            "id",
            "fixed",
            "state",
        )
        == expected
    )


def test_merge_rewrites_only_month_partitions_with_matching_keys(spark, store):
    load(
        store,
        CASES,
        cases(spark, ("a", at(1), "open"), ("b", at(40), "open"), ("c", None, "open")),
    )
    unaffected_folders = [
        folder
        for folder in store.snapshot().folders["cases"]
        if "2026-02" not in folder
    ]
    load(store, CASES, cases(spark, ("b", at(1), None), ("d", at(2), "new")))
    assert index_by_key(store.read(CASES), "id", "opened", "state") == {
        "a": (at(1), "open"),
        "b": (at(40), None),
        "c": (None, "open"),
        "d": (at(2), "new"),
    }
    assert store.snapshot().folders["cases"][:2] == unaffected_folders


def test_updating_one_prediction_rewrites_one_bounded_file(spark, sample_dir, store):
    target = replace(layout.PREDICTIONS, file_rows=200)
    load(
        store,
        target,
        read_table(spark, sample_dir, "predictions").dropna(subset=list(target.key)),
    )
    before_df = store.read(target)
    [row] = before_df.limit(1).toArrow().to_pylist()
    for score in (-1.0, -2.0):
        load(
            store,
            target,
            create_local_df(spark, target.schema, [row | {"score": score}]),
        )
    after_df = store.read(target)
    rewritten_files = set(after_df.inputFiles()) - set(before_df.inputFiles())
    assert spark.read.parquet(*rewritten_files).count() <= 200 < before_df.count() / 10
    assert (after_df.count(), values(after_df.exceptAll(before_df), "score")) == (
        before_df.count(),
        [-2.0],
    )


def test_replace_where_deletes_matching_rows_missing_from_source(spark, store):
    load(
        store,
        CASES,
        cases(
            spark,
            ("kept", at(1), "old"),
            ("gone", at(5), "old"),
            ("undated", None, "old"),
        ),
    )
    with store.transaction() as txn:
        txn.replace_where(
            CASES, F.col("opened") > at(2), cases(spark, ("added", at(6), "new"))
        )
    assert index_by_key(store.read(CASES), "id", "state") == {
        "kept": "old",
        "undated": "old",
        "added": "new",
    }


def test_append_only_table_keeps_first_record_and_existing_files(spark, store):
    load(store, NOTES, cases(spark, ("a", at(1), "first")))
    stored_files = read_files_recursively(store.root)
    for _ in range(2):
        load(store, NOTES, cases(spark, ("a", at(2), "second"), ("b", at(2), "new")))
    assert index_by_key(store.read(NOTES), "id", "state") == {"a": "first", "b": "new"}
    assert stored_files.items() <= read_files_recursively(store.root).items()


def test_failed_transaction_leaves_all_tables_unchanged(spark, store):
    load(store, CASES, cases(spark, ("a", at(1), "open")))
    with pytest.raises(OSError, match="lost"), store.transaction() as txn:
        txn.merge(CASES, cases(spark, ("a", at(1), "closed")))
        txn.merge(NOTES, cases(spark, ("n", at(1), "note")))
        assert values(txn.read(CASES), "state") == ["closed"]
        raise OSError("connection lost")
    assert values(store.read(CASES), "state") == ["open"]
    assert store.read(NOTES).isEmpty()
    assert len(store.unused_folders()) == 2


def test_snapshot_is_isolated_and_conflicting_commit_fails(spark, store):
    load(store, CASES, cases(spark, ("a", at(1), "open")))
    snapshot = store.snapshot()
    with pytest.raises(FileExistsError), store.transaction():
        load(store, CASES, cases(spark, ("a", at(1), "closed")))
    assert values(snapshot.read(CASES), "state") == ["open"]
    assert values(store.read(CASES), "state") == ["closed"]


def test_new_columns_are_null_in_existing_rows(spark, store):
    evolved_table = replace(CASES, schema=f"{CASES.schema}, city string")
    load(store, CASES, cases(spark, ("a", at(1), "open")))
    load(
        store,
        evolved_table,
        create_local_df(spark, evolved_table.schema, [("b", at(1), "open", "Villa")]),
    )
    assert index_by_key(store.read(evolved_table), "id", "city") == {
        "a": None,
        "b": "Villa",
    }


@pytest.fixture
def database(spark):
    """Return an in-memory database using Spark's bundled Derby, which runs in-process and opens no port."""
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=2
    )


def test_database_load_matches_store_merge_semantics(spark, database):
    for df in (
        cases(spark, ("a", at(1), "open")),
        cases(spark, ("a", at(9), None), ("b", at(2), "new")),
    ):
        database.load({CASES: df, NOTES: df})
    assert index_by_key(database.read("cases"), "id", "opened", "state") == {
        "a": (at(1), None),
        "b": (at(2), "new"),
    }
    partitioned_df = database.read("notes", ["\"id\" < 'b'", "\"id\" >= 'b'"])
    assert index_by_key(partitioned_df, "id", "state") == {"a": "open", "b": "new"}


def test_failed_database_load_rolls_back_and_drops_staging_tables(spark, database):
    database.load({CASES: cases(spark, ("a", at(1), "open"))})
    duplicate_key_df = cases(spark, ("n", at(1), "one"), ("n", at(1), "two"))
    with pytest.raises(Py4JJavaError):
        database.load(
            {CASES: cases(spark, ("a", at(1), "closed")), NOTES: duplicate_key_df}
        )
    assert values(database.read("cases"), "state") == ["open"]
    assert sorted(
        values(database.read("sys.systables").filter("TABLETYPE = 'T'"), "TABLENAME")
    ) == ["CASES", "NOTES"]


def test_database_load_adds_missing_columns(spark, database):
    evolved_table = replace(CASES, schema=f"{CASES.schema}, city string")
    database.load({CASES: cases(spark, ("a", at(1), "open"))})
    database.load(
        {
            evolved_table: create_local_df(
                spark, evolved_table.schema, [("b", at(1), "open", "Villa")]
            )
        }
    )
    assert index_by_key(database.read("cases"), "id", "city") == {
        "a": None,
        "b": "Villa",
    }


def test_database_round_trips_tickets_and_serializes_explanations_as_json(
    spark, database, awkward_dir
):
    tickets = conform_to_schema(
        read_table(spark, awkward_dir, "tickets"), layout.TICKETS.schema
    )
    prediction = {
        "ticket_id": "t1",
        "run_id": "a",
        "model_version": "v1",
        "explanation": {"matched_keywords": ["cobro"]},
    }
    database.load(
        {
            layout.TICKETS: tickets,
            layout.PREDICTIONS: table(spark, "predictions", [prediction]),
        }
    )
    assert_same_rows(database.read("tickets"), tickets)
    explanation = (
        '{"topic":null,"matched_keywords":["cobro"],"subject":null,"text_len":null}'
    )
    assert values(database.read("predictions"), "explanation") == [explanation]
