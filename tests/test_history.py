"""Test that splitting long status histories reduces skew without changing results."""

from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.build import at, index_by_key, values
from ticketlake.operators.history import History, with_prior_total
from ticketlake.operators.skew import MAX_PROBES
from ticketlake.sources.tables import read_table


@pytest.fixture(scope="module")
def arrivals_by_ticket():
    """Return each ticket's arrival numbers in event-time order, computed in plain Python.

    Events are deduplicated by earliest arrival, then those without a timestamp are dropped.
    """
    latest_first = sorted(
        awkward.tables()["status_events"], key=lambda row: -row["arrival"]
    )
    deduplicated = {row["event_id"]: row for row in latest_first}.values()
    sorted_events = sorted(
        (row["ticket_id"], row["ts"], row["arrival"])
        for row in deduplicated
        if row["ts"]
    )
    return [
        [row[2] for row in rows]
        for _, rows in groupby(sorted_events, key=lambda row: row[0])
    ]


@pytest.mark.parametrize("cuts", [1, 40, MAX_PROBES])
def test_next_event_and_running_total_are_independent_of_split_points(
    spark, awkward_dir, arrivals_by_ticket, cuts
):
    expected = {
        arrival: (next_arrival, total)
        for arrivals in arrivals_by_ticket
        for arrival, next_arrival, total in zip(
            arrivals, [*arrivals[1:], None], accumulate(arrivals, initial=0)
        )
    }
    history = History.by_time(
        read_table(spark, awkward_dir, "status_events"), cuts=cuts
    )
    result_df = with_prior_total(
        history.rows, "total", F.col("event.arrival")
    ).withColumn("later", F.col("next.arrival"))
    assert index_by_key(result_df, "event.arrival", "later", "total") == expected


def test_ticket_join_does_not_drop_or_duplicate_events(spark, awkward_dir):
    history = History.by_time(read_table(spark, awkward_dir, "status_events"), cuts=40)
    tickets = read_table(spark, awkward_dir, "tickets").select("ticket_id")
    expected_df = history.rows.join(tickets, "ticket_id")
    assert sorted(values(history.of_tickets(tickets), "event.arrival")) == sorted(
        values(expected_df, "event.arrival")
    )


def test_hot_key_with_identical_timestamps_is_split_into_small_chunks(spark):
    num_events, row_id = 60_000, F.col("id")
    events = spark.range(num_events).select(
        row_id.alias("arrival"),
        row_id.cast("string").alias("event_id"),
        F.when(row_id % 3 == 0, "busy")
        .otherwise((row_id % 5_000).cast("string"))
        .alias("ticket_id"),
        F.lit(at(1)).alias("ts"),
        F.lit("ON_HOLD").alias("status_to"),
    )
    chunk_sizes = values(
        History.by_time(events).rows.groupBy("ticket_id", "piece").count(), "count"
    )
    assert sum(chunk_sizes) == num_events
    assert max(chunk_sizes) < num_events / 16
