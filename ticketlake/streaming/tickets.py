"""Maintain current tickets from a stream of Bronze events.

The aggregation that builds Silver tickets also runs on a stream. Spark keeps each ticket's latest creation and
status in its state store and emits the tickets that a batch touches, so a batch reads no stored table. Partial
aggregation reduces a hot ticket, even one with a third of all events, to one row per task before the state update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticketlake.operators import silver
from ticketlake.sources.store import Snapshot, Store, Table
from ticketlake.streaming import runner
from ticketlake.streaming.changelog import ChangeLog

# A status is retained even if the ticket's creation event has not arrived yet.
FACTS = ChangeLog(
    Table(
        "ticket_facts",
        """ticket_id string,
        creation struct<
            position: bigint, external_id: string, source_channel: string, pqrs_type: string,
            priority: string, region: string, city_name: string, dane_city_code: string,
            created_at: timestamp, radicated_at: timestamp, sla_due_at: timestamp, closed_at: timestamp>,
        status struct<position: bigint, status_to: string>""",
        key=("ticket_id",),
    ),
    fold=silver.combine_facts,
    max_batches=None,
)


def keep_tickets(
    events: DataFrame, store: Store, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends the latest state of the tickets in each batch of ``events`` to the store."""
    return runner.start(
        silver.ticket_facts(events),
        store,
        FACTS.add,
        checkpoint_dir,
        interval,
        reads_once=True,
    )


def read_current_tickets(snapshot: Snapshot, ids: DataFrame | None = None) -> DataFrame:
    """Read the tickets stored by ``keep_tickets``. They match the Silver tickets built from the same events."""
    return silver.tickets_from_facts(FACTS.current(snapshot, ids))


def read_tickets_from_state(
    spark: SparkSession, checkpoint_dir: str, batch_id: int | None = None
) -> DataFrame:
    """Read tickets from the state store without a shuffle, as of a recent ``batch_id`` (default: the latest)."""
    state_df = spark.read.load(checkpoint_dir, "statestore", batchId=batch_id).select(
        "key.*", "value.*"
    )
    return silver.tickets_from_facts(
        state_df.toDF("ticket_id", "creation", "status", "status_position")
    )
