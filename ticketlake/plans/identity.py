"""Assign canonical ids to a run's Bronze events and quarantine those that cannot be linked to a ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import identity
from ticketlake.plans.layout import BRONZE_EVENT_SCHEMA, BRONZE_EVENTS
from ticketlake.session import materialize
from ticketlake.sources.datasets import Dataset, by_size

CANONICAL_EVENTS = Dataset(
    "canonical_events", BRONZE_EVENT_SCHEMA, sort_by=BRONZE_EVENTS.sort_by
)
UNLINKED_EVENTS = Dataset(
    "unlinked_events", f"{BRONZE_EVENT_SCHEMA}, reason string", spread=by_size
)


def canonicalise_ids(
    spark: SparkSession, bronze_dir: str, quarantine_dir: str, run_id: str
) -> DataFrame:
    """Write the run's canonical and unlinked events, and return every Bronze event with its outcome.

    Quarantined events keep their original ids. Duplicates are excluded from both datasets.
    """
    resolved_events = materialize(
        identity.with_canonical_ids(BRONZE_EVENTS.read(spark, bronze_dir, run_id))
    )
    outcome = F.col("outcome")
    CANONICAL_EVENTS.write(
        resolved_events.filter(outcome.isin(*identity.LOADABLE_OUTCOMES)),
        bronze_dir,
        run_id,
    )
    quarantine_columns = {
        "event_id": F.col("sent_event_id"),
        "ticket_id": F.col("sent_ticket_id"),
        "reason": outcome,
    }
    UNLINKED_EVENTS.write(
        resolved_events.filter(outcome.isin(*identity.UNLOADABLE_OUTCOMES)).withColumns(
            quarantine_columns
        ),
        quarantine_dir,
        run_id,
    )
    return resolved_events
