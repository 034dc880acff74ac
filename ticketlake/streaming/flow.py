"""The streaming pipeline: text files to Bronze, then Bronze to the current tickets and the KPI tables.

Each of the three streams has its own store and checkpoint, so a stopped stream catches up independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from ticketlake.operators import silver
from ticketlake.operators.kpis import GOLD_TABLES, KpiTable
from ticketlake.sources.store import Store
from ticketlake.streaming import runner
from ticketlake.streaming.bronze import read_event_stream, ingest
from ticketlake.streaming.kpis import keep_kpis
from ticketlake.streaming.tickets import FACTS, keep_tickets

# The ticket changelog is compacted above this many appends, only at startup and never during a micro-batch.
_MAX_ADDITIONS = 24


class Stores(NamedTuple):
    """The output store of each stream."""

    bronze: Store
    tickets: Store
    kpis: Store


def create_stores(spark: SparkSession, root: str) -> Stores:
    """Return the pipeline's stores under ``root``."""
    return Stores(*(Store(spark, f"{root}/{name}") for name in Stores._fields))


def run_streams(
    spark: SparkSession,
    inbox: str,
    root: str,
    interval: str | None = None,
    tables: Sequence[KpiTable] = GOLD_TABLES,
) -> int:
    """Process the files in ``inbox`` and return the total number of micro-batches committed to Bronze.

    With a trigger ``interval``, the streams keep polling for new files until one of them fails or is stopped.
    """
    stores = create_stores(spark, root)
    with stores.tickets.transaction() as txn:
        FACTS.compact(txn, _MAX_ADDITIONS)
    events_df = read_event_stream(stores.bronze)
    start_fns = (
        partial(
            runner.start, runner.read_text_stream(spark, inbox), stores.bronze, ingest
        ),
        partial(keep_tickets, events_df, stores.tickets),
        partial(
            keep_kpis, silver.ticket_versions(events_df), stores.kpis, tables=tables
        ),
    )
    with ExitStack() as stack:
        queries = []
        for store, start_fn in zip(stores, start_fns, strict=True):
            queries.append(query := start_fn(f"{store.root}/_checkpoint", interval))
            stack.callback(query.stop)
            if not interval:
                query.awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            pass
    return stores.bronze.version()
