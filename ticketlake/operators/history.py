"""Skew-resistant windows over each ticket's status history, where one ticket may hold a third of all events.

A window partitioned by ticket would sort a hot ticket's entire history (e.g. from a looping bot) in one task.
Instead, a few events are sampled by hash as split points (``cuts``). Each starts a new chunk (``piece``) of
its ticket's history, and windows are partitioned by ticket and chunk. Longer histories get more split
points, regardless of how their timestamps are distributed. The event that follows a chunk is the next
split point itself, so chunk boundaries need no extra pass, and results do not depend on which
split points are chosen.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketlake.functions.numbers import zero_if_null
from ticketlake.functions.rows import record
from ticketlake.operators.skew import sample_by_hash, get_sample_size


class History:
    """Status events deduplicated by first arrival, exposed as ``rows`` with ``ticket_id``, ``event`` and ``next``.

    ``event`` and ``next`` are structs of ``fields``, and ``next`` is null for a ticket's last
    event. The leading fields define the sort order and must end with ``arrival``, which breaks all ties.
    ``keep`` is an optional filter condition on ``event``. Set ``distinct`` if event ids are already
    unique, to skip the deduplication shuffle. Passing the ``row_count`` of ``status_events`` avoids a scan.
    """

    def __init__(
        self,
        status_events: DataFrame,
        fields: Sequence[str],
        keep: Column | None = None,
        *,
        distinct: bool = False,
        cuts: int | None = None,
        row_count: int | None = None,
    ) -> None:
        self._fields = fields
        self._keep = keep
        self._distinct = distinct
        self._max_cuts = cuts or get_sample_size(status_events.sparkSession)
        events_df = self._events(status_events)
        self._cuts = self._choose_cuts(events_df, status_events, row_count)
        chunked_df = self._assign_pieces(events_df)
        self.rows = chunked_df.withColumn(
            "next", F.coalesce(F.lead("event").over(_chunk_window()), "next_cut")
        )

    @classmethod
    def by_time(
        cls,
        status_events: DataFrame,
        until: Column | None = None,
        extra: Sequence[str] = (),
        **options: Any,
    ) -> History:
        """Build a history of events with a non-null timestamp up to ``until``, ordered by timestamp, then arrival."""
        event_ts = F.col("event.ts")
        keep = event_ts.isNotNull() if until is None else event_ts <= until
        return cls(
            status_events, ("ts", "arrival", "status_to", *extra), keep, **options
        )

    def of_tickets(self, tickets_df: DataFrame) -> DataFrame:
        """Inner join the history rows with the given tickets.

        Each ticket is replicated once per chunk, so the join reuses the window's shuffle.
        """
        chunk_ids = F.sequence(F.lit(0), zero_if_null(F.array_size("cuts")))
        replicated_df = tickets_df.join(self._cuts, "ticket_id", "left").withColumn(
            "piece", F.explode(chunk_ids)
        )
        return self.rows.join(replicated_df.drop("cuts"), ["ticket_id", "piece"])

    def _events(self, status_events: DataFrame) -> DataFrame:
        events_df = status_events.select(
            "event_id", "arrival", "ticket_id", F.struct(*self._fields).alias("event")
        )
        if not self._distinct:
            first_arrival = F.min_by(F.struct("ticket_id", "event"), "arrival")
            events_df = (
                events_df.groupBy("event_id")
                .agg(first_arrival.alias("first"))
                .select("first.*")
            )
        return events_df if self._keep is None else events_df.filter(self._keep)

    def _choose_cuts(
        self, events_df: DataFrame, source_df: DataFrame, row_count: int | None
    ) -> DataFrame:
        # Sampling reuses the deduplication shuffle output, and the count reads no columns. The hash threshold
        # already keeps about ``_max_cuts`` events across all tasks; the limit only caps the broadcast size.
        sample_df = sample_by_hash(
            events_df,
            ["event.arrival"],
            self._max_cuts,
            among=source_df,
            row_count=row_count,
        )
        splits_df = sample_df.orderBy(F.xxhash64("event.arrival")).limit(self._max_cuts)
        return F.broadcast(
            splits_df.groupBy("ticket_id").agg(
                F.sort_array(F.collect_list("event")).alias("cuts")
            )
        )

    def _assign_pieces(self, events_df: DataFrame) -> DataFrame:
        """Assign each event a chunk id: the number of its ticket's split points at or before it, by binary search."""
        df = events_df.join(self._cuts, "ticket_id", "left").withColumn(
            "piece", F.lit(0)
        )
        for bit in reversed(range(self._max_cuts.bit_length())):
            step = 1 << bit
            df = df.withColumn(
                "piece",
                F.expr(
                    f"piece + if(get(cuts, piece + {step - 1}) <= event, {step}, 0)"
                ),
            )
        # Each step references the previous one twice. The ``inline`` generator stops the optimizer from
        # tracing a join key back through the steps, which would double the expression size at each one.
        chunk_struct = record(
            piece=F.col("piece"), next_cut=F.get("cuts", F.col("piece"))
        )
        return df.select("ticket_id", "event", F.inline(F.array(chunk_struct)))


def _chunk_window() -> WindowSpec:
    return Window.partitionBy("ticket_id", "piece").orderBy("event")


def with_prior_total(
    history_df: DataFrame, output_column: str, value: Column
) -> DataFrame:
    """Add a per-ticket running total of ``value`` to ``History`` rows, excluding the current event."""
    history_df = history_df.withColumn("term", value)
    # Each split point closes one chunk, so there is only one subtotal per split point: few enough to broadcast.
    subtotals_df = (
        history_df.filter(F.col("next_cut").isNotNull())
        .groupBy("ticket_id", "piece")
        .agg(F.sum("term").alias("term"))
    )
    offsets_df = subtotals_df.select(
        "ticket_id",
        (F.col("piece") + 1).alias("piece"),
        F.sum("term")
        .over(Window.partitionBy("ticket_id").orderBy("piece"))
        .alias("carried"),
    )
    chunk_running_total = F.sum("term").over(
        _chunk_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        history_df.withColumn(output_column, zero_if_null(chunk_running_total))
        .join(F.broadcast(offsets_df), ["ticket_id", "piece"], "left")
        .withColumn(output_column, F.col(output_column) + zero_if_null("carried"))
        .drop("term", "carried")
    )
