"""SLA clocks from status changes that come late, twice and out of order.

The stream's keyed state weeds out redeliveries and knows on which days each ticket had events. Those are
summarised per ticket and day. A batch summarises again only the days that it touches, joins them up from
the day before, and appends what that changes on each clock. So it reads back only as far as its tickets'
previous events, however long the history is, and looks nothing up for a ticket that it is the first to bring.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.domain import DEFAULT_CATALOGUE, StateCatalogue
from ticketlake.functions.times import to_utc_date
from ticketlake.operators import skew, sla
from ticketlake.operators.merge import last_per_key, union_all
from ticketlake.sources.files import scratch_folder
from ticketlake.sources.store import Snapshot, Store, Table, Transaction
from ticketlake.sources.tables import conform_to_schema, create_local_df
from ticketlake.streaming import runner, state
from ticketlake.streaming.changelog import ChangeLog

_EVENT_SCHEMA = "event_id string, arrival bigint, ticket_id string, ts timestamp, status_to string, day date"
EVENTS = Table(
    "clock_events",
    f"{_EVENT_SCHEMA}, version bigint",
    key=("event_id", "version"),
    time_column="day",
)
# The stored events that gave way to a copy which arrived earlier. Listing them spares writing their files again.
SUPERSEDED_EVENTS = Table(
    "clock_displaced_events",
    "event_id string, version bigint, day date",
    EVENTS.key,
    time_column="day",
)
# A row without events stands for a day that has lost all of them.
DAY_SUMMARIES = ChangeLog(
    Table(
        "clock_day_summaries",
        """ticket_id string, day date, events bigint, first_ts timestamp, last_ts timestamp,
        last_status string, running bigint, version bigint""",
        key=("ticket_id", "day"),
        time_column="day",
    ),
    max_batches=None,
)


def _aggregate_clock_changes(clock_changes: DataFrame) -> DataFrame:
    """Events and running time are differences and add up; the last event is that of the latest version."""
    latest = F.max(F.struct("version", "last_ts", "last_status")).alias("latest")
    sums = F.sum("events").alias("events"), F.sum("running").alias("running")
    return (
        clock_changes.groupBy("ticket_id")
        .agg(*sums, latest)
        .select("ticket_id", "events", "running", "latest.*")
    )


CLOCKS = ChangeLog(
    Table(
        "sla_clock_changes",
        "ticket_id string, events bigint, running bigint, last_status string, last_ts timestamp, version bigint",
        key=("ticket_id",),
    ),
    _aggregate_clock_changes,
    max_batches=None,
)

_RUNNING_STATES_KEY = "states in which the clocks run"
_DAY_KEY = list(DAY_SUMMARIES.table.key)

Counts = dict[str, int]
MaterializeFn = Callable[..., tuple[DataFrame, Counts]]


def keep_clocks(
    status_events: DataFrame,
    store: Store,
    checkpoint_dir: str,
    interval: str | None = None,
    until: datetime | None = None,
    catalogue: StateCatalogue = DEFAULT_CATALOGUE,
) -> StreamingQuery:
    """Start a stream that keeps the clocks current from status changes, ignoring any dated after ``until``.

    The first batch under a catalogue whose clock runs in other states restates all clocks from the stored events.
    """
    events = conform_to_schema(
        status_events.withColumn("day", to_utc_date("ts")), _EVENT_SCHEMA
    )
    news = state.deduplicate_stream(events, "event_id", owner="ticket_id")
    apply = partial(_apply_events, catalogue.running(), until)
    return runner.start(news, store, apply, checkpoint_dir, interval, reads_once=True)


def _apply_events(
    running: list[str], until: datetime | None, changes: Transaction, news: DataFrame
) -> None:
    if changes.notes.get(_RUNNING_STATES_KEY, running) != running:
        _rebuild_clocks(changes, running, until)
    changes.notes[_RUNNING_STATES_KEY] = running
    with scratch_folder(changes.spark) as folder:
        set_aside = partial(_materialize_with_counts, changes.spark, folder)
        before, summaries = _update_day_summaries(
            running, until, changes, news, set_aside
        )
        after = (
            before.filter("NOT is_touched")
            .drop("is_touched")
            .unionByName(summaries.dropna(subset=["events"]))
        )
        was = sla.merge_daily_summaries(before, running).selectExpr(
            "ticket_id", "-events AS events", "-running AS running"
        )
        now = sla.merge_daily_summaries(after, running).withColumn("version", F.lit(0))
        CLOCKS.add(
            changes,
            _aggregate_clock_changes(now.unionByName(was, allowMissingColumns=True)),
        )


def _materialize_with_counts(
    spark: SparkSession, folder: str, rows: DataFrame, **conditions: str
) -> tuple[DataFrame, Counts]:
    """Compute ``rows`` once, as Parquet, so that each later step reads only its own columns.

    They are read in the store's session, because that of a stream with state does not fit its tasks to the data.
    While they are written, all ``rows`` are counted, and so are those that meet each of the ``conditions``.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    written = Observation()
    counts = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    )
    rows.observe(written, F.count("*").alias("rows"), *counts).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), written.get


def _update_day_summaries(
    running: list[str],
    until: datetime | None,
    changes: Transaction,
    batch: DataFrame,
    set_aside: MaterializeFn,
) -> tuple[DataFrame, DataFrame]:
    """Store a batch's events and the summaries of the days that it touches. Returns the affected and the new ones."""
    news, counts = set_aside(
        batch,
        events="ticket_id IS NOT NULL AND day IS NOT NULL",
        displacing="days IS NULL AND NOT is_new",
        returning="days IS NOT NULL",
    )
    firsts = news.filter("days IS NULL").drop("days")
    events = firsts.drop("is_new").dropna(subset=_DAY_KEY)
    event_count = counts["events"]
    days = news.select(*_DAY_KEY, "days").dropna(subset=["ticket_id"])
    if counts["displacing"]:
        lost = (
            _supersede_events(changes, firsts, set_aside)
            .select(*_DAY_KEY)
            .dropna()
            .distinct()
        )
        # The ticket that loses an event may have none in this batch, and then the state does not name its days.
        stored = DAY_SUMMARIES.current(changes, lost.select("ticket_id")).select(
            "ticket_id", F.array("day").alias("days")
        )
        days = union_all([days, stored, lost.withColumn("days", F.array("day"))])

    if counts["returning"] or counts["displacing"]:
        tickets, _ = set_aside(_with_anchor_days(_collect_days_per_ticket(days)))
        touched = _explode_days(tickets, "touched").select(*_DAY_KEY)
        earlier, found = set_aside(
            _read_ticket_days(changes, EVENTS, touched, set_aside).drop("version")
        )
        events = events.unionByName(earlier)
        event_count = event_count + found["rows"]
        before = _read_affected_summaries(changes, tickets, set_aside)
    else:
        before = create_local_df(
            changes.spark, f"{DAY_SUMMARIES.table.schema}, is_touched boolean"
        )

    changes.append(EVENTS, firsts.withColumn("version", F.lit(changes.version)))
    summaries = sla.build_daily_summaries(events, running, until, event_count)
    if counts["displacing"]:
        summaries = summaries.join(lost, _DAY_KEY, "full")
    return before, DAY_SUMMARIES.add(changes, summaries)


def _collect_days_per_ticket(rows: DataFrame) -> DataFrame:
    """The tickets that have both: rows with a ``day``, which is then ``touched``, and rows of known ``days``."""
    known = F.array_distinct(F.flatten(F.collect_list("days")))
    tickets = rows.groupBy("ticket_id").agg(
        F.collect_set("day").alias("touched"), known.alias("days")
    )
    return tickets.filter("size(touched) > 0 AND size(days) > 0")


def _with_anchor_days(tickets: DataFrame) -> DataFrame:
    """Split each ticket's known ``days`` into ``older`` and ``recent`` ones, and name those that are ``touched``.

    The recent ones begin at its ``anchor``: the last day before the first touched one.
    """
    anchor = F.array_max(F.filter("days", lambda day: day < F.array_min("touched")))
    older = F.filter("days", lambda day: day < F.col("anchor"))
    rest = {
        "recent": F.array_except("days", "older"),
        "touched": F.array_intersect("days", "touched"),
    }
    return (
        tickets.withColumn("anchor", anchor)
        .withColumn("older", older)
        .withColumns(rest)
        .drop("days")
    )


def _explode_days(tickets: DataFrame, days: str) -> DataFrame:
    """A row for each day in a ticket's list of ``days``, and whether it ``is_touched``."""
    rows = tickets.withColumn("day", F.explode(days))
    return rows.select(
        *_DAY_KEY, F.array_contains("touched", F.col("day")).alias("is_touched")
    )


def _read_affected_summaries(
    snapshot: Snapshot, tickets: DataFrame, set_aside: MaterializeFn
) -> DataFrame:
    """Each ticket's stored summaries from its anchor on, and whether their day ``is_touched``.

    A known day may have brought only redeliveries. If the anchor is such a day, the earlier ones are read as well.
    """

    def summaries(wanted: DataFrame) -> DataFrame:
        current, _ = set_aside(
            _get_latest_nonempty_summaries(
                _read_ticket_days(snapshot, DAY_SUMMARIES.table, wanted, set_aside)
            )
        )
        return current

    recent = summaries(_explode_days(tickets, "recent"))
    anchored = recent.select("ticket_id", F.col("day").alias("anchor")).hint("merge")
    unanchored = tickets.filter("size(older) > 0").join(
        anchored, anchored.columns, "left_anti"
    )
    adrift, found = set_aside(_explode_days(unanchored, "older"))
    return recent.unionByName(summaries(adrift)) if found["rows"] else recent


def _get_latest_nonempty_summaries(summaries: DataFrame) -> DataFrame:
    """The latest version of each day's summary, unless that has no events."""
    return last_per_key(summaries, DAY_SUMMARIES.table.key, "version").dropna(
        subset=["events"]
    )


def _rebuild_clocks(
    changes: Transaction, running: list[str], until: datetime | None
) -> None:
    before_batch = {"version": F.lit(changes.version - 1)}
    events = _exclude_superseded_events(changes, changes.read(EVENTS))
    changes.replace(
        DAY_SUMMARIES.table,
        sla.build_daily_summaries(events, running, until).withColumns(before_batch),
    )
    changes.replace(
        CLOCKS.table,
        sla.merge_daily_summaries(
            changes.read(DAY_SUMMARIES.table), running
        ).withColumns(before_batch),
    )


def _read_ticket_days(
    snapshot: Snapshot, table: Table, wanted: DataFrame, set_aside: MaterializeFn
) -> DataFrame:
    """A table's rows of some tickets and days, less displaced events. Only those days' months are opened."""
    days = dict(wanted.groupBy("day").count().collect())
    months = snapshot.during((day, day) for day in days)
    rows = months.read(table).filter(F.col("day").isin(list(days)))
    if sum(days.values()) <= skew.MAX_BROADCAST_ROWS:
        rows = rows.join(F.broadcast(wanted), _DAY_KEY)
    else:
        likely, found = set_aside(
            skew.prefilter_by_keys(rows, wanted.select(*_DAY_KEY))
        )
        rows = skew.salted_join(
            likely, wanted, _DAY_KEY, table.key, "inner", found["rows"]
        )
    return _exclude_superseded_events(months, rows) if table == EVENTS else rows


def _exclude_superseded_events(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    """The stored ``events`` that no earlier copy has displaced."""
    if not snapshot.folders.get(SUPERSEDED_EVENTS.name):
        return events
    return events.join(
        skew.broadcast_if_small(snapshot.read(SUPERSEDED_EVENTS).drop("day")),
        list(EVENTS.key),
        "left_anti",
    )


def _supersede_events(
    changes: Transaction, firsts: DataFrame, set_aside: MaterializeFn
) -> DataFrame:
    """List the stored events that give way to a batch's first deliveries, and return them.

    This scans all stored ids, so it is only for a batch that brings a copy which arrived earlier.
    """
    displacing, _ = set_aside(firsts.filter("NOT is_new").select("event_id"))
    likely = skew.prefilter_by_keys(changes.read(EVENTS), displacing).select(
        *EVENTS.key, *_DAY_KEY
    )
    displaced, _ = set_aside(
        likely.join(displacing.hint("merge"), "event_id", "left_semi")
    )
    changes.append(SUPERSEDED_EVENTS, displaced)
    return displaced


def compact(store: Store) -> None:
    """Fold both logs into their current rows, which speeds up reading. Call it while the stream is stopped."""
    with store.transaction() as changes:
        DAY_SUMMARIES.compact(changes)
        CLOCKS.compact(changes)


def read_current_clocks(snapshot: Snapshot, as_of: datetime | None = None) -> DataFrame:
    """Read the clocks. One that was running at its last event has run on until ``as_of``, or now."""
    return sla.running_seconds_as_of(
        CLOCKS.current(snapshot).filter("events > 0"),
        snapshot.notes.get(_RUNNING_STATES_KEY, []),
        as_of,
    )
