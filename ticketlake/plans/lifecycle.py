"""State catalogue storage, and the quality gate that validates a run's status history against it."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.domain import DEFAULT_CATALOGUE, State, StateCatalogue
from ticketlake.functions.times import timestamp_literal
from ticketlake.operators import lifecycle
from ticketlake.operators.quality import Check, run_checks
from ticketlake.plans import layout
from ticketlake.plans.layout import Lake
from ticketlake.plans.quality import CHECK_SCHEMA
from ticketlake.sources import files
from ticketlake.sources.datasets import Dataset, by_size
from ticketlake.sources.store import Store, Table
from ticketlake.sources.tables import create_local_df

STATE_CATALOGUE = Table(
    "state_catalogue",
    "catalogue_version string, state string, is_terminal boolean, sla_behaviour string, next_states array<string>",
    key=("catalogue_version", "state"),
)
LIFECYCLE_CHECKS = Dataset(
    "checks/suite=lifecycle", f"{CHECK_SCHEMA}, checked_count bigint"
)
INVALID_STATUS_EVENTS = Dataset(
    "faulty_status_events",
    """arrival bigint, event_id string, ticket_id string, ts timestamp, status_from string, status_to string,
    problems array<string>, run_id string""",
    spread=by_size,
)

_CURRENT_CATALOGUE_KEY = "current state catalogue"
_CRITICAL_CHECKS = ("unknown_state", "forbidden_change", "time_reversal")
# Maps each warning check to the audit column that must be true for a ticket to pass.
_WARNING_CHECKS = {
    "bad_start": "starts_received",
    "never_radicated": "was_radicated",
    "not_terminal": "ends_terminal",
}


def read_catalogue_file(spark: SparkSession, path: str) -> StateCatalogue:
    """Read a catalogue from a JSON file with ``version`` and ``states``, a list of objects with ``State`` fields."""
    if (content := files.read_json(spark, path)) is None:
        raise FileNotFoundError(path)
    states = (
        State(**state | {"next_states": tuple(state["next_states"])})
        for state in content["states"]
    )
    return StateCatalogue(content["version"], frozenset(states))


def load_catalogue(store: Store, version: str | None = None) -> StateCatalogue | None:
    """Load a catalogue version, by default the most recently stored one. Returns None if it is not found."""
    snapshot = store.snapshot()
    version = version or snapshot.notes.get(_CURRENT_CATALOGUE_KEY)
    rows = (
        snapshot.read(STATE_CATALOGUE)
        .filter(F.col("catalogue_version") == version)
        .collect()
    )
    states = frozenset(
        State(row.state, row.is_terminal, row.sla_behaviour, tuple(row.next_states))
        for row in rows
    )
    return StateCatalogue(version, states) if rows else None


def seed_catalogue(
    store: Store, catalogue: StateCatalogue | None = None
) -> StateCatalogue:
    """Store a catalogue unless its version already exists, and return the stored catalogue.

    If none is given, use the latest stored catalogue, or store the default if there is none. Versions
    are immutable: passing different states for an existing version raises ValueError.
    """
    stored = load_catalogue(store, catalogue and catalogue.version)
    if stored and catalogue and stored != catalogue:
        raise ValueError(
            f"version {catalogue.version} of the state catalogue is stored with other content"
        )
    if stored:
        return stored
    catalogue = catalogue or DEFAULT_CATALOGUE
    rows = [(catalogue.version, *astuple(state)) for state in sorted(catalogue.states)]
    with store.transaction() as txn:
        txn.append(
            STATE_CATALOGUE,
            create_local_df(store.spark, STATE_CATALOGUE.schema, rows).coalesce(1),
        )
        txn.notes[_CURRENT_CATALOGUE_KEY] = catalogue.version
    return load_catalogue(store)


def check_lifecycle(
    spark: SparkSession, lake: Lake, run_id: str, catalogue: StateCatalogue
) -> DataFrame:
    """Validate a run's Silver data, quarantine invalid events, and record and return the six check results.

    Invalid events are critical failures. Tickets that do not start as received, were never radicated or have not
    reached a terminal state only produce warnings. ``observed`` is the number of failures out of ``checked_count``.
    """
    tickets = layout.SILVER_TICKETS.read(spark, lake.silver, run_id)
    events = layout.SILVER_STATUS_EVENTS.read(spark, lake.silver, run_id)
    invalid_events = INVALID_STATUS_EVENTS.save(
        lifecycle.find_invalid_events(events, catalogue), lake.quarantine, run_id
    )
    critical_checks = [
        Check(name, F.count_if(F.array_contains("problems", name)))
        for name in _CRITICAL_CHECKS
    ]
    warning_checks = [
        Check(name, F.count_if(~F.col(column)), critical=False)
        for name, column in _WARNING_CHECKS.items()
    ]
    event_results = run_checks("status_events", invalid_events, critical_checks)
    ticket_results = run_checks(
        "tickets", lifecycle.audit_histories(tickets, events, catalogue), warning_checks
    )
    results = event_results.withColumn(
        "checked_count", events.agg(F.count_distinct("event_id")).scalar()
    ).union(
        ticket_results.withColumn("checked_count", tickets.agg(F.count("*")).scalar())
    )
    return LIFECYCLE_CHECKS.save(
        results.withColumn("checked_at", timestamp_literal()), lake.reports, run_id
    )
