"""Ticket state machine analytics: history audits, backlogs, funnels and closure probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake import domain
from ticketlake.domain import DEFAULT_CATALOGUE, StateCatalogue
from ticketlake.functions.numbers import zero_if_null, percent
from ticketlake.functions.rows import first_failed_rule, holds, record
from ticketlake.functions.text import default_if_empty
from ticketlake.functions.times import to_utc_date
from ticketlake.operators.history import History
from ticketlake.operators.kpis import with_labels
from ticketlake.operators.merge import first_per_key, union_all
from ticketlake.operators.series import forward_fill_backlog, running_balance
from ticketlake.operators.skew import salted_join
from ticketlake.session import materialize

MAX_CHAIN_TRANSITIONS = 20_000


def _deduplicate_events(status_events: DataFrame, *columns: str) -> DataFrame:
    return first_per_key(
        status_events.select("event_id", "arrival", *columns), ["event_id"]
    ).drop("arrival")


def _transition_error(
    source: Column, target: Column, catalogue: StateCatalogue
) -> Column:
    """Return ``unknown_state``, ``forbidden_change``, or null if the transition is allowed."""
    both_known = holds(source.isin(catalogue.names()) & target.isin(catalogue.names()))
    is_allowed = reduce(
        or_,
        ((source == src) & (target == dst) for src, dst in catalogue.transitions()),
        F.lit(False),
    )
    return first_failed_rule(
        {"unknown_state": both_known, "forbidden_change": is_allowed}
    )


def invalid_transitions(
    status_events: DataFrame, catalogue: StateCatalogue = DEFAULT_CATALOGUE
) -> DataFrame:
    """Return the transitions that the state machine does not allow, validating each event independently."""
    events_df = _deduplicate_events(
        status_events, "ticket_id", "ts", "status_from", "status_to"
    )
    error = _transition_error(F.col("status_from"), F.col("status_to"), catalogue)
    return events_df.withColumn("problem", error).dropna(subset=["problem"])


def find_invalid_events(
    status_events: DataFrame, catalogue: StateCatalogue = DEFAULT_CATALOGUE
) -> DataFrame:
    """Return invalid events with their ``problems``: the ``invalid_transitions`` errors and ``time_reversal``.

    A ``time_reversal`` is a timestamp earlier than that of the ticket's previous event in arrival order.
    """
    event, next_event = F.col("event"), F.col("next")
    validations = F.array(
        record(
            event=event,
            problem=_transition_error(event.status_from, event.status_to, catalogue),
        ),
        record(
            event=next_event, problem=F.when(next_event.ts < event.ts, "time_reversal")
        ),
    )
    history = History(
        status_events, ("arrival", "event_id", "ts", "status_from", "status_to")
    )
    errors_df = history.rows.select("ticket_id", F.inline(validations)).dropna(
        subset=["problem"]
    )
    invalid_df = errors_df.groupBy("ticket_id", "event").agg(
        F.sort_array(F.collect_list("problem")).alias("problems")
    )
    return invalid_df.select("ticket_id", "event.*", "problems")


def audit_histories(
    tickets: DataFrame,
    status_events: DataFrame,
    catalogue: StateCatalogue = DEFAULT_CATALOGUE,
) -> DataFrame:
    """Validate the initial state, event sequence and final state of each ticket's history, in arrival order."""
    event, next_event = F.col("event"), F.col("next")
    has_next = next_event.isNotNull()
    flags = {
        "starts_received": F.min_by(
            event.status_from == domain.INITIAL_STATE, event.arrival
        ),
        "was_radicated": F.bool_or(event.status_to == "RADICATED"),
        "ends_terminal": F.bool_or(
            ~has_next & event.status_to.isin(catalogue.terminal())
        ),
    }
    violations = {
        "repeated_changes": has_next
        & next_event.status_from.eqNullSafe(event.status_from)
        & next_event.status_to.eqNullSafe(event.status_to),
        "chain_breaks": has_next & ~next_event.status_from.eqNullSafe(event.status_to),
        "time_reversals": next_event.ts < event.ts,
        "unknown_actors": ~holds(event.actor_role.isin(*domain.ACTOR_ROLES)),
    }
    history = History(
        status_events, ("arrival", "ts", "status_from", "status_to", "actor_role")
    )
    results_df = history.rows.groupBy("ticket_id").agg(
        F.count("*").alias("events"),
        *(flag.alias(name) for name, flag in flags.items()),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )
    audit_df = (
        tickets.select("ticket_id")
        .join(results_df, "ticket_id", "left")
        .fillna(0)
        .fillna(False)
    )
    return audit_df.withColumn(
        "passed",
        reduce(and_, [*map(F.col, flags), *(F.col(name) == 0 for name in violations)]),
    )


def status_backlog(status_events: DataFrame) -> DataFrame:
    """Count the tickets in each open status at the end of every day. Reopened tickets re-enter the backlog."""
    entry_delta = record(day=to_utc_date("event.ts"), backlog_change=F.lit(1))
    exit_delta = record(day=to_utc_date("next.ts"), backlog_change=F.lit(-1))
    status = default_if_empty("event.status_to", domain.INITIAL_STATE).alias("status")
    deltas_df = materialize(
        History.by_time(status_events)
        .rows.select(status, F.inline(F.array(entry_delta, exit_delta)))
        .filter(F.col("day").isNotNull())
        .groupBy("day", "status")
        .agg(F.sum("backlog_change").alias("backlog_change"))
    )
    open_deltas_df = deltas_df.filter(~F.col("status").isin(*domain.TERMINAL_STATES))
    return running_balance(
        open_deltas_df, ["status"], deltas_df.agg(F.max("day")).scalar()
    )


def transition_funnel(status_events: DataFrame) -> DataFrame:
    """Count the tickets per transition and their share of all tickets leaving its source state."""
    status_exprs = {
        name: default_if_empty(name, domain.UNKNOWN)
        for name in ("status_from", "status_to")
    }
    transitions_df = _deduplicate_events(
        status_events, "ticket_id", *status_exprs
    ).withColumns(status_exprs)
    counts_df = transitions_df.groupingSets(
        [[*status_exprs], ["status_from"]], *status_exprs
    ).agg(
        F.count("*").alias("events_count"),
        F.count_distinct("ticket_id").alias("tickets_count"),
    )
    # Each window partition includes the source state's subtotal row, which has the largest count.
    source_total = F.max("tickets_count").over(Window.partitionBy("status_from"))
    return counts_df.withColumn(
        "share_pct", percent("tickets_count", source_total)
    ).filter(F.col("status_to").isNotNull())


def reopen_rates(tickets: DataFrame, status_events: DataFrame) -> DataFrame:
    """Compute the reopen rate among tickets that were ever closed, by department and type."""
    status = F.col("status_to")
    outcomes_df = (
        status_events.filter(status.isin("CLOSED", "REOPENED"))
        .groupBy("ticket_id")
        .agg(
            F.bool_or(status == "CLOSED").alias("closed"),
            F.bool_or(status == "REOPENED").alias("reopened"),
        )
    )
    return (
        with_labels(tickets)
        .join(outcomes_df, "ticket_id", "left")
        .groupBy("department_name", "pqrs_type")
        .agg(
            F.count("*").alias("tickets_count"),
            F.count_if("closed").alias("closed_count"),
            F.count_if(F.col("closed") & F.col("reopened")).alias("reopened_count"),
        )
        .withColumn("reopen_pct", percent("reopened_count", "closed_count"))
    )


def backlog_from_history(
    tickets: DataFrame, status_events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the end-of-day backlog from status history, for each day on which a ticket was created.

    A ticket is open from its creation, except while its latest timestamped status is terminal, however
    often it is closed and reopened. Tickets without timestamped events fall back to ``closed_at``.
    """
    tickets_df = with_labels(tickets.dropna(subset=["created_at"])).select(
        "ticket_id", *keys, "created_at", "closed_at"
    )

    def build_deltas(df: DataFrame, deltas: dict[str, int]) -> DataFrame:
        structs = (
            record(
                at=F.col(ts_col),
                change=F.lit(delta),
                is_new=F.lit(ts_col == "created_at"),
            )
            for ts_col, delta in deltas.items()
        )
        exploded_df = df.select(
            *keys, "created_at", F.inline(F.array(*structs))
        ).dropna(subset=["at"])
        return exploded_df.withColumn(
            "day", to_utc_date(F.greatest("at", "created_at"))
        )

    history = History.by_time(status_events)
    terminal_events_df = history.of_tickets(tickets_df).filter(
        F.col("event.status_to").isin(*domain.TERMINAL_STATES)
    )
    no_history_df = tickets_df.join(
        history.rows.select("ticket_id").distinct(), "ticket_id", "left_anti"
    )
    delta_dfs = [
        build_deltas(tickets_df, {"created_at": 1}),
        build_deltas(terminal_events_df, {"event.ts": -1, "next.ts": 1}),
        build_deltas(no_history_df, {"closed_at": -1}),
    ]
    agg_exprs = F.sum("change").alias("backlog_change"), F.bool_or("is_new").alias(
        "is_new"
    )
    deltas_df = materialize(union_all(delta_dfs).groupBy("day", *keys).agg(*agg_exprs))
    calendar_df = deltas_df.groupBy("day").agg(F.bool_or("is_new").alias("is_reported"))
    return (
        forward_fill_backlog(deltas_df, keys, calendar_df)
        .filter("backlog_count > 0")
        .select("day", *keys, "backlog_count")
    )


def closure_probabilities(
    tickets: DataFrame, status_events: DataFrame, max_moves: int = 50
) -> DataFrame:
    """Estimate the probability that a ticket in each status reaches CLOSED within ``max_moves`` transitions.

    The observed transitions of each request type form a Markov chain, in which a ticket's last
    event has no outgoing transition. Counting transitions is the expensive step. Each chain is then
    solved within a single row, falling back to joins if misspelt statuses make the chains too large.
    """
    ticket_types_df = with_labels(tickets).select("ticket_id", "pqrs_type")
    transitions_df = materialize(
        History.by_time(status_events)
        .of_tickets(ticket_types_df)
        .groupBy(
            "pqrs_type",
            default_if_empty("event.status_to", domain.UNKNOWN).alias("status"),
            F.when(
                F.col("next").isNotNull(),
                default_if_empty("next.status_to", domain.UNKNOWN),
            ).alias("target"),
        )
        .agg(F.count("*").alias("moves"))
    )
    if transitions_df.count() > MAX_CHAIN_TRANSITIONS:
        return _closure_probabilities_by_joins(transitions_df, max_moves)
    outgoing_edges = F.collect_list(
        F.when(F.col("target").isNotNull(), F.struct("target", "moves"))
    )
    states_df = transitions_df.groupBy("pqrs_type", "status").agg(
        F.sum("moves").alias("visits"), F.sort_array(outgoing_edges).alias("exits")
    )
    chains_df = states_df.groupBy("pqrs_type").agg(
        F.collect_list(F.struct("status", "visits", "exits")).alias("state")
    )
    solved_df = chains_df.withColumn(
        "steps", _build_transition_steps(F.col("state"))
    ).withColumn("close_chance", _iterate_closure_probabilities(max_moves))
    return solved_df.select(
        "pqrs_type", F.inline(F.arrays_zip("state", "close_chance"))
    ).select("pqrs_type", "state.status", "state.visits", "close_chance")


def _closure_probabilities_by_joins(
    transitions_df: DataFrame, max_moves: int
) -> DataFrame:
    """Run value iteration with one join per iteration, which scales to chains of any size."""

    def compute_probabilities(
        edges_df: DataFrame, target_probability: Column
    ) -> DataFrame:
        probability = F.when(F.col("status") == "CLOSED", 1.0).otherwise(
            F.sum(F.col("moves") * target_probability) / F.sum("moves")
        )
        grouped = edges_df.groupBy("pqrs_type", "status")
        return materialize(
            grouped.agg(
                F.sum("moves").alias("visits"), probability.alias("close_chance")
            )
        )

    probabilities_df = compute_probabilities(transitions_df, F.lit(0.0))
    join_keys = ["pqrs_type", "target"]
    for _ in range(max_moves):
        targets_df = probabilities_df.select(
            "pqrs_type", F.col("status").alias("target"), "close_chance"
        )
        probabilities_df = compute_probabilities(
            salted_join(
                transitions_df, targets_df, join_keys, [*join_keys, "status"], "left"
            ),
            zero_if_null("close_chance"),
        )
    return probabilities_df


def _build_transition_steps(states: Column) -> Column:
    """Map each state of a chain to a ``closed`` flag and the index and transition probability of its ``targets``."""

    def build_step(state: Column) -> Column:
        def build_target(edge: Column) -> Column:
            target_index = (F.array_position(states.status, edge.target) - 1).cast(
                "int"
            )
            return record(position=target_index, share=edge.moves / state.visits)

        return record(
            closed=state.status == "CLOSED",
            targets=F.transform(state.exits, build_target),
        )

    return F.transform(states, build_step)


def _iterate_closure_probabilities(max_moves: int) -> Column:
    """Run value iteration over a chain's ``steps`` and return each state's closure probability."""

    def update_probabilities(probabilities: Column, _: Column) -> Column:
        def compute_probability(state: Column) -> Column:
            weighted_sum = F.aggregate(
                state.targets,
                F.lit(0.0),
                lambda acc, edge: acc + edge.share * probabilities[edge.position],
            )
            return F.when(state.closed, 1.0).otherwise(weighted_sum)

        return F.transform("steps", compute_probability)

    initial_probabilities = F.col("steps.closed").cast("array<double>")
    return F.aggregate(
        F.array_repeat(F.lit(1), max_moves), initial_probabilities, update_probabilities
    )
