"""Domain model for citizen requests: labels, statutory SLA deadlines and the ticket state machine."""

from __future__ import annotations

from dataclasses import dataclass

UNKNOWN = "unknown"
UNKNOWN_CITY_CODE = "00000"

TICKET_CREATED = "TICKET_CREATED"
MESSAGE_ADDED = "MESSAGE_ADDED"
STATUS_CHANGED = "STATUS_CHANGED"
ATTACHMENT_ADDED = "ATTACHMENT_ADDED"
EVENT_TYPES = (TICKET_CREATED, MESSAGE_ADDED, STATUS_CHANGED, ATTACHMENT_ADDED)

CHANNELS = ("email", "webform", "chat", "call", "other_digital")

# Maps each request type code to the name of its count column in reports.
REQUEST_TYPES = {"P": "petitions", "Q": "complaints", "R": "claims", "S": "suggestions"}
DEFAULT_TYPE = "P"

# Ordered from highest to lowest.
PRIORITIES = ("alta", "media", "baja")
DEFAULT_PRIORITY = "media"

# Statutory deadline for each request type, in business days.
SLA_DAYS = {"P": 15, "Q": 10, "R": 8, "S": 20}
DEFAULT_SLA_DAYS = 10

# The model version of the keyword classifier.
RULES_VERSION = "rules_pqrs_v1"

# Maps each state to its allowed next states.
STATE_TRANSITIONS = {
    "RECEIVED": ("RADICATED",),
    "RADICATED": ("CLASSIFIED",),
    "CLASSIFIED": ("ASSIGNED",),
    "ASSIGNED": ("IN_PROGRESS",),
    "IN_PROGRESS": ("ON_HOLD", "RESPONDED"),
    "ON_HOLD": ("IN_PROGRESS",),
    "RESPONDED": ("CLOSED",),
    "CLOSED": ("ARCHIVED", "REOPENED"),
    "ARCHIVED": (),
    "REOPENED": ("IN_PROGRESS",),
}
STATES = tuple(STATE_TRANSITIONS)
INITIAL_STATE = "RECEIVED"
TERMINAL_STATES = ("CLOSED", "ARCHIVED")

# Possible effects of a state on the SLA clock. The clock does not run in states missing from the catalogue.
SLA_BEHAVIOURS = ("NONE", "START", "RUN", "PAUSE", "STOP")

ACTOR_ROLES = ("SYSTEM", "AGENT", "CITIZEN", "ADMIN")


@dataclass(frozen=True, order=True)
class State:
    """A ticket status with its terminal flag, SLA clock behaviour and allowed next states."""

    name: str
    is_terminal: bool
    sla_behaviour: str
    next_states: tuple[str, ...]


@dataclass(frozen=True)
class StateCatalogue:
    """A versioned state machine, used to validate status histories and compute SLA clocks."""

    version: str
    states: frozenset[State]

    def __post_init__(self) -> None:
        names = self.names()
        if not names or len(set(names)) < len(names):
            raise ValueError("a catalogue needs states, each listed once")
        if undefined_states := {target for _, target in self.transitions()}.difference(
            names
        ):
            raise ValueError(
                f"transitions lead to unlisted states: {', '.join(sorted(undefined_states))}"
            )
        if not {state.sla_behaviour for state in self.states} <= set(SLA_BEHAVIOURS):
            raise ValueError(
                f"a state's SLA behaviour is one of {', '.join(SLA_BEHAVIOURS)}"
            )

    def names(self) -> list[str]:
        return sorted(state.name for state in self.states)

    def terminal(self) -> list[str]:
        return sorted(state.name for state in self.states if state.is_terminal)

    def running(self) -> list[str]:
        return sorted(
            state.name
            for state in self.states
            if state.sla_behaviour in ("START", "RUN")
        )

    def paused(self) -> list[str]:
        return sorted(
            state.name for state in self.states if state.sla_behaviour == "PAUSE"
        )

    def amended(self, version: str, *states: State) -> StateCatalogue:
        """Return a new catalogue version with the given states upserted by name."""
        return StateCatalogue(
            version,
            frozenset(
                {state.name: state for state in (*self.states, *states)}.values()
            ),
        )

    def transitions(self) -> list[tuple[str, str]]:
        return sorted(
            (state.name, target)
            for state in self.states
            for target in state.next_states
        )


# States not listed here default to RUN.
_SLA_BEHAVIOUR_BY_STATE = {
    "RECEIVED": "NONE",
    "RADICATED": "START",
    "ON_HOLD": "PAUSE",
    "CLOSED": "STOP",
    "ARCHIVED": "NONE",
}

DEFAULT_CATALOGUE = StateCatalogue(
    "states_v1",
    frozenset(
        State(
            name,
            name in TERMINAL_STATES,
            _SLA_BEHAVIOUR_BY_STATE.get(name, "RUN"),
            next_states,
        )
        for name, next_states in STATE_TRANSITIONS.items()
    ),
)
