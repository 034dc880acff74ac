"""Strict validation of raw lines against the published event schema.

Bronze ingestion only requires a usable envelope. This validation reports every violation that a producer should fix.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake import domain
from ticketlake.functions.json_value import JsonValue
from ticketlake.functions.rows import failed_rules, holds
from ticketlake.functions.text import is_uuid
from ticketlake.functions.times import parse_iso_timestamp
from ticketlake.operators.bronze import BLANK, parse_lines, parsed_event


@dataclass(frozen=True)
class Field:
    """A payload field definition: a string, one of ``choices``, or an integer. An explicit null is always invalid."""

    required: bool = False
    choices: tuple[str, ...] = ()
    integer: bool = False

    def fits(self, value: JsonValue) -> Column:
        if self.choices:
            is_valid = value.ascii_text().isin(*self.choices)
        else:
            is_valid = value.is_integer() if self.integer else value.is_string()
        return holds(is_valid) if self.required else holds(is_valid) | value.is_absent()


# Payload schema for each event type. Additional keys are allowed and not validated.
PAYLOAD_SCHEMAS = {
    domain.TICKET_CREATED: {
        "external_id": Field(required=True),
        "source_channel": Field(required=True, choices=domain.CHANNELS),
        "pqrs_type": Field(choices=tuple(domain.REQUEST_TYPES)),
        "priority": Field(choices=domain.PRIORITIES),
        "geo_region": Field(),
        "geo_municipio": Field(),
    },
    domain.MESSAGE_ADDED: {
        "role": Field(required=True, choices=("citizen", "agent")),
        "text": Field(required=True),
        "text_len": Field(integer=True),
    },
    domain.STATUS_CHANGED: {
        "status_from": Field(required=True),
        "status_to": Field(required=True),
        "actor_role": Field(choices=("system", "agent")),
    },
    domain.ATTACHMENT_ADDED: {
        "file_type": Field(required=True),
        "size_kb": Field(required=True, integer=True),
        "source_channel": Field(),
    },
}


def _matches_schema(payload: JsonValue, schema: Mapping[str, Field]) -> Column:
    return reduce(and_, (field.fits(payload[key]) for key, field in schema.items()))


def find_violations(lines_df: DataFrame) -> DataFrame:
    """Return one row for each rule violated by each non-blank line.

    A payload must match exactly one payload schema, regardless of the event type.
    """
    event = parsed_event()
    match_count = sum(
        _matches_schema(event["data"], schema).cast("int")
        for schema in PAYLOAD_SCHEMAS.values()
    )
    rules = {
        "event_id": is_uuid(event["event_id"].ascii_text()),
        "ticket_id": is_uuid(event["ticket_id"].ascii_text()),
        "event_type": event["event_type"].ascii_text().isin(*domain.EVENT_TYPES),
        "ts": parse_iso_timestamp(
            event["ts"].ascii_text(), offset_required=True
        ).isNotNull(),
        "data": match_count == 1,
    }
    violated_rules = F.when(
        F.col("unreadable").isNull(), failed_rules(rules)
    ).otherwise(F.array("unreadable"))
    violations_df = parse_lines(lines_df).select(
        "line_no", F.explode(violated_rules).alias("rule")
    )
    return violations_df.filter(F.col("rule").isNotNull() & (F.col("rule") != BLANK))
