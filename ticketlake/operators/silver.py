"""Transform Bronze events into Silver tickets, messages, status changes, predictions and attachments.

Input events must have a parsed ``payload``, as returned by ``bronze.events`` and
``bronze.with_payload``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake import domain
from ticketlake.functions.json_value import (
    JsonValue,
    make_number_marker,
    unquote_numbers,
)
from ticketlake.functions.rows import record
from ticketlake.functions.text import deterministic_uuid, default_if_empty
from ticketlake.functions.times import parse_iso_timestamp
from ticketlake.operators.bronze import payload
from ticketlake.operators.merge import first_per_key, last_per_key

# The event types that a ticket's record is built from.
TICKET_EVENTS = (domain.TICKET_CREATED, domain.STATUS_CHANGED)

_LABEL_KEYS = ("external_id", "source_channel", "pqrs_type", "priority", "status_to")
_PLACE_KEYS = ("geo_region", "geo_municipio", "dane_city_code")


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _read_or_default(
    value: JsonValue, reader: Callable[[JsonValue], Column], default: object
) -> Column:
    """Read a JSON value, using ``default`` only if the key is missing. An explicit null is preserved."""
    return F.when(value.is_absent(), default).otherwise(reader(value))


def _text(data: JsonValue) -> Column:
    return F.coalesce(data["text"].string(), F.lit(""))


def _text_length(data: JsonValue) -> Column:
    return _read_or_default(data["text_len"], JsonValue.integer, F.length(_text(data)))


@cache
def _text_extraction_steps(keys: tuple[str, ...]) -> list[Column]:
    data = payload()
    ascii_texts = F.col("ascii_texts")
    reparsed_texts = F.col("reread_texts")
    number_marker = F.col("seal")
    steps = [
        record(
            ascii_texts=data.ascii_texts(keys), seal=make_number_marker(data.source)
        ),
        record(reread_texts=data.reread(keys, ascii_texts, number_marker)),
        record(
            **{
                f"sent_{key}": F.coalesce(
                    unquote_numbers(reparsed_texts[key], number_marker),
                    ascii_texts[key],
                )
                for key in keys
            }
        ),
    ]
    return [F.inline(F.array(step)) for step in steps]


def _with_payload_strings(events: DataFrame, *keys: str) -> DataFrame:
    """Extract each of the payload's ``keys`` into a string column named ``sent_<key>``.

    A line is reparsed only if one of the values contains a number or non-ASCII text, and then only once for all keys.
    The JVM does not JIT-compile methods over 8,000 bytes, so each step is a generator, which gets its own codegen method.
    """
    for step in _text_extraction_steps(keys):
        events = events.select("*", step)
    return events


@cache
def _fact_columns(by_event_time: bool) -> Column:
    data = payload()
    sort_key = F.struct("ts", "line_no") if by_event_time else F.col("line_no")
    creation = record(
        position=sort_key,
        external_id=F.col("sent_external_id"),
        source_channel=F.col("sent_source_channel"),
        pqrs_type=F.coalesce(
            "sent_pqrs_type", F.when(data["pqrs_type"].is_absent(), domain.DEFAULT_TYPE)
        ),
        priority=F.coalesce(
            "sent_priority",
            F.when(data["priority"].is_absent(), domain.DEFAULT_PRIORITY),
        ),
        region=F.col("sent_geo_region"),
        city_name=F.col("sent_geo_municipio"),
        dane_city_code=F.col("sent_dane_city_code"),
        created_at=F.col("ts"),
        **{
            name: parse_iso_timestamp(data[name].ascii_text())
            for name in ("radicated_at", "sla_due_at", "closed_at")
        },
    )
    status = record(position=sort_key, status_to=F.col("sent_status_to"))
    facts = record(
        creation=F.when(_is_event_type(domain.TICKET_CREATED), creation),
        status=F.when(_is_event_type(domain.STATUS_CHANGED), status),
    )
    # A generator gets its own codegen method. If fused with the parsing code, the method would
    # exceed the JVM's size limit for JIT compilation.
    return F.inline(F.array(facts))


def _extract_event_facts(events: DataFrame, by_event_time: bool) -> DataFrame:
    return _with_payload_strings(events, *_LABEL_KEYS, *_PLACE_KEYS).select(
        "ticket_id", _fact_columns(by_event_time)
    )


def ticket_versions(events: DataFrame) -> DataFrame:
    """Return one ticket version per creation event, without a status. ``arrival`` is the line number."""
    versions = _extract_event_facts(
        events.filter(_is_event_type(domain.TICKET_CREATED)), False
    ).select("ticket_id", "creation.*")
    return versions.withColumnRenamed("position", "arrival").withColumn(
        "department_name", F.col("region")
    )


def ticket_facts(events: DataFrame, *, by_event_time: bool = False) -> DataFrame:
    """Return the latest ``creation`` and ``status`` for each ticket; either may be null.

    Events are ordered by line number, or by timestamp and then line number if ``by_event_time`` is set.
    """
    return combine_facts(
        _extract_event_facts(
            events.filter(F.col("event_type").isin(*TICKET_EVENTS)), by_event_time
        )
    )


def combine_facts(facts: DataFrame) -> DataFrame:
    """Merge ``ticket_facts`` from any number of batches, in any order, into one row per ticket."""
    # Streaming state columns are named after their aggregate functions, and duplicate names make the state unreadable.
    latest_status = F.max_by("status", "status.position")
    return facts.groupBy("ticket_id").agg(
        F.max("creation").alias("creation"), latest_status.alias("status")
    )


def tickets_from_facts(facts: DataFrame) -> DataFrame:
    """Build the current record for each ticket that has a creation event."""
    return facts.filter(F.col("creation").isNotNull()).select(
        "ticket_id",
        "creation.external_id",
        "creation.source_channel",
        "creation.pqrs_type",
        "creation.priority",
        default_if_empty("status.status_to", domain.INITIAL_STATE).alias(
            "current_status"
        ),
        "creation.region",
        F.col("creation.region").alias("department_name"),
        "creation.city_name",
        "creation.dane_city_code",
        "creation.created_at",
        "creation.radicated_at",
        "creation.sla_due_at",
        "creation.closed_at",
    )


def tickets(events: DataFrame, *, by_event_time: bool = False) -> DataFrame:
    """Build one record per ticket from its latest creation event and latest status change.

    Both come from a single aggregation, which avoids a join that a hot ticket could skew.
    """
    return tickets_from_facts(ticket_facts(events, by_event_time=by_event_time))


def requests(events: DataFrame) -> DataFrame:
    """Return the subject and body of each ticket's latest creation event. Non-string values become empty strings."""
    data = payload()
    subject = F.coalesce(data["subject"].string(), F.lit(""))
    request_versions = events.filter(_is_event_type(domain.TICKET_CREATED)).select(
        "line_no",
        "ticket_id",
        F.col("ts").alias("created_at"),
        subject.alias("subject"),
        _text(data).alias("body"),
    )
    return last_per_key(request_versions, ["ticket_id"], "line_no")


def messages(events: DataFrame) -> DataFrame:
    """Return one row per message event. ``message_id`` is derived from the event id, so reloads are idempotent."""
    data = payload()
    return events.filter(_is_event_type(domain.MESSAGE_ADDED)).select(
        "line_no",
        deterministic_uuid("message", "event_id").alias("message_id"),
        "event_id",
        "ticket_id",
        "ts",
        F.coalesce(F.upper(data["role"].string()), F.lit("CITIZEN")).alias("role"),
        _text(data).alias("text"),
        _text_length(data).alias("text_len"),
    )


def status_events(events: DataFrame) -> DataFrame:
    """Return one row per status change, including invalid transitions."""
    changes = _with_payload_strings(
        events.filter(_is_event_type(domain.STATUS_CHANGED)),
        "status_from",
        "status_to",
        "actor_role",
        "reason",
    )
    return changes.select(
        "line_no",
        "event_id",
        "ticket_id",
        "ts",
        F.col("sent_status_from").alias("status_from"),
        F.col("sent_status_to").alias("status_to"),
        F.coalesce(F.upper("sent_actor_role"), F.lit("SYSTEM")).alias("actor_role"),
        F.col("sent_reason").alias("reason"),
    )


def preclassification(events: DataFrame) -> DataFrame:
    """Extract the upstream preclassifier's prediction from each creation event, defaulting to the ticket's labels."""
    data = payload()
    prediction = data["preclassifier"]

    def read_string(value: JsonValue, default: object) -> Column:
        return _read_or_default(value, JsonValue.string, default)

    ticket_type = read_string(data["pqrs_type"], domain.DEFAULT_TYPE)
    ticket_priority = read_string(data["priority"], domain.DEFAULT_PRIORITY)
    explanation = record(
        topic=prediction["topic"].string(),
        matched_keywords=_read_or_default(
            prediction["matched_keywords"], JsonValue.strings, F.array()
        ),
        subject=data["subject"].string(),
        text_len=_text_length(data),
    )
    return events.filter(_is_event_type(domain.TICKET_CREATED)).select(
        "line_no",
        "ticket_id",
        "ts",
        F.lit("rules").alias("model_type"),
        read_string(prediction["rules_version"], domain.RULES_VERSION).alias(
            "model_version"
        ),
        read_string(prediction["predicted_pqrs_type"], ticket_type).alias(
            "predicted_type"
        ),
        read_string(prediction["predicted_priority"], ticket_priority).alias(
            "predicted_priority"
        ),
        _read_or_default(prediction["score"], JsonValue.number, 0.0).alias("score"),
        explanation.alias("explanation"),
    )


def attachments(events: DataFrame) -> DataFrame:
    """Return attachment metadata, deduplicated by keeping the first delivery of each event."""
    data = payload()
    attachment_events = events.filter(_is_event_type(domain.ATTACHMENT_ADDED)).select(
        "line_no",
        F.col("event_id").alias("attachment_id"),
        "ticket_id",
        "ts",
        data["file_type"].string().alias("file_type"),
        data["size_kb"].integer().alias("size_kb"),
        "source_channel",
    )
    return first_per_key(attachment_events, ["attachment_id"], "line_no").drop(
        "line_no"
    )
