"""Parse raw lines into Bronze events, validating the envelope to accept or reject each line without a shuffle."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.domain import EVENT_TYPES, UNKNOWN
from ticketlake.functions.json_value import JsonValue, get_json_object_verbatim
from ticketlake.functions.rows import first_failed_rule, record
from ticketlake.functions.text import is_blank, default_if_empty
from ticketlake.functions.times import parse_iso_timestamp

BLANK = "blank"
NOT_JSON_OBJECT = "not_json_object"

ENVELOPE_COLUMNS = (
    "line_no",
    "event_id",
    "ticket_id",
    "event_type",
    "ts",
    "source_channel",
)


def parsed_event() -> JsonValue:
    """Return an accessor for the JSON event parsed by ``parse_lines``."""
    return JsonValue("parsed", "$[0]", source="line", source_path="$")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line as JSON and record any parse error in ``unreadable``.

    The error is ``BLANK``, ``NOT_JSON_OBJECT``, or null if the line is exactly one object with no duplicate keys.
    """
    # Spark's parser ignores anything after the first value. To detect trailing content, wrap the line
    # in an array followed by a sentinel, which is the second element only if nothing trails the first.
    sentinel = F.xxhash64("line").cast("string")
    parsed = F.try_parse_json(
        F.concat(F.lit("["), "line", F.lit(","), sentinel, F.lit("]"))
    )
    is_single_object = (
        F.try_variant_get("parsed", "$[1]", "string") == sentinel
    ) & parsed_event().is_object()
    parse_error = (
        F.when(is_single_object, None)
        .when(is_blank("line"), BLANK)
        .otherwise(NOT_JSON_OBJECT)
    )
    return lines_df.withColumn("parsed", parsed).withColumn("unreadable", parse_error)


@cache
def _envelope_fields() -> Column:
    event = parsed_event()
    fields = record(
        fault=F.col("unreadable"),
        event_type=event["event_type"].ascii_text(),
        **{
            key: F.when(event[key].is_string(), event[key].ascii_text())
            for key in ("event_id", "ticket_id", "ts")
        },
        data_ok=event["data"].is_object() | event["data"].is_absent(),
    )
    # The generator blocks predicate pushdown. Without it, each predicate would re-parse the line.
    return F.inline(F.array(fields))


@cache
def _validation_columns() -> list[Column | str]:
    event = parsed_event()
    data = event["data"]
    rules = {
        "event_id": F.col("event_id") != "",
        "ticket_id": F.col("ticket_id") != "",
        "event_type": F.col("event_type").isin(*EVENT_TYPES),
        "ts": F.col("ts") != "",
        "data": F.col("data_ok"),
    }
    return [
        *(event[key].exact(F.col(key)).alias(key) for key in ("event_id", "ticket_id")),
        "event_type",
        parse_iso_timestamp("ts").alias("ts"),
        default_if_empty(data["source_channel"].string(), UNKNOWN).alias(
            "source_channel"
        ),
        F.coalesce(get_json_object_verbatim("line", "$.data"), F.lit("{}")).alias(
            "data"
        ),
        data.variant().alias("payload"),
        F.col("line").alias("payload_source"),
        F.coalesce("fault", first_failed_rule(rules)).alias("reason"),
    ]


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return each line with its envelope, payload and rejection ``reason``, which is null for accepted lines.

    The payload has two forms: ``data`` is JSON text for storage, and ``payload`` is the parsed variant
    for building Silver directly. Column pruning means Spark computes only the one that is used.
    """
    return (
        parse_lines(lines_df)
        .select("*", _envelope_fields())
        .select(*lines_df.columns, *_validation_columns())
    )


def select_storage_columns(validated_df: DataFrame) -> DataFrame:
    """Select only the stored columns, so that one cached parse can feed both the accepted and rejected outputs."""
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    return validated_df.select(
        *ENVELOPE_COLUMNS, "data", "reason", rejected_line.alias("line")
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the events that passed validation, without trimming, case normalisation or deduplication."""
    return validated_df.filter(F.col("reason").isNull()).drop("line", "reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection reason. Blank lines are skipped."""
    return validated_df.filter(F.col("reason") != BLANK).select(
        "line_no", "line", "reason"
    )


def events(lines_df: DataFrame, *event_types: str) -> DataFrame:
    """Return the accepted events of the given types, or of all types if none are given."""
    if not event_types:
        return accepted(validate_lines(lines_df))
    # Pre-filter by substring, which is far cheaper than parsing. An event type can only appear
    # literally or with \u004x and \u005x escapes.
    prefilters = (
        F.col("line").contains(substring)
        for substring in (*event_types, r"\u004", r"\u005")
    )
    candidates_df = lines_df.filter(reduce(or_, prefilters))
    return accepted(validate_lines(candidates_df)).filter(
        F.col("event_type").isin(*event_types)
    )


def with_payload(stored_events_df: DataFrame) -> DataFrame:
    """Parse the ``data`` of stored Bronze events into the ``payload`` that Silver is built from."""
    payload_source = F.concat(F.lit('{"data":'), "data", F.lit("}"))
    return stored_events_df.withColumns(
        {"payload": F.parse_json("data"), "payload_source": payload_source}
    )


def payload() -> JsonValue:
    """Return an accessor for the payload of events produced by ``events`` or ``with_payload``."""
    return JsonValue("payload", "$", source="payload_source", source_path="$.data")


def deduplicate_events(bronze_events_df: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the first line and counting deliveries in ``copies``."""
    first_record = F.min_by(
        F.struct("line_no", "ticket_id", "event_type", "ts"), "line_no"
    )
    deduplicated_df = bronze_events_df.groupBy("event_id").agg(
        first_record.alias("first"), F.count("*").alias("copies")
    )
    return deduplicated_df.select("event_id", "first.*", "copies")
