"""Tests for parsing raw lines into Bronze events and building Silver entities."""

import json

from hypothesis import given
from hypothesis import strategies as st

from tests.build import (
    at,
    index_by_key,
    created,
    event_log,
    line,
    moved,
    records,
    values,
)
from ticketlake.functions.text import WHITE_SPACE
from ticketlake.operators import bronze, event_schema, silver

SAMPLE_UUID = "0f8fad5b-d9cb-469f-a165-70867728950e"
VALID_EVENT = created("e1", "t1")


def events(spark, *lines):
    return bronze.events(event_log(spark, *lines))


def make_event_json(**fields):
    return json.dumps(
        {
            "event_id": "e1",
            "ticket_id": "t1",
            "event_type": "MESSAGE_ADDED",
            "ts": "soon",
        }
        | fields
    )


def test_rejected_lines_report_first_applicable_reason(spark):
    # These lines are intentionally malformed.
    expected_reasons = {
        VALID_EVENT[:-5]: "not_json_object",
        VALID_EVENT + " x": "not_json_object",
        VALID_EVENT + "," + VALID_EVENT: "not_json_object",
        VALID_EVENT + "]": "not_json_object",
        f"[{VALID_EVENT}]": "not_json_object",
        '{"a": {"b": 1, "b": 2}}': "not_json_object",
        '{"a": NaN}': "not_json_object",
        "null": "not_json_object",
        make_event_json(event_id="", ts=None): "event_id",
        make_event_json(event_id=7): "event_id",
        make_event_json(ticket_id=None): "ticket_id",
        make_event_json(event_type="message_added"): "event_type",
        make_event_json(ts=""): "ts",
        make_event_json(data=None): "data",
        make_event_json(data="{}"): "data",
    }
    validated_df = bronze.validate_lines(
        event_log(spark, *expected_reasons, "", " \t", VALID_EVENT)
    )
    assert (
        index_by_key(bronze.rejected(validated_df), "line", "reason")
        == expected_reasons
    )


def test_accepts_missing_payload_and_unparseable_timestamp(spark):
    assert values(events(spark, make_event_json()), "ts", "source_channel", "data") == [
        (None, "unknown", "{}")
    ]


def test_extracts_source_channel_and_preserves_payload_nulls(spark):
    [event] = records(events(spark, created("e1", "t1", priority=None)).drop("payload"))
    assert (event["source_channel"], event["ts"]) == ("email", at(1, 10))
    assert json.loads(event["data"]) == {"source_channel": "email", "priority": None}


@given(
    st.lists(
        st.one_of(
            st.text(max_size=5),
            st.integers(0, len(VALID_EVENT)).map(lambda end: VALID_EVENT[:end]),
        ),
        min_size=30,
    )
)
def test_every_non_blank_line_is_accepted_or_rejected(spark, lines):
    validated_df = bronze.validate_lines(event_log(spark, *lines, VALID_EVENT))
    line_numbers = values(bronze.accepted(validated_df), "line_no") + values(
        bronze.rejected(validated_df), "line_no"
    )
    assert sorted(line_numbers) == [
        line_no
        for line_no, text in enumerate([*lines, VALID_EVENT], 1)
        if text.strip(WHITE_SPACE)
    ]


def test_event_type_filter_matches_unicode_escaped_values(spark):
    escaped = VALID_EVENT.replace(
        "TICKET", "".join(f"\\u{ord(letter):04X}" for letter in "TICKET")
    )
    other_event = line("e2", "t1", "MESSAGE_ADDED", text="TICKET_CREATED")
    assert values(
        bronze.events(event_log(spark, escaped, other_event), "TICKET_CREATED"),
        "event_id",
    ) == ["e1"]


def test_deduplication_keeps_first_occurrence(spark):
    events_df = events(spark, VALID_EVENT, created("e1", "t2", "2025-01-01T00:00:00Z"))
    assert values(bronze.deduplicate_events(events_df), "ticket_id", "copies") == [
        ("t1", 2)
    ]


def test_defaults_apply_to_missing_keys_but_not_to_nulls(spark):
    lines = (
        VALID_EVENT,
        created("e2", "t2", pqrs_type=None, priority=None, dane_city_code=5001),
    )
    actual = index_by_key(
        silver.tickets(events(spark, *lines)),
        "ticket_id",
        "pqrs_type",
        "priority",
        "current_status",
    )
    assert actual == {"t1": ("P", "media", "RECEIVED"), "t2": (None, None, "RECEIVED")}


def test_latest_event_uses_arrival_order_unless_event_time_is_requested(spark):
    events_df = events(
        spark,
        moved("e1", "t1", "CLOSED", "2026-01-02T12:00:00Z"),
        moved("e2", "t1", "ASSIGNED", "2026-01-02T09:00:00Z"),
        created("e3", "t1", external_id="old", priority="alta"),
        created("e4", "t1", external_id="new"),
        moved("e5", "never-created", "CLOSED"),
    )
    assert values(
        silver.tickets(events_df), "external_id", "priority", "current_status"
    ) == [("new", "media", "ASSIGNED")]
    assert values(silver.tickets(events_df, by_event_time=True), "current_status") == [
        "CLOSED"
    ]


def test_messages_normalise_role_text_and_length(spark):
    payloads = [
        {"role": "agent", "text": "sí 🙏"},
        {"text": 5, "text_len": 99},
        {"role": None, "text_len": "4"},
    ]
    events_df = events(
        spark,
        *(
            line(f"e{n}", "t1", "MESSAGE_ADDED", **data)
            for n, data in enumerate(payloads)
        ),
    )
    expected = [("AGENT", "sí 🙏", 4), ("CITIZEN", "", 99), ("CITIZEN", "", None)]
    assert values(silver.messages(events_df), "role", "text", "text_len") == expected


def test_preclassification_uses_embedded_prediction_or_falls_back_to_ticket(spark):
    prediction = {
        "predicted_pqrs_type": "R",
        "predicted_priority": "alta",
        "score": 0.93,
        "matched_keywords": ["cobro"],
    }
    events_df = events(
        spark,
        created("e1", "t1", preclassifier=prediction),
        created("e2", "t2", pqrs_type="Q", text="hola"),
    )
    columns = (
        "predicted_type",
        "predicted_priority",
        "score",
        "explanation.matched_keywords",
        "explanation.text_len",
    )
    predictions_df = silver.preclassification(events_df)
    assert values(predictions_df, *columns) == [
        ("R", "alta", 0.93, ["cobro"], 0),
        ("Q", "media", 0.0, [], 4),
    ]
    assert set(values(predictions_df, "model_type", "model_version")) == {
        ("rules", "rules_pqrs_v1")
    }


def test_attachment_sizes_must_be_64_bit_integers(spark):
    sizes = {"a": 2**40, "b": 2**63, "c": 12.0, "d": "12"}
    events_df = events(
        spark,
        *(
            line(event_id, "t1", "ATTACHMENT_ADDED", size_kb=size)
            for event_id, size in sizes.items()
        ),
    )
    assert index_by_key(silver.attachments(events_df), "attachment_id", "size_kb") == {
        "a": 2**40,
        "b": None,
        "c": None,
        "d": None,
    }


def test_payload_must_match_exactly_one_schema(spark):
    message = {"role": "agent", "text": ""}
    attachment = {"file_type": "pdf", "size_kb": 2**70}
    raw_df = event_log(
        spark,
        line(
            SAMPLE_UUID, SAMPLE_UUID.upper(), "STATUS_CHANGED", **message, free_key=None
        ),
        line(SAMPLE_UUID, SAMPLE_UUID, "ATTACHMENT_ADDED", **attachment),
        line(SAMPLE_UUID, SAMPLE_UUID, "MESSAGE_ADDED", **message, **attachment),
        line(
            SAMPLE_UUID,
            "t1",
            "MESSAGE_ADDED",
            "2026-01-01T10:00:00",
            **message,
            text_len=None,
        ),
        "{",
        "",
    )
    expected = [
        (3, "data"),
        (4, "ticket_id"),
        (4, "ts"),
        (4, "data"),
        (5, "not_json_object"),
    ]
    assert values(event_schema.find_violations(raw_df)) == expected


def test_preserves_mixed_numeric_unicode_and_ascii_payload_values(spark):
    payloads = [
        '{"status_from":1.50,"status_to":"Señal 🙏","actor_role":"agent","reason":{"z":"ñ","a":[-0]}}',
        '{"status_from":null,"status_to":"Se\\u00f1al","Reason":"other key","reason":false}',
        '{"status_from":"","status_to":"1.50"}',
    ]
    lines = [
        line("e", "t", "STATUS_CHANGED").replace("{}", payload) for payload in payloads
    ]
    status_events_df = silver.status_events(
        bronze.events(event_log(spark, *lines))
    ).orderBy("line_no")
    assert status_events_df.select(
        "status_from", "status_to", "actor_role", "reason"
    ).collect() == [
        ("1.50", "Señal 🙏", "AGENT", '{"z":"ñ","a":[-0]}'),
        (None, "Señal", "SYSTEM", "false"),
        ("", "1.50", "SYSTEM", None),
    ]


def test_preserves_numeric_literals_in_bronze_and_silver_with_or_without_reparsing(
    spark,
):
    literals = [
        "5001.0",
        "1e3",
        "1e400",
        "-0.12345678901234567890123",
        '[1.50,{"a-1":2E+2}]',
        "true",
    ]
    note = json.dumps('a "1.50" and \\' * 5_000)
    payloads = [f'{{"note":{note},"reason":{literal}}}' for literal in literals]
    lines = [
        line("e", "t", "STATUS_CHANGED").replace("{}", payload) for payload in payloads
    ]
    events_df = bronze.events(event_log(spark, *lines))
    assert values(events_df, "data") == payloads
    for input_df in (
        events_df,
        bronze.with_payload(events_df.drop("payload", "payload_source")),
    ):
        assert values(silver.status_events(input_df), "reason") == literals
