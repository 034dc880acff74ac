"""Queries over the raw event log: rejected lines, schema violations and the Silver entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake import domain
from ticketlake.operators import bronze, event_schema, silver
from ticketlake.plans.layout import REJECTED_LINES, SILVER_ATTACHMENTS, SILVER_TICKETS
from ticketlake.plans.silver import write_silver
from ticketlake.queries import sql
from ticketlake.queries.defaults import RUN_ID
from ticketlake.session import new_workspace
from ticketlake.sources.tables import read_table, repartition_if_small


def _read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "event_log"))


def _type(path: str) -> str:
    return f"json_type(doc, '$.{path}')"


def _json_text_sql(path: str) -> str:
    return f"json_extract_string(doc, '$.{path}')"


def _json_string_sql(path: str) -> str:
    return f"if({_type(path)} = 'VARCHAR', {_json_text_sql(path)}, NULL)"


def _json_integer_sql(path: str) -> str:
    return f"if({_type(path)} IN ('BIGINT', 'UBIGINT'), TRY_CAST({_json_text_sql(path)} AS BIGINT), NULL)"


def _default_if_absent_sql(path: str, value: str, default: str) -> str:
    return f"if({_type(path)} IS NULL, {default}, {value})"


def _string_or_default_sql(path: str, default: str) -> str:
    return _default_if_absent_sql(path, _json_string_sql(path), default)


_TEXT = f"coalesce({_json_string_sql('data.text')}, '')"
_TEXT_LENGTH = _default_if_absent_sql(
    "data.text_len", _json_integer_sql("data.text_len"), f"length({_TEXT})"
)

VALIDATED_LINES = f"""(
    SELECT *, CASE
        WHEN doc IS NULL THEN 'not_json_object'
        WHEN coalesce({_json_string_sql("event_id")}, '') = '' THEN 'event_id'
        WHEN coalesce({_json_string_sql("ticket_id")}, '') = '' THEN 'ticket_id'
        WHEN coalesce({_json_text_sql("event_type")}, '') NOT IN {domain.EVENT_TYPES} THEN 'event_type'
        WHEN coalesce({_json_string_sql("ts")}, '') = '' THEN 'ts'
        WHEN {_type("data")} <> 'OBJECT' THEN 'data' END AS reason
    FROM (
        SELECT * EXCLUDE (doc), if(json_type(doc) = 'OBJECT' AND list_unique(json_keys(doc)) = len(json_keys(doc)),
                                   doc, NULL) AS doc
        FROM (SELECT *, if(json_valid(line), line, NULL) AS doc FROM event_log WHERE {sql.strip("line")} <> '')))"""

EVENTS = f"""(
    SELECT line_no, batch_day, doc, {_json_text_sql("event_id")} AS event_id, {_json_text_sql("ticket_id")} AS ticket_id,
           {_json_text_sql("event_type")} AS event_type, {sql.parse_timestamp(_json_text_sql("ts"))} AS ts,
           coalesce(nullif({_json_string_sql("data.source_channel")}, ''), 'unknown') AS source_channel,
           coalesce({_json_text_sql("data")}, '{{}}') AS data
    FROM {VALIDATED_LINES} WHERE reason IS NULL)"""


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with an invalid event envelope, keeping the raw line and the rejection reason."""
    rejected_df = bronze.rejected(
        bronze.validate_lines(_read_event_log(spark, data_dir))
    )
    return REJECTED_LINES.save(rejected_df, new_workspace(spark), RUN_ID).drop("run_id")


BRONZE_REJECTS_SQL = (
    f"SELECT line_no, line, reason FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"
)


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's violations of the published event schema, so that producers can fix them."""
    return event_schema.find_violations(_read_event_log(spark, data_dir))


def _field_check_sql(field: str, expected: str, *, required: bool = False) -> str:
    """Build a predicate that checks a payload field against ``expected``: 'string', 'integer' or a list of values."""
    path = f"data.{field}"
    type_checks = {
        "string": f"{_type(path)} = 'VARCHAR'",
        "integer": f"{_type(path)} IN ('BIGINT', 'UBIGINT')",
    }
    is_valid = f"coalesce({type_checks.get(expected, f'{_json_text_sql(path)} IN {expected}')}, false)"
    return is_valid if required else f"({is_valid} OR {_type(path)} IS NULL)"


CONTRACT_VIOLATIONS_SQL = rf"""
    SELECT line_no, unnest(if(doc IS NULL, ['not_json_object'], list_distinct([
        if(regexp_full_match({_json_string_sql("event_id")}, {sql.UUID}), NULL, 'event_id'),
        if(regexp_full_match({_json_string_sql("ticket_id")}, {sql.UUID}), NULL, 'ticket_id'),
        if({_json_text_sql("event_type")} IN {domain.EVENT_TYPES}, NULL, 'event_type'),
        if({sql.parse_timestamp(_json_text_sql("ts"))} IS NOT NULL AND regexp_matches({_json_text_sql("ts")}, '(Z|[+-]\d\d:\d\d)$'), NULL, 'ts'),
        if(({_field_check_sql("external_id", "string", required=True)}
            AND {_field_check_sql("source_channel", str(domain.CHANNELS), required=True)}
            AND {_field_check_sql("pqrs_type", "('P', 'Q', 'R', 'S')")} AND {_field_check_sql("priority", str(domain.PRIORITIES))}
            AND {_field_check_sql("geo_region", "string")} AND {_field_check_sql("geo_municipio", "string")})::INT
           + ({_field_check_sql("role", "('citizen', 'agent')", required=True)}
              AND {_field_check_sql("text", "string", required=True)} AND {_field_check_sql("text_len", "integer")})::INT
           + ({_field_check_sql("status_from", "string", required=True)} AND {_field_check_sql("status_to", "string", required=True)}
              AND {_field_check_sql("actor_role", "('system', 'agent')")})::INT
           + ({_field_check_sql("file_type", "string", required=True)} AND {_field_check_sql("size_kb", "integer", required=True)}
              AND {_field_check_sql("source_channel", "string")})::INT = 1, NULL, 'data')]))) AS rule
    FROM {VALIDATED_LINES}"""


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accepted events, keeping the first delivery of each and its delivery count."""
    return bronze.deduplicate_events(bronze.events(_read_event_log(spark, data_dir)))


DEDUPE_EVENTS_SQL = f"""
    SELECT event_id, line_no, ticket_id, event_type, ts, count(*) OVER (PARTITION BY event_id) AS copies
    FROM {EVENTS} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_no) = 1"""


def silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's current record, built from its last creation event and last status change."""
    return silver.tickets(
        bronze.events(_read_event_log(spark, data_dir), *silver.TICKET_EVENTS)
    )


def tickets_sql(events_subquery: str = EVENTS, order: str = "line_no DESC") -> str:
    """Build the SQL that derives current ticket records from a subquery of accepted events."""

    def latest_event_sql(event_type: str) -> str:
        return f"""(SELECT * FROM accepted WHERE event_type = '{event_type}'
                    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY {order}) = 1)"""

    return f"""
        WITH accepted AS MATERIALIZED (SELECT * FROM {events_subquery})
        SELECT ticket_id, {_json_text_sql("data.external_id")} AS external_id, {_json_text_sql("data.source_channel")} AS source_channel,
               {_default_if_absent_sql("data.pqrs_type", _json_text_sql("data.pqrs_type"), "'P'")} AS pqrs_type,
               {_default_if_absent_sql("data.priority", _json_text_sql("data.priority"), "'media'")} AS priority,
               coalesce(nullif(status_to, ''), 'RECEIVED') AS current_status,
               {_json_text_sql("data.geo_region")} AS region, {_json_text_sql("data.geo_region")} AS department_name,
               {_json_text_sql("data.geo_municipio")} AS city_name, {_json_text_sql("data.dane_city_code")} AS dane_city_code,
               ts AS created_at, {sql.parse_timestamp(_json_text_sql("data.radicated_at"))} AS radicated_at,
               {sql.parse_timestamp(_json_text_sql("data.sla_due_at"))} AS sla_due_at,
               {sql.parse_timestamp(_json_text_sql("data.closed_at"))} AS closed_at
        FROM {latest_event_sql("TICKET_CREATED")}
        LEFT JOIN (SELECT ticket_id, {_json_text_sql("data.status_to")} AS status_to FROM {latest_event_sql("STATUS_CHANGED")})
        USING (ticket_id)"""


SILVER_TICKETS_SQL = tickets_sql()


def tickets_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ticket records using event-time ordering, so a late-arriving event cannot overwrite a newer status."""
    events_df = bronze.events(_read_event_log(spark, data_dir), *silver.TICKET_EVENTS)
    return silver.tickets(events_df, by_event_time=True)


TICKETS_BY_EVENT_TIME_SQL = tickets_sql(order="ts DESC NULLS LAST, line_no DESC")


def silver_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message history with normalised roles and deterministic message IDs."""
    return silver.messages(
        bronze.events(_read_event_log(spark, data_dir), domain.MESSAGE_ADDED)
    )


SILVER_MESSAGES_SQL = f"""
    SELECT line_no, concat_ws('-', hash[1:8], hash[9:12], '8' || hash[14:16], 'a' || hash[18:20], hash[21:32])
           AS message_id, event_id, ticket_id, ts, coalesce(upper({_json_string_sql("data.role")}), 'CITIZEN') AS role,
           {_TEXT} AS text, {_TEXT_LENGTH} AS text_len
    FROM (SELECT *, sha256('message:' || event_id) AS hash FROM {EVENTS} WHERE event_type = 'MESSAGE_ADDED')"""


def silver_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of status changes."""
    return silver.status_events(
        bronze.events(_read_event_log(spark, data_dir), domain.STATUS_CHANGED)
    )


SILVER_STATUS_EVENTS_SQL = f"""
    SELECT line_no, event_id, ticket_id, ts, {_json_text_sql("data.status_from")} AS status_from,
           {_json_text_sql("data.status_to")} AS status_to, coalesce(upper({_json_text_sql("data.actor_role")}), 'SYSTEM') AS actor_role,
           {_json_text_sql("data.reason")} AS reason
    FROM {EVENTS} WHERE event_type = 'STATUS_CHANGED'"""


def silver_preclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the prediction from each creation event and flatten its explanation into columns."""
    predictions_df = silver.preclassification(
        bronze.events(_read_event_log(spark, data_dir), domain.TICKET_CREATED)
    )
    return predictions_df.select("*", "explanation.*").drop("ts", "explanation")


_PRECLASSIFIER_PATH = "data.preclassifier"
_SCORE = f"if({_type(f'{_PRECLASSIFIER_PATH}.score')} IN ('BIGINT', 'UBIGINT', 'DOUBLE'), {_json_text_sql(f'{_PRECLASSIFIER_PATH}.score')}, NULL)::DOUBLE"
_KEYWORDS = f"if({_type(f'{_PRECLASSIFIER_PATH}.matched_keywords')} = 'ARRAY', {_json_text_sql(f'{_PRECLASSIFIER_PATH}.matched_keywords[*]')}, NULL)"

SILVER_PRECLASSIFICATION_SQL = f"""
    SELECT line_no, ticket_id, 'rules' AS model_type,
           {_string_or_default_sql(f"{_PRECLASSIFIER_PATH}.rules_version", "'rules_pqrs_v1'")} AS model_version,
           {_string_or_default_sql(f"{_PRECLASSIFIER_PATH}.predicted_pqrs_type", _string_or_default_sql("data.pqrs_type", "'P'"))} AS predicted_type,
           {_string_or_default_sql(f"{_PRECLASSIFIER_PATH}.predicted_priority", _string_or_default_sql("data.priority", "'media'"))} AS predicted_priority,
           {_default_if_absent_sql(f"{_PRECLASSIFIER_PATH}.score", _SCORE, "0")} AS score, {_json_string_sql(f"{_PRECLASSIFIER_PATH}.topic")} AS topic,
           {_default_if_absent_sql(f"{_PRECLASSIFIER_PATH}.matched_keywords", _KEYWORDS, "[]")} AS matched_keywords,
           {_json_string_sql("data.subject")} AS subject, {_TEXT_LENGTH} AS text_len
    FROM {EVENTS} WHERE event_type = 'TICKET_CREATED'"""


def silver_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write attachment metadata to Silver, partitioned by month, and return it."""
    events_df = bronze.events(_read_event_log(spark, data_dir), domain.ATTACHMENT_ADDED)
    silver_dir = new_workspace(spark)
    write_silver(events_df, SILVER_ATTACHMENTS, silver_dir, RUN_ID)
    return SILVER_ATTACHMENTS.read(spark, silver_dir, RUN_ID).drop("run_id", "month")


SILVER_ATTACHMENTS_SQL = f"""
    SELECT event_id AS attachment_id, ticket_id, ts, {_json_string_sql("data.file_type")} AS file_type,
           {_json_integer_sql("data.size_kb")} AS size_kb, source_channel
    FROM {EVENTS} WHERE event_type = 'ATTACHMENT_ADDED'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY line_no) = 1"""


def tickets_as_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Silver tickets as JSON Lines, including null fields, and read them back."""
    events_df = bronze.events(_read_event_log(spark, data_dir), *silver.TICKET_EVENTS)
    silver_dir = new_workspace(spark)
    write_silver(events_df, SILVER_TICKETS, silver_dir, RUN_ID, "json")
    return SILVER_TICKETS.read(spark, silver_dir, RUN_ID).drop("run_id", "month")


TICKETS_AS_JSON_LINES_SQL = SILVER_TICKETS_SQL
