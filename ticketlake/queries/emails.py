"""Queries for the email channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ticketlake.models import annotator, directory
from ticketlake.operators import emails
from ticketlake.plans import emails as jobs
from ticketlake.plans import learning
from ticketlake.queries import sql
from ticketlake.queries.defaults import RUN_ID
from ticketlake.queries.models import keyword_classification_sql
from ticketlake.session import materialize, new_workspace
from ticketlake.sources.tables import read_table, repartition_if_small


def _read_flattened_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return emails.flatten(read_table(spark, data_dir, "raw_emails"))


def _read_annotated_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    flattened_df = emails.flatten(
        repartition_if_small(read_table(spark, data_dir, "raw_emails"))
    )
    return annotator.annotate(flattened_df, read_table(spark, data_dir, "entity_names"))


def bronze_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw emails to Bronze as a flat, typed table and return it. No rows are dropped."""
    bronze_df = jobs.write_bronze(
        read_table(spark, data_dir, "raw_emails"), new_workspace(spark), RUN_ID
    )
    return bronze_df.drop("source_folder")


BRONZE_EMAIL_SQL = f"""
    SELECT *, {sql.day("coalesce(received_timestamp, ingestion_timestamp)")} AS day, 'run-001' AS run_id
    FROM (SELECT event_id, source, tenant_id, {sql.parse_timestamp("ingestion_timestamp")} AS ingestion_timestamp,
                 email.message_id, lower({sql.strip("email.from_address")}) AS sender_email,
                 coalesce(len(email.to_addresses), 0)::INT AS recipient_count, email.subject, email.body,
                 coalesce(length(email.body), 0)::INT AS body_length,
                 coalesce(len(email.attachments), 0) > 0 AS has_attachments,
                 coalesce(len(email.attachments), 0)::INT AS attachment_count,
                 {sql.parse_timestamp("email.received_timestamp")} AS received_timestamp
          FROM raw_emails)"""


def silver_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated emails to Silver and return them with their predicted type and priority."""
    return jobs.write_silver(
        _read_flattened_emails(spark, data_dir), new_workspace(spark), RUN_ID
    ).select(
        "event_id",
        "tenant_id",
        "message_id",
        "sender_email",
        "day",
        "pqrs_type",
        "priority",
        "priority_score",
        "model_version",
    )


_DEDUPLICATED_EMAILS = f"""(
    SELECT * FROM ({BRONZE_EMAIL_SQL}) WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_timestamp NULLS LAST, message_id NULLS LAST,
        subject NULLS LAST, body NULLS LAST, tenant_id NULLS LAST, sender_email NULLS LAST, day NULLS LAST) = 1)"""

SILVER_EMAIL_SQL = f"""
    SELECT event_id, tenant_id, message_id, sender_email, day, predicted_type AS pqrs_type,
           predicted_priority AS priority, priority_score, model_version
    FROM {keyword_classification_sql(_DEDUPLICATED_EMAILS)}"""


def email_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily email KPIs per tenant: volume by type, priority and SLA breach ratio."""
    messages_df = read_table(spark, data_dir, "messages")
    tickets_df = read_table(spark, data_dir, "tickets")
    classified_df = emails.classify(_read_flattened_emails(spark, data_dir))
    return jobs.write_gold(
        classified_df, messages_df, tickets_df, new_workspace(spark), RUN_ID
    ).drop("run_id")


EMAIL_DAILY_KPIS_SQL = f"""
    SELECT day, coalesce(tenant_id, 'unknown') AS tenant_id, count(*) AS total_emails,
           count(*) FILTER (mail.pqrs_type = 'P') AS petitions, count(*) FILTER (mail.pqrs_type = 'Q') AS complaints,
           count(*) FILTER (mail.pqrs_type = 'R') AS claims, count(*) FILTER (mail.pqrs_type = 'S') AS suggestions,
           avg(priority_score) AS avg_priority, avg((mail.priority = 'alta')::INT) AS high_priority_ratio,
           avg((closed_at > sla_due_at)::INT) AS sla_breach_ratio
    FROM ({SILVER_EMAIL_SQL}) AS mail LEFT JOIN messages USING (message_id) LEFT JOIN tickets USING (ticket_id)
    WHERE day IS NOT NULL GROUP BY 1, 2"""


def email_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log the critical data quality checks per tenant. The report is returned even if checks fail."""
    return jobs.check_bronze(
        _read_flattened_emails(spark, data_dir), new_workspace(spark), RUN_ID
    ).drop("layer", "checked_at", "run_id")


EMAIL_QUALITY_GATE_SQL = f"""
    SELECT *, if(failed_count = 0, 'PASS', 'CRITICAL') AS status
    FROM (SELECT coalesce(tenant_id, 'unknown') AS tenant_id,
                 unnest(['event_id_unique', 'message_id_present', 'body_not_empty', 'timestamps_valid']) AS check_name,
                 count(*) AS record_count,
                 unnest([count(*) - count(DISTINCT event_id), count(*) - count(message_id),
                         count(*) FILTER (coalesce(body, '') = ''),
                         count(*) FILTER (ingestion_timestamp IS NULL OR received_timestamp IS NULL)]) AS failed_count
          FROM ({BRONZE_EMAIL_SQL}) GROUP BY 1)"""


def email_entities_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named entities, a one-sentence summary and a sentiment score for each email."""
    return _read_annotated_emails(spark, data_dir).select(
        "event_id",
        "tenant_id",
        "message_id",
        "entities_json",
        "summary",
        "sentiment_score",
        "model_version",
    )


def email_output_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate and classify the emails, build their KPIs, and run data quality checks on both outputs."""
    messages_df = read_table(spark, data_dir, "messages")
    tickets_df = read_table(spark, data_dir, "tickets")
    classified_df = materialize(
        emails.classify(_read_annotated_emails(spark, data_dir)).drop("subject", "body")
    )
    return emails.output_checks(
        classified_df, emails.daily_kpis(classified_df, messages_df, tickets_df)
    )


EMAIL_OUTPUT_CHECKS_SQL = f"""
    SELECT dataset, check_name, observed::DOUBLE AS observed, 0e0 AS threshold, if(observed, 'WARN', 'PASS') AS result
    FROM (SELECT 'email_daily_kpis' AS dataset, 'unusual_breach_days' AS check_name, count(*) AS observed
          FROM ({EMAIL_DAILY_KPIS_SQL}) WHERE sla_breach_ratio > 0.5
          UNION ALL SELECT 'email_daily_kpis', unnest(['negative_totals', 'types_exceed_total',
                                                       'repeated_day_and_tenant', 'emails_unaccounted_for']), 0
          UNION ALL SELECT 'silver_email', unnest(['missing_pqrs_type', 'missing_model_version', 'missing_sentiment',
                                                   'priority_out_of_range', 'invalid_entities_json']), 0)"""


def email_entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each directory entity (place, service or document) per deduplicated email."""
    deduplicated_df = emails.deduplicate_emails(_read_flattened_emails(spark, data_dir))
    entity_names_df = read_table(spark, data_dir, "entity_names")
    return directory.mentions(
        deduplicated_df, "event_id", ["subject", "body"], entity_names_df
    )


EMAIL_ENTITY_MENTIONS_SQL = f"""
    WITH spellings AS (
        SELECT DISTINCT entity, regexp_extract_all(strip_accents(lower(name)), '[a-z0-9]+') AS phrase
        FROM entity_names WHERE entity IS NOT NULL),
    said AS (
        SELECT event_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, regexp_extract_all(strip_accents(lower(concat_ws(' ', subject, body))), '[a-z0-9]+') AS words
              FROM {_DEDUPLICATED_EMAILS})),
    found AS MATERIALIZED (
        SELECT event_id, entity, min(place) AS head, max(place) AS tail
        FROM said JOIN (SELECT *, unnest(phrase) AS word, generate_subscripts(phrase, 1) AS step FROM spellings)
            USING (word)
        GROUP BY event_id, entity, phrase, place - step HAVING count(*) = len(phrase))
    SELECT event_id, entity, count(*) AS mentions, bool_or(is_alone) AS is_certain
    FROM (SELECT *, count(*) OVER (PARTITION BY event_id, head, tail) = 1 AS is_alone FROM found AS own
          WHERE NOT EXISTS (FROM found WHERE event_id = own.event_id AND head <= own.head AND tail >= own.tail
                                             AND tail - head > own.tail - own.head))
    GROUP BY 1, 2"""


def is_held_out_place(name: Column) -> Column:
    """Return whether a place name is in the holdout set, i.e. its last word starts with a letter from a to f."""
    return name.rlike(r"\b[a-f]\w*$")


def learn_place_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a context-based place tagger with part of the directory held out, then tag the deduplicated emails."""
    deduplicated_df = emails.deduplicate_emails(_read_flattened_emails(spark, data_dir))
    entity_names_df = read_table(spark, data_dir, "entity_names")
    return learning.tag_places(
        deduplicated_df,
        entity_names_df,
        new_workspace(spark),
        RUN_ID,
        is_held_out_place,
    )


def missing_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return places mentioned in emails but missing from the directory, using a tagger trained with no holdout."""
    deduplicated_df = emails.deduplicate_emails(_read_flattened_emails(spark, data_dir))
    entity_names_df = read_table(spark, data_dir, "entity_names")
    return learning.suggest_places(
        learning.tag_places(
            deduplicated_df, entity_names_df, new_workspace(spark), RUN_ID
        )
    )
