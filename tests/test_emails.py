"""Tests for the email pipeline and its quality gates. All emails are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.build import (
    SAMPLE_TICKETS,
    index_by_key,
    january_date,
    records,
    table,
    values,
)
from ticketlake.operators import emails
from ticketlake.plans import emails as jobs
from ticketlake.plans.quality import QualityGateError


def mail(event_id, body):
    email = {
        "message_id": f"m-{event_id}",
        "body": body,
        "received_timestamp": "2026-01-01T22:00:00-05:00",
    }
    return {
        "event_id": event_id,
        "source": "imap",
        "ingestion_timestamp": "2026-01-03T00:00:00Z",
        "email": email,
    }


SAMPLE_EMAILS = [mail("a", "Reclamo urgente en Villa"), mail("b", "Una idea")]


@pytest.fixture
def related(spark):
    return table(spark, "messages", [{"message_id": "m-a", "ticket_id": "t2"}]), table(
        spark, "tickets", SAMPLE_TICKETS
    )


def test_valid_emails_reach_gold(spark, lake, related):
    checks_df = jobs.run_email_flow(
        table(spark, "raw_emails", SAMPLE_EMAILS), *related, lake, "r"
    )
    assert values(checks_df.filter("result <> 'PASS'"), "check_name", "result") == [
        ("unusual_breach_days", "WARN")
    ]
    kpis_df = jobs.EMAIL_KPIS.read(spark, lake.gold, "r")
    assert values(kpis_df) == [
        (january_date(2), "unknown", 2, 0, 0, 1, 1, 0.625, 0.5, 1.0, "r")
    ]
    [claim] = records(
        jobs.SILVER_EMAIL.read(spark, lake.silver, "r").filter("event_id = 'a'")
    )
    assert (claim["entities_json"], claim["sentiment_score"]) == (
        '[{"kind":"place","text":"Villa"}]',
        -0.5,
    )
    assert claim["inference_timestamp"] is not None
    assert Path(
        lake.bronze, "email/run_id=r/source_folder=imap/day=2026-01-02"
    ).is_dir()


def test_critical_check_failure_is_logged_and_stops_flow(spark, lake, related):
    with pytest.raises(QualityGateError, match="body_not_empty, event_id_unique"):
        jobs.run_email_flow(
            table(spark, "raw_emails", [*SAMPLE_EMAILS, mail("a", "")]),
            *related,
            lake,
            "r",
        )
    checks_df = jobs.TENANT_CHECKS.read(spark, lake.reports, "r")
    assert index_by_key(checks_df, "check_name", "failed_count", "layer")[
        "event_id_unique"
    ] == (1, "bronze")
    assert not Path(lake.silver).exists()


def test_output_checks_detect_invalid_enrichments_and_duplicate_kpis(spark, related):
    flattened_df = emails.flatten(table(spark, "raw_emails", SAMPLE_EMAILS))
    silver_df = emails.classify(
        flattened_df.withColumns(
            {"entities_json": F.lit("{"), "sentiment_score": F.lit(0.0)}
        )
    )
    kpis_df = emails.daily_kpis(silver_df, *related)
    failed_df = emails.output_checks(silver_df, kpis_df.union(kpis_df)).filter(
        "result = 'FAIL'"
    )
    expected = {
        "invalid_entities_json": 2,
        "repeated_day_and_tenant": 1,
        "emails_unaccounted_for": 2,
    }
    assert index_by_key(failed_df, "check_name", "observed") == expected
