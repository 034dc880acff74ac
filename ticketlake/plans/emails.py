"""Email jobs for Bronze, Silver and Gold, with quality gates on the input and output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.domain import UNKNOWN
from ticketlake.functions.times import timestamp_literal
from ticketlake.models import annotator
from ticketlake.operators import emails
from ticketlake.plans.layout import Lake
from ticketlake.plans.quality import record_checks, require_passed
from ticketlake.session import materialize
from ticketlake.sources.datasets import Dataset, by_range


def _email_dataset(name: str, schema: str) -> Dataset:
    full_schema = f"{schema}, day date, run_id string, source_folder string"
    return Dataset(
        name,
        full_schema,
        ("source_folder", "day"),
        ("event_id", "ingestion_timestamp"),
        by_range,
    )


BRONZE_EMAIL = _email_dataset(
    "email",
    """event_id string, source string, tenant_id string, ingestion_timestamp timestamp, message_id string,
    sender_email string, recipient_count int, subject string, body string, body_length int,
    has_attachments boolean, attachment_count int, received_timestamp timestamp""",
)
SILVER_EMAIL = _email_dataset(
    "email",
    """event_id string, source string, tenant_id string, ingestion_timestamp timestamp, message_id string,
    sender_email string, subject string, body string, pqrs_type string, priority string,
    priority_score double, entities_json string, sentiment_score double, model_version string,
    inference_timestamp timestamp""",
)
EMAIL_KPIS = Dataset(
    "email_daily_kpis",
    """day date, tenant_id string, total_emails bigint, petitions bigint, complaints bigint, claims bigint,
    suggestions bigint, avg_priority double, high_priority_ratio double, sla_breach_ratio double,
    run_id string""",
)
TENANT_CHECKS = Dataset(
    "email_tenant_checks",
    """tenant_id string, check_name string, record_count bigint, failed_count bigint, status string,
    layer string, checked_at timestamp, run_id string""",
)


def _source_partition_value() -> Column:
    """Return ``source`` if it is a safe partition value, else ``UNKNOWN``. Rows keep the original value."""
    return F.when(F.col("source").rlike(r"^[\w.-]{1,64}\z"), F.col("source")).otherwise(
        UNKNOWN
    )


def write_bronze(raw_emails: DataFrame, bronze_dir: str, run_id: str) -> DataFrame:
    """Write and return the flattened emails."""
    flattened = emails.flatten(raw_emails).withColumn(
        "source_folder", _source_partition_value()
    )
    return BRONZE_EMAIL.save(flattened, bronze_dir, run_id)


def check_bronze(bronze_emails: DataFrame, reports_dir: str, run_id: str) -> DataFrame:
    """Run the critical checks for each tenant, then write and return the results."""
    metadata_columns = {"layer": F.lit("bronze"), "checked_at": timestamp_literal()}
    return TENANT_CHECKS.save(
        emails.bronze_checks(bronze_emails).withColumns(metadata_columns),
        reports_dir,
        run_id,
    )


def require_bronze_passed(tenant_checks: DataFrame) -> None:
    """Raise ``QualityGateError`` if any tenant has a check with CRITICAL status."""
    require_passed(
        tenant_checks.withColumn(
            "result", F.when(F.col("status") == "CRITICAL", "FAIL")
        )
    )


def write_silver(bronze_emails: DataFrame, silver_dir: str, run_id: str) -> DataFrame:
    """Write and return the deduplicated, classified emails."""
    metadata_columns = {
        "source_folder": _source_partition_value(),
        "inference_timestamp": timestamp_literal(),
    }
    # Materialize first because range partitioning scans its input twice.
    classified = materialize(emails.classify(bronze_emails))
    return SILVER_EMAIL.save(
        classified.withColumns(metadata_columns), silver_dir, run_id
    )


def write_gold(
    silver_emails: DataFrame,
    messages: DataFrame,
    tickets: DataFrame,
    gold_dir: str,
    run_id: str,
) -> DataFrame:
    """Write and return the daily KPIs per tenant. The output contains no email text."""
    return EMAIL_KPIS.save(
        emails.daily_kpis(silver_emails, messages, tickets), gold_dir, run_id
    )


def run_email_flow(
    raw_emails: DataFrame,
    messages: DataFrame,
    tickets: DataFrame,
    lake: Lake,
    run_id: str,
    *,
    strict: bool = True,
    entity_names: DataFrame | None = None,
) -> DataFrame:
    """Process raw emails through all layers and return the Silver and Gold check results.

    A critical check failure is always recorded, and stops the run unless ``strict`` is False.
    """
    bronze = write_bronze(raw_emails, lake.bronze, run_id)
    tenant_checks = check_bronze(bronze, lake.reports, run_id)
    if strict:
        require_bronze_passed(tenant_checks)
    silver = write_silver(annotator.annotate(bronze, entity_names), lake.silver, run_id)
    kpis = write_gold(silver, messages, tickets, lake.gold, run_id)
    results = record_checks(
        emails.output_checks(silver, kpis), "email", lake.reports, run_id
    )
    if strict:
        require_passed(results)
    return results
