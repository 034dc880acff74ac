"""Email channel transformations, from raw records to daily KPIs per tenant, with data quality checks per layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.domain import REQUEST_TYPES, UNKNOWN
from ticketlake.functions.numbers import zero_if_null
from ticketlake.functions.rows import holds
from ticketlake.functions.text import strip
from ticketlake.functions.times import parse_iso_timestamp, to_utc_date
from ticketlake.models import keywords
from ticketlake.operators.kpis import breached
from ticketlake.operators.merge import union_all
from ticketlake.operators.quality import Check, run_checks

# Deduplication keeps the first row when sorted by these columns, ascending with nulls last.
DEDUP_ORDER = (
    "ingestion_timestamp",
    "message_id",
    "subject",
    "body",
    "tenant_id",
    "sender_email",
    "day",
    "source",
)

# Optional columns that external models may add before classification.
ENRICHMENT_COLUMNS = ("entities_json", "sentiment_score")

MAX_USUAL_BREACH_RATIO = 0.5


def _tenant() -> Column:
    return F.coalesce("tenant_id", F.lit(UNKNOWN)).alias("tenant_id")


def flatten(raw_df: DataFrame) -> DataFrame:
    """Flatten each raw email into one typed row, keeping duplicates and invalid records."""
    attachment_count = zero_if_null(F.array_size("email.attachments"))
    return raw_df.select(
        "event_id",
        "source",
        "tenant_id",
        parse_iso_timestamp("ingestion_timestamp").alias("ingestion_timestamp"),
        "email.message_id",
        F.lower(strip("email.from_address")).alias("sender_email"),
        zero_if_null(F.array_size("email.to_addresses")).alias("recipient_count"),
        "email.subject",
        "email.body",
        zero_if_null(F.length("email.body")).alias("body_length"),
        (attachment_count > 0).alias("has_attachments"),
        attachment_count.alias("attachment_count"),
        parse_iso_timestamp("email.received_timestamp").alias("received_timestamp"),
    ).withColumn(
        "day", to_utc_date(F.coalesce("received_timestamp", "ingestion_timestamp"))
    )


def deduplicate_emails(bronze_df: DataFrame) -> DataFrame:
    """Return one row per non-null event id, keeping the first in ``DEDUP_ORDER``."""
    enrichment_columns = [
        name for name in ENRICHMENT_COLUMNS if name in bronze_df.columns
    ]
    sort_keys = (
        key
        for name in DEDUP_ORDER
        for key in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    )
    return (
        bronze_df.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min(F.struct(*sort_keys, *enrichment_columns)).alias("copy"))
        .select(
            "event_id",
            *(f"copy.{name}" for name in (*DEDUP_ORDER, *enrichment_columns)),
        )
    )


def classify(
    bronze_df: DataFrame, rules: keywords.Rules = keywords.DEFAULT_RULES
) -> DataFrame:
    """Deduplicate emails and assign each a type and priority. Any ``ENRICHMENT_COLUMNS`` are passed through."""
    deduplicated_df = deduplicate_emails(bronze_df)
    return keywords.classify(deduplicated_df, ["subject", "body"], rules).select(
        *deduplicated_df.columns,
        F.col("predicted_type").alias("pqrs_type"),
        F.col("predicted_priority").alias("priority"),
        "priority_score",
        "model_version",
    )


def daily_kpis(
    silver_df: DataFrame, messages_df: DataFrame, tickets_df: DataFrame
) -> DataFrame:
    """Compute volume by type, priority metrics and the SLA breach ratio per day and tenant.

    Emails are joined to tickets through ``message_id``. They are pre-aggregated before both joins
    to avoid skew: a hot or null join key contributes only one row per day and tenant.
    """
    measures = {
        "total_emails": F.lit(1),
        **{
            name: (F.col("pqrs_type") == code).cast("int")
            for code, name in REQUEST_TYPES.items()
        },
        "priority_sum": F.col("priority_score"),
        "urgent": (F.col("priority") == "alta").cast("int"),
    }
    group_keys = ("day", "tenant_id")
    sums = [F.sum(name).alias(name) for name in measures]
    total = F.col("total_emails")
    is_late = F.col("late")
    return (
        silver_df.filter(F.col("day").isNotNull())
        .withColumns({"tenant_id": _tenant(), **measures})
        .groupBy(*group_keys, "message_id")
        .agg(*sums)
        .join(messages_df.select("message_id", "ticket_id"), "message_id", "left")
        .groupBy(*group_keys, "ticket_id")
        .agg(*sums)
        .join(
            tickets_df.select("ticket_id", breached().cast("int").alias("late")),
            "ticket_id",
            "left",
        )
        .groupBy(*group_keys)
        .agg(
            *sums,
            (F.sum(total * is_late) / F.sum(F.when(is_late.isNotNull(), total))).alias(
                "sla_breach_ratio"
            ),
        )
        .select(
            *group_keys,
            total,
            *REQUEST_TYPES.values(),
            (F.col("priority_sum") / total).alias("avg_priority"),
            (F.col("urgent") / total).alias("high_priority_ratio"),
            "sla_breach_ratio",
        )
    )


def bronze_checks(bronze_df: DataFrame) -> DataFrame:
    """Run the four critical data quality checks on each tenant's Bronze emails."""
    failure_counts = {
        "event_id_unique": F.count("*") - F.count_distinct("event_id"),
        "message_id_present": F.count_if(F.col("message_id").isNull()),
        "body_not_empty": F.count_if(F.col("body_length") == 0),
        "timestamps_valid": F.count_if(
            F.col("ingestion_timestamp").isNull() | F.col("received_timestamp").isNull()
        ),
    }
    return (
        bronze_df.groupBy(_tenant())
        .agg(
            F.count("*").alias("record_count"),
            *(count.alias(name) for name, count in failure_counts.items()),
        )
        .unpivot(
            ["tenant_id", "record_count"],
            list(failure_counts),
            "check_name",
            "failed_count",
        )
        .select("tenant_id", "check_name", "record_count", "failed_count")
        .withColumn(
            "status", F.when(F.col("failed_count") == 0, "PASS").otherwise("CRITICAL")
        )
    )


def output_checks(silver_df: DataFrame, kpis_df: DataFrame) -> DataFrame:
    """Run data quality checks on the classified emails and the KPIs derived from them."""
    entities = F.col("entities_json")
    silver_checks = [
        Check("missing_pqrs_type", F.count_if(F.col("pqrs_type").isNull())),
        Check("missing_model_version", F.count_if(F.col("model_version").isNull())),
        Check(
            "priority_out_of_range",
            F.count_if(~holds(F.col("priority_score").between(0, 1))),
        ),
        Check(
            "invalid_entities_json",
            F.count_if(entities.isNotNull() & F.try_parse_json(entities).isNull()),
        ),
        Check(
            "missing_sentiment",
            F.count_if(F.col("sentiment_score").isNull()),
            critical=False,
        ),
    ]
    expected_total = silver_df.agg(F.count("day")).scalar()
    gold_checks = [
        Check("negative_totals", F.count_if(F.col("total_emails") < 0)),
        Check(
            "types_exceed_total",
            F.count_if(sum(map(F.col, REQUEST_TYPES.values())) > F.col("total_emails")),
        ),
        Check(
            "repeated_day_and_tenant",
            F.count("*") - F.count_distinct("day", "tenant_id"),
        ),
        Check(
            "emails_unaccounted_for",
            F.abs(zero_if_null(F.sum("total_emails")) - expected_total),
        ),
        Check(
            "unusual_breach_days",
            F.count_if(F.col("sla_breach_ratio") > MAX_USUAL_BREACH_RATIO),
            critical=False,
        ),
    ]
    return union_all(
        [
            run_checks("silver_email", silver_df, silver_checks),
            run_checks("email_daily_kpis", kpis_df, gold_checks),
        ]
    )
