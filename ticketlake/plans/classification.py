"""The classification pipeline: raw lines, Bronze, Silver, explainable predictions and their daily metrics."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.times import to_utc_date
from ticketlake.models import keywords
from ticketlake.models.keywords import DEFAULT_RULES, Rules
from ticketlake.operators.merge import first_per_key, union_all
from ticketlake.plans import layout
from ticketlake.plans.bronze import raw_to_bronze
from ticketlake.plans.layout import Lake
from ticketlake.plans.silver import bronze_to_silver
from ticketlake.sources.datasets import Dataset, by_size


def predictions_dataset(model_version: str) -> Dataset:
    """Return the Silver predictions dataset for a model version. Output is partitioned by version and run."""
    return Dataset(
        f"classifications/model_version={quote(model_version, safe='')}",
        """ticket_id string, created_at timestamp, predicted_type string, predicted_priority string, score double,
        matched_keywords array<string>, model_type string, model_version string, run_id string""",
    )


def metrics_dataset(model_version: str) -> Dataset:
    """Return the Gold daily metrics dataset for a model version."""
    return Dataset(
        f"classification_daily/model_version={quote(model_version, safe='')}",
        """day date, predicted_type string, predicted_priority string, predictions_count bigint, avg_score double,
        run_id string""",
        sort_by=("day",),
        spread=by_size,
    )


def classify_tickets(
    requests: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one prediction per request, based on its subject, body and all citizen messages.

    Messages are deduplicated by event id, keeping the first arrival. Keywords are counted without concatenating texts.
    """
    deduplicated = first_per_key(
        messages.select("event_id", "arrival", "ticket_id", "role", "text"),
        ["event_id"],
    )
    citizen_messages = deduplicated.filter(F.col("role") == "CITIZEN").select(
        "ticket_id", F.col("text").alias("body")
    )
    classified = keywords.classify_groups(
        union_all([requests, citizen_messages]), "ticket_id", ["subject", "body"], rules
    )
    return requests.select(
        "ticket_id", "created_at", F.lit("rules").alias("model_type")
    ).join(classified, "ticket_id")


def compute_daily_metrics(predictions: DataFrame) -> DataFrame:
    """Compute prediction count and mean score by creation day, type and priority, skipping null ``created_at``."""
    dated_predictions = predictions.dropna(subset=["created_at"]).withColumn(
        "day", to_utc_date("created_at")
    )
    grouped = dated_predictions.groupBy("day", "predicted_type", "predicted_priority")
    return grouped.agg(
        F.count("*").alias("predictions_count"), F.avg("score").alias("avg_score")
    )


def run_classification(
    spark: SparkSession,
    input_path: str,
    base: str | Lake,
    run_id: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Classify an input batch, write the predictions and metrics, and return the metrics.

    Each step reads the previous step's stored output. A rerun overwrites only the rows of its run and model version.
    """
    lake = base if isinstance(base, Lake) else Lake.under(base)
    input_datasets = (layout.SILVER_REQUESTS, layout.SILVER_MESSAGES)
    raw_to_bronze(spark, input_path, lake.bronze, lake.quarantine, run_id)
    bronze_to_silver(
        spark,
        lake.bronze,
        lake.silver,
        run_id,
        datasets=(layout.SILVER_TICKETS, *input_datasets),
    )
    classified = classify_tickets(
        *(dataset.read(spark, lake.silver, run_id) for dataset in input_datasets), rules
    )
    predictions = predictions_dataset(rules.version).save(
        classified, lake.silver, run_id
    )
    return metrics_dataset(rules.version).save(
        compute_daily_metrics(predictions), lake.gold, run_id
    )
