"""Quality gates and manifests: validate a run, persist the results, and abort on critical failures."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.text import map_to_constants
from ticketlake.functions.times import timestamp_literal
from ticketlake.operators import kpis, lifecycle, quality
from ticketlake.operators.merge import union_all
from ticketlake.operators.quality import Check, run_checks
from ticketlake.plans import layout
from ticketlake.plans.dimensions import geo_dimension_or_empty
from ticketlake.plans.layout import Lake
from ticketlake.session import materialize
from ticketlake.sources.datasets import Dataset

CHECK_SCHEMA = """
    dataset string, check_name string, observed double, threshold double, result string,
    checked_at timestamp, run_id string"""

INVALID_TRANSITIONS = Dataset(
    "invalid_transitions",
    """event_id string, ticket_id string, ts timestamp, status_from string, status_to string, problem string,
    run_id string""",
)
RECONCILIATION = Dataset(
    "reconciliation",
    """measure string, day date, pqrs_type string, gold_count bigint, silver_count bigint, matches boolean,
    run_id string""",
)


class QualityGateError(RuntimeError):
    """Raised to abort a run when critical checks fail."""


def checks_dataset(suite: str) -> Dataset:
    """Return the dataset that stores a check suite's results."""
    return Dataset(f"checks/suite={suite}", CHECK_SCHEMA)


def record_checks(
    results: DataFrame, suite: str, reports_dir: str, run_id: str
) -> DataFrame:
    """Overwrite a suite's results for the run and return the stored rows."""
    return checks_dataset(suite).save(
        results.withColumn("checked_at", timestamp_literal()), reports_dir, run_id
    )


def require_passed(results: DataFrame) -> None:
    """Raise ``QualityGateError`` if any check's ``result`` is FAIL. Warnings do not block the run."""
    failed = (
        results.filter(F.col("result") == "FAIL")
        .select("check_name")
        .distinct()
        .collect()
    )
    if failed:
        raise QualityGateError(
            "critical checks failed: "
            + ", ".join(sorted(row.check_name for row in failed))
        )


def check_silver(
    spark: SparkSession,
    silver_dir: str,
    reports_dir: str,
    run_id: str,
    geo_dimension: DataFrame | None = None,
) -> DataFrame:
    """Run and record the quality checks on a run's Silver data."""
    datasets = (
        layout.SILVER_TICKETS,
        layout.SILVER_STATUS_EVENTS,
        layout.SILVER_PREDICTIONS,
    )
    silver_dfs = (dataset.read(spark, silver_dir, run_id) for dataset in datasets)
    results = quality.silver_checks(
        *silver_dfs, geo_dimension_or_empty(spark, geo_dimension)
    )
    return record_checks(results, "silver", reports_dir, run_id)


def check_transitions(
    status_events: DataFrame, reports_dir: str, run_id: str
) -> tuple[DataFrame, DataFrame]:
    """Store invalid status transitions and record their count as a non-critical check. Returns the rows and result."""
    invalid = INVALID_TRANSITIONS.save(
        lifecycle.invalid_transitions(status_events), reports_dir, run_id
    )
    result = run_checks(
        "status_events",
        invalid,
        [Check("invalid_transitions", F.count("*"), critical=False)],
    )
    return invalid, record_checks(result, "transitions", reports_dir, run_id)


def check_gold(
    tickets: DataFrame,
    volume_daily: DataFrame,
    sla_daily: DataFrame,
    reports_dir: str,
    run_id: str,
) -> tuple[DataFrame, DataFrame]:
    """Reconcile Gold with the tickets; any mismatch is critical. Returns the reconciliation and the check result."""
    reconciliation = RECONCILIATION.save(
        quality.reconcile(tickets, volume_daily, sla_daily), reports_dir, run_id
    )
    result = run_checks(
        "gold",
        reconciliation,
        [Check("gold_mismatches", F.count_if(~F.col("matches")))],
    )
    return reconciliation, record_checks(result, "gold", reports_dir, run_id)


def check_run(
    spark: SparkSession, lake: Lake, run_id: str, geo_dimension: DataFrame | None = None
) -> DataFrame:
    """Run and record the Silver, transition and Gold check suites on a run's output, and return their results."""
    tickets = layout.SILVER_TICKETS.read(spark, lake.silver, run_id)
    status_events = layout.SILVER_STATUS_EVENTS.read(spark, lake.silver, run_id)
    volume, sla = (
        layout.GOLD[kpi].read(spark, lake.gold, run_id)
        for kpi in (kpis.VOLUME_DAILY, kpis.SLA_DAILY)
    )
    _, transition_results = check_transitions(status_events, lake.reports, run_id)
    _, gold_results = check_gold(tickets, volume, sla, lake.reports, run_id)
    return union_all(
        [
            check_silver(spark, lake.silver, lake.reports, run_id, geo_dimension),
            transition_results,
            gold_results,
        ]
    )


def write_manifests(
    datasets: Mapping[str, DataFrame],
    paths: Mapping[str, str],
    reports_dir: str,
    parameters: Mapping[str, Any],
) -> DataFrame:
    """Write a JSON manifest for each run in the datasets, and return the counts and checksums.

    Two runs, or two attempts of the same run, produced the same data if and only if their checksums match.
    """
    summaries = materialize(quality.summarise_runs(datasets))
    entry = F.struct(
        "dataset",
        map_to_constants("dataset", paths).alias("path"),
        "row_count",
        "ticket_count",
        "checksum",
    )
    manifests = summaries.groupBy("run_id").agg(
        F.parse_json(F.lit(json.dumps(parameters, default=str))).alias("parameters"),
        F.sort_array(F.collect_list(entry)).alias("datasets"),
    )
    manifests.write.save(
        f"{reports_dir}/manifests",
        "json",
        "overwrite",
        "run_id",
        partitionOverwriteMode="dynamic",
    )
    return summaries


def write_run_manifest(spark: SparkSession, lake: Lake, run_id: str) -> DataFrame:
    """Apply ``write_manifests`` to a single run's Silver and Gold datasets."""
    roots = dict.fromkeys(layout.SILVER, lake.silver) | dict.fromkeys(
        layout.GOLD.values(), lake.gold
    )
    datasets = {
        dataset.name: dataset.read(spark, root, run_id)
        for dataset, root in roots.items()
    }
    paths = {
        dataset.name: dataset.path(root, run_id) for dataset, root in roots.items()
    }
    return write_manifests(
        datasets,
        paths,
        lake.reports,
        {"silver_dir": lake.silver, "gold_dir": lake.gold},
    )
