"""The end-to-end pipeline under one run id: landing, Bronze, Silver, Gold and serving.

The run's summary file also acts as its checkpoint. A failed or interrupted run resumes after
its last completed stage, provided that its input files are unchanged. Any other run starts over.
Output from earlier attempts at the remaining stages is invalidated first, so that it cannot be mistaken
for current output if the run fails. Rows already loaded into the serving tables are not rolled back.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ticketlake.domain import StateCatalogue
from ticketlake.plans import layout, registry
from ticketlake.plans.bronze import raw_to_bronze
from ticketlake.plans.gold import silver_to_gold
from ticketlake.plans.landing import land_raw_lines
from ticketlake.plans.layout import Lake
from ticketlake.plans.lifecycle import (
    INVALID_STATUS_EVENTS,
    LIFECYCLE_CHECKS,
    check_lifecycle,
    seed_catalogue,
)
from ticketlake.plans.quality import (
    QualityGateError,
    check_silver,
    checks_dataset,
    require_passed,
)
from ticketlake.plans.serving import get_date_range, load_serving
from ticketlake.plans.silver import bronze_to_silver
from ticketlake.sources import files
from ticketlake.sources.datasets import get_run_dir
from ticketlake.sources.raw import fingerprint
from ticketlake.sources.store import Store
from ticketlake.sources.tables import create_local_df

log = logging.getLogger(__name__)

Summary = dict[str, Any]

GATES = ("checks", "lifecycle")


def get_summary_path(lake: Lake, run_id: str) -> str:
    """Return the path of the summary file that holds a run's status, paths and counts."""
    return f"{get_run_dir(f'{lake.reports}/runs', run_id)}/summary.json"


def run_flow(
    spark: SparkSession,
    input_path: str,
    base: str | Lake,
    run_id: str | None = None,
    day: date | None = None,
    *,
    land_raw: bool = True,
    load: bool = True,
    gate: bool | Collection[str] = False,
    catalogue: StateCatalogue | None = None,
    geo_dimension: DataFrame | None = None,
    executed_by: str = registry.DEFAULT_OPERATOR,
    seed: int | None = None,
) -> Summary:
    """Process an input batch through all layers under ``base`` and return the run summary.

    By default the run gets a new id and today's date. Each stage reads the previous stage's stored output.
    If ``gate`` is True or a subset of ``GATES``, Silver is validated and a critical failure stops the
    run before Gold. The lifecycle gate uses ``catalogue``, which defaults to the latest stored version,
    and its warnings set the final run status to WARN.
    """
    lake = base if isinstance(base, Lake) else Lake.under(base)
    run_id, day = run_id or str(uuid.uuid4()), day or datetime.now(UTC).date()
    enabled_gates = set(GATES if gate is True else gate or ())
    if not enabled_gates <= set(GATES):
        raise ValueError(f"the gates are {' and '.join(GATES)}")
    catalogue = (
        seed_catalogue(Store(spark, lake.serving), catalogue)
        if "lifecycle" in enabled_gates
        else None
    )

    def enforce_gate(results: DataFrame) -> dict[str, int]:
        require_passed(results)
        return dict(results.groupBy("result").count().collect())

    def run_serving_stage() -> dict[str, int]:
        load_counts = load_serving(
            spark,
            lake.silver,
            lake.gold,
            lake.serving,
            lake.quarantine,
            run_id,
            geo_dimension,
            executed_by,
        )
        dataset_names = {
            table.name: dataset.name for dataset, table in layout.ENTITY_TABLES.items()
        }
        return {
            dataset_names.get(table, table): counts.stored_rows
            for table, counts in load_counts.items()
        }

    stages: dict[str, Callable[[], dict[str, int]]] = {
        "landing": lambda: {
            "folders": len(
                land_raw_lines(spark, input_path, lake.raw, run_id, day)["folders"]
            )
        },
        "bronze": lambda: raw_to_bronze(
            spark, input_path, lake.bronze, lake.quarantine, run_id
        ),
        "silver": lambda: bronze_to_silver(spark, lake.bronze, lake.silver, run_id),
        "checks": lambda: enforce_gate(
            check_silver(spark, lake.silver, lake.reports, run_id, geo_dimension)
        ),
        "lifecycle": lambda: enforce_gate(
            check_lifecycle(spark, lake, run_id, catalogue)
        ),
        "gold": lambda: silver_to_gold(spark, lake.silver, lake.gold, run_id),
        "serving": run_serving_stage,
    }
    disabled = {"landing": not land_raw, "serving": not load} | {
        name: name not in enabled_gates for name in GATES
    }
    catalogue_config = catalogue and [
        catalogue.version,
        *map(asdict, sorted(catalogue.states)),
    ]
    provenance = registry.get_provenance(
        {"switched_off": disabled, "seed": seed, "catalogue": catalogue_config}
    )
    source = {"path": input_path, "fingerprint": fingerprint(spark, input_path)}
    finished = _load_completed_stages(spark, get_summary_path(lake, run_id), source)
    summary = {
        "run_id": run_id,
        "day": day.isoformat(),
        "input": source,
        "paths": asdict(lake),
        "stages": finished,
    }

    def record_status(status: str) -> None:
        summary["status"] = status
        files.write_json(spark, get_summary_path(lake, run_id), summary)
        date_range = (
            get_date_range(spark, lake.gold, run_id) if "gold" in finished else {}
        )
        details = _totals(finished) | {"date_min": None, "date_max": None} | date_range
        with Store(spark, lake.serving).transaction() as txn:
            registry.record_run(
                txn,
                run_id,
                status,
                executed_by=executed_by,
                seed=seed,
                **provenance,
                **details,
            )

    record_status("RUNNING")
    try:
        _clear_incomplete_stages(spark, lake, run_id, finished)
        for name, run_stage in stages.items():
            if name not in finished and not disabled.get(name):
                finished[name] = run_stage()
                files.write_json(spark, get_summary_path(lake, run_id), summary)
                log.info("run %s finished stage %s: %s", run_id, name, finished[name])
    except Exception as exc:
        if isinstance(exc, QualityGateError) and finished.pop("gold", None):
            _clear_incomplete_stages(spark, lake, run_id, [*finished, *GATES])
        record_status("FAILED")
        raise
    record_status("WARN" if "WARN" in finished.get("lifecycle", ()) else "SUCCESS")
    return summary


def _load_completed_stages(
    spark: SparkSession, path: str, source: dict[str, str]
) -> dict[str, dict[str, int]]:
    try:
        previous_summary = files.read_json(spark, path)
    except json.JSONDecodeError:
        log.warning("%s was cut off while it was written; the run starts over", path)
        return {}
    resumable = (
        previous_summary
        and previous_summary["status"] in ("RUNNING", "FAILED")
        and previous_summary["input"] == source
    )
    # Always rerun the quality gates, since their rules may have changed.
    return (
        {
            name: counts
            for name, counts in previous_summary["stages"].items()
            if name not in GATES
        }
        if resumable
        else {}
    )


def _clear_incomplete_stages(
    spark: SparkSession, lake: Lake, run_id: str, finished: Collection[str]
) -> None:
    """Invalidate incomplete stages in reverse order, so an interruption never leaves output without its upstream data."""
    stage_outputs = {
        "gold": dict.fromkeys(layout.GOLD.values(), lake.gold),
        "lifecycle": {
            LIFECYCLE_CHECKS: lake.reports,
            INVALID_STATUS_EVENTS: lake.quarantine,
        },
        "checks": {checks_dataset("silver"): lake.reports},
        "silver": dict.fromkeys(layout.SILVER, lake.silver),
        "bronze": {
            layout.BRONZE_EVENTS: lake.bronze,
            layout.REJECTED_LINES: lake.quarantine,
        },
    }
    for stage, datasets in stage_outputs.items():
        if stage not in finished:
            for dataset, root in datasets.items():
                dataset.withdraw(spark, root, run_id)


def _totals(finished: dict[str, dict[str, int]]) -> dict[str, int | None]:
    bronze_counts = finished.get("bronze", {})
    layer_totals = {
        f"{name}_rows": sum(finished[name].values())
        for name in ("silver", "gold")
        if name in finished
    }
    defaults = {"silver_rows": None, "gold_rows": None}
    return (
        {
            "raw_rows": bronze_counts.get("lines"),
            "bronze_rows": bronze_counts.get("events"),
        }
        | defaults
        | layer_totals
    )


def get_stage_counts(spark: SparkSession, summary: Summary) -> DataFrame:
    """Return a run summary's row counts by stage and dataset."""
    rows = [
        ("raw" if dataset == "lines" else stage, dataset, count)
        for stage, counts in summary["stages"].items()
        if stage not in ("landing", *GATES)
        for dataset, count in counts.items()
    ]
    return create_local_df(
        spark, "stage string, dataset string, row_count bigint", rows
    )
