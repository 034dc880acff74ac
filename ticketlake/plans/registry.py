"""Run registry: tracks each run's start and end times, date range, row counts and status."""

from __future__ import annotations

import hashlib
import json
import shutil
import subprocess
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake import schemas
from ticketlake.functions.times import timestamp_literal, to_utc_date
from ticketlake.operators import merge
from ticketlake.sources.store import Table, Transaction
from ticketlake.sources.tables import conform_to_schema, create_local_df

DEFAULT_OPERATOR = "etl-cli"

RUNS = Table(
    "etl_runs",
    f"""{schemas.ETL_RUNS}, seed int, raw_rows bigint, bronze_rows bigint, silver_rows bigint, gold_rows bigint,
    code_revision string, config_hash string""",
    key=("run_id",),
    fixed=("started_at", "seed"),
)


def _upsert_runs(txn: Transaction, runs: DataFrame) -> None:
    """Upsert the columns present in ``runs``. The registry has one row per run and is rewritten as one directory."""
    preserved_cols = [
        name
        for name in StructType.fromDDL(RUNS.schema).names
        if name in RUNS.fixed or name not in runs.columns
    ]
    txn.replace(
        RUNS,
        merge.upsert(
            txn.read(RUNS),
            conform_to_schema(runs, RUNS.schema),
            RUNS.key,
            preserved_cols,
        ),
    )


@cache
def code_revision() -> str | None:
    """Return the library's commit hash, or None if it is not running from a Git checkout."""
    repo_root = Path(__file__).resolve().parents[2]
    if not (repo_root / ".git").exists() or not shutil.which("git"):
        return None
    result = subprocess.run(
        ["git", "-C", repo_root, "rev-parse", "HEAD"],
        capture_output=True,
        text=True,
        check=False,
    )
    return result.stdout.strip() if result.returncode == 0 else None


def get_provenance(config: Mapping[str, Any]) -> dict[str, str | None]:
    """Return the ``code_revision`` and ``config_hash`` that identify a run's code and configuration."""
    config_json = json.dumps(config, sort_keys=True, default=str)
    return {
        "code_revision": code_revision(),
        "config_hash": hashlib.sha256(config_json.encode()).hexdigest(),
    }


def record_run(txn: Transaction, run_id: str, status: str, **columns: Any) -> None:
    """Record a run as RUNNING, SUCCESS, WARN or FAILED at the current time.

    An existing run keeps its original start time and seed, and any columns that are not passed.
    """
    now = datetime.now(UTC)
    row = {
        "run_id": run_id,
        "status": status,
        "started_at": now,
        "finished_at": None if status == "RUNNING" else now,
    }
    _upsert_runs(
        txn,
        create_local_df(txn.spark, RUNS.schema, [row | columns]).select(*row | columns),
    )


def register_finished_runs(
    txn: Transaction,
    tickets: DataFrame,
    at: datetime | None = None,
    executed_by: str = DEFAULT_OPERATOR,
) -> None:
    """Record every run found in ``tickets`` as successful, with its date range and row count."""
    created_date = to_utc_date("created_at")
    now = timestamp_literal(at)
    runs = tickets.groupBy("run_id").agg(
        F.min(created_date).alias("date_min"),
        F.max(created_date).alias("date_max"),
        F.count("*").alias("silver_rows"),
    )
    metadata = {
        "started_at": now,
        "finished_at": now,
        "status": F.lit("SUCCESS"),
        "executed_by": F.lit(executed_by),
    }
    _upsert_runs(txn, runs.withColumns(metadata))


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the most recently started run, breaking ties by lowest ``run_id``."""
    return runs.orderBy(F.desc("started_at"), "run_id").limit(1)


def with_latest_flag(runs: DataFrame) -> DataFrame:
    """Add ``is_latest``, which is true only for the run returned by ``get_latest_run``."""
    return runs.withColumn(
        "is_latest", F.col("run_id") == get_latest_run(runs).select("run_id").scalar()
    )
