"""Silver to Gold: build the daily KPI tables in full, or backfill a date range."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import kpis
from ticketlake.operators.kpis import KpiTable
from ticketlake.operators.merge import union_all
from ticketlake.plans.layout import GOLD, SILVER_TICKETS
from ticketlake.session import run_concurrently, materialize
from ticketlake.sources.tables import create_local_df


def build_gold(
    tickets: DataFrame, tables: Sequence[KpiTable] = kpis.GOLD_TABLES
) -> dict[KpiTable, DataFrame]:
    """Build the KPI tables from daily totals computed in a single pass over the tickets."""
    daily_totals = materialize(
        kpis.daily_totals_from_tickets(tickets, kpis.get_required_labels(tables))
    )
    return {kpi: kpi.from_movements(daily_totals) for kpi in tables}


def write_gold(
    tickets: DataFrame,
    gold_dir: str,
    run_id: str,
    tables: Sequence[KpiTable] = kpis.GOLD_TABLES,
    date_range: tuple[date, date] | None = None,
    file_format: str = "parquet",
) -> dict[str, int]:
    """Write the KPI tables, optionally filtered to an inclusive ``date_range``, and return their row counts."""
    kpi_dfs = build_gold(tickets, tables)

    def write_table(kpi: KpiTable) -> int:
        df = (
            kpi_dfs[kpi].filter(F.col("day").between(*date_range))
            if date_range
            else kpi_dfs[kpi]
        )
        return GOLD[kpi].write(
            df, gold_dir, run_id, file_format, replaces_days=date_range
        )

    return {
        kpi.name: count
        for kpi, count in run_concurrently(
            tickets.sparkSession, write_table, tables
        ).items()
    }


def silver_to_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    run_id: str,
    file_format: str = "parquet",
) -> dict[str, int]:
    """Write all eight KPI tables from the run's Silver tickets and return their row counts."""
    return write_gold(
        SILVER_TICKETS.read(spark, silver_dir, run_id),
        gold_dir,
        run_id,
        file_format=file_format,
    )


def backfill(
    tickets: DataFrame,
    gold_dir: str,
    run_id: str,
    start_date: date,
    end_date: date,
    tables: Sequence[KpiTable] = kpis.GOLD_TABLES,
) -> dict[str, int]:
    """Recompute an inclusive date range under a new run id, leaving earlier runs' files unchanged.

    ``tickets`` must contain the full history, because older tickets still count towards the range's backlog.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    return write_gold(tickets, gold_dir, run_id, tables, (start_date, end_date))


def get_date_range(spark: SparkSession, gold_dir: str, run_id: str) -> dict[str, Any]:
    """Return the first and last day of a run's volume table as the registry's ``date_min`` and ``date_max``."""
    marker = GOLD[kpis.VOLUME_DAILY].marker(spark, gold_dir, run_id)
    if not marker or not marker["rows"]:
        return {}
    return {
        "date_min": date.fromisoformat(marker["first_day"]),
        "date_max": date.fromisoformat(marker["last_day"]),
    }


def backfill_range_condition(marker: Mapping[str, Any]) -> Column | None:
    """Return a predicate matching the days that a backfill recomputed, or None for a full run."""
    date_range = marker["replaces_days"]
    return (
        F.col("day").between(*map(date.fromisoformat, date_range))
        if date_range
        else None
    )


def read_current(spark: SparkSession, gold_dir: str, kpi: KpiTable) -> DataFrame:
    """Read a KPI table's current state: the latest full run, with later backfills overriding their date ranges."""
    dataset = GOLD[kpi]
    run_dfs = [create_local_df(spark, dataset.schema)]
    not_superseded = F.lit(True)
    for run_id, marker in dataset.complete_runs(spark, gold_dir).items():
        run_dfs.append(dataset.read(spark, gold_dir, run_id).filter(not_superseded))
        if (in_range := backfill_range_condition(marker)) is None:
            break
        not_superseded &= ~in_range
    return union_all(run_dfs)
