"""Incrementally maintain KPI tables from a stream of ticket updates.

When a ticket changes, its previous movements are retracted and its new ones are added. The previous record comes
from the stream's keyed state, so a batch never reads stored tickets. The daily totals do not grow with the number of
tickets, so recomputing a KPI table from them, including past days, is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticketlake.functions.times import timestamp_literal
from ticketlake.operators import kpis
from ticketlake.operators.kpis import KpiTable
from ticketlake.operators.merge import union_all
from ticketlake.plans.layout import KPI_TABLES
from ticketlake.session import run_concurrently, materialize
from ticketlake.sources.store import Store, Table, Transaction
from ticketlake.streaming import runner, state

_KPI_TABLES_KEY = "kpi tables"
_TIMESTAMP_COLUMNS = ("created_at", "sla_due_at", "closed_at")


def _build_totals_table(kpi: KpiTable) -> Table:
    measures = (
        f"{name} {'decimal(28,0)' if name == 'late_micros' else 'bigint'}"
        for name in kpis.MEASURES
    )
    columns = ["day date", *(f"{key} string" for key in kpi.keys), *measures]
    return Table(f"{kpi.name}_totals", ", ".join(columns), key=("day", *kpi.keys))


def keep_kpis(
    records: DataFrame,
    store: Store,
    checkpoint_dir: str,
    interval: str | None = None,
    tables: Sequence[KpiTable] = kpis.GOLD_TABLES,
) -> StreamingQuery:
    """Start a stream that updates KPI tables from full ticket records, using each ticket's highest ``arrival``.

    Existing tickets can be backfilled with a null ``arrival``, in which case any update supersedes them. The state
    holds only the columns that the tables need, so restarting with a different set of tables raises ValueError.
    """
    if (
        stored_names := store.snapshot().notes.get(
            _KPI_TABLES_KEY, _get_table_names(tables)
        )
    ) != _get_table_names(tables):
        raise ValueError(
            f"{store.root} keeps {', '.join(stored_names)}; other tables need a new store and checkpoint"
        )
    source_columns = {
        source
        for name in kpis.get_required_labels(tables)
        for source in kpis.LABEL_SOURCES[name]
    }
    projected_df = records.select(
        "ticket_id",
        "arrival",
        *_TIMESTAMP_COLUMNS,
        *sorted(source_columns.intersection(records.columns)),
    )
    apply = partial(_apply_revisions, tables)
    return runner.start(
        state.track_record_changes(projected_df, "ticket_id"),
        store,
        apply,
        checkpoint_dir,
        interval,
    )


def _get_table_names(tables: Sequence[KpiTable]) -> list[str]:
    return sorted(kpi.name for kpi in tables)


def _apply_revisions(
    tables: Sequence[KpiTable], changes: Transaction, revised: DataFrame
) -> None:
    before_df, after_df = (
        kpis.movements(revised.select(f"{side}.*"), kpis.get_required_labels(tables))
        for side in revised.columns
    )
    deltas_df = kpis.negate_movements(before_df).unionByName(after_df)
    if len(tables) > 1:
        deltas_df = materialize(
            kpis.daily_totals(deltas_df, kpis.get_required_labels(tables))
        )
    run_concurrently(
        changes.spark, lambda kpi: _apply_deltas(changes, kpi, deltas_df), tables
    )
    changes.notes[_KPI_TABLES_KEY] = _get_table_names(tables)


def _apply_deltas(changes: Transaction, kpi: KpiTable, deltas_df: DataFrame) -> None:
    totals_table = _build_totals_table(kpi)
    updated_totals_df = kpis.daily_totals(
        union_all([changes.read(totals_table), deltas_df]), kpi.keys
    )
    changes.replace(
        totals_table,
        updated_totals_df.filter((F.col("opened") > 0) | (F.col("closed") > 0)),
    )
    audit_columns = {
        "calculated_at": timestamp_literal(),
        "run_id": runner.batch_run_id(changes),
    }
    # The table is always fully overwritten, so monthly partitioning has no benefit.
    unpartitioned_table = replace(KPI_TABLES[kpi], time_column=None)
    changes.replace(
        unpartitioned_table,
        kpi.from_movements(changes.read(totals_table)).withColumns(audit_columns),
    )
