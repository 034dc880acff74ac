"""Serving load: merge a run's Silver and Gold data into the tables that dashboards read."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from operator import call
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.times import timestamp_literal
from ticketlake.operators import constraints, geography, kpis, views
from ticketlake.operators.kpis import KpiTable
from ticketlake.operators.merge import union_all
from ticketlake.plans import layout, registry
from ticketlake.plans.dimensions import geo_dimension_or_empty
from ticketlake.plans.gold import get_date_range, backfill_range_condition
from ticketlake.session import cached, run_concurrently
from ticketlake.sources.datasets import Dataset, by_size
from ticketlake.sources.store import Snapshot, Store, Table, Transaction

ALL_TABLES = (
    *layout.ENTITY_TABLES.values(),
    *layout.KPI_TABLES.values(),
    registry.RUNS,
)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for one table: input rows, rejected rows, and total rows after the load."""

    offered_rows: int
    refused_rows: int
    stored_rows: int


def load_serving(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    serving_dir: str,
    quarantine_dir: str,
    run_id: str,
    geo_dimension: DataFrame | None = None,
    executed_by: str = registry.DEFAULT_OPERATOR,
) -> dict[str, LoadCounts]:
    """Load the run's twelve datasets in one commit, record the run and publish the views.

    Missing datasets are treated as empty. The load is idempotent.
    """
    store = Store(spark, serving_dir)
    run_metadata = {"started_at": datetime.now(UTC), "executed_by": executed_by}
    try:
        entities = {
            table: dataset.read(spark, silver_dir, run_id, missing_ok=True)
            for dataset, table in layout.ENTITY_TABLES.items()
        }
        silver_counts = _count_rows(
            entities, _read_marker_counts(spark, silver_dir, run_id)
        )
        with store.transaction() as changes:
            steps = (
                partial(
                    merge_entities,
                    changes,
                    entities,
                    quarantine_dir,
                    run_id,
                    geo_dimension,
                    silver_counts,
                ),
                partial(_load_gold, changes, gold_dir, run_id),
            )
            rejected_counts, gold_counts = run_concurrently(spark, call, steps).values()
            input_counts = silver_counts | gold_counts
            stored_counts = _count_rows(
                {table: changes.read(table) for table in input_counts}
            )
            run_metadata |= {
                "silver_rows": sum(silver_counts.values()),
                "gold_rows": sum(gold_counts.values()),
            }
            registry.record_run(
                changes,
                run_id,
                "SUCCESS",
                **run_metadata,
                **get_date_range(spark, gold_dir, run_id),
            )
    except Exception:
        with store.transaction() as changes:
            registry.record_run(changes, run_id, "FAILED", **run_metadata)
        raise
    publish_views(store)
    return {
        table.name: LoadCounts(
            input_counts[table], rejected_counts.get(table, 0), stored_counts[table]
        )
        for table in input_counts
    }


def _load_kpi(changes: Transaction, gold_dir: str, run_id: str, kpi: KpiTable) -> int:
    """Merge one of a run's Gold tables, or overwrite the date range for a backfill. Returns the input row count."""
    dataset = layout.GOLD[kpi]
    df = dataset.read(changes.spark, gold_dir, run_id, missing_ok=True)
    marker = dataset.marker(changes.spark, gold_dir, run_id)
    if not marker:
        return 0
    if (range_condition := backfill_range_condition(marker)) is None:
        changes.merge(layout.KPI_TABLES[kpi], _with_audit_columns(df, run_id))
    else:
        changes.replace_where(
            layout.KPI_TABLES[kpi], range_condition, _with_audit_columns(df, run_id)
        )
    return marker["rows"]


def _load_gold(changes: Transaction, gold_dir: str, run_id: str) -> dict[Table, int]:
    input_counts = run_concurrently(
        changes.spark, partial(_load_kpi, changes, gold_dir, run_id), kpis.GOLD_TABLES
    )
    return {layout.KPI_TABLES[kpi]: count for kpi, count in input_counts.items()}


def merge_entities(
    changes: Transaction,
    entities: Mapping[Table, DataFrame],
    quarantine_dir: str,
    run_id: str,
    geo_dimension: DataFrame | None = None,
    row_counts: Mapping[Table, int] | None = None,
) -> dict[Table, int]:
    """Merge the tickets, then their child tables. Returns the rejected row count for each table.

    Entities listed in ``row_counts`` are not counted again.
    """

    def validate_and_merge(
        table: Table, df: DataFrame, tickets: DataFrame | None = None
    ) -> int:
        row_count = (row_counts or {}).get(table)
        validated_df = constraints.with_rejection_reason(
            df, constraints.CONSTRAINTS[table.name].required, tickets, row_count
        )
        # Both the merge and the quarantine write read these rows. Caching only pays off if validation needs a join.
        with (
            nullcontext()
            if tickets is None
            else cached(validated_df, StorageLevel.DISK_ONLY)
        ):
            return _merge_or_quarantine(
                changes, table, validated_df, quarantine_dir, run_id
            )

    enriched = geography.enrich(
        entities[layout.TICKETS], geo_dimension_or_empty(changes.spark, geo_dimension)
    )
    rejected_counts = {layout.TICKETS: validate_and_merge(layout.TICKETS, enriched)}
    tickets = changes.read(layout.TICKETS)
    child_tables = [table for table in entities if table != layout.TICKETS]
    return rejected_counts | run_concurrently(
        changes.spark,
        lambda table: validate_and_merge(table, entities[table], tickets),
        child_tables,
    )


def upsert_table(
    changes: Transaction, table: Table, df: DataFrame, quarantine_dir: str, run_id: str
) -> int:
    """Upsert into a single table, rejecting only rows with an incomplete key. Returns the rejected row count."""
    return _merge_or_quarantine(
        changes,
        table,
        constraints.with_rejection_reason(df, table.key),
        quarantine_dir,
        run_id,
    )


def quarantine_dataset(table: Table) -> Dataset:
    """Return the dataset that stores a table's rejected rows, with the rejection reason and source run."""
    return Dataset(
        f"refused_{table.name}",
        f"{table.schema}, source_run_id string, refusal string",
        spread=by_size,
    )


def _merge_or_quarantine(
    changes: Transaction,
    table: Table,
    validated_df: DataFrame,
    quarantine_dir: str,
    run_id: str,
) -> int:
    changes.merge(table, validated_df.filter(F.col("refusal").isNull()))
    rejected_df = validated_df.filter(F.col("refusal").isNotNull()).withColumn(
        "source_run_id", F.col("run_id")
    )
    return quarantine_dataset(table).write(rejected_df, quarantine_dir, run_id)


def _with_audit_columns(kpi_df: DataFrame, run_id: str) -> DataFrame:
    return kpi_df.withColumns(
        {"run_id": F.lit(run_id), "calculated_at": timestamp_literal()}
    )


def merge_kpis(
    changes: Transaction, tables: Mapping[KpiTable, DataFrame], run_id: str
) -> None:
    """Upsert KPI rows by key, with audit columns. Counts are overwritten rather than summed, and no key is deleted."""
    updates = {
        layout.KPI_TABLES[kpi]: _with_audit_columns(df, run_id)
        for kpi, df in tables.items()
    }
    run_concurrently(
        changes.spark, lambda table: changes.merge(table, updates[table]), updates
    )


def _read_marker_counts(
    spark: SparkSession, silver_dir: str, run_id: str
) -> dict[Table, int]:
    """Read the row counts from a run's Silver markers. Tables delivered by external systems have no marker."""
    markers = {
        table: dataset.marker(spark, silver_dir, run_id)
        for dataset, table in layout.ENTITY_TABLES.items()
    }
    return {table: marker["rows"] for table, marker in markers.items() if marker}


def _count_rows(
    tables: Mapping[Table, DataFrame], known_counts: Mapping[Table, int] | None = None
) -> dict[Table, int]:
    """Return each table's row count. Tables missing from ``known_counts`` are counted in a single job."""
    counts = {table.name: count for table, count in (known_counts or {}).items()}
    name_dfs = [
        df.select(F.lit(table.name).alias("name"))
        for table, df in tables.items()
        if table.name not in counts
    ]
    if name_dfs:
        counts |= dict(union_all(name_dfs).groupBy("name").count().collect())
    return {table: counts.get(table.name, 0) for table in tables}


def _read_kpi(snapshot: Snapshot, kpi: KpiTable) -> DataFrame:
    return snapshot.read(layout.KPI_TABLES[kpi])


def _build_geo_view(snapshot: Snapshot) -> DataFrame:
    tables = (kpis.VOLUME_GEO_DAILY, kpis.BACKLOG_GEO_DAILY, kpis.SLA_GEO_DAILY)
    return views.build_geo_daily(*(_read_kpi(snapshot, kpi) for kpi in tables))


KPI_VIEWS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "v_timeseries_national_daily": lambda snapshot: _read_kpi(
        snapshot, kpis.VOLUME_NATIONAL_DAILY
    ),
    "v_timeseries_department_daily": lambda snapshot: _read_kpi(
        snapshot, kpis.VOLUME_DEPT_DAILY
    ),
    "v_geo_daily": _build_geo_view,
}
TICKET_VIEWS = {
    "v_tickets_open": views.open_tickets,
    "v_sla_summary": views.sla_summary,
}
VIEWS = (*TICKET_VIEWS, *KPI_VIEWS)


def publish_views(store: Store, as_of: datetime | None = None) -> None:
    """Register the ``VIEWS`` as temporary views over the latest commit, for use with ``spark.sql``.

    Ages and deadlines are evaluated at ``as_of``, or at query time if it is not given.
    """
    snapshot = store.snapshot()
    for name, build_ticket_view in TICKET_VIEWS.items():
        build_ticket_view(snapshot.read(layout.TICKETS), as_of).createOrReplaceTempView(
            name
        )
    for name, build_kpi_view in KPI_VIEWS.items():
        build_kpi_view(snapshot).createOrReplaceTempView(name)


def query_views(
    store: Store,
    query: str,
    *parameter_sets: Mapping[str, Any],
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish the views once, then run a SQL query for each set of ``:name`` parameter values.

    Values may be strings, numbers, dates, None or lists of these. They are bound as literals, which
    prevents SQL injection. The results are unioned into one DataFrame.
    """
    publish_views(store, as_of)
    bindings = (
        {name: F.lit(value) for name, value in parameters.items()}
        for parameters in parameter_sets or [{}]
    )
    return union_all(store.spark.sql(query, args=values) for values in bindings)
