"""Batch jobs that run on a directory of input tables. Each returns the data it wrote or a summary of it."""

from __future__ import annotations

from dataclasses import astuple
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.domain import EVENT_TYPES
from ticketlake.operators import kpis, merge
from ticketlake.operators.bronze import validate_lines
from ticketlake.operators.kpis import KpiTable
from ticketlake.plans import (
    bronze,
    flow,
    gold,
    landing,
    layout,
    registry,
    serving,
    silver,
)
from ticketlake.plans.layout import Lake
from ticketlake.queries import events, sql
from ticketlake.queries.defaults import NEXT_RUN_ID, RUN_ID
from ticketlake.queries.geography import read_dimension
from ticketlake.queries.kpis import backlog_sql, gold_sql, volume_sql
from ticketlake.session import run_concurrently, new_workspace
from ticketlake.sources.raw import read_lines
from ticketlake.sources.store import Store
from ticketlake.sources.tables import (
    create_local_df,
    read_table,
    repartition_if_small,
    table_path,
)

SECOND_BATCH_START = date(2026, 2, 1)
BACKFILL_DATE_RANGE = (date(2026, 2, 1), date(2026, 3, 15))
REGISTERED_AT = datetime(2026, 3, 24, tzinfo=UTC)


def _create_lake(spark: SparkSession) -> Lake:
    return Lake.under(new_workspace(spark))


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event log unchanged, partitioned by source, batch day and run; return one row per partition."""
    return landing.land(
        spark, table_path(data_dir, "event_log"), _create_lake(spark).raw, RUN_ID
    ).drop("path")


RAW_LANDING_SQL = """
    SELECT coalesce(nullif(source, ''), 'mixed') AS source, batch_day AS day, 'run-001' AS run_id,
           count(*) AS line_count, sum(strlen(line))::BIGINT AS byte_count
    FROM event_log GROUP BY 1, 2"""


def replay_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event log, read it back as JSON Lines and count the lines by event type or rejection reason."""
    raw_dir = _create_lake(spark).raw
    landing.land(spark, table_path(data_dir, "event_log"), raw_dir, RUN_ID)
    validated = validate_lines(read_lines(spark, raw_dir))
    group_cols = (
        F.col("reason").isNull().alias("accepted"),
        F.coalesce("reason", "event_type").alias("kind"),
    )
    return validated.groupBy(*group_cols).agg(F.count("*").alias("line_count"))


REPLAY_LANDED_LINES_SQL = f"""
    SELECT kind IN {EVENT_TYPES} AS accepted, kind, count(*) AS line_count
    FROM (SELECT coalesce(reason, doc ->> 'event_type', 'blank') AS kind
          FROM event_log LEFT JOIN {events.VALIDATED_LINES} USING (line_no))
    GROUP BY kind"""


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid events to Bronze and quarantine the rejected lines; return the Bronze events."""
    lake = _create_lake(spark)
    bronze.raw_to_bronze(
        spark, table_path(data_dir, "event_log"), lake.bronze, lake.quarantine, RUN_ID
    )
    return layout.BRONZE_EVENTS.read(spark, lake.bronze, RUN_ID).drop(
        "ingested_at", "channel", "day"
    )


RAW_TO_BRONZE_SQL = (
    f"SELECT * EXCLUDE (batch_day, doc), 'run-001' AS run_id FROM {events.EVENTS}"
)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze and split it into the four Silver datasets; return their row and ticket counts by month."""
    lake = _create_lake(spark)
    bronze.raw_to_bronze(
        spark, table_path(data_dir, "event_log"), lake.bronze, lake.quarantine, RUN_ID
    )
    silver.bronze_to_silver(spark, lake.bronze, lake.silver, RUN_ID)
    silver_df = merge.union_all(
        dataset.read(spark, lake.silver, RUN_ID).select(
            F.lit(dataset.name).alias("dataset"), "month", "ticket_id"
        )
        for dataset in layout.SILVER
    )
    return silver_df.groupBy("dataset", "month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ticket_id").alias("ticket_count"),
    )


BRONZE_TO_SILVER_SQL = f"""
    SELECT dataset, coalesce(strftime({sql.day("ts")}, '%Y-%m'), 'unknown') AS month, count(*) AS row_count,
           count(DISTINCT ticket_id) AS ticket_count
    FROM (SELECT 'tickets' AS dataset, ticket_id, created_at AS ts FROM ({events.SILVER_TICKETS_SQL})
          UNION ALL
          SELECT CASE event_type WHEN 'TICKET_CREATED' THEN 'preclassification' WHEN 'MESSAGE_ADDED' THEN 'messages'
                                 ELSE 'status_events' END, ticket_id, ts
          FROM {events.EVENTS} WHERE event_type <> 'ATTACHMENT_ADDED')
    GROUP BY 1, 2"""


def _get_count_column(table_name: str) -> str:
    return {
        "volume": "tickets_count",
        "backlog": "backlog_count",
        "sla": "overdue_count",
    }[table_name.split("_")[1]]


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight Gold KPI tables; return each table's row count, date range and metric total."""
    gold_dir = _create_lake(spark).gold
    gold.silver_to_gold(spark, data_dir, gold_dir, RUN_ID)

    def summarize_table(kpi: KpiTable) -> DataFrame:
        kpi_df = layout.GOLD[kpi].read(spark, gold_dir, RUN_ID)
        return kpi_df.agg(
            F.lit(kpi.name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.coalesce(F.sum(_get_count_column(kpi.name)), F.lit(0)).alias("total"),
        )

    return merge.union_all(
        run_concurrently(spark, summarize_table, kpis.GOLD_TABLES).values()
    )


SILVER_TO_GOLD_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day,
               coalesce(sum({_get_count_column(name)}), 0)::BIGINT AS total FROM ({query})"""
    for name, query in gold_sql().items()
)


def serving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold, then load Silver and Gold into new serving tables; return each table's load counts."""
    lake = _create_lake(spark)
    gold.silver_to_gold(spark, data_dir, lake.gold, RUN_ID)
    load_counts = serving.load_serving(
        spark,
        data_dir,
        lake.gold,
        lake.serving,
        lake.quarantine,
        RUN_ID,
        read_dimension(spark, data_dir),
    )
    schema = (
        "dataset string, offered_rows bigint, refused_rows bigint, stored_rows bigint"
    )
    return create_local_df(
        spark,
        schema,
        [(name, *astuple(counts)) for name, counts in load_counts.items()],
    )


def _load_counts_sql(
    tickets: str, messages: str, status_events: str, predictions: str
) -> str:
    """Return SQL for the input, rejected and stored row counts of a load into empty tables."""
    has_required_fields = "source_channel IS NOT NULL AND pqrs_type IS NOT NULL AND created_at IS NOT NULL"
    has_ticket = (
        f"ticket_id IN (SELECT ticket_id FROM {tickets} WHERE {has_required_fields})"
    )
    has_prediction = "model_version || predicted_type || predicted_priority IS NOT NULL AND score IS NOT NULL"
    entities = [
        ("tickets", tickets, has_required_fields, "ticket_id"),
        ("messages", messages, f"{has_ticket} AND ts IS NOT NULL", "message_id"),
        (
            "status_events",
            status_events,
            f"{has_ticket} AND ts IS NOT NULL AND status_to IS NOT NULL",
            "event_id",
        ),
        (
            "predictions",
            predictions,
            f"{has_ticket} AND {has_prediction}",
            "(ticket_id, run_id, model_version)",
        ),
    ]
    count_queries = [
        f"""SELECT '{name}' AS dataset, count(*) AS offered_rows, count(*) FILTER (NOT loadable) AS refused_rows,
                   count(DISTINCT {key}) FILTER (loadable) AS stored_rows
            FROM (SELECT *, {is_valid} AS loadable FROM {relation})"""
        for name, relation, is_valid, key in entities
    ]
    kpi_queries = gold_sql(sql.normalize_tickets(tickets))
    count_queries += [
        f"SELECT '{name}', count(*), 0, count(*) FROM ({query})"
        for name, query in kpi_queries.items()
    ]
    return " UNION ALL ".join(count_queries)


SERVING_LOAD_SQL = _load_counts_sql(
    "tickets", "messages", "status_events", "predictions"
)


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from landing to serving under one run ID; return the row counts for each stage."""
    event_log = table_path(data_dir, "event_log")
    geo_dimension = read_dimension(spark, data_dir)
    summary = flow.run_flow(
        spark, event_log, new_workspace(spark), RUN_ID, geo_dimension=geo_dimension
    )
    return flow.get_stage_counts(spark, summary)


ETL_FULL_RUN_SQL = f"""
    WITH checked AS MATERIALIZED {events.VALIDATED_LINES},
    run_tickets AS MATERIALIZED ({events.SILVER_TICKETS_SQL}),
    run_messages AS ({events.SILVER_MESSAGES_SQL}),
    run_changes AS ({events.SILVER_STATUS_EVENTS_SQL}),
    run_guesses AS (SELECT *, 'run-001' AS run_id FROM ({events.SILVER_PRECLASSIFICATION_SQL})),
    loaded AS MATERIALIZED (
        SELECT * REPLACE (replace(dataset, 'predictions', 'preclassification') AS dataset)
        FROM ({_load_counts_sql("run_tickets", "run_messages", "run_changes", "run_guesses")}))
    SELECT 'raw' AS stage, 'lines' AS dataset, count(*) AS row_count FROM checked
    UNION ALL SELECT 'bronze', 'events', count(*) - count(reason) FROM checked
    UNION ALL SELECT 'bronze', 'rejected', count(reason) FROM checked
    UNION ALL SELECT if(dataset LIKE 'kpi%', 'gold', 'silver'), dataset, offered_rows FROM loaded
    UNION ALL SELECT 'serving', dataset, stored_rows FROM loaded"""


def etl_successive_runs(
    spark: SparkSession, data_dir: str, split_date: date = SECOND_BATCH_START
) -> DataFrame:
    """Load the batches before ``split_date``, then the rest, into one serving store; return its tickets."""
    lake = _create_lake(spark)
    lines = repartition_if_small(read_table(spark, data_dir, "event_log"))
    is_first_batch = F.col("batch_day") < split_date
    for run_id, batch_filter in (
        (RUN_ID, is_first_batch),
        (NEXT_RUN_ID, ~is_first_batch),
    ):
        bronze.write_bronze(
            lines.filter(batch_filter), lake.bronze, lake.quarantine, run_id
        )
        silver.bronze_to_silver(spark, lake.bronze, lake.silver, run_id)
        serving.load_serving(
            spark, lake.silver, lake.gold, lake.serving, lake.quarantine, run_id
        )
    tickets = Store(spark, lake.serving).read(layout.TICKETS)
    return tickets.drop(
        "region", "region_name", "department_name", "city_name", "dane_city_code"
    )


def _run_tickets_sql(run_id: str, operator: str) -> str:
    tickets = events.tickets_sql(
        f"(SELECT * FROM {events.EVENTS} WHERE batch_day {operator} DATE '2026-02-01')"
    )
    return f"""SELECT *, '{run_id}' AS run_id FROM ({tickets})
               WHERE source_channel IS NOT NULL AND pqrs_type IS NOT NULL AND created_at IS NOT NULL"""


def _upserted_tickets_sql(versions: str, order_by: str, place: str = "") -> str:
    """Return SQL that takes immutable columns from each ticket's first version and the rest from its latest."""
    columns = f"""external_id source_channel pqrs_type priority current_status {place}
                  created_at radicated_at sla_due_at closed_at run_id"""
    immutable = ("external_id", "created_at", "radicated_at", "run_id")
    aggs = (
        f"{'first' if col in immutable else 'last'}({col} ORDER BY {order_by}) AS {col}"
        for col in columns.split()
    )
    return f"SELECT ticket_id, {', '.join(aggs)} FROM ({versions}) GROUP BY 1"


ETL_SUCCESSIVE_RUNS_SQL = _upserted_tickets_sql(
    f"{_run_tickets_sql('run-001', '<')} UNION ALL {_run_tickets_sql('run-002', '>=')}",
    "run_id",
)


def gold_backfill_range(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[date, date] = BACKFILL_DATE_RANGE,
) -> DataFrame:
    """Write the backlog table, backfill a date range from the corrected tickets and return the full table."""
    gold_dir = _create_lake(spark).gold
    tickets = read_table(spark, data_dir, "tickets")
    kpi = kpis.BACKLOG_DAILY
    gold.write_gold(tickets, gold_dir, RUN_ID, [kpi])
    corrected = merge.apply_ticket_updates(
        tickets, read_table(spark, data_dir, "ticket_updates")
    )
    gold.backfill(corrected, gold_dir, NEXT_RUN_ID, *date_range, [kpi])
    return gold.read_current(spark, gold_dir, kpi)


GOLD_BACKFILL_RANGE_SQL = f"""
    SELECT * FROM (
        SELECT *, 'run-001' AS run_id FROM ({backlog_sql("pqrs_type, region")})
        UNION ALL SELECT *, 'run-002' FROM ({backlog_sql("pqrs_type, region", sql.normalize_tickets(sql.CORRECTED_TICKETS))}))
    WHERE (run_id = 'run-002') = (day BETWEEN DATE '2026-02-01' AND DATE '2026-03-15')"""


def upsert_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tickets and upsert their updates, preserving immutable columns."""
    store = Store(spark, new_workspace(spark))
    for table_name in ("tickets", "ticket_updates"):
        with store.transaction() as txn:
            txn.merge(layout.TICKETS, read_table(spark, data_dir, table_name))
    return store.read(layout.TICKETS).drop("region_name")


UPSERT_TICKETS_SQL = _upserted_tickets_sql(
    "FROM tickets UNION ALL BY NAME FROM ticket_updates",
    "arrival NULLS FIRST",
    place="region department_name city_name dane_city_code",
)


def upsert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all KPI tables, upsert the KPIs computed from the updated tickets and return the daily volume."""
    store = Store(spark, new_workspace(spark))
    latest_updates = merge.last_per_key(
        read_table(spark, data_dir, "ticket_updates"), ["ticket_id"]
    )
    for run_id, tickets in (
        (RUN_ID, read_table(spark, data_dir, "tickets")),
        (NEXT_RUN_ID, latest_updates),
    ):
        with store.transaction() as txn:
            serving.merge_kpis(txn, gold.build_gold(tickets), run_id)
    return store.read(layout.KPI_TABLES[kpis.VOLUME_DAILY]).drop("calculated_at")


UPSERT_KPIS_SQL = f"""
    SELECT * FROM (
        SELECT *, 'run-001' AS run_id FROM ({volume_sql("channel, pqrs_type")})
        UNION ALL SELECT *, 'run-002' FROM ({volume_sql("channel, pqrs_type", sql.normalize_tickets(sql.LATEST_UPDATES))}))
    QUALIFY run_id = max(run_id) OVER (PARTITION BY day, channel, pqrs_type)"""


def run_registry(
    spark: SparkSession, data_dir: str, finished_at: datetime = REGISTERED_AT
) -> DataFrame:
    """Register the runs in the ticket updates as finished; return the registry with the latest run flagged."""
    store = Store(spark, new_workspace(spark))
    with store.transaction() as txn:
        txn.append(registry.RUNS, read_table(spark, data_dir, "etl_runs"))
        registry.register_finished_runs(
            txn, read_table(spark, data_dir, "ticket_updates"), finished_at
        )
    runs = store.read(registry.RUNS).select(
        *read_table(spark, data_dir, "etl_runs").columns, "silver_rows"
    )
    return registry.with_latest_flag(runs)


RUN_REGISTRY_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY started_at DESC, run_id) = 1 AS is_latest
    FROM (SELECT run_id, coalesce(min(started_at), TIMESTAMPTZ '2026-03-24 00:00:00+00') AS started_at,
                 TIMESTAMPTZ '2026-03-24 00:00:00+00' AS finished_at, 'SUCCESS' AS status,
                 min({sql.day("created_at")}) AS date_min, max({sql.day("created_at")}) AS date_max,
                 'etl-cli' AS executed_by, count(*) AS silver_rows
          FROM ticket_updates LEFT JOIN etl_runs USING (run_id) GROUP BY run_id
          UNION ALL BY NAME FROM etl_runs ANTI JOIN ticket_updates USING (run_id))"""
