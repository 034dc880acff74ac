"""Data quality queries that validate Silver against the serving schema, Gold and expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import constraints, geography, kpis, merge, quality
from ticketlake.plans.quality import check_gold, check_silver, write_manifests
from ticketlake.queries import sql
from ticketlake.queries.defaults import RUN_ID
from ticketlake.queries.geography import GEO_DIMENSION_SQL, read_dimension
from ticketlake.session import new_workspace
from ticketlake.sources.tables import read_table, table_path

_CHILD_TABLES = ("messages", "status_events", "predictions")


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in table_names}


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the serving schema's not-null, length, UUID and unique key constraints."""
    return constraints.find_violations(
        _read_tables(spark, data_dir, "tickets", *_CHILD_TABLES)
    )


def _build_violations_sql(
    table: str, row_id_column: str, required: str, uuids: str, **max_lengths: int
) -> str:
    checks = [
        *((column, "missing", f"{column} IS NULL") for column in required.split()),
        *(
            (column, "too_long", f"length({column}) > {max_length}")
            for column, max_length in max_lengths.items()
        ),
        *(
            (column, "not_uuid", f"NOT regexp_full_match({column}, {sql.UUID})")
            for column in uuids.split()
        ),
    ]
    return " UNION ALL ".join(
        f"SELECT '{table}', {row_id_column}::VARCHAR, '{column}', '{rule}' FROM {table} WHERE {predicate}"
        for column, rule, predicate in checks
    )


_VIOLATION_QUERIES = (
    _build_violations_sql(
        "tickets",
        "ticket_id",
        required="source_channel pqrs_type created_at",
        uuids="ticket_id",
        external_id=50,
        source_channel=20,
        pqrs_type=1,
        priority=10,
        current_status=20,
    ),
    _build_violations_sql(
        "messages", "message_id", required="ts", uuids="ticket_id message_id", role=10
    ),
    _build_violations_sql(
        "status_events",
        "arrival",
        required="ts status_to",
        uuids="ticket_id event_id",
        status_from=20,
        status_to=20,
        actor_role=10,
        reason=255,
    ),
    _build_violations_sql(
        "predictions",
        "arrival",
        required="model_version predicted_type predicted_priority score",
        uuids="ticket_id",
        model_type=30,
        model_version=50,
        predicted_type=1,
        predicted_priority=10,
    ),
    """SELECT 'status_events', arrival::VARCHAR, 'key', 'repeated_key' FROM status_events
       QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) > 1""",
    """SELECT 'predictions', arrival::VARCHAR, 'key', 'repeated_key' FROM predictions WHERE model_version IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY ticket_id, run_id, model_version ORDER BY arrival DESC) > 1""",
)

CONSTRAINT_VIOLATIONS_SQL = f"FROM ({' UNION ALL '.join(_VIOLATION_QUERIES)}) AS found (dataset, row_id, column_name, rule)"


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, status events and predictions with no matching ticket, per ticket ID."""
    return constraints.find_orphans(
        read_table(spark, data_dir, "tickets"),
        _read_tables(spark, data_dir, *_CHILD_TABLES),
    )


ORPHAN_ROWS_SQL = """
    SELECT dataset, ticket_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT 'messages' AS dataset, ticket_id, ts FROM messages
          UNION ALL SELECT 'status_events', ticket_id, ts FROM status_events
          UNION ALL SELECT 'predictions', ticket_id, NULL FROM predictions)
    ANTI JOIN tickets USING (ticket_id) GROUP BY ALL"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and record the Silver quality checks. The report is returned even if some checks fail."""
    results_df = check_silver(
        spark, data_dir, new_workspace(spark), RUN_ID, read_dimension(spark, data_dir)
    )
    return results_df.select("check_name", "observed", "threshold", "result")


QUALITY_REPORT_SQL = f"""
    WITH created AS {sql.CREATED_TICKETS},
    daily AS (
        SELECT count(ticket_id) AS volume FROM {sql.date_spine("created")} LEFT JOIN created USING (day) GROUP BY day),
    checks (check_name, observed, threshold, otherwise) AS (
        SELECT 'duplicate_events', count(*) - count(DISTINCT event_id), 0, 'FAIL' FROM status_events
        UNION ALL SELECT 'missing_created_at', count(*), 0, 'FAIL' FROM tickets WHERE created_at IS NULL
        UNION ALL SELECT 'closed_before_created', count(*), 0, 'FAIL' FROM tickets WHERE closed_at < created_at
        UNION ALL SELECT 'missing_model_version', count(*), 0, 'FAIL' FROM predictions WHERE model_version IS NULL
        UNION ALL SELECT 'score_out_of_range', count(*), 0, 'FAIL' FROM predictions
            WHERE score IS NULL OR score NOT BETWEEN 0 AND 1
        UNION ALL SELECT 'missing_due', count(*), 0, 'WARN' FROM tickets WHERE sla_due_at IS NULL
        UNION ALL SELECT 'tickets_without_events', count(*), 0, 'WARN' FROM tickets
            ANTI JOIN status_events USING (ticket_id)
        UNION ALL SELECT 'odd_volume_days', count(*), 0, 'WARN' FROM daily, (SELECT avg(volume) AS mean FROM daily)
            WHERE volume < mean / 2 OR volume > mean * 2
        UNION ALL SELECT 'geo_coverage_pct', 100 * avg((dane_city_code <> '00000'
            AND dane_city_code IN (SELECT dane_city_code FROM ({GEO_DIMENSION_SQL})))::INT), 95, 'WARN'
            FROM {sql.TICKETS})
    SELECT check_name, observed::DOUBLE AS observed, threshold::DOUBLE AS threshold,
           CASE WHEN observed IS NULL THEN 'SKIPPED'
                WHEN if(threshold = 0, observed = 0, observed >= threshold) THEN 'PASS' ELSE otherwise END AS result
    FROM checks"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Gold aggregates built from the original tickets against the updated Silver tickets."""
    tickets_df = read_table(spark, data_dir, "tickets")
    updated_df = merge.apply_ticket_updates(
        tickets_df, read_table(spark, data_dir, "ticket_updates")
    )
    volume_df = kpis.VOLUME_DAILY.from_tickets(tickets_df)
    sla_df = kpis.SLA_DAILY.from_tickets(tickets_df)
    reconciliation_df, _ = check_gold(
        updated_df, volume_df, sla_df, new_workspace(spark), RUN_ID
    )
    return reconciliation_df.drop("run_id")


RECONCILE_LAYERS_SQL = f"""
    SELECT measure, day, pqrs_type, count(*) FILTER (is_gold) AS gold_count,
           count(*) FILTER (NOT is_gold) AS silver_count, gold_count = silver_count AS matches
    FROM (SELECT is_gold, pqrs_type, unnest(['volume', 'overdue']) AS measure,
                 unnest([day, if(closed_at > sla_due_at, closed_day, NULL)]) AS day
          FROM (SELECT true AS is_gold, * FROM {sql.TICKETS}
                UNION ALL SELECT false, * FROM {sql.normalize_tickets(sql.CORRECTED_TICKETS)}))
    WHERE day IS NOT NULL GROUP BY 1, 2, 3"""


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest for each run and return the recorded counts and content checksums."""
    datasets = _read_tables(spark, data_dir, "tickets", *_CHILD_TABLES)
    paths = {name: table_path(data_dir, name) for name in datasets}
    return write_manifests(
        datasets, paths, new_workspace(spark), {"silver_dir": data_dir}
    )


def distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and expected distributions of channel, type, priority and city."""
    expected_shares = geography.expected_shares(
        read_table(spark, data_dir, "city_weights")
    )
    return quality.compare_distributions(
        read_table(spark, data_dir, "tickets"), expected_shares
    )


CITY_SHARES = f"""(
    SELECT code AS dane_city_code, arg_min({sql.label("department_name", "")}, row_no) AS department_name,
           arg_min({sql.label("city_name", "")}, row_no) AS city_name,
           sum(weight) / sum(sum(weight)) OVER () AS probability
    FROM (SELECT *, {sql.strip("dane_city_code")} AS code, TRY_CAST({sql.strip("probability")} AS DOUBLE) AS weight
          FROM city_weights)
    WHERE code <> '' AND isfinite(weight) AND weight > 0 GROUP BY code)"""

DISTRIBUTION_CHECK_SQL = f"""
    WITH observed AS (
        SELECT dimension, category, count(*) AS seen FROM (
            SELECT unnest(['source_channel', 'pqrs_type', 'priority']) AS dimension,
                   unnest([{sql.label("source_channel")}, {sql.label("pqrs_type")}, {sql.label("priority")}])
                       AS category
            FROM tickets
            UNION ALL SELECT 'dane_city_code', dane_city_code FROM {sql.TICKETS})
        GROUP BY ALL),
    expected (dimension, category, share) AS (
        SELECT 'dane_city_code', dane_city_code, probability FROM {CITY_SHARES}
        UNION ALL SELECT 'source_channel', unnest(['email', 'webform', 'chat', 'call', 'other_digital']),
                         unnest([0.38, 0.31, 0.14, 0.11, 0.06])
        UNION ALL SELECT 'pqrs_type', unnest(['P', 'Q', 'R', 'S']), unnest([0.30, 0.25, 0.30, 0.15])
        UNION ALL SELECT 'priority', unnest(['alta', 'media', 'baja']), unnest([0.1, 0.5, 0.4]))
    SELECT dimension, category, coalesce(seen, 0) AS observed_count,
           coalesce(seen / total, 0) AS observed_share,
           coalesce(share, 0) AS expected_share, observed_share / share AS deviation_ratio
    FROM observed FULL JOIN expected USING (dimension, category), (SELECT count(*) AS total FROM tickets)"""
