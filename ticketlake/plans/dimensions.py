"""Dimension tables: small lookup tables seeded here, and geography loaded from CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake import domain, schemas
from ticketlake.functions.text import map_to_constants
from ticketlake.operators import geography, merge
from ticketlake.operators.skew import broadcast_if_small
from ticketlake.session import run_concurrently
from ticketlake.sources.sheets import read_csv, write_csv
from ticketlake.sources.store import Store, Table
from ticketlake.sources.tables import create_local_df

DIM_CHANNEL = Table(
    "dim_channel", "source_channel string, channel_name string", key=("source_channel",)
)
DIM_PQRS_TYPE = Table(
    "dim_pqrs_type",
    "pqrs_type string, pqrs_name string, sla_days int",
    key=("pqrs_type",),
)
DIM_PRIORITY = Table(
    "dim_priority",
    "priority string, priority_level int, response_hours int",
    key=("priority",),
)
DIM_STATUS = Table(
    "dim_status",
    "status string, status_name string, is_terminal boolean",
    key=("status",),
)
DIM_ROLE = Table(
    "dim_role",
    "role string, role_name string, permissions array<string>",
    key=("role",),
)

# Display names for dashboards.
CHANNEL_NAMES = {
    "email": "Correo electrónico",
    "webform": "Formulario web",
    "chat": "Chat",
    "call": "Llamada telefónica",
    "other_digital": "Otros canales digitales",
}
TYPE_NAMES = {"P": "Petición", "Q": "Queja", "R": "Reclamo", "S": "Sugerencia"}
STATUS_NAMES = {
    "RECEIVED": "Recibido",
    "RADICATED": "Radicado",
    "CLASSIFIED": "Clasificado",
    "ASSIGNED": "Asignado",
    "IN_PROGRESS": "En Progreso",
    "ON_HOLD": "En Espera",
    "RESPONDED": "Respondido",
    "CLOSED": "Cerrado",
    "ARCHIVED": "Archivado",
    "REOPENED": "Reabierto",
}

# Initial rows for each dimension table.
SEED_ROWS = {
    DIM_CHANNEL: list(CHANNEL_NAMES.items()),
    DIM_PQRS_TYPE: [
        (code, name, domain.SLA_DAYS[code]) for code, name in TYPE_NAMES.items()
    ],
    DIM_PRIORITY: [("baja", 1, 72), ("media", 2, 48), ("alta", 3, 24)],
    DIM_STATUS: [
        (state, name, state in domain.TERMINAL_STATES)
        for state, name in STATUS_NAMES.items()
    ],
    DIM_ROLE: [
        ("CITIZEN", "Ciudadano", ["submit", "view_own"]),
        ("GESTOR", "Gestor", ["view_all", "update_status", "add_comments"]),
        ("SUPERVISOR", "Supervisor", ["view_all", "escalate", "override_sla"]),
        ("ADMIN", "Administrador", ["all"]),
    ],
}


def seed_dimensions(store: Store) -> None:
    """Insert any missing ``SEED_ROWS``. Existing rows, including edited ones, are left unchanged."""
    with store.transaction() as txn:

        def seed_table(table: Table) -> None:
            seed_df = create_local_df(store.spark, table.schema, SEED_ROWS[table])
            txn.replace(
                table, merge.upsert(seed_df, txn.read(table), table.key).coalesce(1)
            )

        run_concurrently(store.spark, seed_table, SEED_ROWS)


def reset_to_baseline(
    store: Store, sla_days_by_type: Mapping[str, int] = domain.SLA_DAYS
) -> None:
    """Idempotently restore the fallback channel and statutory SLA days. Unlisted types keep their SLA days."""
    fallback_channel = create_local_df(
        store.spark,
        DIM_CHANNEL.schema,
        [("other_digital", CHANNEL_NAMES["other_digital"])],
    )
    sla_days = map_to_constants("pqrs_type", sla_days_by_type, F.col("sla_days"))
    with store.transaction() as txn:
        txn.replace(
            DIM_CHANNEL,
            merge.upsert(txn.read(DIM_CHANNEL), fallback_channel, DIM_CHANNEL.key),
        )
        txn.replace(
            DIM_PQRS_TYPE, txn.read(DIM_PQRS_TYPE).withColumn("sla_days", sla_days)
        )


def with_dimension_attributes(tickets: DataFrame, store: Store) -> DataFrame:
    """Left join the stored dimension tables to the tickets. Unmatched keys get null attributes."""
    snapshot = store.snapshot()
    dimensions = {
        "pqrs_type": snapshot.read(DIM_PQRS_TYPE),
        "priority": snapshot.read(DIM_PRIORITY),
        "current_status": snapshot.read(DIM_STATUS).withColumnRenamed(
            "status", "current_status"
        ),
        "source_channel": snapshot.read(DIM_CHANNEL).withColumn(
            "known_channel", F.lit(True)
        ),
    }
    for join_key, dimension in dimensions.items():
        tickets = tickets.join(broadcast_if_small(dimension), join_key, "left")
    return tickets.fillna({"known_channel": False})


def read_geo_dimension(spark: SparkSession, gazetteer_path: str) -> DataFrame:
    """Build the geography dimension from a gazetteer CSV file."""
    return geography.dimension(read_csv(spark, gazetteer_path, schemas.MUNICIPALITIES))


def geo_dimension_or_empty(
    spark: SparkSession, geo_dimension: DataFrame | None
) -> DataFrame:
    """Return the given dimension, or one built from an empty gazetteer if it is None."""
    if geo_dimension is None:
        return geography.dimension(create_local_df(spark, schemas.MUNICIPALITIES))
    return geo_dimension


def export_geo_dimension(
    spark: SparkSession, gazetteer_path: str, output_path: str
) -> DataFrame:
    """Write the geography dimension as CSV to a new directory and return it."""
    dimension = read_geo_dimension(spark, gazetteer_path)
    write_csv(dimension.sortWithinPartitions("row_no").drop("row_no"), output_path)
    return dimension


def read_city_shares(spark: SparkSession, weights_path: str) -> DataFrame:
    """Compute each city's expected share from a semicolon-delimited CSV. Requires at least one valid weight."""
    shares = geography.expected_shares(
        read_csv(spark, weights_path, schemas.CITY_WEIGHTS, ";")
    )
    if shares.isEmpty():
        raise ValueError(
            f"{weights_path} has no row with a city code and a positive weight"
        )
    return shares
