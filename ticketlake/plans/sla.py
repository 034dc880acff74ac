"""SLA status jobs: ticket snapshots, restatements, and the SLA status at each status change."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.domain import DEFAULT_CATALOGUE, StateCatalogue
from ticketlake.operators import sla
from ticketlake.plans.layout import Lake
from ticketlake.plans.lifecycle import load_catalogue
from ticketlake.sources.datasets import Dataset, get_partition_dir
from ticketlake.sources.store import Store

TICKET_SNAPSHOT = Dataset(
    "ticket_snapshot",
    """ticket_id string, current_status string, last_update_ts timestamp, sla_days_target int,
    sla_days_elapsed int, sla_status string, run_id string""",
)
SLA_STATUSES = Dataset(
    "sla_standings",
    """ticket_id string, event_id string, ts timestamp, status_to string, day date, ends_day boolean,
    sla_days_target int, sla_days_elapsed int, sla_status string, run_id string""",
)


def sla_clocks_dataset(version: str) -> Dataset:
    """Return the dataset of SLA clock snapshots for one state catalogue version."""
    return Dataset(
        get_partition_dir("sla_clocks", "catalogue", version),
        """ticket_id string, catalogue string, running_seconds double, paused_seconds double, sla_status string,
        run_id string""",
    )


def restatements_dataset(version: str) -> Dataset:
    """Return the dataset that counts SLA status changes, in each direction, from restating under a version."""
    return Dataset(
        get_partition_dir("sla_restatements", "catalogue", version),
        """earlier_catalogue string, catalogue string, tickets_count bigint, became_late bigint,
        became_in_time bigint, run_id string""",
    )


def write_snapshot(
    tickets: DataFrame,
    status_events: DataFrame,
    gold_dir: str,
    run_id: str,
    as_of: datetime | None = None,
    catalogue: StateCatalogue = DEFAULT_CATALOGUE,
) -> DataFrame:
    """Store and return each ticket's status and SLA status at ``as_of``, which defaults to now."""
    return TICKET_SNAPSHOT.save(
        sla.snapshot(tickets, status_events, as_of, catalogue=catalogue),
        gold_dir,
        run_id,
    )


def write_sla_statuses(
    tickets: DataFrame,
    status_events: DataFrame,
    gold_dir: str,
    run_id: str,
    catalogue: StateCatalogue = DEFAULT_CATALOGUE,
) -> DataFrame:
    """Store and return the SLA target, elapsed days and SLA status at each status change."""
    return SLA_STATUSES.save(
        sla.standings(tickets, status_events, catalogue=catalogue), gold_dir, run_id
    )


def write_sla_clocks(
    tickets: DataFrame,
    status_events: DataFrame,
    lake: Lake,
    version: str,
    as_of: datetime,
    run_id: str,
) -> None:
    """Store each ticket's SLA clock and status at ``as_of``, using the SLA behaviours of a stored catalogue version."""
    catalogue = load_catalogue(Store(tickets.sparkSession, lake.serving), version)
    if catalogue is None:
        raise FileNotFoundError(
            f"version {version} of the state catalogue is not stored"
        )
    clocks = sla.evaluate_sla_clocks(tickets, status_events, as_of, catalogue=catalogue)
    sla_clocks_dataset(version).write(
        clocks.withColumn("catalogue", F.lit(version)), lake.gold, run_id, as_of=as_of
    )


def restate(
    tickets: DataFrame,
    status_events: DataFrame,
    lake: Lake,
    earlier_version: str,
    version: str,
    as_of: datetime | None,
    run_id: str,
) -> DataFrame:
    """Store the SLA clocks under a new catalogue version and record how many statuses differ from the earlier version.

    The run's earlier snapshot is written only if it is missing. If it exists, ``as_of`` defaults to its timestamp,
    and any other value raises ValueError. Returns both snapshots, with ``changed`` flagging SLA status differences.
    """
    spark = tickets.sparkSession
    marker = sla_clocks_dataset(earlier_version).marker(spark, lake.gold, run_id)
    snapshot_ts = (
        datetime.fromisoformat(marker["as_of"])
        if marker
        else as_of or datetime.now(UTC)
    )
    if version == earlier_version or as_of not in (None, snapshot_ts):
        raise ValueError(
            f"a restatement compares another version with {earlier_version} as of {snapshot_ts}"
        )
    for pending_version in [version] if marker else [earlier_version, version]:
        write_sla_clocks(
            tickets, status_events, lake, pending_version, snapshot_ts, run_id
        )

    before, after = (
        sla_clocks_dataset(name).read(spark, lake.gold, run_id)
        for name in (earlier_version, version)
    )
    ticket_window = Window.partitionBy("ticket_id")
    status = F.col("sla_status")
    snapshots = before.union(after).withColumn(
        "changed",
        F.min(status).over(ticket_window) != F.max(status).over(ticket_window),
    )
    counts = snapshots.filter(F.col("catalogue") == version).agg(
        F.lit(earlier_version).alias("earlier_catalogue"),
        F.lit(version).alias("catalogue"),
        F.count("*").alias("tickets_count"),
        F.count_if(F.col("changed") & (status == "LATE")).alias("became_late"),
        F.count_if(F.col("changed") & (status == "IN_TIME")).alias("became_in_time"),
    )
    restatements_dataset(version).write(counts, lake.reports, run_id)
    return snapshots
