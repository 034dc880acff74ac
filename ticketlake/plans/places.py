"""Geocoding job that recovers the city code of tickets with an invalid one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketlake import schemas
from ticketlake.operators import places
from ticketlake.operators.places import EditTolerance
from ticketlake.plans.layout import Lake
from ticketlake.plans.quality import record_checks
from ticketlake.sources.datasets import Dataset, by_size

_MATCH_DETAILS_SCHEMA = (
    "original_city_code string, distance int, candidate_codes array<string>"
)

GEOCODED_TICKETS = Dataset(
    "placed_tickets",
    f"{schemas.TICKETS}, source_run_id string, outcome string, {_MATCH_DETAILS_SCHEMA}",
)
AMBIGUOUS_PLACES = Dataset(
    "ambiguous_places",
    f"ticket_id string, region string, department_name string, city_name string, {_MATCH_DETAILS_SCHEMA}, run_id string",
    spread=by_size,
)


def geocode_tickets(
    tickets: DataFrame,
    geo_dimension: DataFrame,
    lake: Lake,
    run_id: str,
    tolerance: EditTolerance = EditTolerance(),
) -> tuple[DataFrame, DataFrame]:
    """Store all tickets with recovered and original city codes, and copy ambiguous matches to quarantine for review.

    Returns the stored tickets, usable by any KPI job, and the recorded coverage before and after recovery.
    """
    recovered = places.recover_city_codes(
        tickets, geo_dimension, tolerance
    ).withColumnRenamed("run_id", "source_run_id")
    geocoded = GEOCODED_TICKETS.save(recovered, lake.silver, run_id)
    AMBIGUOUS_PLACES.write(
        geocoded.filter("outcome = 'ambiguous'"), lake.quarantine, run_id
    )
    return geocoded, record_checks(
        places.coverage_checks(geocoded), "places", lake.reports, run_id
    )
