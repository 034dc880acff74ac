"""Volume by territory: drill-down, top municipalities, per capita rates and level shifts.

Each report starts from ticket counts pre-aggregated by day and city, so a high-volume city is
reduced to one row per day before any join or ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.domain import UNKNOWN_CITY_CODE, UNKNOWN
from ticketlake.functions.numbers import percent
from ticketlake.functions.rows import unpivot_values
from ticketlake.functions.text import DEPARTMENT_CODE_WIDTH, truncate_to_width
from ticketlake.functions.times import explode_periods
from ticketlake.operators import anomalies, geography, kpis
from ticketlake.operators.series import COUNT_COLUMN, fill_gaps, total_by


def city_volume(tickets: DataFrame) -> DataFrame:
    """Count new tickets per day and city. The stored geographic volume table can be used instead."""
    return kpis.volume_from_tickets(tickets, ["dane_city_code"])


def drilldown(volume: DataFrame, geo_dimension: DataFrame) -> DataFrame:
    """Aggregate volume by day, week and month at national, region, department and city level."""
    known_cities = geography.deduplicate_cities(geo_dimension).filter(
        F.col("dane_city_code") != UNKNOWN_CITY_CODE
    )
    area_columns = {
        "national": F.lit("all"),
        "region": F.coalesce("region_name", F.lit(UNKNOWN)),
        "department": F.coalesce("department_name", F.lit(UNKNOWN)),
        "city": F.col("dane_city_code"),
    }
    enriched = total_by(volume, ["day", "dane_city_code"]).join(
        known_cities, "dane_city_code", "left"
    )
    exploded = enriched.select("*", explode_periods(F.col("day"))).select(
        "*", unpivot_values(area_columns, "geo_level", "area")
    )
    totals = total_by(exploded, ["grain", "period_start", "geo_level", "area"])
    national_total = F.sum("tickets_count").over(
        Window.partitionBy("grain", "period_start", "geo_level")
    )
    return totals.withColumn(
        "national_share_pct", percent("tickets_count", national_total)
    )


def top_municipalities(volume: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top cities by ticket count for each day, breaking ties by ascending city code."""
    totals = total_by(
        volume.filter(F.col("dane_city_code") != UNKNOWN_CITY_CODE),
        ["day", "dane_city_code"],
    )
    ranking = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("tickets_count"), "dane_city_code")
    )
    ranked = totals.select(
        "day", ranking.alias("ranking"), "dane_city_code", "tickets_count"
    )
    return ranked.filter(F.col("ranking") <= top_n)


def volume_per_100k(volume: DataFrame, population: DataFrame) -> DataFrame:
    """Compute monthly tickets per 100,000 inhabitants for each city and department."""

    def unpivot_areas() -> Column:
        city_code = F.col("dane_city_code")
        return unpivot_values(
            {
                "city": city_code,
                "department": truncate_to_width(city_code, DEPARTMENT_CODE_WIDTH),
            },
            "geo_level",
            "area_code",
        )

    keys = ["month_start", "geo_level", "area_code"]
    monthly = total_by(
        volume.select(
            F.trunc("day", "month").alias("month_start"),
            "tickets_count",
            unpivot_areas(),
        ),
        keys,
    )
    area_population = (
        population.filter(F.col("inhabitants") > 0)
        .select("inhabitants", unpivot_areas())
        .groupBy("geo_level", "area_code")
        .agg(F.sum("inhabitants").alias("inhabitants"))
    )
    rate = 100_000.0 * F.col("tickets_count") / F.col("inhabitants")
    return monthly.join(area_population, ["geo_level", "area_code"], "left").select(
        *keys, "tickets_count", "inhabitants", rate.alias("tickets_per_100k")
    )


def volume_shifts(tickets: DataFrame) -> DataFrame:
    """Apply ``anomalies.detect_level_shifts`` to daily volume at department and national level."""
    keys = ["geo_level", "department_name"]
    areas = unpivot_values(
        {"department": F.col("department_name"), "national": F.lit("all")}, *keys
    )
    counts = total_by(
        kpis.volume_from_tickets(tickets, ["department_name"]).select(
            "day", COUNT_COLUMN, areas
        ),
        ["day", *keys],
    )
    return anomalies.detect_level_shifts(fill_gaps(counts, keys), keys)
