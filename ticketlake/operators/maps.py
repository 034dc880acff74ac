"""KPIs with coordinates, marker sizes and colours for map visualisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.domain import UNKNOWN_CITY_CODE
from ticketlake.functions.numbers import rounded_ratio
from ticketlake.functions.text import label
from ticketlake.functions.times import to_utc_date
from ticketlake.operators.dashboard import NO_FILTERS, Selection, summed_metrics
from ticketlake.operators.geography import deduplicate_cities
from ticketlake.operators.kpis import breached, with_labels

METRICS = ("tickets_count", "backlog_count", "within_sla_pct", "overdue_count")

# Bubble radius in metres and RGBA colour, at intensity 0 and at intensity 1.
RADIUS_RANGE = (20_000, 90_000)
COLOR_RANGE = ((250, 180, 60, 180), (230, 30, 20, 180))


def pins(
    geo: DataFrame, geo_dimension: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return each department's KPIs at the centroid of its municipalities, omitting those without coordinates."""
    centroids_df = (
        geo_dimension.dropna(subset=["latitude", "longitude"])
        .groupBy("department_name")
        .agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    )
    return centroids_df.join(
        selection.apply(geo).groupBy("department_name").agg(*summed_metrics()),
        "department_name",
    )


def bubbles(
    geo: DataFrame,
    geo_dimension: DataFrame,
    selection: Selection = NO_FILTERS,
    metric: str = "tickets_count",
) -> DataFrame:
    """Return each department's KPIs at the mean coordinates of its KPI rows, min-max scaled by one of ``METRICS``.

    A city duplicated in the geo dimension is counted twice. Departments without coordinates are kept,
    with ``mapped`` set to false.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}")
    departments_df = (
        selection.apply(geo)
        .join(
            geo_dimension.select("dane_city_code", "latitude", "longitude"),
            "dane_city_code",
            "left",
        )
        .groupBy("department_name")
        .agg(
            F.avg("latitude").alias("lat"),
            F.avg("longitude").alias("lon"),
            *summed_metrics(),
        )
        .withColumn("mapped", F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )
    window = Window.partitionBy("mapped")
    min_value = F.min(metric).over(window)
    value_range = F.max(metric).over(window) - F.min(metric).over(window)
    scaled_value = (F.col(metric) - min_value) / F.when(
        value_range > 0, value_range
    ).otherwise(1)
    intensity = F.col("intensity")
    min_radius, max_radius = RADIUS_RANGE
    color = F.array(
        *(
            (low + (high - low) * intensity).cast("int")
            for low, high in zip(*COLOR_RANGE, strict=True)
        )
    )
    return departments_df.withColumn(
        "intensity", F.when(F.col("mapped"), scaled_value)
    ).withColumns(
        {
            "radius": min_radius + (max_radius - min_radius) * intensity,
            "color": F.when(F.col("mapped"), color),
        }
    )


def municipalities(
    tickets: DataFrame, geo_dimension: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return ticket volume, backlog and SLA compliance for each city with coordinates in the geo dimension.

    Unlike the department maps, these metrics count every ticket exactly once, including undated tickets.
    The date range in ``selection``, if any, filters on creation date.
    """
    geocoded_df = (
        deduplicate_cities(geo_dimension)
        .dropna(subset=["latitude", "longitude"])
        .filter(F.col("dane_city_code") != UNKNOWN_CITY_CODE)
    )
    labelled_df = with_labels(tickets).withColumns(
        {"day": to_utc_date("created_at"), "priority": label("priority")}
    )
    metrics_df = (
        selection.apply(labelled_df)
        .groupBy("dane_city_code")
        .agg(
            F.count("*").alias("tickets_count"),
            F.count_if(F.col("closed_at").isNull()).alias("backlog_count"),
            rounded_ratio(F.count_if(~breached()) * 100, F.count("closed_at")).alias(
                "within_sla_pct"
            ),
            F.count_if(breached()).alias("overdue_count"),
        )
    )
    points_df = geocoded_df.select(
        "dane_city_code", "department_name", "city_name", "latitude", "longitude"
    )
    return points_df.join(metrics_df, "dane_city_code")
