"""Build the geography dimension, enrich tickets with it, and compute each city's expected share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.numbers import parse_number
from ticketlake.functions.text import (
    CITY_CODE_WIDTH,
    DEPARTMENT_CODE_WIDTH,
    truncate_to_width,
    label,
    map_to_constants,
    default_if_empty,
    strip,
    zero_pad,
)
from ticketlake.operators.merge import last_per_key
from ticketlake.operators.skew import broadcast_if_small

# Department codes for each of Colombia's natural regions.
REGIONS = {
    "Andina": ("05", "11", "15", "17", "25", "41", "54", "63", "66", "68", "73"),
    "Caribe": ("08", "13", "20", "23", "44", "47", "70"),
    "Pacifica": ("19", "27", "52", "76"),
    "Orinoquia": ("50", "81", "85", "99"),
    "Amazonia": ("18", "86", "91", "94", "95", "97"),
    "Insular": ("88",),
}
NO_REGION = "Sin_Region"

# Maximum lengths of the location columns in the serving schema.
PLACE_WIDTHS = {
    "region": 50,
    "region_name": 50,
    "department_name": 50,
    "city_name": 100,
    "dane_city_code": 5,
}


def _clean_label(column_name: str) -> Column:
    return label(column_name, "")


def dimension(municipalities_df: DataFrame) -> DataFrame:
    """Build the geography dimension with zero-padded codes, regions and numeric coordinates.

    Rows without a department or city name are dropped.
    """
    region_by_code = {
        code: region for region, codes in REGIONS.items() for code in codes
    }
    department_code = zero_pad(
        _clean_label("codigo_departamento"), DEPARTMENT_CODE_WIDTH
    )
    return municipalities_df.select(
        "row_no",
        map_to_constants(department_code, region_by_code, NO_REGION).alias(
            "region_name"
        ),
        _clean_label("nombre_departamento").alias("department_name"),
        _clean_label("nombre_municipio").alias("city_name"),
        department_code.alias("dane_department_code"),
        zero_pad(_clean_label("codigo_municipio"), CITY_CODE_WIDTH).alias(
            "dane_city_code"
        ),
        parse_number(_clean_label("latitud")).alias("latitude"),
        parse_number(_clean_label("longitud")).alias("longitude"),
    ).filter((F.col("department_name") != "") & (F.col("city_name") != ""))


def deduplicate_cities(dim_geo_df: DataFrame) -> DataFrame:
    """Return one row per city code, keeping the last in source order."""
    return last_per_key(dim_geo_df, ["dane_city_code"], "row_no")


def enrich(tickets_df: DataFrame, dim_geo_df: DataFrame) -> DataFrame:
    """Add location names from the dimension, falling back to the ticket's own, truncated to the serving widths.

    ``matched`` indicates whether the city code was found. A code missing its leading zero does not match.
    """
    names = F.struct("region_name", "department_name", "city_name")
    lookup_df = deduplicate_cities(dim_geo_df).select(
        F.col("dane_city_code").alias("known_code"), names.alias("known")
    )
    location_columns = {
        "region": F.col("region"),
        "region_name": F.coalesce("known.region_name", "region"),
        "department_name": F.coalesce(
            "known.department_name", default_if_empty("department_name"), "region"
        ),
        "city_name": F.coalesce("known.city_name", "city_name"),
        "dane_city_code": F.col("dane_city_code"),
    }
    return (
        tickets_df.join(
            broadcast_if_small(lookup_df),
            strip("dane_city_code") == F.col("known_code"),
            "left",
        )
        .withColumns(
            {
                name: truncate_to_width(location_columns[name], width)
                for name, width in PLACE_WIDTHS.items()
            }
        )
        .withColumn("matched", F.col("known").isNotNull())
        .drop("known_code", "known")
    )


def expected_shares(city_weights_df: DataFrame) -> DataFrame:
    """Sum the valid weights per city code and normalize them to add up to 1."""
    valid_df = city_weights_df.select(
        "row_no",
        *(
            _clean_label(name).alias(name)
            for name in ("dane_city_code", "department_name", "city_name")
        ),
        parse_number(_clean_label("probability"), exponent=True).alias("weight"),
    ).filter((F.col("dane_city_code") != "") & (F.col("weight") > 0))
    totals_df = valid_df.groupBy("dane_city_code").agg(
        F.min_by("department_name", "row_no").alias("department_name"),
        F.min_by("city_name", "row_no").alias("city_name"),
        F.sum("weight").alias("weight"),
    )
    return totals_df.withColumn(
        "probability", F.col("weight") / valid_df.agg(F.sum("weight")).scalar()
    ).drop("weight")
