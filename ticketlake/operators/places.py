"""Recover missing or invalid city codes by fuzzy matching ticket place names against the geo dimension."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.domain import UNKNOWN_CITY_CODE
from ticketlake.functions.numbers import percent
from ticketlake.functions.text import normalize_city_code, default_if_empty, phrase
from ticketlake.operators import fuzzy
from ticketlake.operators.merge import union_all
from ticketlake.operators.quality import MIN_GEO_COVERAGE_PCT, Check, run_checks
from ticketlake.operators.skew import lookup_join
from ticketlake.session import materialize


@dataclass(frozen=True)
class EditTolerance:
    """Allowed edit distance for city names: one edit per ``characters_per_edit`` characters, up to ``max_edits``."""

    characters_per_edit: int = 5
    max_edits: int = 2


def recover_city_codes(
    tickets: DataFrame,
    geo_dimension: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
) -> DataFrame:
    """Return every ticket with a match ``outcome`` and a ``dane_city_code`` from the geo dimension, or null.

    - ``valid``: the ticket's normalised code exists in the geo dimension.
    - ``recovered``: exactly one municipality is the closest match for ``city_name``, at edit ``distance``.
    - ``ambiguous``: several municipalities tie for closest match and are listed in ``candidate_codes``.
    - ``unplaced``: no municipality is within the tolerance.

    Matching ignores case, accents and punctuation, and is restricted to the ticket's department if that exists
    in the geo dimension. ``original_city_code`` preserves the input value. Each distinct spelling is matched once,
    and valid tickets are not shuffled.
    """
    cities_df = materialize(
        geo_dimension.filter(F.col("dane_city_code") != UNKNOWN_CITY_CODE).select(
            F.col("dane_city_code").alias("code"),
            phrase("department_name").alias("known_department"),
            phrase("city_name").alias("known_name"),
        )
    )
    valid_codes_df = cities_df.select("code", F.lit(True).alias("is_valid")).distinct()
    validated_df = lookup_join(
        tickets.withColumn("code", normalize_city_code("dane_city_code")),
        valid_codes_df,
        ["code"],
        ["ticket_id"],
        "left",
    )
    match_keys = {
        "department": phrase(F.coalesce(default_if_empty("department_name"), "region")),
        "name": phrase("city_name"),
    }
    unmatched_df = materialize(
        validated_df.filter(F.col("is_valid").isNull()).withColumns(match_keys)
    )
    matches_df = materialize(
        _find_closest_matches(
            unmatched_df.select(*match_keys).distinct(), cities_df, tolerance
        )
    )
    combined_df = union_all(
        [
            validated_df.filter("is_valid"),
            lookup_join(
                unmatched_df, matches_df, list(match_keys), ["ticket_id"], "left"
            ),
        ]
    )

    is_valid = F.col("is_valid")
    match_count = F.array_size("candidate_codes")
    outcome = (
        F.when(is_valid, "valid")
        .when(match_count == 1, "recovered")
        .when(match_count > 1, "ambiguous")
        .otherwise("unplaced")
    )
    audit_columns = {
        "original_city_code": F.col("dane_city_code"),
        "outcome": outcome,
        "distance": F.col("distance"),
        "candidate_codes": F.coalesce("candidate_codes", F.array()),
    }
    resolved_code = F.when(is_valid, F.col("code")).when(
        match_count == 1, F.col("candidate_codes")[0]
    )
    return (
        combined_df.withColumns(audit_columns)
        .withColumn("dane_city_code", resolved_code)
        .select(*tickets.columns, *audit_columns)
    )


def _find_closest_matches(
    names_df: DataFrame, cities_df: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return the minimum ``distance`` and its ``candidate_codes`` for each matched ``department`` and ``name``."""
    non_empty_df = names_df.filter("name != ''")
    allowed_edits = F.floor(F.length("name") / tolerance.characters_per_edit)
    candidates_df = fuzzy.find_fuzzy_matches(
        non_empty_df,
        cities_df.filter("known_name != ''"),
        tolerance.max_edits,
        allowed_edits,
    )
    departments_df = cities_df.selectExpr(
        "known_department AS department", "true AS is_known"
    ).filter("department != ''")
    scoped_df = lookup_join(
        non_empty_df,
        departments_df.distinct(),
        ["department"],
        ["department", "name"],
        "left",
    )
    is_in_scope = F.col("is_known").isNull() | (
        F.col("department") == F.col("known_department")
    )
    return (
        scoped_df.join(candidates_df.join(cities_df, "known_name"), "name")
        .filter(is_in_scope)
        .withColumn(
            "least", F.min("distance").over(Window.partitionBy("department", "name"))
        )
        .filter("distance = least")
        .groupBy("department", "name", "distance")
        .agg(F.sort_array(F.collect_set("code")).alias("candidate_codes"))
    )


def coverage_checks(recovered_df: DataFrame) -> DataFrame:
    """Check the share of tickets with a municipality against the threshold, before and after ``recover_city_codes``."""
    covered_outcomes = {
        "geo_coverage_before_pct": ["valid"],
        "geo_coverage_after_pct": ["valid", "recovered"],
    }
    coverage_exprs = {
        name: percent(F.count_if(F.col("outcome").isin(outcomes)), F.count("*"))
        for name, outcomes in covered_outcomes.items()
    }
    check_options = {
        "critical": False,
        "threshold": MIN_GEO_COVERAGE_PCT,
        "at_least": True,
    }
    return run_checks(
        "tickets",
        recovered_df,
        [Check(name, expr, **check_options) for name, expr in coverage_exprs.items()],
    )
