"""Tests for the edit-distance fuzzy join (checked against a cross join) and geocoding. All names are fictitious."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.build import index_by_key, table, ticket, values
from ticketlake.operators import fuzzy, geography, kpis, skew
from ticketlake.plans.places import AMBIGUOUS_PLACES, geocode_tickets
from ticketlake.sources.tables import create_local_df

GAZETTEER_COLUMNS = ("codigo_municipio", "nombre_departamento", "nombre_municipio")
GAZETTEER = [
    ("5001", "Norte", "Villa del Río"),
    ("5001", "Norte", "Villa del Rio"),
    ("5002", "Norte", "Monteclaro"),
    ("8002", "Sur", "Monteclaro"),
    ("8003", "Sur", "Pozo"),
    ("8004", "Sur", "Piedraluna"),
    ("", "Sur", "Sincódigo"),
]
# Maps a ticket's (city code, department, city) to the expected (outcome, city code, edit distance, candidate codes).
CASES = {
    (" 5001", "Sur", "Pozo"): ("valid", "05001", None, []),
    (None, "NORTE ", "vila del-rio"): ("recovered", "05001", 1, ["05001"]),
    ("99999", "Sur", "Montecalro"): ("recovered", "08002", 2, ["08002"]),
    ("AB1", "Oeste", "Monteclaro"): ("ambiguous", None, 0, ["05002", "08002"]),
    ("", None, "Pozo"): ("recovered", "08003", 0, ["08003"]),
    ("", "Sur", "Poza"): ("unplaced", None, None, []),
    ("", "Norte", "Piedraluna"): ("unplaced", None, None, []),
    ("00000", "Sur", "Sincódigo"): ("unplaced", None, None, []),
    (None, "Sur", None): ("unplaced", None, None, []),
    (None, "Sur", "Pozo " * 20_000): ("unplaced", None, None, []),
}


def names(spark, column, seed, alphabet, length_range):
    rng = random.Random(seed)
    random_names = [
        "".join(rng.choices(alphabet, k=rng.randint(*length_range))) for _ in range(300)
    ]
    return create_local_df(spark, f"{column} string", zip([*random_names, None]))


@pytest.mark.parametrize(
    ("edits", "per_edit", "most_broadcast"), [(2, 1, 1000), (3, 3, 0)]
)
def test_fuzzy_join_matches_brute_force_cross_join(
    spark, monkeypatch, edits, per_edit, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    input_df = names(spark, "name", 1, "ab ", (0, 11))
    reference_df = names(spark, "known_name", 2, "ab ", (0, 11))
    matches_df = fuzzy.find_fuzzy_matches(
        input_df, reference_df, edits, F.floor(F.length("name") / per_edit)
    )
    with duckdb.connect() as connection:
        pairs = connection.from_arrow(input_df.toArrow()).cross(
            connection.from_arrow(reference_df.toArrow())
        )
        distances = pairs.project("*, levenshtein(name, known_name) AS distance")
        expected = (
            distances.filter(f"distance <= least({edits}, length(name) // {per_edit})")
            .distinct()
            .fetchall()
        )
    assert sorted(values(matches_df)) == sorted(expected)


def test_candidate_generation_prunes_most_pairs(spark):
    input_df, reference_df = (
        names(spark, column, 1, "abcdefghij", (8, 14))
        for column in ("name", "known_name")
    )
    assert (
        300
        <= fuzzy.generate_candidate_pairs(input_df, reference_df, 2).count()
        < 300 * 300 / 50
    )


@pytest.mark.parametrize(
    "most_broadcast", [skew.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_geocoding_writes_codes_ambiguous_matches_and_coverage(
    spark, lake, monkeypatch, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    dim_geo = geography.dimension(
        table(
            spark,
            "municipalities",
            [dict(zip(GAZETTEER_COLUMNS, row)) for row in GAZETTEER],
        )
    )
    tickets = [
        ticket(
            f"t{n}",
            dane_city_code=code,
            department_name="",
            region=department,
            city_name=city,
        )
        for n, (code, department, city) in enumerate(CASES)
    ]
    geocoded_df, coverage_df = geocode_tickets(
        table(spark, "tickets", tickets), dim_geo, lake, "a"
    )
    sorted_df = geocoded_df.orderBy("ticket_id")
    assert values(
        sorted_df, "outcome", "dane_city_code", "distance", "candidate_codes"
    ) == list(CASES.values())
    assert values(sorted_df, "original_city_code", "source_run_id", "run_id") == [
        (c[0], "run-a", "a") for c in CASES
    ]
    assert values(AMBIGUOUS_PLACES.read(spark, lake.quarantine, "a"), "ticket_id") == [
        "t3"
    ]
    assert index_by_key(
        coverage_df, "check_name", "observed", "threshold", "result"
    ) == {
        "geo_coverage_before_pct": (10, 95, "WARN"),
        "geo_coverage_after_pct": (40, 95, "WARN"),
    }
    assert (
        index_by_key(
            kpis.volume_from_tickets(geocoded_df, ["dane_city_code"]),
            "dane_city_code",
            "tickets_count",
        )["05001"]
        == 2
    )
