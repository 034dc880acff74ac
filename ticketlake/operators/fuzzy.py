"""An exact edit-distance join that uses blocking to avoid a cross join (based on Li, Deng, Wang and Feng, 2011).

Each known name is split into ``max_edits + 1`` segments (q-grams). An edit changes at most one segment, so any
match must contain one of them unchanged and near its original position. Only names that share such a segment are
compared. Each name generates at most a few dozen blocking keys, regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.skew import lookup_join

_BLOCKING_KEY = ("length", "part", "gram")


def find_fuzzy_matches(
    names_df: DataFrame,
    known_df: DataFrame,
    max_edits: int,
    tolerance: Column | None = None,
) -> DataFrame:
    """Return the distinct (``name``, ``known_name``) pairs within ``max_edits`` edits, with their ``distance``.

    ``tolerance`` is an optional expression over ``name`` that lowers the limit per name. Null names never match.
    """
    distance = F.levenshtein("name", "known_name", max_edits)
    candidates_df = generate_candidate_pairs(
        names_df, known_df, max_edits, tolerance
    ).withColumn("distance", distance)
    matches_df = candidates_df.filter(F.col("distance").between(0, F.col("edits")))
    return matches_df.select("name", "known_name", "distance").distinct()


def generate_candidate_pairs(
    names_df: DataFrame,
    known_df: DataFrame,
    max_edits: int,
    tolerance: Column | None = None,
) -> DataFrame:
    """Return candidate pairs for ``find_fuzzy_matches``, each with its allowed ``edits``. May contain duplicates."""
    length = F.col("length")
    segment = F.col("part")
    shift = F.col("shift")
    edits = F.col("edits")
    start, stop = (
        F.floor(length * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    index_df = (
        known_df.select("known_name", F.length("known_name").alias("length"))
        .distinct()
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("gram", F.substr("known_name", start + 1, stop - start))
    )
    allowed_edits = (
        F.lit(max_edits) if tolerance is None else F.least(tolerance, F.lit(max_edits))
    )
    name_length = F.length("name")
    # A lower edit limit needs fewer segments. Probe the last ones, since names share prefixes far more than suffixes.
    probes_df = (
        names_df.select("name", allowed_edits.cast("int").alias("edits"))
        .distinct()
        .withColumn(
            "length", F.explode(F.sequence(name_length - edits, name_length + edits))
        )
        .withColumn("part", F.explode(F.sequence(max_edits - edits, F.lit(max_edits))))
        .withColumn("shift", F.explode(F.sequence(-edits, edits)))
        .filter(
            (start + shift >= 0)
            & (F.abs(shift) + F.abs(name_length - length - shift) <= edits)
        )
        .withColumn("gram", F.substr("name", start + shift + 1, stop - start))
    )
    return lookup_join(
        probes_df, index_df, _BLOCKING_KEY, ["name", "shift", *_BLOCKING_KEY], "inner"
    ).select("name", "known_name", "edits")
