"""Match texts against an entity directory of places, services and documents.

Names match on whole words, ignoring case, accents and punctuation, and matches nested in a longer one are dropped.
The texts' n-grams are joined to the names, so the work per text does not grow with the size of the directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.rows import holds, record
from ticketlake.functions.text import phrase, words
from ticketlake.operators.skew import lookup_join
from ticketlake.session import materialize

PLACE_KINDS = ("department", "city", "quarter")


def group_entities_by_phrase(directory_df: DataFrame) -> DataFrame:
    """Return each distinct normalized name as ``phrase``, with the ``entities`` that share it."""
    normalized_df = directory_df.dropna(subset=["entity"]).select(
        "entity", phrase("name").alias("phrase")
    )
    return materialize(
        normalized_df.filter("phrase != ''")
        .groupBy("phrase")
        .agg(F.collect_set("entity").alias("entities"))
    )


def get_entity_kind(entity: Column) -> Column:
    """Return an entity's kind, mapping all ``PLACE_KINDS`` to ``place``."""
    kind = F.substring_index(entity, ":", 1)
    return F.when(kind.isin(*PLACE_KINDS), "place").otherwise(kind)


def is_place() -> Column:
    """Return whether any of a row's ``entities`` is a place."""
    return F.exists("entities", lambda entity: get_entity_kind(entity) == "place")


def matches(
    texts_df: DataFrame, key_columns: Sequence[str], phrases_df: DataFrame
) -> DataFrame:
    """Find the phrases from ``group_entities_by_phrase`` in each text's ``words``.

    ``start`` (inclusive) and ``end`` (exclusive) are 1-based word positions.
    """
    phrase_lengths = phrases_df.agg(
        F.collect_set(F.size(F.split("phrase", " ")))
    ).scalar()
    length = F.col("length")
    exploded_df = texts_df.select(*key_columns, "words").withColumn(
        "length", F.explode(phrase_lengths)
    )
    ngrams = F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda start: record(
            start=start,
            end=start + length,
            phrase=F.array_join(F.slice("words", start, length), " "),
        ),
    )
    ngrams_df = exploded_df.filter(length <= F.size("words")).select(
        *key_columns, F.inline(ngrams)
    )
    matches_df = lookup_join(
        ngrams_df, phrases_df, ["phrase"], [*key_columns, "start", "end"], "inner"
    )
    preceding_window = (
        Window.partitionBy(*key_columns)
        .orderBy("start", F.desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_nested = holds(F.max("end").over(preceding_window) >= F.col("end"))
    return (
        matches_df.withColumn("is_inner", is_nested)
        .filter("NOT is_inner")
        .drop("is_inner")
    )


def mentions(
    texts_df: DataFrame,
    key_column: str,
    text_columns: Sequence[str],
    directory_df: DataFrame,
) -> DataFrame:
    """Count the mentions of each directory ``entity`` per key, matching any of its ``name`` aliases.

    An ambiguous name counts for every entity that shares it. ``is_certain`` is true if any mention is unambiguous.
    """
    return (
        matches(
            texts_df.select(key_column, words(*text_columns).alias("words")),
            [key_column],
            group_entities_by_phrase(directory_df),
        )
        .withColumn("entity", F.explode("entities"))
        .groupBy(key_column, "entity")
        .agg(
            F.count("*").alias("mentions"),
            F.bool_or(F.size("entities") == 1).alias("is_certain"),
        )
    )
