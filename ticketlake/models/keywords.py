"""Baseline classifier that predicts request type and priority by counting keyword matches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake import domain
from ticketlake.functions.numbers import zero_if_null
from ticketlake.functions.text import fold_word, map_to_constants, words

KeywordsByClass = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Rules:
    """Single-word keywords per class. Matching ignores case and accents; ties go to the class listed first."""

    version: str
    types: KeywordsByClass
    priorities: KeywordsByClass

    def keywords(self) -> list[str]:
        """Return the case- and accent-folded keywords of all classes."""
        return [
            fold_word(word)
            for group in (*self.types.values(), *self.priorities.values())
            for word in group
        ]


# Default keywords for each request type and priority.
DEFAULT_RULES = Rules(
    version=domain.RULES_VERSION,
    types={
        "P": ("solicito", "solicitud", "requiero", "información", "certificación"),
        "Q": ("queja", "maltrato", "funcionario", "irrespeto"),
        "R": ("reclamo", "incumplimiento", "cobro", "factura", "error"),
        "S": ("sugiero", "propuesta", "mejorar", "idea"),
    },
    priorities={
        "alta": ("urgente", "riesgo", "fraude", "tutela"),
        "media": ("pronto", "reitero", "molestia"),
        "baja": ("informativo", "sugerencia"),
    },
)


def _filter_keywords(tokens: Column, keywords: Sequence[str]) -> Column:
    return F.filter(tokens, lambda token: token.isin(*map(fold_word, keywords)))


def _count_hits_per_class(keywords_by_class: KeywordsByClass) -> Column:
    return F.array(
        *(
            F.size(_filter_keywords(F.col("hits"), keywords))
            for keywords in keywords_by_class.values()
        )
    )


def _select_top_class(
    hits_col: str, keywords_by_class: KeywordsByClass, default: str
) -> Column:
    max_hits = F.array_max(hits_col)
    position = F.array_position(hits_col, max_hits).cast("int")
    return F.when(
        max_hits > 0, F.element_at(F.lit(list(keywords_by_class)), position)
    ).otherwise(default)


def classify(
    df: DataFrame, text_columns: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the predicted type, predicted priority and matched keywords for each row's text.

    ``score`` is the predicted type's share of all type hits. ``priority_score`` is 0.5 for medium
    priority, and approaches 1 (high) or 0 (low) as the number of hits grows.
    """
    hits_df = df.withColumn(
        "hits", _filter_keywords(words(*text_columns), rules.keywords())
    )
    counts = {
        "type_hits": _count_hits_per_class(rules.types),
        "priority_hits": _count_hits_per_class(rules.priorities),
    }
    return _with_predictions(hits_df.withColumns(counts), rules)


def classify_groups(
    df: DataFrame, key: str, text_columns: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify the combined text of each ``key``, as in ``classify``. Only partial aggregates are shuffled, even for hot keys."""

    def aggregate_hits_per_class(keywords_by_class: KeywordsByClass) -> Column:
        return F.array(
            *(
                F.count_if(F.col("hit").isin(*map(fold_word, group)))
                for group in keywords_by_class.values()
            )
        )

    hits_df = df.select(
        key,
        F.explode_outer(_filter_keywords(words(*text_columns), rules.keywords())).alias(
            "hit"
        ),
    )
    hit_counts_df = hits_df.groupBy(key).agg(
        F.collect_set("hit").alias("hits"),
        aggregate_hits_per_class(rules.types).alias("type_hits"),
        aggregate_hits_per_class(rules.priorities).alias("priority_hits"),
    )
    return _with_predictions(hit_counts_df, rules)


def _with_predictions(hit_counts_df: DataFrame, rules: Rules) -> DataFrame:
    total_type_hits = F.aggregate(
        "type_hits", F.lit(0).cast("long"), lambda acc, hits: acc + hits
    )
    priority_confidence = F.array_max("priority_hits") / (
        F.array_max("priority_hits") + 1
    )
    return (
        hit_counts_df.withColumns(
            {
                "predicted_type": _select_top_class(
                    "type_hits", rules.types, domain.DEFAULT_TYPE
                ),
                "predicted_priority": _select_top_class(
                    "priority_hits", rules.priorities, domain.DEFAULT_PRIORITY
                ),
                "score": zero_if_null(
                    F.try_divide(F.array_max("type_hits"), total_type_hits)
                ),
                "matched_keywords": F.sort_array(F.array_distinct("hits")),
                "model_version": F.lit(rules.version),
            }
        )
        .withColumn(
            "priority_score",
            0.5
            + map_to_constants("predicted_priority", {"alta": 0.5, "baja": -0.5}, 0.0)
            * priority_confidence,
        )
        .drop("hits", "type_hits", "priority_hits")
    )
