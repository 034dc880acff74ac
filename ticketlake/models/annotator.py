"""Rule-based entity extraction, summarization and sentiment scoring for Spanish texts.

This is an interpretable baseline built on regexes, an entity directory and a lexicon, so it needs no trained model.
A better model can replace it, since Silver passes ``entities_json`` and ``sentiment_score`` through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.rows import record
from ticketlake.functions.text import fold, phrase, strip, words
from ticketlake.models import directory, spanish
from ticketlake.models.keywords import DEFAULT_RULES
from ticketlake.operators.skew import salted_join

MODEL_VERSION = "lexicon_es_v3"

_NAME_PATTERN = r"\p{Lu}\p{M}*\p{Ll}[\p{L}\p{M}]*+"

# The first capture group of each pattern is the entity.
ENTITY_PATTERNS = {
    "place": rf"\b(?:en|desde|barrio|vereda|municipio de|sede de) ({_NAME_PATTERN}(?:(?: de| del)? {_NAME_PATTERN}){{0,3}})",
    "person": rf"\b(?i:señora?|sra?\.|doctora?|dra?\.|me llamo|mi nombre es) ({_NAME_PATTERN}(?: {_NAME_PATTERN}){{0,3}})",
    "case_number": r"\b([A-Z]{2,6}-\d{4,}+)",
    "email": r"(?<![\w.+-])([\w.+-]++@[\w-]++(?:\.[\w-]++){1,8})",
    "phone": r"(?<![\w-])((?:\+57 ?)?(?:3\d\d|60\d)[ -]?\d{3}[ -]?\d{4})\b",
    "amount": r"(\$ ?\d(?:[\d.,]{0,20}\d)?|\b\d(?:[\d.,]{0,20}\d)? pesos)",
    "date": r"\b(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})\b",
}

# A capitalized word is a proper name mid-sentence. At the start of a sentence, the next word must be capitalized too.
_PROPER_NAME_PATTERN = rf"(?<=[\p{{Ll}}\p{{M}},] ){_NAME_PATTERN}(?: {_NAME_PATTERN}){{0,3}}|\b{_NAME_PATTERN}(?: {_NAME_PATTERN}){{1,3}}"

# Smoothing term: score = (positive - negative) / (total + prior), so texts with few opinion words shrink towards 0.
_SENTIMENT_PRIOR = 1


def entities(text: Column) -> Column:
    """Extract the distinct ``ENTITY_PATTERNS`` matches as an array of ``kind`` and ``text`` structs."""

    def extract_matches(kind: str, pattern: str) -> Column:
        matches = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))
        return F.transform(matches, lambda match: record(kind=F.lit(kind), text=match))

    return F.concat(
        *(extract_matches(kind, pattern) for kind, pattern in ENTITY_PATTERNS.items())
    )


def _with_directory_matches(
    emails_df: DataFrame, text: Column, directory_df: DataFrame | None
) -> DataFrame:
    """Add ``listed``, the ``kind`` and ``text`` of each directory match. Texts are deduplicated before matching."""
    empty_array = F.array().cast("array<struct<kind: string, text: string>>")
    if directory_df is None:
        return emails_df.withColumn("listed", empty_array)
    keyed_df = emails_df.withColumn("digest", F.sha2(text, 256))
    texts_df = (
        keyed_df.select("digest", text.alias("text"))
        .distinct()
        .withColumn("words", words("text"))
    )
    matches_df = directory.matches(
        texts_df, ["digest"], directory.group_entities_by_phrase(directory_df)
    )
    entity_set = F.collect_set(
        record(kind=directory.get_entity_kind(F.col("entity")), text=F.col("phrase"))
    )
    entities_by_digest = matches_df.withColumn("entity", F.explode("entities")).groupBy(
        "digest"
    )
    entities_by_digest = entities_by_digest.agg(
        F.sort_array(entity_set).alias("listed")
    )
    joined_df = salted_join(
        keyed_df, entities_by_digest, ["digest"], emails_df.columns, "left"
    )
    return joined_df.select(
        *emails_df.columns, F.coalesce("listed", empty_array).alias("listed")
    )


def _merge_entities(
    text: Column, pattern_entities: Column, directory_entities: Column
) -> Column:
    """Concatenate pattern matches, directory-only matches and any remaining proper names (kind ``name``)."""
    pattern_phrases = F.transform(
        pattern_entities, lambda entity: phrase(entity["text"])
    )
    matched_words = words(
        F.array_join(F.concat(pattern_entities, directory_entities)["text"], " ")
    )
    proper_names = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_PROPER_NAME_PATTERN), 0)
    )

    def merge(matched: Column) -> Column:
        unmatched_names = F.filter(
            proper_names, lambda name: ~F.arrays_overlap(words(name), matched["words"])
        )
        return F.concat(
            pattern_entities,
            F.filter(
                directory_entities,
                lambda entity: ~F.array_contains(matched["phrases"], entity["text"]),
            ),
            F.transform(
                unmatched_names, lambda name: record(kind=F.lit("name"), text=name)
            ),
        )

    return F.transform(
        F.array(record(phrases=pattern_phrases, words=matched_words)), merge
    )[0]


def _build_alternation_pattern(*term_lists: Iterable[str]) -> str:
    return rf"\b(?:{'|'.join(term for terms in term_lists for term in terms)})\b"


def _score_sentiment(text: Column) -> Column:
    """Score sentiment from the counts of positive and negative words, ignoring courtesy phrases.

    A negation flips positive words up to the end of its clause, but flips a negative word only if it directly follows.
    Positive words are ignored in questions, and from a demand or wish to the end of its sentence.
    """
    positive_pattern = F.lit(_build_alternation_pattern(spanish.POSITIVE_WORDS))
    negative_pattern = _build_alternation_pattern(spanish.NEGATIVE_WORDS)
    negation_pattern = _build_alternation_pattern(spanish.NEGATIONS)
    negated_negative_pattern = rf"{negation_pattern} (?:{_build_alternation_pattern(spanish.LINKING_VERBS)} )?(?:{negation_pattern} )?{negative_pattern}"
    demand_pattern = _build_alternation_pattern(
        (f"{stem}[a-z]*+" for stem in spanish.DEMAND_STEMS), spanish.DEMAND_PHRASES
    )
    request_pattern = rf"(?:¿|{demand_pattern})[^.;!?\n]*+"

    cleaned_text = F.regexp_replace(
        fold(text), _build_alternation_pattern(spanish.COURTESIES), ","
    )
    without_negated_negatives = F.regexp_replace(
        cleaned_text, negated_negative_pattern, ","
    )
    without_requests = F.regexp_replace(without_negated_negatives, request_pattern, ".")
    clauses = F.regexp_replace(
        without_requests, _build_alternation_pattern(spanish.CONJUNCTIONS), ","
    )
    without_negations = F.regexp_replace(
        clauses, rf"{negation_pattern}[^.,;:!?\n]*+", ","
    )

    negated_negative_count = F.regexp_count(
        F.regexp_replace(cleaned_text, request_pattern, "."),
        F.lit(negated_negative_pattern),
    )
    positive_count = (
        F.regexp_count(without_negations, positive_pattern) + negated_negative_count
    )
    total_count = (
        F.regexp_count(without_requests, positive_pattern)
        + negated_negative_count
        + F.regexp_count(without_negated_negatives, F.lit(negative_pattern))
    )
    return (2 * positive_count - total_count) / (total_count + _SENTIMENT_PRIOR)


def _extract_summary(body: Column, cue_words: Column) -> Column:
    """Return the sentence with the most cue words, breaking ties by earliest position."""
    sentences = F.regexp_extract_all(
        body, F.lit(r"[¿¡]?[\p{L}\d].*?(?:[.!?]+(?=\s|\z)|(?=\R)|\z)"), 0
    )

    def score_sentence(sentence: Column, position: Column) -> Column:
        return record(
            cues=F.size(F.array_intersect(cue_words, words(sentence))),
            earliness=-position,
            text=sentence,
        )

    return strip(F.array_max(F.transform(sentences, score_sentence))["text"])


def annotate(emails_df: DataFrame, directory_df: DataFrame | None = None) -> DataFrame:
    """Add ``entities_json``, a one-sentence ``summary`` and a ``sentiment_score`` from -1 to 1.

    The summary is the body sentence that best matches the subject and the request keywords, falling
    back to the subject if the body has no sentences. If ``directory_df`` is given, its places,
    services and documents are also matched, ignoring case, accents and punctuation.
    """
    text = F.concat_ws("\n", "subject", "body")
    cue_words = F.array_union(
        F.array_except(words("subject"), F.lit(spanish.STOP_WORDS)),
        F.lit(DEFAULT_RULES.keywords()),
    )
    return (
        _with_directory_matches(emails_df, text, directory_df)
        .withColumns({"cues": cue_words, "by_pattern": entities(text)})
        .withColumns(
            {
                "entities_json": F.to_json(
                    _merge_entities(text, F.col("by_pattern"), F.col("listed"))
                ),
                "summary": F.coalesce(
                    _extract_summary(F.col("body"), F.col("cues")), "subject", F.lit("")
                ),
                "sentiment_score": _score_sentiment(text),
                "model_version": F.lit(MODEL_VERSION),
            }
        )
        .drop("cues", "by_pattern", "listed")
    )
