"""Information-theoretic sanitisation (after Sánchez and Batet, 2016).

Masking an address is not enough if a surname that always co-occurs with it remains. The protected entities
are the direct identifiers in the corpus. An entity ``c`` has information content ``IC(c) = -log p(c)``, of which a term
``t`` reveals ``PMI(c; t) = log p(c, t) / (p(c) p(t))``. The ratio of the two is the term's *disclosure*:
1 if the term never occurs without the entity, 0 if they are independent. A term whose disclosure reaches the threshold
is generalised or removed everywhere, including in documents that do not mention the entity. If the association has
low support (``is_thin``), the term is redacted only in documents that contain the entity.

A word that occurs once is perfectly correlated with its neighbours, so the naive estimate would flag every rare word
near an address. The first co-occurrence of a term with an identifier therefore only makes it a candidate: ``p(c, t)`` is
weighted by the probability that its further co-occurrences, with any identifier, are not all coincidental.

Terms are case-insensitive runs of letters and digits. Probabilities are fractions of all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    with_memory_release,
)
from ticketlake.llm.columns import digest, unique_column_name, clean_utf8_text
from ticketlake.llm.execution import checkpoint_and_free_shuffles, use_small_batches
from ticketlake.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalize_identifier,
    find_identifiers,
)
from ticketlake.llm.words import (
    count_hashes,
    to_lowercase_code_points,
    find_true_runs,
    iter_text_chunks,
    span_hashes,
)
from ticketlake.operators.skew import salted_join

MAX_BROADCAST_TERMS = 1_000_000

# Parallel arrays of sorted term hashes, the entities they reveal, and their disclosure scores.
_TermTable = tuple[np.ndarray, np.ndarray, np.ndarray]
_TERM_COLUMNS = ("term", "entity", "disclosure")

_NEAR = "entity long, term long, context long, first boolean, sighting boolean"
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_SANITISED = "text string, spans array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Co-occurrence settings and disclosure thresholds."""

    window: int = 10
    """A term co-occurs with an entity if it is within this many terms before or after a mention."""
    least_contexts: int = 3
    """A term-entity pair has low support unless it occurs in at least this many documents and distinct contexts."""
    generalise_from: float = 0.8
    """Disclosure at or above which a term is replaced by its class: ``[NAME]``, ``[NUMBER]`` or ``[WORD]``."""
    remove_from: float = 0.95
    """Disclosure at or above which a term is removed."""
    coincidence: float = 0.05
    """Probability that a term occurs near an identifier by chance in one additional document."""

    def __post_init__(self) -> None:
        if not 0 < self.generalise_from <= self.remove_from:
            raise ValueError("generalise_from must be positive and at most remove_from")
        if not 0 <= self.coincidence < 1:
            raise ValueError("coincidence must be a probability below 1")


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``term``, ``entity``, ``disclosure`` and ``is_thin`` for terms in ``text`` that reach the disclosure threshold.

    A term has one row per entity it reveals with low support (``is_thin``), and one for its top high-support disclosure.
    Terms and entities leave the tasks only as 64-bit hashes. Every row counts as a document, including duplicates
    and rows with null text. An entity that occurs in every document has no information content to reveal.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(clean_utf8_text().alias("text"))
    cooccurrences = checkpoint_and_free_shuffles(
        texts.mapInArrow(
            with_memory_release(
                lambda batches: _extract_cooccurrences(batches, policy.window)
            ),
            _NEAR,
        )
    )
    entity_counts = (
        cooccurrences.filter("term IS NULL")
        .groupBy("entity")
        .agg(F.count_if("first").alias("with_entity"))
    )
    pair_counts = cooccurrences.filter("term IS NOT NULL").groupBy("entity", "term")
    pair_counts = checkpoint_and_free_shuffles(
        pair_counts.agg(
            F.count_if("first").alias("with_both"),
            F.count_distinct("context").alias("contexts"),
        )
    )
    term_counts = texts.mapInArrow(
        with_memory_release(_count_document_frequencies), "term long, documents long"
    )
    nearby_terms = cooccurrences.filter("term IS NOT NULL AND sighting").selectExpr(
        "term", "0L AS documents", "1L AS beside_any"
    )
    term_counts = term_counts.unionByName(
        nearby_terms, allowMissingColumns=True
    ).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("documents").alias("with_term"), F.sum("beside_any").alias("beside_any")
    )

    information_content = F.log2(docs.count() / F.col("with_entity"))
    confidence = 1 - F.pow(policy.coincidence, F.col("beside_any") - 1)
    pmi = information_content + F.log2(
        confidence * F.col("with_both") / F.col("with_term")
    )
    is_low_support = F.least("with_both", "contexts") < policy.least_contexts
    pair_stats = salted_join(
        pair_counts, term_counts, ["term"], ["entity", "term"], "inner"
    ).withColumn("is_thin", is_low_support)
    scored = salted_join(
        checkpoint_and_free_shuffles(pair_stats),
        entity_counts,
        ["entity"],
        ["entity", "term"],
        "inner",
    )
    scored = scored.withColumn("disclosure", F.try_divide(pmi, information_content))
    revealing = scored.filter(F.col("disclosure") >= policy.generalise_from)
    grouped = revealing.groupBy(
        "term", "is_thin", F.when(F.col("is_thin"), F.col("entity"))
    )
    max_disclosures = grouped.agg(
        F.max(F.struct("disclosure", "entity")).alias("worst")
    )
    return checkpoint_and_free_shuffles(
        max_disclosures.select("term", "worst.entity", "worst.disclosure", "is_thin")
    )


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    terms: DataFrame | None = None,
    spans: str | None = "spans",
) -> DataFrame:
    """Replace ``text`` with its sanitised form. If set, ``spans`` names a column for the spans found in the original.

    Identifiers become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. The ``terms``, by default the result of
    ``find_revealing_terms`` on ``docs``, are redacted according to the policy and listed last, with kind ``term``.
    Overlapping spans are masked as one. Null text stays null and has no spans; text without matches is unchanged.
    """
    use_small_batches(docs.sparkSession)
    terms = find_revealing_terms(docs, policy) if terms is None else terms
    term_cols, broadcasts = [], []
    for is_low_support in (False, True):
        term_subset = terms.filter(F.col("is_thin") == is_low_support).select(
            *_TERM_COLUMNS
        )
        term_col = unique_column_name(docs, "terms")
        can_broadcast = term_subset.count() <= MAX_BROADCAST_TERMS
        docs = (
            docs.withColumn(term_col, F.lit(False))
            if can_broadcast
            else _with_matching_terms(docs, term_subset, term_col, is_low_support)
        )
        term_cols.append(term_col)
        broadcasts.append(
            can_broadcast
            and docs.sparkSession.sparkContext.broadcast(
                _build_term_table(*term_subset.toArrow().columns)
            )
        )

    def redact_batch(
        texts: pa.Array, high_support: pa.Array, low_support: pa.Array
    ) -> pa.Array:
        sources = zip(broadcasts, (high_support, low_support), strict=True)
        tables = [
            (
                broadcast.value
                if broadcast
                else _build_term_table(*row_terms.flatten().flatten())
            )
            for broadcast, row_terms in sources
        ]
        return pa.concat_arrays(
            [_redact_texts(chunk, *tables, policy) for chunk in iter_text_chunks(texts)]
        )

    result_col = unique_column_name(docs, "cleaned")
    updates = {"text": F.when(F.col("text").isNotNull(), F.col(result_col)["text"])}
    if spans:
        updates[spans] = F.col(result_col)["spans"]
    redacted = docs.withColumn(
        result_col, F.arrow_udf(redact_batch, _SANITISED)(clean_utf8_text(), *term_cols)
    )
    return redacted.withColumns(updates).drop(result_col, *term_cols)


def _with_matching_terms(
    docs: DataFrame, terms: DataFrame, name: str, is_low_support: bool
) -> DataFrame:
    """Add a column ``name`` with the ``terms`` that occur in each row's text. Used when ``terms`` is too large to broadcast.

    Low-support terms are the ones that grow with the corpus, and they are only looked up for texts with an identifier.
    """

    def list_terms(texts: pa.Array) -> pa.Array:
        if is_low_support:
            texts = pc.if_else(
                np.isin(np.arange(len(texts)), list(_find_identifiers_by_row(texts))),
                texts,
                "",
            )
        return pa.concat_arrays(
            [_distinct_terms(chunk) for chunk in iter_text_chunks(texts)]
        )

    rows = docs.select(
        digest(clean_utf8_text()).alias("digest"), F.struct("*").alias("row")
    )
    term_hashes = F.arrow_udf(list_terms, "array<long>")(clean_utf8_text("row.text"))
    doc_terms = checkpoint_and_free_shuffles(
        rows.select("digest", F.explode(term_hashes).alias("term"))
    )
    matches = salted_join(doc_terms, terms, ["term"], ["digest", "term"], "inner")
    terms_by_digest = matches.groupBy("digest").agg(
        F.collect_set(F.struct(*_TERM_COLUMNS)).alias(name)
    )
    with_row_hash = rows.withColumn("identity", F.xxhash64(F.to_json("row")))
    return salted_join(
        with_row_hash, terms_by_digest, ["digest"], ["identity"], "left"
    ).select("row.*", name)


def _build_term_table(*columns: pa.Array) -> _TermTable:
    terms, entities, disclosures = (column.to_numpy() for column in columns)
    order = np.lexsort([entities, terms])
    unique_indices = order[run_offsets(terms[order], entities[order])[:-1]]
    return terms[unique_indices], entities[unique_indices], disclosures[unique_indices]


def _extract_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's hash, start and end within its text, plus each text's offset into those arrays."""
    code_points, text_starts = to_lowercase_code_points(texts, str.isalnum)
    starts, lengths = find_true_runs(code_points != 0)
    hashes = span_hashes(code_points, starts, lengths).view(np.int64)
    offsets = np.searchsorted(starts, text_starts)
    starts -= np.repeat(text_starts[:-1], np.diff(offsets))
    return hashes, starts, starts + lengths, offsets


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    hashes, _, _, offsets = _extract_terms(texts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    run_starts = run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return pa.ListArray.from_arrays(
        np.searchsorted(run_starts, offsets), hashes[run_starts]
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    terms = (
        _distinct_terms(chunk).values.to_numpy()
        for batch in batches
        for chunk in iter_text_chunks(batch["text"])
    )
    return count_hashes(terms, ["term", "documents"])


def _find_identifiers_by_row(texts: pa.Array) -> dict[int, list[Span]]:
    """Return identifier spans keyed by row index, omitting texts that have none."""
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist()
    return {
        row: spans
        for row in candidate_rows
        if (spans := find_identifiers(texts[row].as_py()))
    }


def _hash_entity(text: str, span: Span) -> int:
    return xxhash.xxh3_64_intdigest(normalize_identifier(text, span).encode()) - (
        1 << 63
    )


def _extract_cooccurrences(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row with a null term for each entity mention, and one row for each term in its window.

    ``context`` is a hash of the terms around the mention. ``first`` flags one row per document, entity and term, and
    ``sighting`` flags one per document and term.
    """
    for chunk in (
        chunk for batch in batches for chunk in iter_text_chunks(batch["text"], 1 << 21)
    ):
        if not (identifiers := _find_identifiers_by_row(chunk)):
            continue
        chunk = chunk.take(list(identifiers))
        hashes, starts, ends, offsets = _extract_terms(chunk)
        mentions = []
        for doc_index, (text, spans) in enumerate(
            zip(chunk.to_pylist(), identifiers.values(), strict=True)
        ):
            doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
            is_outside = _outside_spans_mask(spans, starts[doc_slice], ends[doc_slice])
            terms = hashes[doc_slice][is_outside]
            term_starts = starts[doc_slice][is_outside]
            for span in spans:
                position = np.searchsorted(term_starts, span.start)
                entity = _hash_entity(text, span)
                mentions.append(
                    (
                        doc_index,
                        entity,
                        np.append(
                            0, terms[max(position - window, 0) : position + window]
                        ),
                    )
                )
        doc_indices, entities, windows = zip(*mentions, strict=True)
        terms = np.concatenate(windows)
        offsets = lengths_to_offsets([len(window_terms) for window_terms in windows])
        mention_indices = offsets_to_row_indices(offsets)
        entities = np.array(entities)[mention_indices]
        doc_indices = np.array(doc_indices)[mention_indices]
        contexts = row_sums(terms, offsets)[mention_indices]
        is_mention = concat_ranges(0, np.diff(offsets)) == 0
        flags = {
            "first": _first_occurrence_mask(terms, entities, doc_indices),
            "sighting": _first_occurrence_mask(terms, doc_indices),
        }
        pairs = {
            "entity": entities,
            "term": pa.array(terms, mask=is_mention),
            "context": contexts,
        }
        yield pa.record_batch(pairs | flags)


def _first_occurrence_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that selects one row per distinct combination of the keys."""
    order = np.lexsort(keys)
    mask = np.zeros(len(keys[0]), bool)
    mask[order[run_offsets(*(key[order] for key in keys))[:-1]]] = True
    return mask


def _outside_spans_mask(
    spans: list[Span], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of a text's terms that are not fully contained in any of the spans."""
    is_outside = np.ones(len(starts), bool)
    for span in spans:
        is_outside[
            np.searchsorted(starts, span.start) : np.searchsorted(
                ends, span.end, "right"
            )
        ] = False
    return is_outside


def _max_disclosure_per_term(
    held: list[int], hashes: np.ndarray, table: _TermTable
) -> np.ndarray:
    """Return each term's maximum disclosure over ``held``, the entities mentioned in the same text."""
    terms, entities, disclosures = table
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    range_starts = np.searchsorted(terms, unique_hashes)
    counts = np.searchsorted(terms, unique_hashes, "right") - range_starts
    pair_indices = concat_ranges(range_starts, counts)
    max_disclosures = np.zeros(len(unique_hashes))
    np.maximum.at(
        max_disclosures,
        offsets_to_row_indices(lengths_to_offsets(counts)),
        disclosures[pair_indices] * np.isin(entities[pair_indices], held),
    )
    return max_disclosures[inverse]


def _redact_texts(
    texts: pa.Array,
    high_support: _TermTable,
    low_support: _TermTable,
    policy: DisclosurePolicy,
) -> pa.StructArray:
    hashes, starts, ends, offsets = _extract_terms(texts)
    high_support_terms, _, high_support_disclosures = high_support
    identifiers = _find_identifiers_by_row(texts)
    disclosures = lookup_sorted(
        high_support_terms, high_support_disclosures, hashes, 0.0
    )
    redacted = texts.to_pylist()
    detected_spans = [[] for _ in texts]
    for row, spans in identifiers.items():
        doc_slice = slice(offsets[row], offsets[row + 1])
        doc_entities = [_hash_entity(redacted[row], span) for span in spans]
        disclosures[doc_slice] = np.maximum(
            disclosures[doc_slice],
            _max_disclosure_per_term(doc_entities, hashes[doc_slice], low_support),
        )
    hits = np.flatnonzero(disclosures >= policy.generalise_from)
    hit_offsets = np.searchsorted(hits, offsets)
    for row in identifiers.keys() | set(np.flatnonzero(np.diff(hit_offsets)).tolist()):
        text, spans = redacted[row], identifiers.get(row, [])
        replacements = _build_placeholders(spans)
        doc_hits = hits[hit_offsets[row] : hit_offsets[row + 1]]
        for hit in doc_hits[
            _outside_spans_mask(spans, starts[doc_hits], ends[doc_hits])
        ]:
            span = Span("term", int(starts[hit]), int(ends[hit]))
            replacements[span] = (
                ""
                if disclosures[hit] >= policy.remove_from
                else _generalise_term(text[span.start : span.end])
            )
        detected_spans[row] = list(replacements)
        # Masking can expose another identifier, such as a card number whose digits ran into an address.
        if len(doc_hits):
            replacements |= _build_placeholders(_find_residual_identifiers(text, spans))
        while replacements:
            text = _apply_masks(text, replacements)
            replacements = _build_placeholders(find_identifiers(text))
        redacted[row] = text
    fields = pa.array(redacted, pa.string()), pa.array(detected_spans, pa.list_(_SPAN))
    return pa.StructArray.from_arrays(fields, ["text", "spans"])


def _find_residual_identifiers(text: str, spans: list[Span]) -> list[Span]:
    """Find identifiers that only become detectable once ``spans`` are masked.

    Redacting a term inside such an identifier first would leave the rest of it exposed.
    """
    residual_spans = []
    while spans:
        chars = list(text)
        for span in spans:
            chars[span.start : span.end] = "]" * (span.end - span.start)
        text = "".join(chars)
        spans = find_identifiers(text)
        residual_spans += spans
    return residual_spans


def _build_placeholders(spans: list[Span]) -> dict[Span, str]:
    return {span: f"[{span.kind.upper()}]" for span in spans}


def _generalise_term(term: str) -> str:
    if term.isdigit():
        return "[NUMBER]"
    return "[NAME]" if term[0].isupper() else "[WORD]"


def _apply_masks(text: str, replacements: dict[Span, str]) -> str:
    parts, cursor = [], 0
    for span in sorted(replacements, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacements[span]]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
