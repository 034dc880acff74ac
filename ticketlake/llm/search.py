"""Exact top-k search for a set of queries over a corpus, using BM25 with integer scores.

Spark counts the query terms in every document and aggregates the corpus statistics. Documents are indexed within
their partitions as ``posting_blocks`` segments, so postings are never shuffled and common terms or heavy duplication
cause no skew. A first pass over the checkpointed segments scores the blocks with the highest upper bounds, giving
each query a corpus-wide score threshold. A second pass scans only the blocks whose bounds reach that threshold.

Let N be the number of documents with at least one term, L their total length in terms and n one document's length.
A term with document frequency df has weight ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``. With term frequency tf
it contributes ``w * (10**9 tf // (1000 tf + k m))`` to the score, where ``m = 100 - b + b n N // L``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    coalesce_batches,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    chunk_by_size,
    run_offsets,
    with_memory_release,
)
from ticketlake.llm.columns import ascii_lower, clean_utf8_text
from ticketlake.llm.execution import checkpoint_and_free_shuffles, use_small_batches
from ticketlake.llm.posting_blocks import SegmentSearcher, Segment, Workload
from ticketlake.llm.words import (
    find_true_runs,
    strings_to_buffers,
    strings_from_buffers,
    append_newlines,
)
from ticketlake.operators.merge import union_all
from ticketlake.sources.tables import create_local_df

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RESULTS = "item_id long, rank int, doc_id long, score long"

# Queries are broadcast and searched in batches of this many terms. A batch may exceed the limit by one query.
MAX_LOT_TERMS = 1 << 15

_IN_TERM = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Maximum number of cells in a segment's term-document matrix.
_SEGMENT_CELLS = 1 << 24
_RANKING_SALTS = 64
_NO_ID = 2**63 - 1


@dataclass(frozen=True)
class SearchConfig:
    """Scoring parameters and result limit. The remaining fields affect performance only, never the results."""

    top: int = 10
    saturation: int = 8
    """``k``: the BM25 k1 parameter, in tenths."""
    length_pct: int = 90
    """``b``: the BM25 length normalization parameter, as a percentage."""
    block_size: int = 16
    """The average number of documents per block in a long posting list."""
    segment_size: int = 4096
    reach: int = 64

    def __post_init__(self) -> None:
        if min(self.top, self.block_size, self.segment_size, self.reach) < 1:
            raise ValueError("top, block_size, segment_size and reach must be positive")
        if self.saturation < 0 or not 0 <= self.length_pct <= 100:
            raise ValueError(
                "saturation must not be negative, and length_pct must lie between 0 and 100"
            )


def rank(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the ``top`` documents scoring above 0 for each ``item_id``: 1-based ``rank``, ``doc_id`` and ``score``.

    Terms are the matches of ``TERM`` in the full, ASCII-lowercased ``text``, and query terms are deduplicated.
    Null and empty texts have no terms and never match. Ties are broken by ascending id, with the maximum 64-bit
    value as the sentinel for a null id. Every row of ``docs`` is a separate document, including duplicates, while
    rows of ``items`` that share an id (including null) form one query. Other columns are ignored, and an empty
    input produces an empty result.
    """
    use_small_batches(docs.sparkSession)
    doc_id = F.ifnull(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    texts = docs.select(doc_id.alias("doc_id"), clean_utf8_text().alias("text"))
    results = [
        _rank_query_batch(texts, query_batch, config)
        for query_batch in _batch_queries(items)
    ]
    return union_all(results or [create_local_df(docs.sparkSession, RESULTS)])


def _batch_queries(items: DataFrame) -> Iterator[list[Row]]:
    terms = F.explode(
        F.regexp_extract_all(ascii_lower(clean_utf8_text()), F.lit(TERM), 0)
    )
    item_terms = items.select(F.col("item_id").cast("long"), terms.alias("term"))
    queries = checkpoint_and_free_shuffles(
        item_terms.groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    )
    num_partitions = (
        queries.agg(F.sum(F.size("terms"))).first()[0] or 0
    ) // MAX_LOT_TERMS + 1
    batch, num_terms = [], 0
    for query in queries.repartition(num_partitions, "item_id").toLocalIterator():
        batch.append(query)
        if (num_terms := num_terms + len(query.terms)) >= MAX_LOT_TERMS:
            yield batch
            batch, num_terms = [], 0
    if batch:
        yield batch


def _rank_query_batch(
    texts: DataFrame, lot: list[Row], config: SearchConfig
) -> DataFrame:
    spark = texts.sparkSession
    vocabulary = sorted({term for query in lot for term in query.terms})
    term_counts_df = checkpoint_and_free_shuffles(term_counts(texts, vocabulary))
    num_docs, total_length = term_counts_df.agg(F.count("*"), F.sum("length")).first()
    weights = _compute_term_weights(term_counts_df, num_docs, len(vocabulary))

    rarest_first = np.argsort(-weights, kind="stable")
    term_ids = np.argsort(rarest_first)
    term_to_id = dict(zip(vocabulary, term_ids.tolist(), strict=True))
    queries = [np.sort([term_to_id[term] for term in query.terms]) for query in lot]
    workload = spark.sparkContext.broadcast(
        Workload.of(weights[rarest_first], queries, config.reach)
    )

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_size = max(1, min(config.segment_size, _SEGMENT_CELLS // len(term_ids)))
        for chunk in coalesce_batches(batches, 1 << 25):
            for row_indices in np.array_split(
                np.arange(len(chunk)), -(-len(chunk) // segment_size)
            ):
                rows = (
                    chunk.take(row_indices)
                    .sort_by("doc_id")
                    .combine_chunks()
                    .to_batches()[0]
                )
                terms, offsets = flatten_lists(rows["terms"])
                vectors = np.zeros((len(term_ids), len(rows)), np.int32)
                vectors[term_ids[terms], offsets_to_row_indices(offsets)] = (
                    _compute_impact_scores(rows, num_docs, total_length, config)
                )
                yield Segment.build(
                    rows["doc_id"].to_numpy(),
                    vectors,
                    workload.value,
                    config.block_size,
                ).as_row()

    segments = checkpoint_and_free_shuffles(
        term_counts_df.filter(F.size("terms") > 0).mapInArrow(
            with_memory_release(build_segments), Segment.COLUMNS
        )
    )
    top_k = config.top
    min_scores = np.ones(len(lot), np.int64)
    initial_hits = _ranked(
        segments,
        workload,
        top_k,
        lambda searcher, _, query: searcher.promising(query, top_k),
    )
    for query_index, score in (
        initial_hits.filter(F.col("rank") == top_k).select("query", "score").collect()
    ):
        min_scores[query_index] = max(score, 1)
    hits = _ranked(
        segments,
        workload,
        top_k,
        lambda searcher, i, query: searcher.best(query, top_k, min_scores[i]),
    )
    item_ids = create_local_df(
        spark, "query long, item_id long", enumerate(query.item_id for query in lot)
    )
    doc_id = F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id")
    return hits.join(F.broadcast(item_ids), "query").select(
        "item_id", "rank", doc_id, "score"
    )


def term_counts(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return ``doc_id``, ``length``, matching vocabulary ``terms`` and their ``counts`` for each text with any term."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary, pa.large_string())
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy() + 1, 1 << 20
            ):
                rows = batch[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        **_count_terms(rows["text"], broadcast_vocab.value),
                    }
                )

    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    return texts.mapInArrow(with_memory_release(count_partition), schema).filter(
        F.col("length") > 0
    )


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    data, offsets = strings_to_buffers(append_newlines(pc.ascii_lower(texts)))
    is_term_byte = _IN_TERM.take(data)
    starts, lengths = find_true_runs(is_term_byte)
    terms = (
        pc.index_in(
            strings_from_buffers(data[is_term_byte], lengths_to_offsets(lengths)),
            vocabulary,
        )
        .fill_null(-1)
        .to_numpy()
    )
    term_offsets = np.searchsorted(starts, offsets)
    vocab_size = len(vocabulary)
    keys = np.sort(
        (offsets_to_row_indices(term_offsets) * vocab_size + terms)[terms >= 0]
    )
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    row_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * vocab_size)
    return {
        "length": np.diff(term_offsets),
        "terms": pa.ListArray.from_arrays(
            row_offsets, (keys % vocab_size).astype(np.int32)
        ),
        "counts": pa.ListArray.from_arrays(
            row_offsets, np.diff(key_offsets).astype(np.int32)
        ),
    }


def _compute_term_weights(
    term_counts_df: DataFrame, documents: int, size: int
) -> np.ndarray:
    """Return the IDF weight of each term in a query batch, or 0 for a term that appears in no document."""
    doc_freqs = (
        term_counts_df.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    idf = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("count") + 1)))
    idf_table = doc_freqs.select("term", idf).toArrow()
    weights = np.zeros(size, np.int64)
    weights[idf_table[0].to_numpy()] = idf_table[1].to_numpy()
    return weights


def _compute_impact_scores(
    rows: pa.RecordBatch, documents: int, total: int, config: SearchConfig
) -> np.ndarray:
    """Return each term's contribution to its document's score, before applying the IDF weight."""
    counts, offsets = flatten_lists(rows["counts"])
    # Use Python integers: document length times corpus size can overflow 64 bits before the division.
    norms = [
        100 - config.length_pct + config.length_pct * n * documents // total
        for n in rows["length"].to_pylist()
    ]
    counts = counts.astype(np.int64)
    return (
        10**9
        * counts
        // (1000 * counts + config.saturation * np.repeat(norms, np.diff(offsets)))
    )


def _ranked(
    segments: DataFrame,
    workload: Broadcast,
    top_k: int,
    search_fn: Callable[[SegmentSearcher, int, np.ndarray], tuple],
) -> DataFrame:
    """Run every query on every segment and keep the ``top_k`` hits per query, ranking within salted keys first."""

    def search_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (
            segment for batch in batches for segment in Segment.of_rows(batch)
        ):
            searcher = SegmentSearcher(segment, workload.value)
            results = [
                search_fn(searcher, *indexed_query)
                for indexed_query in enumerate(workload.value.queries)
            ]
            doc_ids, scores = map(np.concatenate, zip(*results, strict=True))
            query_indices = offsets_to_row_indices(
                lengths_to_offsets([len(hit_ids) for hit_ids, _ in results])
            )
            yield pa.record_batch(
                {"query": query_indices, "doc_id": doc_ids, "score": scores}
            )

    hits = segments.mapInArrow(
        with_memory_release(search_segments), "query long, doc_id long, score long"
    )
    for partition_keys in (
        ["query", F.pmod(F.hash("doc_id"), F.lit(_RANKING_SALTS))],
        ["query"],
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(F.desc("score"), "doc_id")
        )
        hits = hits.withColumn("rank", row_number).filter(F.col("rank") <= top_k)
    return hits
