"""Cross-tokeniser alignment: match the tokens of two vocabularies by the bytes they cover.

``tokenise`` encodes each text with tokenisers A and B. ``count_token_pairs`` counts how often each pair of ids is
linked in the corpus, which is used to transfer embeddings or logits between the vocabularies. ``align`` returns
each text's links and groups, along with their support in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm import merge_path
from ticketlake.llm.arrays import (
    coalesce_batches,
    factorize,
    flatten_lists,
    lookup_sorted,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    row_sums,
    with_memory_release,
)
from ticketlake.llm.byte_tokens import ByteTokenizer, spaced_words
from ticketlake.llm.columns import clean_utf8_text
from ticketlake.llm.execution import (
    materialize_as_parquet,
    checkpoint_and_free_shuffles,
    use_small_batches,
)
from ticketlake.llm.words import (
    count_hashes,
    factorize_words,
    strings_to_buffers,
    strings_from_buffers,
)
from ticketlake.operators.skew import salted_join

# About 70 MB at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 4_000_000

_TOKENS = "doc_id long, a_ids array<int>, b_ids array<int>"
_ALIGNED = """doc_id long, n_a long, n_b long, n_groups long, n_links long, link_a array<int>, link_b array<int>,
    groups string"""
# Words are deduplicated before encoding within each block of this many bytes.
_BLOCK_BYTES = 24 << 20
_TOKENS_AT_ONCE = 1 << 18
_SEPARATORS = ",|;"


@dataclass(frozen=True)
class TokenizerPair:
    """Tokenisers A and B, held in a broadcast variable."""

    both: Broadcast
    piece_steps: int = merge_path.PIECE_STEPS

    @classmethod
    def read(cls, spark: SparkSession, a_file: str, b_file: str) -> TokenizerPair:
        """Load and broadcast two vocabulary files, each byte-level BPE (``.json``) or SentencePiece (``.model``)."""
        return cls(
            spark.sparkContext.broadcast(
                (ByteTokenizer.read(a_file), ByteTokenizer.read(b_file))
            )
        )


def tokenise(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Encode each row's ``text`` with a space prepended, and materialize ``doc_id``, ``a_ids`` and ``b_ids``.

    Special token strings are treated as plain text. Both id lists are empty if the text is null or empty, or if
    either tokeniser's output does not round-trip to the original bytes. Duplicate rows and rows with null ids are
    preserved, and other columns are ignored.
    """
    use_small_batches(docs.sparkSession)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [(tokenizer, tokenizer.load()) for tokenizer in pair.both.value]
        for block in coalesce_batches(batches, _BLOCK_BYTES):
            word_lists = pa.chunked_array(map(spaced_words, block["text"].chunks))
            (words, codes), word_counts = (
                factorize_words(word_lists),
                pc.list_value_length(word_lists).to_numpy(),
            )
            encodings = [
                tokenizer.encode(encoder, words) for tokenizer, encoder in encoders
            ]
            offsets = lengths_to_offsets(word_counts)
            is_lossy = ~(encodings[0][2] & encodings[1][2])
            valid_counts = np.where(
                np.logical_or.reduceat(is_lossy[codes], offsets[:-1]), 0, word_counts
            )
            doc_ids = block["doc_id"].combine_chunks()
            for start, stop in chunk_by_size(word_counts, _TOKENS_AT_ONCE // 4):
                chunk_codes, row_lengths = (
                    codes[concat_ranges(offsets[start:stop], valid_counts[start:stop])],
                    valid_counts[start:stop],
                )
                columns = [
                    _expand_word_ids(
                        ids, starts, chunk_codes, lengths_to_offsets(row_lengths)
                    )
                    for ids, starts, _ in encodings
                ]
                yield pa.record_batch(
                    [doc_ids[start:stop], *columns], ["doc_id", "a_ids", "b_ids"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), clean_utf8_text().alias("text"))
    return materialize_as_parquet(
        texts.mapInArrow(with_memory_release(encode_batches), _TOKENS)
    )


def count_token_pairs(tokens: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Count the ``links`` of each (``a_id``, ``b_id``) pair, and flag each B id's most frequent pair as ``is_best``.

    All tied pairs are flagged. Counts are pre-aggregated within tasks, and each B id has at most one row per A id.
    """

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from count_hashes(
            (batch.pair_keys() for batch in _iter_token_batches(batches, pair)),
            ["pair", "links"],
        )

    partial_counts = tokens.select("doc_id", "a_ids", "b_ids").mapInArrow(
        with_memory_release(count_pairs), "pair long, links long"
    )
    id_cols = F.shiftright("pair", 32).cast("int").alias("a_id"), (
        F.col("pair") % (1 << 32)
    ).cast("int").alias("b_id")
    counts = (
        partial_counts.groupBy("pair")
        .agg(F.sum("links").alias("links"))
        .select(*id_cols, "links")
    )
    return counts.withColumn(
        "is_best", F.col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def align(
    tokens: DataFrame, pair: TokenizerPair, counts: DataFrame | None = None
) -> DataFrame:
    """Align each row of ``tokens``, returning its ``doc_id``, its token counts ``n_a`` and ``n_b``, and:

    - ``n_links``, ``link_a``, ``link_b``: the positions of all token pairs whose bytes overlap, in order;
    - ``n_groups``, ``groups``: the ids between token boundaries shared by both sides, as ``a1,a2|b1;a3|b2``;
    - ``count_sum``, ``n_best``: the sum of its links' ``counts``, and the number of links flagged ``is_best``.

    ``counts`` defaults to ``count_token_pairs`` of the same rows; missing pairs count as 0. A row without tokens
    gets zeros, empty lists and an empty string. Up to ``MAX_BROADCAST_PAIRS`` counts are broadcast; larger tables
    are joined to the links.
    """
    use_small_batches(tokens.sparkSession)
    tokens = tokens.select("doc_id", "a_ids", "b_ids")
    pair_key = F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")
    counts = count_token_pairs(tokens, pair) if counts is None else counts
    counts = checkpoint_and_free_shuffles(
        counts.select(pair_key.alias("pair"), "links", "is_best")
    )
    if counts.count() > MAX_BROADCAST_PAIRS:
        return _align_by_join(tokens, pair, counts)
    broadcast_counts = tokens.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in counts.toArrow().sort_by("pair")]
    )

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, *metrics), id_strings = broadcast_counts.value, _build_id_strings(pair)
        for batch in _iter_token_batches(batches, pair):
            distinct_keys, codes = factorize(batch.pair_keys())
            count_sum, n_best = (
                row_sums(
                    lookup_sorted(keys, metric, distinct_keys, 0)[codes],
                    batch.link_offsets,
                )
                for metric in metrics
            )
            yield pa.record_batch(
                batch.columns(id_strings) | {"n_best": n_best, "count_sum": count_sum}
            )

    return tokens.mapInArrow(
        with_memory_release(align_batches), f"{_ALIGNED}, n_best long, count_sum long"
    )


def _align_by_join(
    tokens: DataFrame, pair: TokenizerPair, counts: DataFrame
) -> DataFrame:
    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_strings = _build_id_strings(pair)
        for batch in _iter_token_batches(batches, pair):
            pairs = pa.ListArray.from_arrays(batch.link_offsets, batch.pair_keys())
            yield pa.record_batch(batch.columns(id_strings) | {"pairs": pairs})

    aligned = tokens.mapInArrow(
        with_memory_release(align_batches), f"{_ALIGNED}, pairs array<long>"
    )
    rows = materialize_as_parquet(
        aligned.withColumn("row", F.monotonically_increasing_id())
    )
    row_pair_counts = (
        rows.select("row", F.explode("pairs").alias("pair"))
        .groupBy("row", "pair")
        .agg(F.count("*").alias("uses"))
    )
    support = (
        salted_join(row_pair_counts, counts, ["pair"], ["row", "pair"], "inner")
        .groupBy("row")
        .agg(
            F.expr("sum(if(is_best, uses, 0)) AS n_best"),
            F.expr("sum(links * uses) AS count_sum"),
        )
    )
    return (
        rows.join(support, "row", "left")
        .drop("row", "pairs")
        .fillna(0, ["n_best", "count_sum"])
    )


def _expand_word_ids(
    ids: np.ndarray, starts: np.ndarray, words: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build each row's token id list by looking up ``words``, which index the encoded distinct words."""
    lengths = starts[words + 1] - starts[words]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths)[offsets], ids[concat_ranges(starts[words], lengths)]
    )


def _build_id_strings(pair: TokenizerPair) -> pa.Array:
    """Build four decimal strings per id: one suffixed with each of the ``_SEPARATORS``, and one with no suffix."""
    vocab_size = max(len(tokenizer.pieces) for tokenizer in pair.both.value)
    digits = pa.array(np.arange(4 * vocab_size) >> 2).cast(pa.string())
    return pc.binary_join_element_wise(
        digits, pa.array([*_SEPARATORS, ""]).take(np.arange(4 * vocab_size) & 3), ""
    )


def _iter_token_batches(
    batches: Iterable[pa.RecordBatch], pair: TokenizerPair
) -> Iterator[_TokenBatch]:
    for batch in batches:
        token_counts = sum(
            np.diff(flatten_lists(batch[name])[1]) for name in ("a_ids", "b_ids")
        )
        for start, stop in chunk_by_size(token_counts + 1, _TOKENS_AT_ONCE):
            yield _TokenBatch(batch[start:stop], pair)


class _TokenBatch:
    """Token rows aligned as one concatenated text. Row ends are token boundaries on both sides, so no group spans rows."""

    def __init__(self, rows: pa.RecordBatch, pair: TokenizerPair) -> None:
        tokenizer_a, tokenizer_b = pair.both.value
        self.doc_ids = rows["doc_id"]
        (self.a_ids, self.a_offsets), (self.b_ids, self.b_offsets) = flatten_lists(
            rows["a_ids"]
        ), flatten_lists(rows["b_ids"])
        self.found = merge_path.find_overlaps(
            tokenizer_a.ends(self.a_ids), tokenizer_b.ends(self.b_ids), pair.piece_steps
        )
        self.link_offsets = np.searchsorted(self.found.link_a, self.a_offsets)
        self.group_offsets = np.searchsorted(self.found.group_offsets_a, self.a_offsets)

    def pair_keys(self) -> np.ndarray:
        return self.a_ids.take(self.found.link_a).astype(
            np.int64
        ) << 32 | self.b_ids.take(self.found.link_b)

    def columns(self, id_strings: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        n_links = np.diff(self.link_offsets)

        def to_row_positions(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
            row_positions = (positions - np.repeat(offsets[:-1], n_links)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(self.link_offsets, row_positions)

        return {
            "doc_id": self.doc_ids,
            "n_a": np.diff(self.a_offsets),
            "n_b": np.diff(self.b_offsets),
            "n_groups": np.diff(self.group_offsets),
            "n_links": n_links,
            "link_a": to_row_positions(self.found.link_a, self.a_offsets),
            "link_b": to_row_positions(self.found.link_b, self.b_offsets),
            "groups": self._groups(id_strings),
        }

    def _groups(self, id_strings: pa.Array) -> pa.Array:
        a_bounds = self.found.group_offsets_a
        b_bounds = self.found.group_offsets_b
        codes = np.empty(len(self.a_ids) + len(self.b_ids), np.int32)
        codes[
            np.arange(len(self.a_ids)) + np.repeat(b_bounds[:-1], np.diff(a_bounds))
        ] = (self.a_ids << 2)
        codes[
            np.arange(len(self.b_ids)) + np.repeat(a_bounds[1:], np.diff(b_bounds))
        ] = (self.b_ids << 2)
        codes[a_bounds[1:] + b_bounds[:-1] - 1] |= _SEPARATORS.index("|")
        codes[a_bounds[1:] + b_bounds[1:] - 1] |= _SEPARATORS.index(";")
        row_offsets = self.a_offsets + self.b_offsets
        codes[row_offsets[row_offsets > 0] - 1] |= len(_SEPARATORS)
        data, starts = strings_to_buffers(id_strings.take(codes))
        return strings_from_buffers(data, starts[row_offsets]).cast(pa.string())
