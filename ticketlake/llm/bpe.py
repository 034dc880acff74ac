"""Byte-level BPE encoding using a sharded table of distinct words.

Texts are split into words. Each distinct word in the corpus is assigned to one shard of the word table, which
encodes it once, and the ids are joined back to the word's positions. Each word is requested once per block, so
even one that makes up a third of the corpus causes no skew. Decoding joins ids to the vocabulary's pieces.

A word includes its leading whitespace. The byte-level split pattern never matches across the end of such a
word, so encoding word by word gives the same ids as encoding the whole text.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketlake.llm.arrays import (
    group_by_shard,
    lengths_to_offsets,
    pack,
    chunk_by_size,
    concat_ranges,
    release_memory,
    row_sums,
    argsort_shards,
    with_memory_release,
    unpack,
)
from ticketlake.llm.columns import clean_utf8_text
from ticketlake.llm.execution import use_small_batches
from ticketlake.llm.lookup import join_by_position, plan_hop_spans
from ticketlake.llm.words import (
    factorize_words,
    iter_text_chunks,
    span_hashes,
    strings_to_buffers,
    strings_from_buffers,
    split_with_leading_spaces,
)
from ticketlake.session import get_shuffle_partitions

MAX_PIECES = 1_000_000

_WORDS_AT_ONCE = 1 << 16
_ENCODED_BYTES_AT_ONCE = 1 << 16
_WORDS_PER_TEXT = 64
# When sizing shards, a long word counts as one extra word per this many bytes.
_WORD_BYTES = 64


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    shard_words: int = 250_000,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for each row of ``docs``, matching the ``tokenizers`` output for the whole ``text``.

    No tokens are added, truncated or padded; special token strings in a text are encoded as their ids. Null and
    empty texts have no ids. Duplicate rows and rows with null ids are preserved. Other columns are dropped unless
    listed in ``carry``. ``shard_words`` is the number of distinct words a task holds in memory, at about 200 bytes
    each, and does not affect the result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (json.dumps(_read_tokenizer_config(tokenizer_path)), pieces(tokenizer_path))
    )
    use_small_batches(docs.sparkSession)
    words_df = docs.select(clean_utf8_text()).mapInArrow(
        with_memory_release(_distinct_words_per_batch), "words array<string>"
    )
    num_shards = _estimate_shard_count(words_df, F.col("words"), shard_words)
    table = _WordTable(vocabulary, num_shards, plan_hop_spans(num_shards))
    return join_by_position(
        docs.select("doc_id", *carry, "text"), clean_utf8_text(), table
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of each row's ``ids``, including special tokens.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. Invalid UTF-8 becomes
    U+FFFD. The ``pieces`` are broadcast and hash-joined to each batch's ids within the task, avoiding a shuffle.
    """
    use_small_batches(encoded.sparkSession)
    vocabulary = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer_path))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        data, offsets = _bytes_of(id_lists.flatten(), vocabulary.value)
        bounds = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return pa.array(
            [
                str(data[start:stop], "utf-8", "replace")
                for start, stop in pairwise(bounds)
            ],
            pa.string(),
        )

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode_batch, "string")(F.col("ids").cast("array<int>"))
    )


def pieces(tokenizer_path: str) -> pa.RecordBatch:
    """Return the vocabulary as ``id`` and ``piece`` (the token's bytes), with at most ``MAX_PIECES`` rows."""
    config = _read_tokenizer_config(tokenizer_path)
    # Printable Latin-1 characters represent their own byte; the other bytes map to code points from 256 upwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    unprintable = sorted(set(range(256)).difference(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(unprintable)
    }
    id_to_piece = {
        token_id: piece for piece, token_id in config["model"]["vocab"].items()
    }
    id_to_piece |= {token["id"]: token["content"] for token in config["added_tokens"]}
    data = [
        (
            bytes(map(char_to_byte.get, text))
            if char_to_byte.keys() >= set(text)
            else text.encode()
        )
        for text in id_to_piece.values()
    ]
    return pa.record_batch({"id": pa.array(id_to_piece, pa.int32()), "piece": data})


def _read_tokenizer_config(tokenizer_path: str) -> dict:
    """Read and validate the tokenizer config. Raises ValueError if it does not support word-by-word encoding."""
    config = json.loads(Path(tokenizer_path).read_text("utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    requirements = {
        "be BPE without dropout": model["type"] == "BPE" and not model.get("dropout"),
        "have no normalizer": not config["normalizer"],
        "split by the byte-level pattern": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "add no prefix space": not pre_tokenizer.get("add_prefix_space"),
        "have no added token that takes in white space": not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        ),
        f"have at most {MAX_PIECES} pieces": len(model["vocab"])
        + len(config["added_tokens"])
        <= MAX_PIECES,
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{tokenizer_path} must {' and '.join(unmet)}")
    return config


def _bytes_of(
    ids: pa.Array, vocabulary: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``pieces`` of the given ids, and their offsets."""
    indices = pc.index_in(ids, vocabulary["id"])
    return strings_to_buffers(
        vocabulary["piece"].take(indices).fill_null(b"").view(pa.string())
    )


def _distinct_words_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch of texts, containing its distinct ``words``."""
    for batch in batches:
        words = pc.unique(split_with_leading_spaces(batch.column(0)).flatten())
        yield pa.record_batch(
            {"words": pa.ListArray.from_arrays([0, len(words)], words)}
        )


def _estimate_shard_count(docs: DataFrame, words: Column, shard_words: int) -> int:
    """Estimate the shard count from the approximate distinct word count, rounded up to a multiple of the task count."""
    word_bytes = F.octet_length("word")
    num_tasks = get_shuffle_partitions(docs.sparkSession)
    capacity_expr = F.approx_count_distinct("word") + F.sum(
        F.floor(word_bytes / _WORD_BYTES)
    )
    required_capacity = (
        docs.select(F.explode(words).alias("word")).agg(capacity_expr).first()[0] or 1
    )
    return math.ceil(required_capacity / shard_words / num_tasks) * num_tasks


def _unpack_request_words(question: bytes) -> pa.Array:
    data, lengths = unpack(question)
    return strings_from_buffers(data, lengths_to_offsets(lengths))


def _merge_responses(
    responses: list[bytes], groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all ids in the responses, plus the start offset and token count of each word routed to ``groups``."""
    parts = chain([[np.empty(0, np.int32)] * 2], map(unpack, responses))
    ids, lengths = map(np.concatenate, zip(*parts, strict=True))
    inverse_order = np.argsort(argsort_shards(groups))
    return ids, lengths_to_offsets(lengths)[inverse_order], lengths[inverse_order]


def _pack_responses(
    ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    codes: np.ndarray,
    word_counts: np.ndarray | list[int],
) -> list[bytes]:
    """Pack the ids for requests of ``word_counts`` words each. ``codes`` index each word's start and length."""
    codes_per_request = np.split(codes, lengths_to_offsets(word_counts)[1:-1])
    return [
        pack(
            ids[concat_ranges(starts[word_codes], lengths[word_codes])],
            lengths[word_codes],
        )
        for word_codes in codes_per_request
    ]


def _factorize_by_frequency(word_lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and each word's code. Frequent words get the smallest codes, which compress best."""
    words, codes = factorize_words(word_lists)
    counts = np.zeros(len(words), np.int64)
    np.add.at(counts, codes, 1)
    order = np.argsort(-counts, kind="stable")
    return words.take(order), np.argsort(order).astype(np.uint32)[codes]


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, vocabulary: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the words, and the token count of each word.

    To amortize the tokenizer's per-text overhead, words are concatenated wherever splitting would recover them.
    Tokens are then mapped back to words by byte offset. If the tokenizer altered any bytes, this falls back to
    encoding each word separately.
    """

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for chunk in iter_text_chunks(texts, _ENCODED_BYTES_AT_ONCE):
            id_lists = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    chunk.to_pylist(), add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            lengths += map(len, id_lists)
        return np.concatenate(ids), np.array(lengths, np.int32)

    data, starts = strings_to_buffers(words)
    last_bytes = data[starts[1:-1] - 1]
    next_bytes = data[starts[1:-1]]
    is_boundary = np.concatenate(
        [
            [True],
            (last_bytes <= 0x20) | (last_bytes > 0x7E) | (next_bytes != 0x20),
            [True],
        ]
    )
    is_boundary[::_WORDS_PER_TEXT] = True
    ids, _ = encode_texts(strings_from_buffers(data, starts[is_boundary]))
    decoded_bytes, token_starts = _bytes_of(pa.array(ids), vocabulary)
    if not np.array_equal(decoded_bytes, data):
        return encode_texts(words)
    return ids, np.diff(np.searchsorted(token_starts, starts)).astype(np.int32)


class _ShardCache:
    """Cache of the words requested from a shard so far, with their token ids."""

    def __init__(self, tokenizer: Tokenizer, vocabulary: pa.RecordBatch) -> None:
        self.tokenizer = tokenizer
        self.vocabulary = vocabulary
        self.words = pa.array([], pa.large_string())
        self.ids = np.empty(0, np.int32)
        self.lengths = np.empty(0, np.int32)

    def answer(self, requests: list[bytes]) -> list[bytes]:
        request_words = list(map(_unpack_request_words, requests))
        num_cached = len(self.words)
        # Dictionary codes are assigned by first appearance, so cached words keep their codes.
        dict_encoded = pa.concat_arrays(
            [self.words, *request_words]
        ).dictionary_encode()
        self.words = dict_encoded.dictionary
        if len(self.words) > num_cached:
            ids, lengths = _encode_words(
                self.words[num_cached:], self.tokenizer, self.vocabulary
            )
            self.ids, self.lengths = np.append(self.ids, ids), np.append(
                self.lengths, lengths
            )
        codes = dict_encoded.indices.to_numpy()[num_cached:]
        return _pack_responses(
            self.ids,
            lengths_to_offsets(self.lengths),
            self.lengths,
            codes,
            list(map(len, request_words)),
        )


@dataclass(frozen=True)
class _WordTable:
    """A ``lookup.ShardedTable`` mapping distinct words to token ids. A task holds one shard's words at a time."""

    vocabulary: Broadcast
    """The tokenizer config as JSON, and its ``pieces``."""
    shards: int
    spans: tuple[int, ...]

    columns = "ids array<int>"
    # Bytes of raw text per block. Splitting it into words takes over 1.5 times as much memory.
    block_bytes = 30 << 20
    is_stored = False

    def ask(self, content: pa.ChunkedArray) -> tuple[bytes, dict[int, bytes]]:
        word_lists = [
            split_with_leading_spaces(texts)
            for chunk in content.chunks
            for texts in iter_text_chunks(chunk)
        ]
        return self._deal(pa.chunked_array(word_lists), self.spans[0])

    def forward(
        self, requests: list[bytes], span: int
    ) -> tuple[bytes, dict[int, bytes]]:
        request_words = list(map(_unpack_request_words, requests))
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, request_words))),
            pa.concat_arrays(request_words),
        )
        return self._deal(pa.chunked_array([word_lists]), span)

    def hand_back(self, layout: bytes, responses: list[bytes]) -> list[bytes]:
        word_counts, codes, groups = unpack(layout)
        return _pack_responses(*_merge_responses(responses, groups), codes, word_counts)

    def _deal(
        self, word_lists: pa.ChunkedArray, span: int
    ) -> tuple[bytes, dict[int, bytes]]:
        words, codes = _factorize_by_frequency(word_lists)
        release_memory()
        data, offsets = strings_to_buffers(words)
        groups = (
            span_hashes(data, offsets[:-1], np.diff(offsets)) % self.shards // span
        ).astype(np.uint32)
        requests = {}
        for group, indices in group_by_shard(groups):
            data, offsets = strings_to_buffers(words.take(indices))
            requests[group] = pack(data, np.diff(offsets).astype(np.int32))
        return (
            pack(pc.list_value_length(word_lists).to_numpy(), codes, groups),
            requests,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """The tokenizer, loaded once per task and shared across its shards."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.vocabulary.value[0])

    def open(self, shard: int) -> Callable[[list[bytes]], list[bytes]]:
        return _ShardCache(self._tokenizer, self.vocabulary.value[1]).answer

    def assemble(
        self, layout: bytes, responses: list[bytes]
    ) -> Iterator[list[pa.Array]]:
        word_counts, codes, groups = unpack(layout)
        (ids, starts, lengths), offsets = _merge_responses(
            responses, groups
        ), lengths_to_offsets(word_counts)
        for start, stop in chunk_by_size(word_counts + 1, _WORDS_AT_ONCE):
            word_codes = codes[offsets[start] : offsets[stop]]
            token_counts = row_sums(
                lengths[word_codes], offsets[start : stop + 1] - offsets[start]
            )
            yield [
                pa.ListArray.from_arrays(
                    lengths_to_offsets(token_counts),
                    ids[concat_ranges(starts[word_codes], lengths[word_codes])],
                )
            ]
