"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketlake.llm.arrays import (
    GOLDEN_RATIO_64,
    coalesce_batches,
    mix64,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    run_offsets,
    unaligned_uint64_view,
)

NON_ASCII_SPACES = [
    char.encode() for char in map(chr, range(0x80, 0x3001)) if char.isspace()
]

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_text_chunks(texts: pa.Array, chunk_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes``, never splitting a text, so working arrays fit in CPU cache."""
    for start, stop in chunk_by_size(
        pc.binary_length(texts).to_numpy() + 1, chunk_bytes
    ):
        yield texts[start:stop]


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_string())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(strings.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from data and offsets. Inverse of ``strings_to_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a Unicode whitespace character."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    lead_indices = np.flatnonzero(data >= NON_ASCII_SPACES[0][0])
    for lead_byte, spaces in groupby(NON_ASCII_SPACES, itemgetter(0)):
        spaces = np.array(list(spaces))
        starts = lead_indices[data[lead_indices] == lead_byte]
        byte_indices = starts[:, None] + np.arange(spaces.itemsize)
        is_space[
            byte_indices[np.isin(data[byte_indices].view(spaces.dtype)[:, 0], spaces)]
        ] = True
    return is_space


def split_with_leading_spaces(texts: pa.Array) -> pa.ListArray:
    """Split non-null texts at the start of each whitespace run, so each word keeps its leading whitespace."""
    data, offsets = strings_to_buffers(texts)
    is_space = _is_white_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets),
        strings_from_buffers(data, starts).cast(pa.string()),
    )


def factorize_words(word_lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the flattened word lists, returning the distinct words and each word's index into them."""
    if not len(words := pc.list_flatten(word_lists)):
        return pa.array([], words.type), np.empty(0, np.int32)
    encoded = words.dictionary_encode().combine_chunks()
    return encoded.dictionary, encoded.indices.to_numpy()


def append_newlines(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words cannot span text boundaries."""
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )


def to_lowercase_code_points(
    texts: pa.Array, keep_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and offsets. Characters rejected by ``keep_char`` map to 0, and each text ends in 0."""
    texts = append_newlines(texts)
    code_points = np.frombuffer(
        str(strings_to_buffers(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_code_points[-1] + 1, np.uint32)
    lookup_table[distinct_code_points] = [
        ord(char.lower()[0]) if keep_char(char) else 0
        for char in map(chr, distinct_code_points)
    ]
    return lookup_table[code_points], lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values. The last value must be false."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
    starts = starts * data.itemsize
    lengths = lengths * data.itemsize
    blocks = unaligned_uint64_view(
        np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    )
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, tail_counts)
    byte_offsets = concat_ranges(1, tail_counts) << 3
    tail_blocks = (
        blocks[starts[span_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)


def word_hashes(
    texts: pa.Array, *, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word hashes and per-text offsets. ``lower`` only lowercases A to Z."""
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for chunk in iter_text_chunks(texts):
        data, offsets = strings_to_buffers(
            append_newlines(pc.ascii_lower(chunk) if lower else chunk)
        )
        starts, lengths = find_true_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        hashes.append(span_hashes(data, starts, lengths))
        counts.append(np.diff(np.searchsorted(starts, offsets)))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position, zero-padding at the end. Inputs must be well-mixed hashes."""
    padded = np.concatenate([hashes, np.zeros(window_size, np.uint64)])
    windows = hashes.copy()
    for shift in range(1, window_size):
        windows *= GOLDEN_RATIO_64
        windows += padded[shift : shift + len(hashes)]
    return mix64(windows)


def count_hashes(
    hash_chunks: Iterable[np.ndarray], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per distinct hash for Spark to sum, pre-aggregating a few million hashes at a time."""
    for batch in coalesce_batches(
        (pa.record_batch({"hash": chunk.view(np.int64)}) for chunk in hash_chunks),
        1 << 25,
    ):
        hashes = np.sort(batch["hash"].to_numpy())
        offsets = run_offsets(hashes)
        yield pa.record_batch([hashes[offsets[:-1]], np.diff(offsets)], column_names)
