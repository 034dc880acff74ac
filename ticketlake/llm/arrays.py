"""Array helpers for code that runs inside tasks.

Rows of different lengths are held as one flat array and ``offsets``: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

import ctypes
import io
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where rows of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in Arrow lists, and their offsets. A null list is an empty one."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's sum in 64 bits, 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][filled], dtype=sums.dtype
    )
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all ``keys`` stay the same."""
    begins = np.ones(len(keys[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(begins)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and each value's place among them. Only the distinct ones are sorted."""
    encoded = pa.array(values).dictionary_encode()
    distinct, places = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, places.take(encoded.indices.to_numpy())


def factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``factorize`` for pairs of 64-bit integers from 0 to below 2**31. The distinct ones come as two columns."""
    right_bits = int(right.max(initial=0)).bit_length()
    keys, order = _sort_with_indices(left << right_bits | right)
    begins = np.ones(len(keys), bool)
    begins[1:] = keys[1:] != keys[:-1]
    places = np.empty(len(keys), np.int64)
    places[order] = begins.astype(np.int64).cumsum() - 1
    keys = keys.compress(begins)
    return keys >> right_bits, keys & (1 << right_bits) - 1, places


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A plain sort is several times faster than ``argsort``, so each key carries its place if it has bits to spare."""
    place_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + place_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    tagged = keys << place_bits | np.arange(len(keys))
    tagged.sort()
    return tagged >> place_bits, tagged & (1 << place_bits) - 1


def lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    wanted: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    """The value for each of ``wanted`` in a table with sorted ``keys``."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges whose sizes add up to at most ``limit`` and one more row."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def argsort_shards(shards: np.ndarray) -> np.ndarray:
    """The places that sort ``shards``, ties in their given order."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, in ascending order, with the places where it does."""
    order = argsort_shards(shards)
    for start, stop in pairwise(run_offsets(shards[order])):
        yield int(shards[order[start]]), order[start:stop]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Gather consecutive batches into tables of at most ``limit`` bytes and one more batch."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def release_memory() -> None:
    """Hand freed memory back to the system. A Python worker outlives its task, and would keep its peak while idle."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def with_memory_release(
    step: Callable[[Iterable], Iterator],
) -> Callable[[Iterable], Iterator]:
    """A function for ``mapInArrow`` that does ``step`` and then releases its memory."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return run


def unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of bytes whose element ``i`` is the 64-bit number that begins at byte ``i``."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def join_sections(sections: list[bytes]) -> bytes:
    """One byte string that holds several, led by their number and sizes."""
    return b"".join(
        [np.array([len(sections), *map(len, sections)], "<u4").tobytes(), *sections]
    )


def split_sections(joined: bytes | pa.Buffer | np.ndarray) -> list[np.ndarray]:
    """Views of the byte strings given to ``join_sections``."""
    data = np.frombuffer(joined, np.uint8)
    head = 4 + 4 * int(data[:4].view("<u4")[0])
    return [
        data[start:stop]
        for start, stop in pairwise(
            (head + lengths_to_offsets(data[4:head].view("<u4"))).tolist()
        )
    ]


def pack(*arrays: np.ndarray) -> bytes:
    """Compress flat arrays for a shuffle.

    Integers are cut into groups of seven bits, and the first, second and further groups each get an entropy code
    of their own, so small numbers cost few bits. Bytes, floats and unsigned 64-bit hashes are taken as they are.
    """
    planes = [plane for array in arrays for plane in _encode_varint_planes(array)]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    parts = []
    for plane in planes:
        parts += [
            compressor.compress(plane),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    types = "".join(array.dtype.char for array in arrays).encode()
    lengths = np.array([len(array) for array in arrays], "<u4").tobytes()
    return join_sections([types, lengths, b"".join([*parts, compressor.flush()])])


def unpack(packed: bytes | np.ndarray) -> list[np.ndarray]:
    """The arrays given to ``pack``."""
    types, lengths, compressed = split_sections(packed)
    stream = io.BytesIO(zstandard.decompress(compressed))
    return [
        _read_array(stream, np.dtype(chr(kind)), length)
        for kind, length in zip(types, lengths.view("<u4").tolist())
    ]


def _is_varint_encoded(dtype: np.dtype) -> bool:
    return dtype.kind in "iu" and dtype not in (np.uint8, np.uint64)


def _encode_varint_planes(array: np.ndarray) -> Iterator[bytes]:
    if not _is_varint_encoded(array.dtype):
        yield array.tobytes()
        return
    rest = array.astype(f"u{array.itemsize}", copy=False)
    while len(rest):
        goes_on = rest > 0x7F
        yield (rest.astype(np.uint8) | goes_on.view(np.uint8) << 7).tobytes()
        rest = rest.compress(goes_on) >> 7


def _read_array(stream: io.BytesIO, dtype: np.dtype, length: int) -> np.ndarray:
    if not _is_varint_encoded(dtype):
        return np.frombuffer(stream.read(length * dtype.itemsize), dtype)
    plane = np.frombuffer(stream.read(length), np.uint8)
    values = (plane & 0x7F).astype(dtype)
    goes_on = np.flatnonzero(plane > 0x7F)
    if len(goes_on):
        values[goes_on] |= _read_array(stream, dtype, len(goes_on)) << 7
    return values
