"""Exact membership in a list of keys through a cascade of Bloom filters, with built-in functions only.

The first filter holds the listed keys. The second holds those keys of the corpus that pass the first without being
listed, the third the listed keys that pass the second, and so on until none is left. A key of the corpus is thus
listed exactly if it passes an odd number of levels before one refuses it. The filters take a few bytes per listed
key whatever its length, and testing them is an expression, so the rows are neither joined nor shuffled.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.columns import bind_once
from ticketlake.llm.execution import checkpoint_and_free_shuffles

# A cascade of this many keys stays below 10 MB for a trillion keys in the corpus. A longer list gets several.
MAX_KEYS = 2_000_000
# A level is sized to let through this many keys of the other side for each key that it holds.
_PASSING_PER_KEY = 0.25
_LEAST_HASHES = 3


@dataclass(frozen=True)
class BloomFilterLevel:
    """A Bloom filter of a cascade."""

    depth: int
    hashes: int
    bits: bytes

    @classmethod
    def encode(
        cls, depth: int, keys: DataFrame, count: int, others: int
    ) -> BloomFilterLevel:
        """The filter of ``count`` keys that is to refuse nearly all of as many ``others``."""
        hashes = max(
            _LEAST_HASHES,
            math.ceil(math.log2(max(others, 1) / (count * _PASSING_PER_KEY))),
        )
        size = math.ceil(count * hashes / math.log(2) / 64)
        places = keys.select(
            F.explode(
                F.array(*_bit_positions(F.col("key"), depth, hashes, 64 * size))
            ).alias("place")
        )
        ones = places.selectExpr(
            "place div 64 AS word", "shiftleft(1L, int(place % 64)) AS bits"
        )
        words = dict(ones.groupBy("word").agg(F.bit_or("bits")).collect())
        return cls(
            depth,
            hashes,
            struct.pack(f"<{size}q", *(words.get(word, 0) for word in range(size))),
        )

    def admits(self, bits: Column, key: Column) -> Column:
        """Whether all of the key's places are set in these ``bits``. The first that is not ends the test."""

        def is_set(place: Column) -> Column:
            byte = F.conv(
                F.hex(F.substring(bits, F.shiftright(place, 3) + 1, 1)), 16, 10
            )
            return F.bit_get(byte.cast("int"), place % 8) == 1

        return reduce(
            and_,
            map(
                is_set, _bit_positions(key, self.depth, self.hashes, 8 * len(self.bits))
            ),
        )

    def admitted(self, keys: DataFrame) -> DataFrame:
        """The rows whose ``key`` the filter admits."""
        return keys.filter(
            bind_once(F.lit(self.bits), lambda bits: self.admits(bits, F.col("key")))
        )


def _bit_positions(key: Column, depth: int, hashes: int, size: int) -> list[Column]:
    # The seed goes first, so keys whose hashes collide at one level are told apart at the next.
    return [
        F.pmod(F.xxhash64(F.lit(depth << 8 | number), key), F.lit(size)).cast("int")
        for number in range(hashes)
    ]


def build(listed: DataFrame, universe: DataFrame) -> list[BloomFilterLevel]:
    """The levels that tell the distinct ``listed`` keys from all others of the ``universe``, which may repeat.

    Both have the column ``key``. The universe is read twice, and only its keys that pass the first level, each once
    per task, are shuffled. For a key in neither table the answer means nothing.
    """
    if not (count := listed.count()):
        return []
    levels = [
        BloomFilterLevel.encode(
            0, listed, count, universe.agg(F.approx_count_distinct("key")).first()[0]
        )
    ]
    passing = levels[0].admitted(universe).withColumn("is_listed", F.lit(False))
    both = passing.union(listed.withColumn("is_listed", F.lit(True)))
    undecided = checkpoint_and_free_shuffles(
        both.groupBy("key").agg(F.bool_or("is_listed").alias("is_listed"))
    )
    while True:
        mistaken = undecided.filter(F.col("is_listed") == (len(levels) % 2 == 0))
        others, count = count, mistaken.count()
        if not count:
            return levels
        levels.append(BloomFilterLevel.encode(len(levels), mistaken, count, others))
        undecided = checkpoint_and_free_shuffles(levels[-1].admitted(undecided))


def members(levels: Sequence[BloomFilterLevel], keys: Column) -> Column:
    """Those of an array of keys of the universe that are listed."""
    if not levels:
        return F.slice(keys, 1, 0)

    def is_listed(bits: Column, key: Column) -> Column:
        refusals = (
            F.when(~level.admits(bits[level.depth], key), level.depth % 2 == 1)
            for level in levels
        )
        return F.coalesce(*refusals, F.lit(len(levels) % 2 == 1))

    all_bits = F.array(*(F.lit(level.bits) for level in levels))
    return bind_once(
        all_bits, lambda bits: F.filter(keys, lambda key: is_listed(bits, key))
    )


def with_matching_keys(
    rows: DataFrame, keys: Column, listed: DataFrame, name: str
) -> DataFrame:
    """Add the column ``name``: those of each row's ``keys``, an array of texts, that are a ``key`` of ``listed``.

    The keys of all rows are the universe. A list of more than ``MAX_KEYS`` is split by hash, and its cascades are
    applied in passes of their own, so a task holds one at a time.
    """
    listed = checkpoint_and_free_shuffles(listed.select("key").dropna().distinct())
    parts = max(1, math.ceil(listed.count() / MAX_KEYS))
    found = rows.withColumn(name, F.array().cast("array<string>"))
    for part in range(parts):
        own_keys, own_listed = (
            (keys, listed)
            if parts == 1
            else _select_key_partition(keys, listed, part, parts)
        )
        levels = build(own_listed, rows.select(F.explode(own_keys).alias("key")))
        found = (checkpoint_and_free_shuffles(found) if part else found).withColumn(
            name, F.concat(name, members(levels, own_keys))
        )
    return found


def _select_key_partition(
    keys: Column, listed: DataFrame, part: int, parts: int
) -> tuple[Column, DataFrame]:
    def belongs(key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(parts)) == part

    return F.filter(keys, belongs), listed.filter(belongs(F.col("key")))
