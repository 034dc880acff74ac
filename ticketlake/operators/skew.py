"""Skew-resistant joins that stay balanced even when one key has a third of the rows.

Hot keys are detected from a small sample. The sample only affects partitioning:
every row is processed, and results do not depend on which rows are sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import get_shuffle_partitions

PROBES_PER_TASK = 15
# Caps the hot key broadcast at roughly 10 MB regardless of input size.
MAX_PROBES = 65_000

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20

# Bloom filter size in 64-bit words: about 16 million bits, or roughly 10 MB when broadcast.
_SIEVE_WORDS = 1 << 18


def get_sample_size(spark: SparkSession) -> int:
    """Return a sample size large enough that each sampled row represents a small fraction of a task's input."""
    return min(PROBES_PER_TASK * get_shuffle_partitions(spark), MAX_PROBES)


def sample_by_hash(
    rows: DataFrame,
    id_cols: Sequence[str],
    size: int,
    among: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Sample about ``size`` rows by hashing ``id_cols``, so the sample is deterministic across task retries.

    If ``among`` is a superset that is cheaper to count, the sampling fraction is based on its count instead.
    Passing a known ``row_count`` skips the count.
    """
    uniform_hash = F.xxhash64(*id_cols) / 2.0**64 + 0.5
    total = (
        (rows if among is None else among).agg(F.count("*")).scalar()
        if row_count is None
        else row_count
    )
    return rows.filter(uniform_hash * total < size)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    id_cols: Sequence[str],
    how: Literal["inner", "left"],
    row_count: int | None = None,
) -> DataFrame:
    """Join on ``key``, salting the rows of hot keys with a hash of ``id_cols``.

    A key gets one salt per occurrence in the sample, and its ``lookup`` row is replicated once per
    salt. Other keys are not replicated. Only the hot keys are broadcast, never either side of the join.
    Passing a known ``row_count`` avoids a scan of ``rows``.
    """
    size = get_sample_size(rows.sparkSession)
    key = list(key)
    key_counts = (
        sample_by_hash(rows, id_cols, size, row_count=row_count)
        .groupBy(*key)
        .agg(F.count("*").alias("salts"))
    )
    hot_keys = F.broadcast(
        key_counts.filter(F.col("salts") > 1).orderBy(F.desc("salts"), *key).limit(size)
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted = (
        rows.join(hot_keys, key, "left")
        .withColumn("salt", F.pmod(F.hash(*id_cols), num_salts))
        .drop("salts")
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: Spark estimates size as a fraction of the compressed files and could broadcast millions of rows.
    return salted.join(
        replicated.drop("salts").hint("merge"), [*key, "salt"], how
    ).drop("salt")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter of ``keys`` to ``rows`` without shuffling them, keeping all matches and some false positives.

    This prunes most rows before an exact join when there are too many keys to broadcast. Each key sets two bits
    of a fixed-size filter, so more keys only raise the false positive rate.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_SIEVE_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (F.col("sieve_word") == word_index) & (
        F.col("sieve_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the row count is within the broadcast limit. Triggers a count."""
    return rows.count() <= MAX_BROADCAST_ROWS


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    id_cols: Sequence[str],
    how: Literal["inner", "left"],
) -> DataFrame:
    """Broadcast-join ``lookup`` if it fits the row and byte limits, else use a salted join. It should be cheap to scan."""
    size_bytes = F.sum(F.octet_length(F.struct("*").cast("string")))
    if (
        is_broadcastable(lookup)
        and (lookup.agg(size_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, id_cols, how)


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Count a dimension table and add a broadcast hint if it is small.

    Larger tables fall back to a shuffle join, where AQE splits skewed partitions at runtime.
    """
    return F.broadcast(dimension) if is_broadcastable(dimension) else dimension
