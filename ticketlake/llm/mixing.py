"""Temperature-based data mixing: flatten the token distribution over sources, then sample documents by the new weights.

A source's weight is its share of the tokens raised to an exponent and normalised: 1 keeps the original distribution,
0 makes it uniform. Only DataFrame operations are used, and per-source rows are never collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.columns import WORD_PATTERN, clean_utf8_text
from ticketlake.llm.execution import skew_aware_join, checkpoint_and_free_shuffles

# Running sums use stripes of about this many shuffled blocks, so no window partition holds an entire large source.
STRIPE_BLOCKS = 1 << 16

# Each pass over the sources evaluates a grid of exponents, equivalent to six bisection steps.
_SEARCH_POINTS = 64
_SEARCH_PASSES = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Mixing settings. If they conflict, ``max_epochs`` takes precedence over ``target_entropy``."""

    target_entropy: float = 0.98
    """Minimum entropy of the weights, as a fraction of the entropy of uniform weights."""
    max_epochs: float = 4.0
    """Maximum number of passes over any source."""
    budget_share: float = 1.0
    """Token budget, as a multiple of the corpus token count."""
    block_tokens: int = 1 << 15
    """Approximate number of tokens per block, the unit in which a source is shuffled."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be positive and at most max_epochs")
        if self.block_tokens < 1:
            raise ValueError("block_tokens must be positive")


def count_word_tokens() -> Column:
    """Count the words in ``text``, plus one end-of-document token."""
    return F.regexp_count(clean_utf8_text(), F.lit(WORD_PATTERN)).cast("long") + 1


def compute_source_weights(
    source_totals: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` (tokens to sample) per source. ``source_tokens`` must be positive."""
    tokens = F.col("source_tokens")
    num_sources, total_tokens, min_tokens = source_totals.agg(
        F.count("*"), F.sum(tokens), F.min(tokens)
    ).first()
    exponent = (
        _search_exponent(source_totals, config, num_sources, total_tokens, min_tokens)
        if num_sources > 1
        else 1.0
    )
    weight = tokens**exponent / (
        source_totals.agg(F.sum(tokens**exponent)).first()[0] or 1.0
    )
    quota = F.round(weight * config.budget_share * (total_tokens or 0)).cast("long")
    return source_totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def build_schedule(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Build the sampling schedule, with one row for each time a row of ``docs`` is sampled.

    - ``document``: a struct of the input columns;
    - ``n_tokens``: its ``token_count``, by default ``count_word_tokens``; at least 1, even for null or empty text;
    - ``epoch``: the number of times it was sampled before;
    - ``progress``: its block's position in the training run, from 0 to 1. Order by this, the source and
      ``token_offset`` (within the source's token stream) to interleave the sources' blocks evenly;
    - ``weight`` and ``exponent`` of its source.

    Each epoch reshuffles a source's blocks, and sampling stops when the quota is met to within half a document.
    A null ``source`` is its own source. Duplicate rows are sampled separately, and empty input gives an empty schedule.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(
            F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
        ).alias("source"),
        F.greatest(
            (count_word_tokens() if token_count is None else token_count).cast("long"),
            F.lit(1),
        ).alias("n_tokens"),
        F.xxhash64(
            F.lit(config.seed), "doc_id", *{"text"}.intersection(docs.columns)
        ).alias("draw"),
    )
    doc_sizes = checkpoint_and_free_shuffles(rows.drop("document"))
    source_totals = checkpoint_and_free_shuffles(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    source_weights = compute_source_weights(source_totals, config)
    block_id = F.pmod("draw", _block_count(config))

    def assign_blocks(df: DataFrame) -> DataFrame:
        return skew_aware_join(
            df, source_weights, ["source"], ["draw"], "inner"
        ).withColumn("block", block_id)

    blocks = assign_blocks(doc_sizes).groupBy(*source_weights.columns, "block")
    block_schedule = _schedule_blocks(
        blocks.agg(F.sum("n_tokens").alias("block_tokens")), config
    )
    block_window = Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
    with_offsets = assign_blocks(rows).select(
        *rows.columns,
        "block",
        _exclusive_running_sum("n_tokens", block_window).alias("in_block"),
    )
    samples = with_offsets.join(block_schedule, ["source", "block"]).withColumn(
        "token_offset", F.col("start") + F.col("in_block")
    )
    return samples.filter(
        F.col("token_offset") + F.col("n_tokens") / 2 <= F.col("quota")
    ).select(
        "document",
        "n_tokens",
        "epoch",
        (F.col("start") / F.col("quota")).alias("progress"),
        "token_offset",
        "weight",
        "exponent",
    )


def mix(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged and in training order, each as often as ``build_schedule`` samples it.

    Files written from the result preserve that order, and ``positions.with_row_position`` numbers their rows by it.
    """
    return (
        build_schedule(docs, config, token_count)
        .orderBy("progress", "document.source", "token_offset")
        .select("document.*")
    )


def _search_exponent(
    source_totals: DataFrame,
    config: MixtureConfig,
    num_sources: int,
    total_tokens: int,
    min_tokens: int,
) -> float:
    """Find the largest exponent that meets ``target_entropy``, or else the smallest that respects ``max_epochs``.

    Entropy and the smallest source's epoch count both decrease as the exponent grows, so one search covers both.
    """
    low, high = 0.0, 1.0
    log_share = F.log(F.col("source_tokens") / total_tokens)
    raw_weight = F.exp(F.col("exponent") * log_share)
    for _ in range(_SEARCH_PASSES):
        step = (high - low) / _SEARCH_POINTS
        grid = source_totals.select(
            "source_tokens",
            F.explode(F.sequence(F.lit(0), F.lit(_SEARCH_POINTS - 1))).alias("point"),
        )
        candidates = grid.withColumn("exponent", low + step * F.col("point")).groupBy(
            "exponent"
        )
        for exponent, weight_sum, weighted_log_sum in sorted(
            candidates.agg(F.sum(raw_weight), F.sum(raw_weight * log_share)).collect()
        ):
            entropy = (
                math.log(weight_sum) - exponent * weighted_log_sum / weight_sum
            ) / math.log(num_sources)
            epochs = (
                config.budget_share
                * (min_tokens / total_tokens) ** (exponent - 1)
                / weight_sum
            )
            if entropy < config.target_entropy and epochs <= config.max_epochs:
                high = exponent
                break
            low = exponent
    return high


def _block_count(config: MixtureConfig) -> Column:
    return F.ceil(F.col("source_tokens") / config.block_tokens)


def _schedule_blocks(blocks: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per block and ``epoch`` within the source's quota, with its ``start`` offset in the source's stream.

    Stripes are ranges of the hash that orders an epoch, so the order does not depend on the number of stripes.
    """
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("quota") / F.col("source_tokens")).cast("int")
    )
    sort_key = F.xxhash64(F.lit(config.seed), "source", "epoch", "block")
    stripe_keys = ["source", "epoch", "stripe"]
    stripe_id = F.floor(sort_key / 2.0**64 * _block_count(config) / STRIPE_BLOCKS)
    epoch_blocks = blocks.withColumn("epoch", F.explode(epochs)).withColumn(
        "stripe", stripe_id
    )
    stripe_offset = _exclusive_running_sum(
        "stripe_tokens", Window.partitionBy("source", "epoch").orderBy("stripe")
    ).alias("before")
    stripes = (
        epoch_blocks.groupBy(*stripe_keys)
        .agg(F.sum("block_tokens").alias("stripe_tokens"))
        .select(*stripe_keys, stripe_offset)
    )
    offset_in_stripe = _exclusive_running_sum(
        "block_tokens", Window.partitionBy(*stripe_keys).orderBy(sort_key, "block")
    )
    start = F.col("epoch") * F.col("source_tokens") + F.col("before") + offset_in_stripe
    return (
        epoch_blocks.join(stripes, stripe_keys)
        .withColumn("start", start)
        .filter("start < quota")
    )


def _exclusive_running_sum(column: str, window: Window) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)
