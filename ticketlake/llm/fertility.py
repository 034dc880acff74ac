"""Quality filtering based on tokeniser fertility.

Public vocabularies are trained on clean prose, so low-quality text tokenises abnormally: too few characters per
token, frequent byte fallback, or low token entropy. Normal ranges vary by language and script, so each group gets
its own tolerance bands, estimated from all of its documents in the corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    GOLDEN_RATIO_64,
    coalesce_batches,
    factorize,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    chunk_by_size,
    concat_ranges,
    row_sums,
)
from ticketlake.llm.columns import WORD_PATTERN, bind_once, clean_utf8_text
from ticketlake.llm.execution import checkpoint_and_free_shuffles, use_small_batches
from ticketlake.llm.vocabularies import SUFFIXES, Vocabulary
from ticketlake.llm.words import factorize_words, strings_to_buffers, window_hashes
from ticketlake.operators.skew import broadcast_if_small

MEASURES = ("chars_per_token", "fallback_share", "token_entropy")

_MEASURES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_repeat_words long, script string, "
    "chars_per_token array<double>, fallback_share array<double>, token_entropy array<double>"
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8
_BLOCK_BYTES = 24 << 20
_WORDS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and settings for the tolerance bands."""

    least_words: int = 20
    most_repeat_percent: int = 30
    deviations: float = 5.0
    """Band half-width around the group median, in robust standard deviations."""
    least_reach: tuple[float, float, float] = (0.3, 0.05, 0.1)
    """Minimum band half-width for each of the ``MEASURES``, however low the group's variance."""
    least_documents: int = 30
    """Minimum group size. Smaller language groups fall back to script bands, smaller scripts to ``default_bands``."""
    default_bands: tuple[tuple[float, float], ...] = (
        (4.1, 3.9),
        (0.0, 1.0),
        (0.9, 0.7),
    )
    """Centre and half-width for each of the ``MEASURES``, wide enough for prose in any script."""
    steady_words: int = 50
    """Widens bands for short, noisier texts: at this word count, sampling noise doubles the allowed variance."""
    entropy_tokens: int = 256
    """Cap on the token count used to normalise entropy, since the entropy of prose barely grows beyond it."""


def assess_quality(
    docs_df: DataFrame,
    vocabulary_files: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the columns of ``measure`` for each row of ``docs_df``, plus:

    - ``base_failed``: whether the document has too few words, or too many in repeated n-grams;
    - ``outside``: the ``MEASURES`` that fall outside their band for any vocabulary. Characters per token have both
      bounds, fallback share only an upper bound and entropy only a lower bound;
    - ``kept``: whether the document passes both checks.

    Bands are estimated from all rows that pass the base rules. Rows with a null ``lang`` use their script's bands.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < rules.least_words) | (
        100 * F.col("n_repeat_words") > rules.most_repeat_percent * n_words
    )
    metrics_df = checkpoint_and_free_shuffles(
        measure(docs_df, vocabulary_files, rules)
    ).withColumn("base_failed", base_failed)
    bands_df = checkpoint_and_free_shuffles(
        _compute_bands(metrics_df.filter(~base_failed), len(vocabulary_files), rules)
    )
    lang_bands_df = broadcast_if_small(bands_df.filter("lang IS NOT NULL"))
    script_bands_df = broadcast_if_small(
        bands_df.filter("lang IS NULL").select("script", F.col("bands").alias("wider"))
    )
    joined_df = metrics_df.join(lang_bands_df, ["lang", "script"], "left").join(
        script_bands_df, "script", "left"
    )

    def is_outlier(name: str, vocab_index: int) -> Column:
        band = F.coalesce("bands", "wider")[name][vocab_index]
        center, half_width = (
            F.coalesce(band[i], F.lit(value))
            for i, value in enumerate(default_bands[name])
        )
        deviation = F.col(name)[vocab_index] - center
        deviation = {
            "chars_per_token": F.abs(deviation),
            "fallback_share": deviation,
            "token_entropy": -deviation,
        }[name]
        return deviation > half_width * F.sqrt(
            1 + F.try_divide(F.lit(rules.steady_words), n_words)
        )

    default_bands = dict(zip(MEASURES, rules.default_bands, strict=True))
    vocab_indices = range(len(vocabulary_files))
    outlier_flags = {
        name: F.array(*(is_outlier(name, i) for i in vocab_indices))
        for name in MEASURES
    }
    failed_measures = F.array_compact(
        F.array(
            *(
                F.when(F.array_contains(outlier_flags[name], True), name)
                for name in MEASURES
            )
        )
    )
    flagged_df = joined_df.select(*metrics_df.columns, failed_measures.alias("outside"))
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outside") == 0)
    )


def measure(
    docs_df: DataFrame,
    vocabulary_files: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, ``lang`` and the following metrics for each row's full ``text``, ignoring other columns.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by 8-grams that occur more than once;
    - ``script``: the most common script among the words' first letters, with ties broken alphabetically; empty if
      no word starts with a letter;
    - the ``MEASURES``, each with one value per vocabulary. Entropy is computed over all tokens and normalised by
      the maximum entropy for that token count, with the count capped at ``rules.entropy_tokens``.

    All metrics are 0 for a null or blank text. Duplicate rows and rows with null ids are preserved.
    """
    spark = docs_df.sparkSession
    paths = [Path(name) for name in vocabulary_files]
    if not paths or any(path.suffix not in SUFFIXES for path in paths):
        raise ValueError(
            f"give one or more vocabulary files that end in one of {SUFFIXES}"
        )
    use_small_batches(spark)
    vocab_broadcast = spark.sparkContext.broadcast(
        [(path.suffix, path.read_bytes()) for path in paths]
    )

    def measure_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabularies = [
            Vocabulary.load(*vocab_file) for vocab_file in vocab_broadcast.value
        ]
        for block in coalesce_batches(batches, _BLOCK_BYTES):
            yield from _measure_block(block, vocabularies, rules)

    lines = F.filter(
        F.split(clean_utf8_text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    n_dup_lines = bind_once(
        lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    ).cast("long")
    passthrough_cols = (
        "doc_id",
        F.col("lang").cast("string"),
        n_dup_lines.alias("n_dup_lines"),
    )
    input_df = docs_df.select(*passthrough_cols, clean_utf8_text().alias("text"))
    return input_df.mapInArrow(
        measure_partition,
        f"{input_df.drop('text').schema.toNullable().toDDL()}, {_MEASURES_SCHEMA}",
    )


def _compute_bands(
    metrics_df: DataFrame, num_vocabularies: int, rules: QualityRules
) -> DataFrame:
    """Compute each measure's centre and half-width per vocabulary, by (lang, script) and by script (null ``lang``)."""

    def compute_band(value: Column, min_half_width: float) -> Column:
        # Round to limit the number of distinct values that the exact percentile holds in memory.
        quartiles = F.percentile(F.round(value, 3), [0.25, 0.5, 0.75])
        robust_std = (quartiles[2] - quartiles[0]) / 1.349
        return F.array(
            quartiles[1],
            F.greatest(rules.deviations * robust_std, F.lit(min_half_width)),
        )

    band_cols = (
        F.array(
            *(
                compute_band(F.col(name)[i], min_half_width)
                for i in range(num_vocabularies)
            )
        ).alias(name)
        for name, min_half_width in zip(MEASURES, rules.least_reach, strict=True)
    )
    rollup_lang = F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    grouped = metrics_df.withColumn("lang", rollup_lang).groupBy("lang", "script")
    bands_df = grouped.agg(
        F.struct(*band_cols).alias("bands"), F.count("*").alias("documents")
    )
    return bands_df.filter(F.col("documents") >= rules.least_documents).drop(
        "documents"
    )


def _measure_block(
    block: pa.Table, vocabularies: list[Vocabulary], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Compute the metrics for a block of documents, tokenising each distinct word once per vocabulary."""
    words, word_ids, offsets = _factorize_words(block["text"])
    word_bytes, byte_offsets = strings_to_buffers(words)
    char_counts = pc.utf8_length(words).to_numpy()
    symbol_counts = row_sums(np.isin(word_bytes, list(_SYMBOLS)), byte_offsets)
    script_names, script_ids = _detect_scripts(words)
    encodings = [vocabulary.encode(words) for vocabulary in vocabularies]
    passthrough = block.drop_columns("text").combine_chunks().to_batches()[0]
    for start, stop in chunk_by_size(np.diff(offsets) + 1, _WORDS_PER_CHUNK):
        chunk_word_ids = word_ids[offsets[start] : offsets[stop]].astype(np.int64)
        chunk_offsets = offsets[start : stop + 1] - offsets[start]
        word_chars = row_sums(char_counts[chunk_word_ids], chunk_offsets)
        script_counts = np.zeros((stop - start, len(script_names)), np.int64)
        np.add.at(
            script_counts.ravel(),
            offsets_to_row_indices(chunk_offsets) * len(script_names)
            + script_ids[chunk_word_ids],
            1,
        )
        script_counts[:, 0] = 0
        metrics = {
            "n_words": np.diff(chunk_offsets),
            "word_chars": word_chars,
            "n_symbols": row_sums(symbol_counts[chunk_word_ids], chunk_offsets),
            "n_repeat_words": _count_repeated_words(chunk_word_ids, chunk_offsets),
            "script": script_names.take(script_counts.argmax(axis=1)),
        }
        token_measures = [
            _compute_token_measures(
                chunk_word_ids,
                chunk_offsets,
                word_chars,
                encoding,
                vocabulary.is_fallback,
                rules,
            )
            for encoding, vocabulary in zip(encodings, vocabularies, strict=True)
        ]
        for name, values in zip(
            MEASURES, np.transpose(token_measures, (1, 2, 0)), strict=True
        ):
            metrics[name] = values.tolist()
        yield pa.record_batch(
            dict(
                zip(
                    passthrough.column_names,
                    passthrough[start:stop].columns,
                    strict=True,
                )
            )
            | metrics
        )


def _factorize_words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's index into them, and the word offsets of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return *factorize_words(word_lists), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def _detect_scripts(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return sorted script names (empty first) and each word's script index, from its initial's Unicode name prefix."""
    initials = pc.utf8_slice_codeunits(words, 0, 1).dictionary_encode()
    names = [
        unicodedata.name(char, "").partition(" ")[0] * char.isalpha()
        for char in initials.dictionary.to_pylist()
    ]
    unique_names, script_ids = np.unique([*names, ""], return_inverse=True)
    return pa.array(unique_names), script_ids[initials.indices.to_numpy()]


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - _REPEAT_WINDOW + 1, 0)
    )
    doc_word_hashes = mix64(
        (offsets_to_row_indices(offsets) << 32 | word_ids).view(np.uint64)
        + GOLDEN_RATIO_64
    )
    _, window_ids = factorize(window_hashes(doc_word_hashes, _REPEAT_WINDOW)[starts])
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    for shift in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return row_sums(is_repeated, offsets)


def _compute_token_measures(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    word_chars: np.ndarray,
    encoding: tuple,
    is_fallback: np.ndarray,
    rules: QualityRules,
) -> list[np.ndarray]:
    """Compute the ``MEASURES`` of each text for one vocabulary."""
    token_ids, id_offsets = encoding
    lengths = id_offsets[word_ids + 1] - id_offsets[word_ids]
    tokens = token_ids[concat_ranges(id_offsets[word_ids], lengths)]
    token_offsets = lengths_to_offsets(row_sums(lengths, offsets))
    n_tokens = np.maximum(np.diff(token_offsets), 1)
    doc_token_keys, counts = np.unique(
        offsets_to_row_indices(token_offsets) << 32 | tokens, return_counts=True
    )
    probs = counts / n_tokens[doc_token_keys >> 32]
    entropy = np.bincount(
        doc_token_keys >> 32, probs * np.log2(1 / probs), len(n_tokens)
    )
    n_fallbacks = row_sums(is_fallback[tokens], token_offsets)
    return [
        word_chars / n_tokens,
        n_fallbacks / n_tokens,
        entropy / np.log2(np.clip(n_tokens, 2, rules.entropy_tokens)),
    ]
