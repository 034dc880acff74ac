"""Language identification with one interpolated Kneser-Ney character model per language.

A text is normalized to its lowercase letters, with one boundary symbol for each run of other characters. The
predicted language is the one whose model gives the lowest cross-entropy (bits per symbol). The text is rejected
if even that cross-entropy is far higher than it is for held-out texts of the same language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
    row_sums,
    unpack,
)
from ticketlake.llm.columns import clean_utf8_text, with_struct_fields
from ticketlake.llm.execution import checkpoint_and_free_shuffles, use_small_batches
from ticketlake.llm.words import to_lowercase_code_points, iter_text_chunks
from ticketlake.operators.skew import broadcast_if_small

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_MODEL_SCHEMA = (
    "lang string, model binary, size long, usual double, surprises array<double>"
)
_SLOTS_PER_TEXT = 4
_DISCOUNT = 0.75
# Unigrams back off to a uniform distribution over roughly the number of letters in Unicode.
_ALPHABET_SIZE = 1 << 17
# Beyond roughly this many symbols, entropy varies more with topic than with sampling noise.
_STEADY_SYMBOLS = 200
_MIN_CALIBRATION_TEXTS = 10
# The rejection threshold is at least this many robust standard deviations.
_MIN_DEVIATIONS = 8
# How steeply the score decays as a text approaches the rejection threshold, where it is halved.
_FIT_SHARPNESS = 6
_MIN_THRESHOLD = 1e-6
# Outlier detection fits a model on this best-fitting fraction of the texts, reselected in each of this many passes.
_CORE_FRACTION = 0.75
_CORE_PASSES = 2
# Texts that share a substring of this length are assumed to contain the same passage.
_PASSAGE_CHARS = 24


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted models, their baseline cross-entropies, and the rejection threshold on ``_scaled_excess_entropy``."""

    languages: list[str]
    models: Broadcast
    usual_entropies: np.ndarray
    limit: float
    order: int

    def verdict(self, text: Column) -> Column:
        """Return a struct of the prediction columns that ``identify_language`` adds."""

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays(
                    [self._judge(chunk) for chunk in iter_text_chunks(texts, 1 << 20)]
                )

        return F.arrow_udf(predict, _PREDICTION_SCHEMA)(text)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        ngrams, ngram_ids, offsets = _extract_ngrams(texts, self.order)
        symbol_counts = np.diff(offsets)
        is_scorable = (symbol_counts > 0) & bool(self.languages)
        best_index = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        entropy = np.zeros(len(texts))
        rejected = symbol_counts == 0
        if is_scorable.any():
            entropies = np.array(
                [
                    _compute_entropies(model, ngrams, ngram_ids, offsets)
                    for model in self.models.value
                ]
            )[:, is_scorable]
            best_index[is_scorable], entropy[is_scorable] = entropies.argmin(
                axis=0
            ), entropies.min(axis=0)
            # Adjacent n-grams overlap, so only one in ``order`` counts as independent evidence.
            score[is_scorable] = 1 / np.exp2(
                (entropy[is_scorable] - entropies)
                * symbol_counts[is_scorable]
                / self.order
            ).sum(axis=0)
            anomaly_scores = _scaled_excess_entropy(
                entropy[is_scorable],
                self.usual_entropies[best_index[is_scorable]],
                symbol_counts[is_scorable],
            )
            rejected[is_scorable] = anomaly_scores > self.limit
            score[is_scorable] /= (
                1
                + (np.maximum(anomaly_scores, 0) / max(self.limit, _MIN_THRESHOLD))
                ** _FIT_SHARPNESS
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(best_index + 1)
        fields = [labels, score, pa.array(entropy, mask=~is_scorable), rejected]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "cross_entropy", "rejected"]
        )


def fit(
    labelled_docs: DataFrame,
    *,
    order: int = 4,
    sample_texts: int = 1000,
    sample_chars: int = 2_000_000,
    false_rejections: float = 0.001,
) -> LanguageIdentifier:
    """Fit a language identifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language is fitted on a bounded, hash-based sample: at most ``sample_texts`` distinct, untruncated texts
    and ``sample_chars`` characters in total. Outliers, such as gibberish or mislabelled text, are excluded. The
    rejection threshold is calibrated by two-fold cross-validation on the remaining texts, so that at most the
    fraction ``false_rejections`` of them is rejected; with fewer than ten texts there is no threshold.
    Raises ValueError if the models exceed ``MAX_MODEL_BYTES``.
    """
    spark = labelled_docs.sparkSession
    use_small_batches(spark)
    samples_by_lang = _sample_training_texts(
        labelled_docs, sample_texts, sample_chars
    ).groupBy("lang")
    fitted = checkpoint_and_free_shuffles(
        samples_by_lang.applyInArrow(
            lambda samples: _fit_language(samples, order), _MODEL_SCHEMA
        )
    )
    if (fitted.agg(F.sum("size")).first()[0] or 0) > MAX_MODEL_BYTES:
        raise ValueError(
            "the language models are too large to broadcast: lower sample_chars or merge some labels"
        )
    rows = sorted(fitted.collect(), key=lambda row: row.lang)
    anomaly_scores = np.array([value for row in rows for value in row.surprises])
    threshold = np.inf
    if len(anomaly_scores) >= _MIN_CALIBRATION_TEXTS:
        threshold = max(
            np.quantile(anomaly_scores, 1 - false_rejections, method="higher"),
            _robust_threshold(anomaly_scores),
        )
    models = spark.sparkContext.broadcast([unpack(row.model) for row in rows])
    return LanguageIdentifier(
        [row.lang for row in rows],
        models,
        np.array([row.usual for row in rows]),
        threshold,
        order,
    )


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each row's language from its full ``text``, ignoring all other columns. Adds or replaces:

    - ``lang_pred``: the best-fitting trained language, with ties broken by name. It is ``und`` for a null text or
      one without letters, and for all texts if no language was trained.
    - ``score``: that language's posterior probability among the trained ones, times a goodness-of-fit weight that
      ranges from 1 for a typical text to below 0.5 for a rejected one; 0 for ``und``.
    - ``cross_entropy``: bits per symbol under that language's model; null for ``und``.
    - ``rejected``: whether the text has no letters or fits even its best language poorly.
    """
    return with_struct_fields(docs, identifier.verdict(clean_utf8_text()))


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return, unchanged, the rows that ``identify_language`` does not reject."""
    return docs.filter(~identifier.verdict(clean_utf8_text())["rejected"])


def _sample_training_texts(
    labelled_docs: DataFrame, max_texts: int, max_chars: int
) -> DataFrame:
    texts = labelled_docs.select(
        F.col("lang").cast("string"),
        clean_utf8_text().alias("text"),
        F.xxhash64("text").alias("draw"),
    )
    valid_texts = texts.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    text_lengths = valid_texts.select(
        "lang", "draw", F.length("text").alias("chars")
    ).filter(F.col("chars") <= max_chars)
    # Keep only the minimum hash per slot, so each window partition is bounded however common the language is.
    slots = text_lengths.groupBy("lang", F.pmod("draw", _SLOTS_PER_TEXT * max_texts))
    candidates = slots.agg(
        F.min("draw").alias("draw"), F.min_by("chars", "draw").alias("chars")
    )
    lang_window = Window.partitionBy("lang").orderBy("draw")
    top_ranked = candidates.withColumn("rank", F.row_number().over(lang_window)).filter(
        F.col("rank") <= max_texts
    )
    sampled = top_ranked.withColumn("chars", F.sum("chars").over(lang_window)).filter(
        F.col("chars") <= max_chars
    )
    sampled = broadcast_if_small(
        checkpoint_and_free_shuffles(sampled.select("lang", "draw"))
    )
    return texts.join(sampled, ["lang", "draw"], "left_semi").distinct()


def _fit_language(samples: pa.Table, order: int) -> pa.Table:
    texts = samples.sort_by("draw")["text"].combine_chunks()
    ngrams, ngram_ids, offsets = _extract_ngrams(texts, order)
    symbol_counts = np.diff(offsets)
    is_inlier = ~_flag_outliers(ngrams, ngram_ids, offsets, _flag_original_texts(texts))
    baseline_entropy = np.inf
    anomaly_scores = np.empty(0)
    if len(samples) > 1:
        entropies = _cross_validate_entropies(ngrams, ngram_ids, offsets, is_inlier)[
            is_inlier
        ]
        baseline_entropy = np.median(entropies)
        anomaly_scores = _scaled_excess_entropy(
            entropies, baseline_entropy, symbol_counts[is_inlier]
        )
    model = _fit_kneser_ney(
        ngrams,
        np.bincount(
            ngram_ids[np.repeat(is_inlier, symbol_counts)], minlength=len(ngrams)
        ),
    )
    size_bytes = sum(table.nbytes for table in model) + anomaly_scores.nbytes
    model_columns = {
        "model": [pack(*model)],
        "size": [size_bytes],
        "usual": [baseline_entropy],
        "surprises": [anomaly_scores],
    }
    return pa.table({"lang": samples["lang"][:1]} | model_columns)


def _flag_original_texts(texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts that do not mostly consist of previously seen passages."""
    code_points, offsets = to_lowercase_code_points(texts, str.isalpha)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(code_points, (0, _PASSAGE_CHARS - 1)), _PASSAGE_CHARS
    )
    is_new = np.zeros(len(code_points), bool)
    is_new[np.unique(_hash_ngrams(windows), return_index=True)[1]] = True
    return 2 * row_sums(is_new, offsets) > np.diff(offsets)


def _flag_outliers(
    ngrams: np.ndarray,
    ngram_ids: np.ndarray,
    offsets: np.ndarray,
    is_original: np.ndarray,
) -> np.ndarray:
    """Return a mask of the texts that exceed the robust threshold under a model of the best-fitting texts.

    A model of all texts would also learn the foreign ones. Only ``is_original`` texts set the baseline, because a
    large group of near-duplicates would make every other text an outlier. To avoid flagging a text that merely
    quotes another language, an outlier's cross-entropy must also exceed the language's unigram entropy.
    """
    symbol_counts = np.diff(offsets)
    if is_original.sum() < _MIN_CALIBRATION_TEXTS:
        return np.zeros(len(symbol_counts), bool)
    # Select the initial core by n-gram rarity: a minority's n-grams are rare however predictable its texts are.
    counts = np.bincount(
        ngram_ids[np.repeat(is_original, symbol_counts)], minlength=len(ngrams)
    )
    anomaly_scores = row_sums(-np.log2(counts + 1)[ngram_ids], offsets) / np.maximum(
        symbol_counts, 1
    )
    for _ in range(_CORE_PASSES):
        is_core = is_original & (
            anomaly_scores <= np.quantile(anomaly_scores[is_original], _CORE_FRACTION)
        )
        entropies = _cross_validate_entropies(ngrams, ngram_ids, offsets, is_core)
        anomaly_scores = _scaled_excess_entropy(
            entropies, np.median(entropies[is_original]), symbol_counts
        )
    unigram_counts = np.bincount(
        ngrams[ngram_ids[np.repeat(is_core, symbol_counts)], -1]
    )
    unigram_probs = unigram_counts[unigram_counts > 0] / unigram_counts.sum()
    return (anomaly_scores > _robust_threshold(anomaly_scores[is_original])) & (
        entropies > -unigram_probs @ np.log2(unigram_probs)
    )


def _cross_validate_entropies(
    ngrams: np.ndarray,
    ngram_ids: np.ndarray,
    offsets: np.ndarray,
    train_mask: np.ndarray,
) -> np.ndarray:
    """Return each text's cross-entropy under a model fitted on the opposite fold of the ``train_mask`` texts."""
    fold_mask = np.cumsum(train_mask) % 2 == 1
    entropies = np.empty(len(train_mask))
    for held_out in (fold_mask, ~fold_mask):
        counts = np.bincount(
            ngram_ids[np.repeat(train_mask & ~held_out, np.diff(offsets))],
            minlength=len(ngrams),
        )
        entropies[held_out] = _compute_entropies(
            _fit_kneser_ney(ngrams, counts), ngrams, ngram_ids, offsets
        )[held_out]
    return entropies


def _robust_threshold(anomaly_scores: np.ndarray) -> float:
    return _MIN_DEVIATIONS * 1.4826 * np.median(np.abs(anomaly_scores))


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams (code point rows), the id of the n-gram ending at each symbol, and text offsets."""
    code_points, offsets = to_lowercase_code_points(texts, str.isalpha)
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    lengths = row_sums(keep_mask, offsets)
    offsets = lengths_to_offsets(lengths)
    padded = np.insert(code_points[keep_mask], np.repeat(offsets, order), 0)
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    starts = concat_ranges(offsets[:-1] + order * np.arange(len(texts)) + 1, lengths)
    unique_hashes, ngram_ids = factorize(_hash_ngrams(windows)[starts])
    unique_starts = np.empty(len(unique_hashes), np.int64)
    unique_starts[ngram_ids] = starts
    return windows[unique_starts], ngram_ids, offsets


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points, multiplier in zip(
        ngrams.T,
        mix64(np.arange(1, ngrams.shape[1] + 1, dtype=np.uint64) * GOLDEN_RATIO_64),
        strict=True,
    ):
        hashes += code_points * (multiplier | 1)
    return hashes


def _fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Fit a Kneser-Ney model and return four arrays per order, starting with unigrams.

    These are the sorted n-gram hashes, their discounted probabilities, the sorted context hashes and their
    backoff weights.
    """
    ngrams = ngrams[counts > 0]
    counts = counts[counts > 0]
    tables = []
    while ngrams.shape[1]:
        context_hashes, context_ids = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        discounted_probs = (counts - _DISCOUNT) / totals[context_ids]
        backoff_weights = _DISCOUNT * np.bincount(context_ids) / totals
        tables[:0] = [
            _hash_ngrams(ngrams),
            discounted_probs,
            context_hashes,
            backoff_weights,
        ]
        # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
        _, first_indices, counts = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return tables


def _compute_entropies(
    model: list[np.ndarray],
    ngrams: np.ndarray,
    ngram_ids: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return each text's cross-entropy in bits per symbol."""
    probabilities = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
    for order in range(1, ngrams.shape[1] + 1):
        ngram_hashes, discounted_probs, context_hashes, backoff_weights = model[
            4 * order - 4 : 4 * order
        ]
        probabilities *= lookup_sorted(
            context_hashes, backoff_weights, _hash_ngrams(ngrams[:, -order:-1]), 1.0
        )
        probabilities += lookup_sorted(
            ngram_hashes, discounted_probs, _hash_ngrams(ngrams[:, -order:]), 0.0
        )
    return row_sums(-np.log2(probabilities)[ngram_ids], offsets) / np.maximum(
        np.diff(offsets), 1
    )


def _scaled_excess_entropy(
    entropy: np.ndarray, baseline_entropy: np.ndarray | float, symbol_counts: np.ndarray
) -> np.ndarray:
    """Return the anomaly score: entropy above the baseline, scaled so short and long texts have similar variance."""
    return (entropy - baseline_entropy) / np.sqrt(
        1 / symbol_counts + 1 / _STEADY_SYMBOLS
    )
