"""Place name tagger trained by distant supervision from a directory (gazetteer) instead of annotated text.

This is positive-unlabelled (PU) learning: tokens inside a directory place name are positive, and all others are
unlabelled, including places missing from the directory. The logistic regression uses context and capitalisation
features. The token itself and capitalised neighbours are masked so that the model cannot memorise the directory.
Because only a fraction of places is labelled, scores are divided by the label frequency, estimated as the mean
predicted probability of the positive examples (Elkan and Noto, 2008).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.rows import holds, record, unpivot_values
from ticketlake.functions.text import phrase, words
from ticketlake.models import directory
from ticketlake.models.annotator import ENTITY_PATTERNS
from ticketlake.models.fitting import fit
from ticketlake.operators.merge import union_all
from ticketlake.session import materialize

MODEL_VERSION = "place_context_lr_v1"
TARGET = "place"

NUM_HASH_FEATURES = 1 << 17
# Minimum score for a token to be tagged as a place.
MIN_SCORE = 0.5

_PASSAGE_KEY = ["event_id", "field"]
_WORD_CHARS = r"\p{L}\p{N}\p{M}"
# Number of context tokens on each side of the current token.
_CONTEXT_WINDOW = 2


def extract_passages(emails_df: DataFrame) -> DataFrame:
    """Split each distinct email into subject and body rows with ``field``, ``text``, ``words`` and ``tokens``.

    Each token holds its ``word``, its capitalisation ``shape`` and its trailing punctuation ``mark``, if any.
    """

    def tokenize_chunk(chunk: Column) -> Column:
        shape_by_pattern = {
            r"^\p{N}": "0",
            r"^\p{Lu}\p{M}*\p{Lu}": "AA",
            r"^\p{Lu}": "Aa",
        }
        shape = F.coalesce(
            *(
                F.when(chunk.rlike(pattern), name)
                for pattern, name in shape_by_pattern.items()
            ),
            F.lit("a"),
        )
        punctuation = F.regexp_extract(chunk, rf"[^{_WORD_CHARS}\h'’-]", 0)
        return F.transform(
            words(chunk), lambda word: record(word=word, shape=shape, mark=punctuation)
        )

    chunks = F.regexp_extract_all(
        "text", F.lit(f"[{_WORD_CHARS}]++[^{_WORD_CHARS}]*+"), 0
    )
    return (
        emails_df.select(
            "event_id",
            unpivot_values(
                {name: F.col(name) for name in ("subject", "body")}, "field", "text"
            ),
        )
        .dropna(subset=["text"])
        .withColumn("tokens", F.flatten(F.transform(chunks, tokenize_chunk)))
        .withColumn("words", F.col("tokens.word"))
    )


def _mask_capitalised_word(token: Column) -> Column:
    return F.when(token["shape"] == "Aa", token["shape"]).otherwise(token["word"])


def _build_context_features(passages_df: DataFrame) -> DataFrame:
    """Return one row per token with its 1-based ``position``, ``word``, ``mark`` and context features (``cues``)."""
    padding = F.array_repeat(
        record(word=F.lit(""), shape=F.lit(""), mark=F.lit("\n")), _CONTEXT_WINDOW
    )
    padded_df = passages_df.withColumn("padded", F.concat(padding, "tokens", padding))
    windows = F.transform(
        "words", lambda _, i: F.slice("padded", i + 1, 2 * _CONTEXT_WINDOW + 1)
    )
    windows_df = padded_df.select(
        *_PASSAGE_KEY, F.posexplode(windows).alias("at", "window")
    )
    prev2, prev1, current, next1, next2 = (
        F.col("window")[i] for i in range(2 * _CONTEXT_WINDOW + 1)
    )
    prev_starts_sentence = prev2["mark"].isin(*".!?\n")
    left_context = F.when(prev_starts_sentence, prev1["word"]).otherwise(
        _mask_capitalised_word(prev1)
    )
    right_context = F.when(
        current["mark"] == "", _mask_capitalised_word(next1)
    ).otherwise(current["mark"])
    feature_templates = [
        [current["shape"]],
        [current["mark"]],
        [prev1["shape"], prev1["mark"], current["shape"]],
        [
            prev1["shape"],
            prev1["mark"],
            current["shape"],
            current["mark"],
            next1["shape"],
        ],
        [left_context, prev1["mark"]],
        [left_context, prev1["mark"], current["shape"]],
        [left_context, prev1["mark"], right_context],
        [_mask_capitalised_word(prev2), left_context],
        [
            _mask_capitalised_word(prev2),
            prev1["shape"],
            prev1["mark"],
            current["shape"],
        ],
        [right_context],
        [
            current["mark"],
            next1["shape"],
            next1["mark"],
            F.when(current["mark"] == "", _mask_capitalised_word(next2)),
        ],
    ]
    features = F.array(
        *(
            F.concat_ws("|", F.lit(str(i)), *parts)
            for i, parts in enumerate(feature_templates)
        )
    )
    output_columns = {
        "position": F.col("at") + 1,
        "word": current["word"],
        "mark": current["mark"],
        "cues": features,
    }
    return windows_df.withColumns(output_columns).select(*_PASSAGE_KEY, *output_columns)


def find_directory_places(passages_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Return the ``start``, ``end`` and ``name`` of each passage match for a place in ``directory.group_entities_by_phrase``."""
    matches_df = directory.matches(passages_df, _PASSAGE_KEY, names_df).filter(
        directory.is_place()
    )
    return matches_df.select(
        *_PASSAGE_KEY, "start", "end", F.col("phrase").alias("name")
    )


def train(passages_df: DataFrame, names_df: DataFrame) -> PipelineModel:
    """Train on all tokens from ``extract_passages``, deduplicating identical contexts into weighted examples.

    The model's threshold is the probability that maps to ``MIN_SCORE``. Raises ValueError if no directory place is found.
    """
    span_positions = F.explode(F.sequence("start", F.col("end") - 1)).alias("position")
    labels_df = find_directory_places(passages_df, names_df).select(
        *_PASSAGE_KEY, span_positions, F.lit(1.0).alias("label")
    )
    labelled_df = (
        _build_context_features(passages_df)
        .join(labels_df, [*_PASSAGE_KEY, "position"], "left")
        .fillna(0.0, ["label"])
    )
    examples_df = materialize(labelled_df.groupBy("cues", "label").count())
    positives_df = examples_df.filter("label = 1")
    if positives_df.isEmpty():
        raise ValueError("no text names a place of the directory to learn from")
    hashing_tf = HashingTF(
        inputCol="cues",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=1e-3, standardization=False, maxIter=40, tol=1e-5
    )
    model = fit([hashing_tf, classifier], examples_df)
    [label_frequency] = (
        model.transform(positives_df)
        .agg(F.sum(_positive_probability() * F.col("count")) / F.sum("count"))
        .first()
    )
    model.stages[-1].setThreshold(MIN_SCORE * label_frequency)
    return model


def _positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def tag(model: PipelineModel, passages_df: DataFrame) -> DataFrame:
    """Return each distinct ``event_id`` and place ``name`` tagged in the passages, with its highest ``score``.

    A name is a span of consecutive tagged tokens with no punctuation between them. Its score is the minimum token score.
    """
    # Round to four decimals for determinism: later digits depend on the order in which Spark sums the gradients.
    score = F.round(
        F.least(
            _positive_probability() * MIN_SCORE / model.stages[-1].getThreshold(),
            F.lit(1.0),
        ),
        4,
    )
    scored_df = model.transform(_build_context_features(passages_df)).select(
        *_PASSAGE_KEY, "position", "word", "mark", score.alias("score")
    )
    token_window = Window.partitionBy(*_PASSAGE_KEY).orderBy("position")
    continues_span = (F.lag("position").over(token_window) == F.col("position") - 1) & (
        F.lag("mark").over(token_window) == ""
    )
    name = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "word")))["word"], " "
    )
    return (
        scored_df.filter(F.col("score") >= MIN_SCORE)
        .withColumn("begins", ~holds(continues_span))
        .withColumn("run", F.count_if("begins").over(token_window))
        .groupBy(*_PASSAGE_KEY, "run")
        .agg(name.alias("name"), F.min("score").alias("score"))
        .groupBy("event_id", "name")
        .agg(F.max("score").alias("score"))
    )


def tag_by_pattern(passages_df: DataFrame) -> DataFrame:
    """Return the ``event_id`` and ``name`` pairs matched by the annotator's place regex, as a baseline."""
    matches = F.explode(
        F.regexp_extract_all("text", F.lit(ENTITY_PATTERNS["place"]), 1)
    )
    return passages_df.select("event_id", matches.alias("name")).withColumn(
        "name", phrase("name")
    )


def quality(
    predictions_df: DataFrame, ground_truth_df: DataFrame, is_held_out: Column
) -> DataFrame:
    """Compute precision, recall and F1 over ``event_id`` and ``name`` pairs, as ``metric`` and ``value`` rows.

    A metric is null if its denominator is zero. Each is also reported with a ``held_out_`` prefix for the names
    that satisfy ``is_held_out``.
    """
    dfs_by_flag = {"is_tagged": predictions_df, "is_true": ground_truth_df}
    flagged_df = union_all(
        df.select("event_id", "name", F.lit(True).alias(flag))
        for flag, df in dfs_by_flag.items()
    )
    pairs_df = flagged_df.groupBy("event_id", "name").agg(
        *(F.bool_or(flag).alias(flag) for flag in dfs_by_flag)
    )
    metrics = []
    for prefix, in_scope in (("", F.lit(True)), ("held_out_", is_held_out)):
        predicted_count, actual_count = (
            F.count_if(in_scope & F.col(flag)) for flag in dfs_by_flag
        )
        true_positives = F.count_if(in_scope & F.col("is_tagged") & F.col("is_true"))
        denominators = {
            "precision": predicted_count,
            "recall": actual_count,
            "f1": (predicted_count + actual_count) / 2,
        }
        metrics += [
            F.try_divide(true_positives, denominator).alias(prefix + metric)
            for metric, denominator in denominators.items()
        ]
    return pairs_df.agg(*metrics).unpivot([], None, "metric", "value")
