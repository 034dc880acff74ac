"""Unsupervised theme discovery in citizen messages by clustering tickets on bag-of-words vectors.

Plain TF-IDF clusters messages by boilerplate as much as by topic. Topical words tend to recur
within a ticket, whereas boilerplate appears once (Church and Gale, 1995), so words are also
weighted by their recurrence rate (burstiness). Every word that occurs in at least two tickets is
used: the vocabulary stays in a DataFrame and is feature-hashed into fixed-width vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.functions.rows import record
from ticketlake.functions.text import words
from ticketlake.models.spanish import STOP_WORDS
from ticketlake.operators.skew import salted_join
from ticketlake.session import materialize

MODEL_VERSION = "themes_kmeans_v2"
NO_THEME = 0
NUM_TOP_WORDS = 5
CLUSTERS_PER_THEME = 4
VECTOR_WIDTH = 1 << 15
# Cosine similarity at or above which two clusters are merged into one theme.
SAME_THEME_SIMILARITY = 0.2

# Smoothing term added to the recurrence rate, so that words that never recur keep a small weight.
_MIN_DOC_FREQUENCY = 0.01


def _word_counts(messages_df: DataFrame) -> DataFrame:
    """Count content words per ticket in citizen messages; a message with none yields a null word."""
    texts_df = (
        messages_df.filter(F.col("role") == "CITIZEN")
        .select("ticket_id", "text")
        .distinct()
    )
    content_words = F.filter(
        words("text"),
        lambda word: (F.length(word) > 2) & (word >= "a") & ~word.isin(STOP_WORDS),
    )
    return (
        texts_df.select("ticket_id", F.explode_outer(content_words).alias("word"))
        .groupBy("ticket_id", "word")
        .count()
    )


def _word_weights(word_counts_df: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each word that occurs in more than one ticket."""
    word_stats_df = (
        word_counts_df.dropna()
        .groupBy("word")
        .agg(
            F.count("*").alias("tickets"),
            F.round(F.avg((F.col("count") > 1).cast("int")), 4).alias("recurrence"),
        )
        .filter(F.col("tickets") > 1)
    )
    # Cap the recurrence rate, or a word repeated within a boilerplate phrase would outweigh all others.
    recurrence_cap = F.percentile("recurrence", 0.9, F.col("tickets"))
    corpus_stats = word_stats_df.agg(
        record(uses=F.sum("tickets"), ceiling=recurrence_cap)
    ).scalar()
    recurrence = F.least("recurrence", corpus_stats["ceiling"]) + _MIN_DOC_FREQUENCY
    return word_stats_df.select(
        "word",
        (F.log1p(corpus_stats["uses"] / F.col("tickets")) * recurrence).alias("weight"),
    )


def _merge_similar_clusters(
    centroids: np.ndarray, sizes: np.ndarray, max_themes: int
) -> list[list[int]]:
    """Merge the most similar clusters until at most ``max_themes`` remain and no pair reaches ``SAME_THEME_SIMILARITY``."""
    groups = [[cluster] for cluster in np.flatnonzero(sizes)]
    while len(groups) > 1:
        group_centroids = np.array(
            [sizes[group] @ centroids[group] for group in groups]
        )
        group_centroids /= np.linalg.norm(group_centroids, axis=1, keepdims=True)
        similarity = group_centroids @ group_centroids.T - 2 * np.tri(len(groups))
        i, j = np.unravel_index(similarity.argmax(), similarity.shape)
        if len(groups) <= max_themes and similarity[i, j] < SAME_THEME_SIMILARITY:
            break
        groups[i] += groups.pop(j)
    return sorted(groups, key=lambda group: -sizes[group].sum())


def _vectors(weighted_words_df: DataFrame) -> DataFrame:
    """Build each ticket's ``features``, a sparse unit vector of size ``VECTOR_WIDTH``, and its original L2 ``norm``."""
    bucket = F.pmod(F.hash("word"), VECTOR_WIDTH).alias("slot")
    buckets_df = weighted_words_df.groupBy("ticket_id", bucket).agg(
        F.max("weight").alias("weight")
    )
    tickets_df = buckets_df.groupBy("ticket_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "weight"))).alias("slots")
    )
    norm = F.sqrt(
        F.aggregate("slots.weight", F.lit(0.0), lambda acc, weight: acc + weight**2)
    )
    values = F.transform("slots.weight", lambda weight: weight / F.col("norm"))
    # Spark has no built-in function to construct a sparse vector, but it can parse one from JSON.
    vector_struct = record(
        vector=record(
            type=F.lit(0),
            size=F.lit(VECTOR_WIDTH),
            indices=F.col("slots.slot"),
            values=values,
        )
    )
    features = F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )["vector"]
    return tickets_df.withColumn("norm", norm).select(
        "ticket_id", "norm", features.alias("features")
    )


def _assign_themes(vectors_df: DataFrame, max_themes: int, seed: int) -> DataFrame:
    """Cluster the ticket vectors and return each ticket's ``theme_id`` and ``norm``."""
    # Over-cluster first: with k equal to the number of themes, k-means tends to merge small topics.
    model = KMeans(
        k=CLUSTERS_PER_THEME * max_themes,
        distanceMeasure="cosine",
        maxIter=8,
        seed=seed,
    ).fit(vectors_df)
    centroids = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes)
    theme_by_cluster = np.full(len(sizes), NO_THEME)
    for theme_id, group in enumerate(
        _merge_similar_clusters(centroids, sizes, max_themes), start=1
    ):
        theme_by_cluster[group] = theme_id
    theme = F.lit(theme_by_cluster.tolist())[F.col("prediction")]
    return model.transform(vectors_df).select(
        "ticket_id", "norm", theme.alias("theme_id")
    )


def _get_top_words(weighted_words_df: DataFrame, themes_df: DataFrame) -> DataFrame:
    """Return each theme's ``top_words``, ranked by total weight across its tickets' unit vectors."""
    theme_words_df = salted_join(
        weighted_words_df, themes_df, ["ticket_id"], ["ticket_id", "word"], "inner"
    )
    word_scores_df = theme_words_df.groupBy("theme_id", "word").agg(
        F.sum(F.col("weight") / F.col("norm")).alias("strength")
    )
    rank = F.row_number().over(
        Window.partitionBy("theme_id").orderBy(F.round("strength", 6).desc(), "word")
    )
    top_words_df = word_scores_df.withColumn("rank", rank).filter(
        F.col("rank") <= NUM_TOP_WORDS
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))
    return top_words_df.groupBy("theme_id").agg(ranked_words["word"].alias("top_words"))


def discover_themes(
    messages_df: DataFrame, max_themes: int = 20, seed: int = 1
) -> DataFrame:
    """Return one row per ticket with a citizen message, with its ``theme_id`` and the theme's ``top_words``.

    Themes are numbered in descending order of size. A ticket gets ``NO_THEME`` only if it shares no
    content word with another ticket.
    """
    word_counts_df = materialize(_word_counts(messages_df))
    weighted_words_df = materialize(
        salted_join(
            word_counts_df,
            _word_weights(word_counts_df),
            ["word"],
            ["ticket_id", "word"],
            "inner",
        )
    )
    vectors_df = materialize(_vectors(weighted_words_df))
    no_theme_columns = (
        F.lit(NO_THEME).alias("theme_id"),
        F.array().cast("array<string>").alias("top_words"),
    )
    assignments_df = (
        word_counts_df.select("ticket_id")
        .distinct()
        .join(vectors_df, "ticket_id", "left_anti")
        .select("*", *no_theme_columns)
    )
    if not vectors_df.isEmpty():
        themes_df = materialize(_assign_themes(vectors_df, max_themes, seed))
        enriched_df = themes_df.join(
            F.broadcast(_get_top_words(weighted_words_df, themes_df)), "theme_id"
        )
        assignments_df = assignments_df.unionByName(enriched_df.drop("norm"))
    return assignments_df.withColumn("model_version", F.lit(MODEL_VERSION))
