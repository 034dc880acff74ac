"""Word vectors trained on citizen text, and ticket embeddings pooled from them.

Words that occur in similar contexts get similar vectors. Skip-gram training implicitly factorises the positive
pointwise mutual information (PPMI) matrix (Levy and Goldberg, 2014); this module factorises it directly by randomised
subspace iteration (Halko, Martinsson and Tropp, 2011). The matrix and vectors stay in DataFrames, and multiplication
is a join and a sum. Only a small Gram matrix is collected, so driver memory limits neither corpus nor vocabulary size.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import words
from ticketlake.operators.skew import lookup_join
from ticketlake.session import materialize

MODEL_VERSION = "word_vectors_v1"

# Vector components are quantised to multiples of 1 / _QUANTISATION_STEPS, so their sums are exact in any order.
_QUANTISATION_STEPS = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Vector dimension and training hyperparameters."""

    size: int = 96
    window: int = 4
    """Maximum distance between co-occurring words. A pair's weight decreases with distance."""
    least_count: int = 3
    """Minimum number of occurrences for a word to get a vector."""
    passes: int = 3
    """Number of subspace iterations."""


def ticket_texts(request_texts_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Return ``ticket_id`` and ``words`` for each subject, body and distinct citizen message with at least one word."""
    request_fields_df = request_texts_df.select(
        "ticket_id", F.explode(F.array("subject", "body")).alias("text")
    )
    citizen_texts_df = (
        messages_df.filter(F.col("role") == "CITIZEN")
        .select("ticket_id", "text")
        .distinct()
    )
    return (
        request_fields_df.union(citizen_texts_df)
        .select("ticket_id", words("text").alias("words"))
        .filter(F.size("words") > 0)
    )


def compute_ppmi(
    texts_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Compute the positive pointwise mutual information of each ``word`` and ``context`` pair as ``weight``."""
    word_counts_df = (
        texts_df.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    distance = F.col("gap")
    num_pairs = F.size("words") - F.col("gap")
    pairs = F.arrays_zip(
        F.slice("words", 1, num_pairs).alias("word"),
        F.slice("words", distance + 1, num_pairs).alias("context"),
    )
    forward_pairs_df = materialize(
        texts_df.select(
            "words", F.explode(F.sequence(F.lit(1), F.lit(config.window))).alias("gap")
        )
        .filter(num_pairs > 0)
        .select("gap", F.inline(pairs))
        .groupBy("word", "context")
        .agg(F.sum(config.window + 1 - distance).alias("together"))
    )
    symmetric_pairs_df = forward_pairs_df.union(
        forward_pairs_df.select("context", "word", "together")
    )
    cooccurrence_df = symmetric_pairs_df.groupBy("word", "context").agg(
        F.sum("together").alias("together")
    )
    marginals_df = symmetric_pairs_df.groupBy("word").agg(
        F.sum("together").cast("double").alias("margin")
    )
    marginals_df = materialize(
        marginals_df.join(
            word_counts_df.filter(F.col("count") >= config.least_count),
            "word",
            "left_semi",
        )
    )
    for join_key in ("word", "context"):
        cooccurrence_df = lookup_join(
            cooccurrence_df,
            marginals_df.toDF(join_key, f"{join_key}_margin"),
            [join_key],
            ["word", "context"],
            "inner",
        )
    expected_count = (
        F.col("word_margin")
        * F.col("context_margin")
        / forward_pairs_df.agg(2 * F.sum("together")).scalar()
    )
    return cooccurrence_df.select(
        "word", "context", F.log(F.col("together") / expected_count).alias("weight")
    ).filter("weight > 0")


def train_word_vectors(
    texts_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train a unit ``vector`` for each ``word`` that meets the minimum count and has at least one PPMI entry."""
    return factorise(materialize(compute_ppmi(texts_df, config)), config)


def factorise(
    matrix_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Approximate the truncated SVD of a symmetric matrix and return the L2-normalised rows of ``U * sqrt(S)``."""
    random_signs = F.transform(
        F.sequence(F.lit(1), F.lit(config.size)),
        lambda i: F.signum(F.xxhash64(i, "word")),
    )
    vectors_df = matrix_df.select("word").distinct().withColumn("vector", random_signs)
    for remaining_passes in reversed(range(config.passes)):
        context_vectors_df = materialize(
            vectors_df.withColumnRenamed("word", "context")
        )
        joined_df = lookup_join(
            matrix_df, context_vectors_df, ["context"], ["word", "context"], "inner"
        )
        product_df = materialize(
            joined_df.groupBy("word").agg(_weighted_sum(config.size).alias("vector"))
        )
        # Orthonormalise the columns between passes; after the last, scale them by the square roots of the singular values.
        basis = _compute_scaled_basis(
            product_df, config.size, -0.5 if remaining_passes else -0.25
        )
        vectors_df = product_df.withColumn(
            "vector",
            F.transform(
                basis, lambda basis_vector: _dot(basis_vector, F.col("vector"))
            ),
        )
    normalised_df = _l2_normalise(vectors_df, "vector")
    return normalised_df.withColumn(
        "vector",
        F.transform(
            "vector",
            lambda x: (F.rint(x * _QUANTISATION_STEPS) / _QUANTISATION_STEPS).cast(
                "float"
            ),
        ),
    )


def embed(
    texts_df: DataFrame, vectors_df: DataFrame, size: int = TrainingConfig.size
) -> DataFrame:
    """Compute each ticket's ``embedding``: the L2-normalised sum of its word vectors, or zeros if no word has a vector.

    Tickets with the same words get identical embeddings. Large tickets are partially aggregated before the shuffle.
    """
    tokens_df = texts_df.select(
        "ticket_id",
        F.xxhash64("words").alias("text"),
        F.posexplode("words").alias("place", "word"),
    )
    token_vectors_df = lookup_join(
        tokens_df,
        vectors_df.select("word", "vector"),
        ["word"],
        ["ticket_id", "text", "place"],
        "left",
    )
    pooled_df = (
        token_vectors_df.withColumn("weight", F.lit(1.0))
        .groupBy("ticket_id")
        .agg(_weighted_sum(size).alias("embedding"))
    )
    return _l2_normalise(pooled_df, "embedding").withColumn(
        "embedding", F.col("embedding").cast("array<float>")
    )


def _weighted_sum(size: int) -> Column:
    """Build an aggregate expression for the element-wise sum of ``weight`` times ``vector``."""
    return F.expr(
        f"array({', '.join(f'coalesce(sum(weight * vector[{n}]), 0)' for n in range(size))})"
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalise(df: DataFrame, vector_col: str) -> DataFrame:
    # The explode stops the optimizer from inlining the norm and recomputing it for each element.
    norm = F.explode(F.array(F.sqrt(_dot(F.col(vector_col), F.col(vector_col)))))
    normalised = F.transform(
        vector_col, lambda x: F.coalesce(F.try_divide(x, "norm"), F.lit(0.0))
    )
    return df.withColumn("norm", norm).withColumn(vector_col, normalised).drop("norm")


def _compute_scaled_basis(vectors_df: DataFrame, size: int, power: float) -> Column:
    """Return the Gram matrix's eigenvectors, each scaled by its eigenvalue raised to ``power``; zeros beyond its rank."""
    grouped_by_row = vectors_df.select(
        "vector", F.posexplode("vector").alias("row", "weight")
    ).groupBy("row")
    gram = np.zeros((size, size))
    for row, values in grouped_by_row.agg(_weighted_sum(size)).collect():
        gram[row] = values
    values, eigenvectors = np.linalg.eigh(gram)
    scales = np.power(
        values, power, out=np.zeros(size), where=values > 1e-10 * values[-1]
    )
    return F.from_json(
        F.lit(json.dumps((eigenvectors * scales).T[::-1].tolist())),
        "array<array<double>>",
    )
