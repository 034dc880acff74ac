"""Logistic regression classifiers that predict a request's type or priority from TF-IDF features or embeddings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.rows import holds
from ticketlake.functions.text import words
from ticketlake.models.fitting import fit, is_held_out
from ticketlake.session import cached

TFIDF_VERSION = "tfidf_lr_v1"
EMBEDDING_VERSION = "embeddings_v1"

NUM_HASH_FEATURES = 1 << 15
EMBEDDING_SIZE = 16


def with_words(df: DataFrame, *text_columns: str) -> DataFrame:
    """Tokenize the text columns into ``words``, the input of a TF-IDF classifier."""
    return df.withColumn("words", words(*text_columns))


def with_embedding_features(
    df: DataFrame, embedding_size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Add the ``features`` vector for an embedding classifier, and a ``usable`` flag for valid embeddings."""
    all_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    embedding_or_zeros = F.when(F.col("usable"), F.col("embedding")).otherwise(
        F.array_repeat(F.lit(0.0), embedding_size)
    )
    flagged_df = df.withColumn(
        "usable", holds((F.array_size("embedding") == embedding_size) & all_finite)
    )
    return flagged_df.withColumn("features", array_to_vector(embedding_or_zeros))


@dataclass(frozen=True)
class Classifier:
    """A fitted model of ``true_<target>``. Its last two pipeline stages are the label indexer and the classifier."""

    version: str
    target: str
    model: PipelineModel

    def predict(self, df: DataFrame, score_column: str = "score") -> DataFrame:
        """Add ``predicted_<target>``, its probability and the ``model_version``."""
        labels = F.lit(list(self.model.stages[-2].labels))
        output_columns = {
            f"predicted_{self.target}": labels[F.col("prediction").cast("int")],
            score_column: F.array_max(vector_to_array(F.col("probability"))),
            "model_version": F.lit(self.version),
        }
        return (
            self.model.transform(df)
            .withColumns(output_columns)
            .select(*dict.fromkeys([*df.columns, *output_columns]))
        )


def _fit(
    df: DataFrame,
    input_column: str,
    target: str,
    feature_stages: Sequence[Estimator | Transformer],
    penalty: float,
) -> PipelineModel:
    train_df = (
        df.filter(~is_held_out())
        .select(input_column, F.col(f"true_{target}").alias("truth"))
        .dropna()
    )
    indexer = StringIndexer(
        inputCol="truth", outputCol="label", stringOrderType="alphabetAsc"
    )
    regression = LogisticRegression(
        family="multinomial", regParam=penalty, maxIter=50, tol=1e-4
    )
    with cached(train_df):
        if not train_df.count():
            raise ValueError(
                f"no row outside the held-out tickets has a true_{target} to learn from"
            )
        return fit([*feature_stages, indexer, regression], train_df)


def train_tfidf_classifier(
    df: DataFrame, target: str, num_features: int = NUM_HASH_FEATURES
) -> Classifier:
    """Train on the TF-IDF of labelled rows outside the holdout set. Feature hashing avoids building a vocabulary."""
    feature_stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    return Classifier(
        TFIDF_VERSION, target, _fit(df, "words", target, feature_stages, penalty=0.05)
    )


def train_embedding_classifier(
    df: DataFrame, target: str, version: str = EMBEDDING_VERSION
) -> Classifier:
    """Train on the usable embeddings of labelled rows outside the holdout set."""
    return Classifier(
        version, target, _fit(df.filter("usable"), "features", target, [], penalty=0.01)
    )
