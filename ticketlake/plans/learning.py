"""Jobs that train on unlabelled text: a place name tagger, and word vectors with ticket embeddings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.models import (
    annotator,
    classifiers,
    directory,
    place_tagger,
    word_vectors,
)
from ticketlake.models.fitting import is_held_out
from ticketlake.models.word_vectors import TrainingConfig
from ticketlake.operators.merge import union_all
from ticketlake.operators.skew import lookup_join
from ticketlake.plans.layout import Lake
from ticketlake.plans.training import (
    MODEL_SCORES,
    get_model_path,
    record_evaluation,
    save_classifier,
)
from ticketlake.session import materialize
from ticketlake.sources.datasets import Dataset

WORD_VECTORS = Dataset(
    f"{word_vectors.MODEL_VERSION}/vectors",
    "word string, vector array<float>, run_id string",
)
EMBEDDINGS = Dataset(
    "ticket_embeddings",
    "ticket_id string, embedding array<float>, model_version string, run_id string",
)


def load_place_tagger(models_dir: str, run_id: str) -> PipelineModel:
    """Load the model saved by a run, for use with ``place_tagger.tag``."""
    return PipelineModel.load(
        get_model_path(
            models_dir, place_tagger.MODEL_VERSION, place_tagger.TARGET, run_id
        )
    )


def tag_places(
    emails: DataFrame,
    entity_names: DataFrame,
    models_dir: str,
    run_id: str,
    hold_out: Callable[[Column], Column] = lambda name: F.lit(False),
) -> DataFrame:
    """Train, save and apply a place tagger on distinct emails. Returns ``event_id``, ``name``, ``listed``, ``score``.

    Place names matching ``hold_out`` are excluded from training and are not marked ``listed``. Metrics against the
    full directory are recorded, overall and on the held-out names, for both the tagger and the annotator's pattern.
    """
    texts = materialize(place_tagger.extract_passages(emails))
    names = directory.group_entities_by_phrase(entity_names)
    training_names = names.filter(~(directory.is_place() & hold_out(F.col("phrase"))))
    model = place_tagger.train(texts, training_names)
    model.write().overwrite().save(
        get_model_path(
            models_dir, place_tagger.MODEL_VERSION, place_tagger.TARGET, run_id
        )
    )

    tags = materialize(place_tagger.tag(model, texts))
    ground_truth = materialize(place_tagger.find_directory_places(texts, names))
    tags_by_version = {
        place_tagger.MODEL_VERSION: tags,
        annotator.MODEL_VERSION: place_tagger.tag_by_pattern(texts),
    }
    scores = union_all(
        place_tagger.quality(
            predicted, ground_truth, hold_out(F.col("name"))
        ).withColumn("model_version", F.lit(version))
        for version, predicted in tags_by_version.items()
    )
    version_dir = f"{models_dir}/{place_tagger.MODEL_VERSION}"
    MODEL_SCORES.write(
        scores.withColumn("target", F.lit(place_tagger.TARGET)), version_dir, run_id
    )

    listed_places = training_names.filter(directory.is_place()).selectExpr(
        "phrase AS name", "true AS listed"
    )
    flagged_tags = lookup_join(
        tags, listed_places, ["name"], ["event_id", "name"], "left"
    ).fillna(False, ["listed"])
    return flagged_tags.select("event_id", "name", "listed", "score")


def suggest_places(tags: DataFrame) -> DataFrame:
    """Return tagged names missing from the directory, with email count, average score and an example for review."""
    aggregations = {
        "emails_count": F.count("*"),
        "avg_score": F.avg("score"),
        "example_event_id": F.min_by("event_id", F.struct(-F.col("score"), "event_id")),
    }
    return (
        tags.filter("NOT listed")
        .groupBy("name")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )


def train_ticket_embeddings(
    request_texts: DataFrame,
    messages: DataFrame,
    lake: Lake,
    run_id: str,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train and save word vectors, then store and evaluate an embedding for each ticket.

    The vectors are trained without labels. To evaluate them, a linear ticket type classifier is trained and saved,
    and its metrics on the held-out tickets are recorded. Returns each ticket's embedding and prediction.
    """
    texts = materialize(word_vectors.ticket_texts(request_texts, messages))
    version = word_vectors.MODEL_VERSION
    vectors = WORD_VECTORS.save(
        word_vectors.train_word_vectors(texts, config), lake.models, run_id
    )
    pooled = word_vectors.embed(texts, vectors, config.size).withColumn(
        "model_version", F.lit(version)
    )
    embeddings = EMBEDDINGS.save(pooled, lake.silver, run_id).select(
        "ticket_id", "embedding"
    )

    labelled = embeddings.join(
        request_texts.select("ticket_id", "true_type"), "ticket_id", "left"
    )
    features = classifiers.with_embedding_features(labelled, config.size).withColumn(
        "held_out", is_held_out()
    )
    classifier = save_classifier(
        classifiers.train_embedding_classifier(features, "type", version),
        lake.models,
        run_id,
    )
    predictions = classifier.predict(features)
    record_evaluation(
        predictions.filter("held_out"), f"{lake.models}/{version}", run_id
    )
    return predictions.select(
        "ticket_id", "held_out", "embedding", "predicted_type", "score"
    )
