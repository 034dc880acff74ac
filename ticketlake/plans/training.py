"""Model jobs: train, save versioned models, record held-out metrics, and predict."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.models import breach_risk, classifiers, evaluation, keywords
from ticketlake.models.classifiers import Classifier
from ticketlake.models.fitting import is_held_out
from ticketlake.operators import merge
from ticketlake.plans.layout import PREDICTIONS
from ticketlake.session import run_concurrently, materialize
from ticketlake.sources.datasets import Dataset, get_run_dir
from ticketlake.sources.store import Store

CONFUSION_MATRICES = Dataset(
    "confusion_matrices",
    "model_version string, target string, true_label string, predicted_label string, pairs bigint, run_id string",
)
MODEL_SCORES = Dataset(
    "model_scores",
    "model_version string, target string, metric string, value double, run_id string",
)


def get_model_path(models_dir: str, version: str, target: str, run_id: str) -> str:
    """Return the path of a run's model for the given version and target."""
    return get_run_dir(f"{models_dir}/{version}/{target}", run_id)


def save_classifier(classifier: Classifier, models_dir: str, run_id: str) -> Classifier:
    """Save and return the classifier, overwriting any earlier one from the same run."""
    classifier.model.write().overwrite().save(
        get_model_path(models_dir, classifier.version, classifier.target, run_id)
    )
    return classifier


def load_classifier(
    models_dir: str, version: str, target: str, run_id: str
) -> Classifier:
    """Load the classifier saved by a run."""
    return Classifier(
        version,
        target,
        PipelineModel.load(get_model_path(models_dir, version, target, run_id)),
    )


def record_evaluation(
    labelled_predictions: DataFrame, models_dir: str, run_id: str
) -> DataFrame:
    """Store confusion matrices and scores for predictions with true labels. Returns the matrices."""
    confusion = CONFUSION_MATRICES.save(
        evaluation.confusion_matrix(labelled_predictions), models_dir, run_id
    )
    MODEL_SCORES.write(evaluation.model_scores(confusion), models_dir, run_id)
    return confusion


def read_scores(
    spark: SparkSession, models_dir: str, version: str, run_id: str
) -> DataFrame:
    """Read the held-out scores recorded when a run trained a model version."""
    return MODEL_SCORES.read(spark, f"{models_dir}/{version}", run_id)


def train_text_classifier(
    request_texts: DataFrame, target: str, models_dir: str, run_id: str
) -> Classifier:
    """Train and save the TF-IDF classifier for ``type`` or ``priority``."""
    examples = classifiers.with_words(request_texts, "subject", "body")
    return save_classifier(
        classifiers.train_tfidf_classifier(examples, target), models_dir, run_id
    )


def classify_texts(request_texts: DataFrame, models_dir: str, run_id: str) -> DataFrame:
    """Train both TF-IDF classifiers and classify every request.

    Held-out metrics are recorded for the classifiers and for the keyword baseline on the same rows.
    """
    models_by_target = run_concurrently(
        request_texts.sparkSession,
        lambda target: train_text_classifier(request_texts, target, models_dir, run_id),
        evaluation.TARGETS,
    )
    tokenized = classifiers.with_words(request_texts, "subject", "body").withColumn(
        "held_out", is_held_out()
    )
    predictions = models_by_target["priority"].predict(
        models_by_target["type"].predict(tokenized), "priority_score"
    )
    baseline = keywords.classify(tokenized, ["subject", "body"])
    held_out_predictions = merge.union_all([predictions, baseline]).filter("held_out")
    record_evaluation(
        held_out_predictions, f"{models_dir}/{classifiers.TFIDF_VERSION}", run_id
    )
    return predictions.select(
        "ticket_id",
        "held_out",
        "predicted_type",
        "predicted_priority",
        "score",
        "model_version",
    )


def classify_embeddings(
    request_texts: DataFrame, models_dir: str, run_id: str
) -> DataFrame:
    """Train a ticket type classifier on precomputed embeddings. Rows without a usable one get null predictions."""
    features = classifiers.with_embedding_features(request_texts).withColumn(
        "held_out", is_held_out()
    )
    classifier = save_classifier(
        classifiers.train_embedding_classifier(features, "type"), models_dir, run_id
    )
    masked_cols = {
        name: F.when(F.col("usable"), F.col(name))
        for name in ("predicted_type", "score")
    }
    predictions = classifier.predict(features).withColumns(masked_cols)
    record_evaluation(
        predictions.filter("held_out"), f"{models_dir}/{classifier.version}", run_id
    )
    return predictions.select(
        "ticket_id", "held_out", "usable", "predicted_type", "score", "model_version"
    )


def get_first_citizen_messages(messages: DataFrame) -> DataFrame:
    """Return each ticket's earliest non-empty citizen message. Null timestamps sort last."""
    citizen_messages = messages.filter(
        (F.col("role") == "CITIZEN") & (F.col("text") != "")
    )
    earliest = F.min(
        F.struct(F.col("ts").isNull().alias("undated"), "ts", "message_id", "text")
    )
    first_messages = citizen_messages.groupBy("ticket_id").agg(earliest.alias("first"))
    return first_messages.select("ticket_id", "first.message_id", "first.text")


def reclassify(
    classifier: Classifier, messages: DataFrame, store: Store, run_id: str
) -> DataFrame:
    """Classify each ticket's first citizen message and append the results to the stored predictions.

    Existing rows are never modified and only new keys are inserted, so reruns are idempotent.
    """
    predictions = classifier.predict(
        classifiers.with_words(get_first_citizen_messages(messages), "text")
    )
    results = materialize(
        predictions.drop("text", "words").withColumn("run_id", F.lit(run_id))
    )
    with store.transaction() as txn:
        existing_predictions = txn.read(PREDICTIONS).filter(F.col("run_id") == run_id)
        new_predictions = merge.filter_new_keys(
            existing_predictions, results, PREDICTIONS.key
        )
        txn.append(
            PREDICTIONS, new_predictions.withColumn("model_type", F.lit("tfidf_lr"))
        )
    return results


def compare_models(
    predictions: DataFrame, request_texts: DataFrame, reports_dir: str, run_id: str
) -> DataFrame:
    """Record each model version's metrics against the reviewed labels. Returns the confusion matrices."""
    labels = request_texts.select("ticket_id", "true_type", "true_priority")
    return record_evaluation(
        evaluation.get_latest_per_version(predictions).join(labels, "ticket_id"),
        reports_dir,
        run_id,
    )


def score_breach_risk(tickets: DataFrame, models_dir: str, run_id: str) -> DataFrame:
    """Train the breach risk model, record its held-out metrics and score every ticket."""
    model = breach_risk.train(tickets)
    model.write().overwrite().save(
        get_model_path(
            models_dir, breach_risk.MODEL_VERSION, breach_risk.TARGET, run_id
        )
    )
    scored = breach_risk.score(model, tickets)
    MODEL_SCORES.write(
        breach_risk.evaluate_held_out(scored),
        f"{models_dir}/{breach_risk.MODEL_VERSION}",
        run_id,
    )
    return scored
