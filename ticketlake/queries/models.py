"""Queries for request classification and model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.models import classifiers, evaluation, keywords, themes
from ticketlake.plans import learning, training
from ticketlake.plans.layout import PREDICTIONS, Lake
from ticketlake.queries import sql
from ticketlake.queries.defaults import RUN_ID
from ticketlake.session import new_workspace
from ticketlake.sources.store import Store
from ticketlake.sources.tables import read_table, repartition_if_small

_LATEST_PER_VERSION = """(
    SELECT * FROM predictions WHERE model_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, model_version ORDER BY arrival DESC) = 1)"""


def _read_request_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "request_texts"))


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def keyword_classification_sql(relation: str) -> str:
    """Build a subquery that adds keyword-based predictions to a relation with ``subject`` and ``body`` columns."""
    keywords_by_label = {
        "p": "solicito solicitud requiero informacion certificacion",
        "q": "queja maltrato funcionario irrespeto",
        "r": "reclamo incumplimiento cobro factura error",
        "s": "sugiero propuesta mejorar idea",
        "alta": "urgente riesgo fraude tutela",
        "media": "pronto reitero molestia",
        "baja": "informativo sugerencia",
    }
    match_count_exprs = (
        f"len([t FOR t IN tokens IF t IN {words.split()}]) AS {label}"
        for label, words in keywords_by_label.items()
    )
    return f"""(
        SELECT *, CASE greatest(p, q, r, s) WHEN p THEN 'P' WHEN q THEN 'Q' WHEN r THEN 'R'
                       ELSE 'S' END AS predicted_type,
               CASE greatest(alta, media, baja) WHEN 0 THEN 'media' WHEN alta THEN 'alta' WHEN media THEN 'media'
                    ELSE 'baja' END AS predicted_priority,
               coalesce(greatest(p, q, r, s) / nullif(p + q + r + s, 0), 0) AS score,
               CASE predicted_priority WHEN 'alta' THEN 0.5 + 0.5 * (alta / (alta + 1))
                    WHEN 'baja' THEN 0.5 - 0.5 * (baja / (baja + 1)) ELSE 0.5 END AS priority_score,
               list_sort(list_intersect(tokens, {" ".join(keywords_by_label.values()).split()})) AS matched_keywords,
               'rules_pqrs_v1' AS model_version
        FROM (SELECT *, {", ".join(match_count_exprs)}
              FROM (SELECT *, regexp_extract_all(strip_accents(lower(concat_ws(' ', subject, body))), '[a-z0-9]+')
                        AS tokens
                    FROM {relation})))"""


def classify_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's type and priority by counting keyword matches in its text."""
    return keywords.classify(
        _read_request_texts(spark, data_dir), ["subject", "body"]
    ).select(
        "ticket_id",
        "predicted_type",
        "predicted_priority",
        "score",
        "matched_keywords",
        "model_version",
    )


CLASSIFY_RULES_SQL = f"""
    SELECT ticket_id, predicted_type, predicted_priority, score, matched_keywords, model_version
    FROM {keyword_classification_sql("request_texts")}"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction counts and mean scores by type, priority and run."""
    return evaluation.daily_metrics(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "tickets")
    )


CLASSIFICATION_METRICS_SQL = f"""
    SELECT day, coalesce(predicted_type, 'unknown') AS predicted_type,
           coalesce(predicted_priority, 'unknown') AS predicted_priority, run_id, count(*) AS predictions_count,
           avg(score) FILTER (score BETWEEN 0 AND 1) AS avg_score
    FROM (SELECT * FROM predictions
          QUALIFY row_number() OVER (PARTITION BY ticket_id, run_id, model_version ORDER BY arrival DESC) = 1)
    JOIN {sql.CREATED_TICKETS} USING (ticket_id) GROUP BY 1, 2, 3, 4"""


def classify_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save TF-IDF classifiers for type and priority, then classify every request."""
    return training.classify_texts(
        _read_request_texts(spark, data_dir), new_workspace(spark), RUN_ID
    )


def classify_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, save and apply a linear classifier that predicts request type from embeddings."""
    return training.classify_embeddings(
        read_table(spark, data_dir, "request_texts"), new_workspace(spark), RUN_ID
    )


def learn_ticket_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on citizen text, embed each ticket that has text, and predict its type from the embedding."""
    messages_df = read_table(spark, data_dir, "messages")
    lake_paths = Lake.under(new_workspace(spark))
    return learning.train_ticket_embeddings(
        read_table(spark, data_dir, "request_texts"), messages_df, lake_paths, RUN_ID
    )


def reclassify_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a saved text model to each ticket's first message and append the results to the prediction history."""
    models_dir = new_workspace(spark)
    prediction_store = Store(spark, new_workspace(spark))
    training.train_text_classifier(
        _read_request_texts(spark, data_dir), "type", models_dir, RUN_ID
    )
    with prediction_store.transaction() as txn:
        txn.append(PREDICTIONS, _read_predictions(spark, data_dir))
    classifier = training.load_classifier(
        models_dir, classifiers.TFIDF_VERSION, "type", RUN_ID
    )
    return training.reclassify(
        classifier, read_table(spark, data_dir, "messages"), prediction_store, RUN_ID
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair of ground-truth and predicted labels per model version."""
    ground_truth_df = read_table(spark, data_dir, "request_texts")
    confusion_df = training.compare_models(
        _read_predictions(spark, data_dir),
        ground_truth_df,
        new_workspace(spark),
        RUN_ID,
    )
    return confusion_df.drop("run_id")


_LABEL_PAIRS_SQL = f"""(
    SELECT * FROM (
        SELECT model_version, unnest(['type', 'priority']) AS target, unnest([true_type, true_priority]) AS true_label,
               unnest([predicted_type, predicted_priority]) AS predicted_label
        FROM {_LATEST_PER_VERSION} JOIN request_texts USING (ticket_id))
    WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL)"""

CONFUSION_MATRIX_SQL = (
    f"SELECT *, count(*) AS pairs FROM {_LABEL_PAIRS_SQL} GROUP BY ALL"
)


def evaluate_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for each model version against the ground-truth labels."""
    return evaluation.label_metrics(confusion_matrix(spark, data_dir))


EVALUATE_CLASSIFIERS_SQL = f"""
    WITH pairs AS MATERIALIZED {_LABEL_PAIRS_SQL}
    SELECT model_version, target, label, count(*) FILTER (true_label = label) AS true_count,
           count(*) FILTER (predicted_label = label) AS predicted_count,
           count(*) FILTER (true_label = label AND predicted_label = label) AS correct_count,
           coalesce(correct_count / nullif(predicted_count, 0), 0) AS precision,
           coalesce(correct_count / nullif(true_count, 0), 0) AS recall,
           2 * correct_count / (predicted_count + true_count) AS f1,
           avg((true_label = predicted_label)::INT) AS accuracy
    FROM (SELECT DISTINCT model_version, target, unnest([true_label, predicted_label]) AS label FROM pairs)
    JOIN pairs USING (model_version, target) GROUP BY 1, 2, 3"""


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in each model version's predicted type distribution, using its first weeks as a baseline."""
    return evaluation.drift(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "tickets")
    )


PREDICTION_DRIFT_SQL = f"""
    WITH guesses AS MATERIALIZED (
        SELECT model_version, date_trunc('week', day)::DATE AS week_start, coalesce(predicted_type, 'unknown') AS guess,
               dense_rank() OVER (PARTITION BY model_version ORDER BY week_start) <= 4 AS in_baseline
        FROM {_LATEST_PER_VERSION} JOIN {sql.CREATED_TICKETS} USING (ticket_id)),
    baseline AS (
        SELECT model_version, guess AS label,
               sum(in_baseline::INT) / sum(sum(in_baseline::INT)) OVER (PARTITION BY model_version) AS share
        FROM guesses GROUP BY 1, 2)
    SELECT model_version, week_start, predictions_count, sum(distance) / 2 AS drift
    FROM (SELECT model_version, week_start, count(*) AS predictions_count,
                 abs(avg((guess = label)::INT) - share) AS distance
          FROM guesses JOIN baseline USING (model_version) GROUP BY model_version, week_start, label, share)
    GROUP BY ALL"""


def breach_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an SLA breach risk model and score every ticket."""
    return training.score_breach_risk(
        read_table(spark, data_dir, "tickets"), new_workspace(spark), RUN_ID
    )


def topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsupervised topic modeling on citizen messages and assign one topic to each ticket."""
    topics_df = themes.discover_themes(read_table(spark, data_dir, "messages"))
    return topics_df.withColumn("top_words", F.array_join("top_words", " "))
