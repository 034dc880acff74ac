"""Quality and drift metrics for classifier predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.domain import UNKNOWN
from ticketlake.functions.numbers import zero_if_null
from ticketlake.functions.rows import record
from ticketlake.functions.times import to_utc_date, week_start
from ticketlake.operators.merge import last_per_key

TARGETS = ("type", "priority")


def get_latest_per_version(predictions_df: DataFrame) -> DataFrame:
    """Return the latest predicted labels per ticket and model version, across runs."""
    labels_df = predictions_df.select(
        "ticket_id", "model_version", "arrival", "predicted_type", "predicted_priority"
    )
    return last_per_key(
        labels_df.filter(F.col("model_version").isNotNull()),
        ["ticket_id", "model_version"],
    )


def _with_creation_day(predictions_df: DataFrame, tickets_df: DataFrame) -> DataFrame:
    creation_days_df = tickets_df.dropna(subset=["created_at"]).select(
        "ticket_id", to_utc_date("created_at").alias("day")
    )
    return predictions_df.join(creation_days_df, "ticket_id").fillna(
        UNKNOWN, ["predicted_type", "predicted_priority"]
    )


def daily_metrics(predictions_df: DataFrame, tickets_df: DataFrame) -> DataFrame:
    """Compute the prediction count and mean valid score by ticket creation day, predicted labels and run."""
    key_columns = ["ticket_id", "run_id", "model_version"]
    latest_df = last_per_key(
        predictions_df.select(
            *key_columns, "arrival", "predicted_type", "predicted_priority", "score"
        ),
        key_columns,
    )
    valid_score = F.when(F.col("score").between(0, 1), F.col("score"))
    return (
        _with_creation_day(latest_df, tickets_df)
        .groupBy("day", "predicted_type", "predicted_priority", "run_id")
        .agg(
            F.count("*").alias("predictions_count"),
            F.avg(valid_score).alias("avg_score"),
        )
    )


def confusion_matrix(labelled_df: DataFrame) -> DataFrame:
    """Count the pairs of true and predicted labels per ``model_version`` and target.

    ``labelled_df`` must have ``true_<target>`` and ``predicted_<target>`` columns for one or both ``TARGETS``.
    """
    label_pairs = (
        record(
            target=F.lit(target),
            true_label=F.col(f"true_{target}"),
            predicted_label=F.col(f"predicted_{target}"),
        )
        for target in TARGETS
        if f"predicted_{target}" in labelled_df.columns
    )
    return (
        labelled_df.select("model_version", F.inline(F.array(*label_pairs)))
        .dropna()
        .groupBy("model_version", "target", "true_label", "predicted_label")
        .agg(F.count("*").alias("pairs"))
    )


def label_metrics(confusion_df: DataFrame) -> DataFrame:
    """Compute per-label precision, recall and F1, and per-model accuracy, from a confusion matrix."""

    def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
        return zero_if_null(F.try_divide(numerator, denominator))

    unpivoted_df = confusion_df.withColumn(
        "correct", F.col("true_label") == F.col("predicted_label")
    ).unpivot(
        ["model_version", "target", "correct", "pairs"],
        ["true_label", "predicted_label"],
        "side",
        "label",
    )
    is_true_label = F.col("side") == "true_label"
    count_conditions = {
        "true_count": is_true_label,
        "predicted_count": ~is_true_label,
        "correct_count": is_true_label & F.col("correct"),
    }
    counts_df = unpivoted_df.groupBy("model_version", "target", "label").agg(
        *(
            F.sum(F.when(condition, F.col("pairs")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    model_window = Window.partitionBy("model_version", "target")
    return counts_df.withColumns(
        {
            "precision": safe_divide("correct_count", "predicted_count"),
            "recall": safe_divide("correct_count", "true_count"),
            "f1": safe_divide(
                F.col("correct_count") * 2,
                F.col("predicted_count") + F.col("true_count"),
            ),
            "accuracy": safe_divide(
                F.sum("correct_count").over(model_window),
                F.sum("true_count").over(model_window),
            ),
        }
    )


def model_scores(confusion_df: DataFrame) -> DataFrame:
    """Return accuracy and macro-averaged precision, recall and F1, with one ``metric`` and ``value`` per row."""
    metric_names = ("accuracy", "precision", "recall", "f1")
    return (
        label_metrics(confusion_df)
        .groupBy("model_version", "target")
        .agg(
            F.sum("true_count").cast("double").alias("examples"),
            *(F.avg(name).alias(name) for name in metric_names),
        )
        .unpivot(["model_version", "target"], None, "metric", "value")
    )


def drift(
    predictions_df: DataFrame, tickets_df: DataFrame, baseline_weeks: int = 4
) -> DataFrame:
    """Compute the total variation distance of each week's predicted types from a version's first ``baseline_weeks``."""
    counts_df = (
        _with_creation_day(get_latest_per_version(predictions_df), tickets_df)
        .groupBy(
            "model_version", week_start("day").alias("week_start"), "predicted_type"
        )
        .count()
    )
    version_window = Window.partitionBy("model_version")
    is_baseline_week = (
        F.dense_rank().over(version_window.orderBy("week_start")) <= baseline_weeks
    )
    counts_df = counts_df.withColumn(
        "baseline", F.when(is_baseline_week, F.col("count")).otherwise(0)
    )
    weekly_share = F.col("count") / F.sum("count").over(
        Window.partitionBy("model_version", "week_start")
    )
    type_window = Window.partitionBy("model_version", "predicted_type")
    baseline_share = F.sum("baseline").over(type_window) / F.sum("baseline").over(
        version_window
    )
    # Shares sum to 1, so the distance is the sum of the positive differences and types absent from a week need no row.
    return (
        counts_df.withColumn(
            "gain", F.greatest(weekly_share - baseline_share, F.lit(0.0))
        )
        .groupBy("model_version", "week_start")
        .agg(
            F.sum("count").alias("predictions_count"),
            F.least(F.sum("gain"), F.lit(1.0)).alias("drift"),
        )
    )
