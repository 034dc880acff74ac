"""Predict the probability that a ticket breaches its SLA, using features known at creation time."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import label
from ticketlake.functions.times import to_utc_date
from ticketlake.models.fitting import fit, is_held_out
from ticketlake.operators.kpis import breached, with_labels
from ticketlake.session import materialize

MODEL_VERSION = "breach_lr_v1"
TARGET = "breach"

# The creation date is deliberately excluded because outcomes are right-censored: recent tickets that will breach
# have not closed yet, so the model would learn that the newest tickets, which need prioritizing, are low risk.
FEATURES = ("channel", "pqrs_type", "priority", "department_name", "weekday")
NUM_HASH_FEATURES = 1 << 14

# The L2 penalty is this value divided by the number of examples, which shrinks rare categories towards the base rate.
_PRIOR_STRENGTH = 2.0


def _build_examples(tickets_df: DataFrame) -> DataFrame:
    enriched_df = with_labels(tickets_df).withColumn(
        "weekday", F.weekday(to_utc_date("created_at")).cast("string")
    )
    feature_columns = (F.lower(label(name)).alias(name) for name in FEATURES)
    return enriched_df.select(
        "ticket_id",
        is_held_out().alias("held_out"),
        breached().alias("breached"),
        *feature_columns,
    )


def train(tickets_df: DataFrame) -> PipelineModel:
    """Train on tickets with a known outcome, excluding the holdout set."""
    train_df = _build_examples(tickets_df).filter(
        ~F.col("held_out") & F.col("breached").isNotNull()
    )
    # Aggregate identical examples into one weighted row so the cost per iteration does not grow with the table.
    weighted_df = materialize(
        train_df.groupBy(
            *FEATURES, F.col("breached").cast("double").alias("label")
        ).count()
    )
    num_examples = weighted_df.agg(F.sum("count")).first()[0]
    if not num_examples:
        raise ValueError(
            "no ticket outside the held-out ones has both a due and a closing time"
        )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_PRIOR_STRENGTH / num_examples,
        standardization=False,
        tol=1e-5,
    )
    return fit([hasher, regression], weighted_df)


def score(model: PipelineModel, tickets_df: DataFrame) -> DataFrame:
    """Return each ticket's predicted ``risk``, its ``held_out`` flag and its ``breached`` outcome, if known."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(_build_examples(tickets_df)).select(
        "ticket_id", "held_out", "breached", risk.alias("risk")
    )


def evaluate_held_out(scored_df: DataFrame) -> DataFrame:
    """Compute ranking and calibration metrics on the holdout set, one ``metric`` per row."""
    holdout_df = scored_df.filter(F.col("held_out") & F.col("breached").isNotNull())
    weighted_df = materialize(
        holdout_df.groupBy(
            "risk", F.col("breached").cast("double").alias("outcome")
        ).count()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="outcome", weightCol="count", numBins=0
    )
    auc = (
        evaluator.evaluate(weighted_df)
        if weighted_df.select("outcome").distinct().count() == 2
        else None
    )
    risk, outcome = F.col("risk"), F.col("outcome")
    metric_exprs = {
        "breach_rate": outcome,
        "mean_risk": risk,
        "brier": (risk - outcome) ** 2,
    }
    return weighted_df.agg(
        F.lit(MODEL_VERSION).alias("model_version"),
        F.lit(TARGET).alias("target"),
        F.sum("count").cast("double").alias("examples"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        *(
            (F.sum(expr * F.col("count")) / F.sum("count")).alias(name)
            for name, expr in metric_exprs.items()
        ),
    ).unpivot(["model_version", "target"], None, "metric", "value")
