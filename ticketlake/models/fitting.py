"""Shared helpers for supervised models: the holdout split and pipeline fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether a ticket is in the 25% holdout set excluded from training, based on its UUID's first digit."""
    return F.col("ticket_id").rlike("^[0-3]")


def fit(
    stages: Sequence[Estimator | Transformer], train_df: DataFrame
) -> PipelineModel:
    """Fit a pipeline whose last stage is a logistic regression."""
    model = Pipeline(stages=list(stages)).fit(train_df)
    # Clear the training summary. For binary models it references the session, which Spark 4.1 cannot serialize
    # to tasks once the session has used an Observation. A saved model has no summary either.
    model.stages[-1]._java_obj.setSummary(
        train_df.sparkSession._jvm.scala.Option.empty()
    )
    return model
