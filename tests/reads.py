"""Helpers that count the rows Spark reads, for testing how many times a job scans its input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


def _get_input_records_by_stage(spark: SparkSession) -> dict[int, int]:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    java_stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {stage.stageId(): stage.inputRecords() for stage in java_stages}


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the rows read by stages run inside the ``with`` block. ``total`` is set when the block exits."""
    prior_stages = _get_input_records_by_stage(spark)
    metrics = SimpleNamespace(total=None)
    yield metrics
    metrics.total = sum(
        count
        for stage_id, count in _get_input_records_by_stage(spark).items()
        if stage_id not in prior_stages
    )
