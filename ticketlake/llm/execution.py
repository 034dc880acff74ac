"""Helpers that bound memory use, disk use and task size in corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators.skew import is_broadcastable, salted_join
from ticketlake.session import materialize, new_workspace

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The Parquet reader decodes thousands of rows per batch regardless of their size, but at most one row group.
_ROW_GROUP_BYTES = 8 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit."""
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, "4m"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup on completion for each query that is planned and run inside the block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df.select("*"))


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet, which stores long id arrays more compactly and supports column pruning."""
    path = new_workspace(df.sparkSession)
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    id_cols: Sequence[str],
    how: Literal["inner", "left"],
) -> DataFrame:
    """Join a skewed ``df``, where one key may cover a third of the rows, to a narrow, usually small ``lookup_df``.

    The lookup table is counted and broadcast if it is small enough. Otherwise hot keys are salted by ``id_cols``.
    """
    lookup_df = checkpoint_and_free_shuffles(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, id_cols, how)
