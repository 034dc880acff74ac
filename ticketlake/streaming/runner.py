"""Read directories as streams and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ticketlake.session import cached
from ticketlake.sources import raw
from ticketlake.sources.store import Store, Transaction
from ticketlake.streaming import state

ApplyBatch = Callable[[Transaction, DataFrame], object]


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files in a directory or glob."""
    return (
        _create_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def read_text_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from the text files in a directory or glob. ``start`` assigns the line numbers."""
    lines_df = _create_stream_reader(spark, max_files).text(
        path, recursiveFileLookup=True
    )
    return raw.with_input_split(lines_df).withColumnRenamed("value", "line")


def batch_run_id(changes: Transaction) -> Column:
    """Return the run ID for a batch's rows. Each commit counts as a separate run."""
    return F.lit(f"stream-{changes.version + 1}")


def _number_batch_lines(changes: Transaction, lines_df: DataFrame) -> DataFrame:
    """Number a batch's text lines by file path and position, continuing after all earlier batches."""
    file_offsets = {}
    next_offset = changes.notes.get("next_line_no", 0)
    for path, size in sorted(
        lines_df.select("split.file_path", "split.file_size").distinct().collect()
    ):
        file_offsets[path] = next_offset
        next_offset += size + raw.MAX_TASK_ROWS
    changes.notes["next_line_no"] = next_offset
    return raw.number_rows(lines_df, file_offsets, "line_no")


def apply_once(
    store: Store,
    apply: ApplyBatch,
    stream_name: str,
    batch: DataFrame,
    batch_id: int,
    *,
    reads_once: bool = False,
) -> None:
    """Apply a batch idempotently: commit its changes together with its ID, or skip it if already committed.

    Spark replays the last batch if the query stopped between that commit and its own checkpoint. A replayed
    batch must still be fully consumed, otherwise the stream's state is not saved.
    """
    last_batch_key = f"last batch of {stream_name}"
    if store.snapshot().notes.get(last_batch_key, -1) >= batch_id:
        batch.write.save(format="noop", mode="append")
        return
    with store.transaction() as changes:
        df = _number_batch_lines(changes, batch) if "split" in batch.columns else batch
        with nullcontext() if reads_once else cached(df):
            apply(changes, df)
        changes.notes[last_batch_key] = batch_id


def start(
    stream: DataFrame,
    store: Store,
    apply: ApplyBatch,
    checkpoint_dir: str,
    interval: str | None = None,
    *,
    reads_once: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``apply`` on each micro-batch, at a trigger ``interval`` such as ``"1 minute"``.

    Without an interval, the query processes the available files and then stops. Each batch is cached
    unless ``reads_once`` indicates that ``apply`` reads it only once.
    """
    state.enable_rocksdb_state_store(stream.sparkSession)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            partial(apply_once, store, apply, checkpoint_dir, reads_once=reads_once)
        )
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
