"""Stateful deduplication and per-key change tracking, backed by Spark's state store.

Events can be arbitrarily late, so there is no watermark and keys never expire. The state is therefore stored in
RocksDB on the executors' disks, and only each batch's state changes are checkpointed. If an executor is lost, its
state partitions are restored from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.sources.datasets import FORMAT_OPTIONS

_ROCKSDB_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    # Every partition retains its off-heap write buffer between batches. The RocksDB default is 64 MB.
    "rocksdb.writeBufferSizeMB": "8",
}


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for streams started after this call. Existing session settings take precedence."""
    for name, value in _ROCKSDB_CONFIG.items():
        key = f"spark.sql.streaming.stateStore.{name}"
        spark.conf.set(key, spark.conf.get(key, value))


def deduplicate_stream(
    df: DataFrame, key: str, owner: str, order_column: str = "arrival"
) -> DataFrame:
    """Deduplicate a stream across batches, emitting the row with the lowest ``order_column`` so far for each key.

    ``is_new`` is false for a row that supersedes one from an earlier batch. Batches are identified by their
    timestamp, which Spark preserves on replay.

    An ``owner`` already seen in an earlier batch also gets a row containing only its ``days``: every ``day`` ever
    received for it. That column is null in the other rows. Both row types share one aggregation because an
    update-mode stream allows only one. They also share the first grouping column because Spark's fast prefix sort
    applies only to that column.
    """
    value_columns = df.drop(key, order_column).columns
    batch_ts = F.current_timestamp()
    delivery = F.struct(order_column, batch_ts.alias("batch"), *value_columns)
    deliveries_df = df.select(
        F.col(key).alias("id"),
        F.lit(False).alias("of_owner"),
        delivery.alias("delivery"),
    )
    owner_days_df = df.select(
        F.col(owner).alias("id"), F.lit(True).alias("of_owner"), "day"
    ).dropna()
    combined_df = deliveries_df.unionByName(
        owner_days_df, allowMissingColumns=True
    ).withColumn("batch", batch_ts)
    state_df = combined_df.groupBy("id", "of_owner").agg(
        F.min("delivery").alias("first"),
        (F.min("batch") == F.max("batch")).alias("is_new"),
        F.collect_set("day").alias("days"),
    )
    is_owner_row = F.col("of_owner")
    updates_df = state_df.where(
        F.when(is_owner_row, ~F.col("is_new")).otherwise(
            F.col("first.batch") == batch_ts
        )
    )
    output_columns = {
        key: F.when(~is_owner_row, F.col("id")),
        owner: F.when(is_owner_row, F.col("id")).otherwise(F.col(owner)),
        "days": F.when(is_owner_row, F.col("days")),
    }
    return (
        updates_df.select("*", "first.*")
        .withColumns(output_columns)
        .select(key, order_column, *value_columns, "is_new", "days")
    )


def track_record_changes(
    records_df: DataFrame, key: str, order_column: str = "arrival"
) -> DataFrame:
    """Return a change stream with ``before`` and ``after`` structs for each key whose record changes in a batch.

    The current record is the one with the highest ``order_column`` across all batches, with nulls sorting first.
    ``before`` is null for a new key.

    Each task deduplicates its Arrow batches (thousands of rows each) to the latest record per key, so a hot key
    sends few rows to the shuffle. The state stores those versions with their micro-batch timestamp, which is used to
    find the record that was current before this micro-batch.
    """
    value_schema = records_df.drop(key, order_column).schema
    json_options = FORMAT_OPTIONS["json"]

    def keep_latest_per_key(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            is_duplicate = batch["key"].duplicated(keep=False)
            latest_pdf = (
                batch[is_duplicate]
                .sort_values(["position", "record"])
                .drop_duplicates("key", keep="last")
            )
            yield pd.concat([batch[~is_duplicate], latest_pdf])

    serialized_df = records_df.select(
        F.col(key).alias("key"),
        F.coalesce(order_column, F.lit(-(2**63))).alias("position"),
        F.to_json(F.struct(*value_schema.names), json_options).alias("record"),
    )
    batch_ts = F.current_timestamp()
    version = F.struct("position", "record", "batch")
    timestamped_df = serialized_df.mapInPandas(
        keep_latest_per_key, serialized_df.schema
    ).withColumn("batch", batch_ts)
    state_df = timestamped_df.groupBy("key").agg(
        F.collect_list(version).alias("versions")
    )
    versions_by_side = {
        "before": F.filter("versions", lambda v: v["batch"] != batch_ts),
        "after": F.col("versions"),
    }
    latest_df = state_df.select(
        *(
            F.array_max(versions)["record"].alias(side)
            for side, versions in versions_by_side.items()
        )
    )
    changed_df = latest_df.where("before IS DISTINCT FROM after")
    return changed_df.select(
        *(
            F.from_json(side, value_schema, json_options).alias(side)
            for side in changed_df.columns
        )
    )
