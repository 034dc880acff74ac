"""Helpers for input tables stored as ``<base_dir>/<name>.parquet`` and for small in-memory DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlake import schemas
from ticketlake.sources import files

INPUT_SCHEMAS = {
    "event_log": schemas.RAW_LINES,
    "tickets": schemas.TICKETS,
    "ticket_updates": schemas.TICKET_UPDATES,
    "status_events": schemas.STATUS_EVENTS,
    "messages": schemas.MESSAGES,
    "predictions": schemas.PREDICTIONS,
    "request_texts": schemas.REQUEST_TEXTS,
    "raw_emails": schemas.RAW_EMAILS,
    "municipalities": schemas.MUNICIPALITIES,
    "city_weights": schemas.CITY_WEIGHTS,
    "city_population": schemas.CITY_POPULATION,
    "entity_names": schemas.ENTITY_NAMES,
    "etl_runs": schemas.ETL_RUNS,
}

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 << 20
_BUCKETS_PER_DAY = 4


def table_path(base_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the ``INPUT_SCHEMAS`` tables. Raises if the table does not exist."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(base_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if its files are too small for Spark to split.

    Use for rows that are expensive to process, such as JSON or free text.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        len(paths) < cores
        and sum(files.size(spark, unquote(path)) for path in paths)
        < cores * _MIN_SPLIT_BYTES
    ):
        return df.repartition(cores)
    return df


def cluster_by_day(df: DataFrame, day: Column) -> DataFrame:
    """Cluster each day's rows into a few buckets for writing. AQE splits and coalesces them by size."""
    bucket_cols = {"lot_day": day, "lot": F.spark_partition_id() % _BUCKETS_PER_DAY}
    return (
        df.withColumns(bucket_cols).hint("rebalance", *bucket_cols).drop(*bucket_cols)
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Project ``df`` to exactly the columns of ``schema``, filling missing columns with null."""
    return df.to(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping] = ()
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts, as a local relation whose size is known to the planner."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
