"""Reader for raw JSON Lines, numbered in arrival order.

Last-write-wins logic needs an ordering, and DataFrames are unordered. Each line therefore gets a
``line_no`` that increases within a file and across files sorted by name. It is not consecutive.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake import schemas
from ticketlake.sources.tables import create_local_df

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
MAX_TASK_ROWS = 1 << 33

_MAX_BROADCAST_FILES = 500_000
_URI_SCHEME_PATTERN = r"^[\w+.-]+:/+"


def read_lines(
    spark: SparkSession,
    path: str,
    batch_day: date | None = None,
    source: str | None = None,
) -> DataFrame:
    """Read an input batch as ``schemas.RAW_LINES``. Raises if the path does not exist.

    A path ending in ``.parquet`` contains lines that are already numbered and dated. Any other path is read
    as a text file, directory or glob, and tagged with ``source`` and ``batch_day`` (today by default).
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.RAW_LINES).parquet(path)
    return number_rows_in_file_order(
        spark.read.text(path, recursiveFileLookup=True), "line_no"
    ).select(
        "line_no",
        F.lit(batch_day or datetime.now(UTC).date()).alias("batch_day"),
        F.lit(source).cast("string").alias("source"),
        F.col("value").alias("line"),
    )


def number_rows_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a text or CSV scan by file name and position, without a shuffle."""
    paths = sorted(df.inputFiles())
    stride = (1 << 62) // max(len(paths), 1)
    file_offsets = {path: index * stride for index, path in enumerate(paths)}
    return number_rows(with_input_split(df), file_offsets, output_col)


def with_input_split(df: DataFrame) -> DataFrame:
    """Add a ``split`` struct to a file scan, with each row's file path, file size and input split offset."""
    fields = ("file_path", "file_size", "file_block_start")
    return df.withColumn("split", F.struct(*(f"_metadata.{field}" for field in fields)))


def number_rows(
    df: DataFrame, file_offsets: Mapping[str, int], output_col: str
) -> DataFrame:
    """Replace ``split`` with a row number that increases from the file's entry in ``file_offsets``.

    Within a file, the number is the split's byte offset plus the row's position in its partition. Each row
    takes at least one byte, so the number ranges of consecutive splits never overlap.
    """
    entries = (
        (re.sub(_URI_SCHEME_PATTERN, "", path), offset)
        for path, offset in file_offsets.items()
    )
    offsets_df = create_local_df(
        df.sparkSession, "file string, file_start bigint", entries
    )
    if len(file_offsets) <= _MAX_BROADCAST_FILES:
        offsets_df = F.broadcast(offsets_df)
    file_position = (
        F.col("split.file_block_start")
        + F.monotonically_increasing_id() % MAX_TASK_ROWS
        + 1
    )
    missing_offset_error = F.raise_error(
        F.concat(F.lit("no start is given for file "), "file")
    )
    return (
        df.withColumns(
            {
                output_col: file_position,
                "file": F.regexp_replace("split.file_path", _URI_SCHEME_PATTERN, ""),
            }
        )
        .join(offsets_df, "file", "left")
        .withColumn(
            output_col,
            F.coalesce("file_start", missing_offset_error) + F.col(output_col),
        )
        .drop("split", "file", "file_start")
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of the input files' paths, sizes and modification times, without reading their contents."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
