"""Records a table's storage order in a column, so that the order can be restored after shuffles."""

from __future__ import annotations

from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.execution import materialize_as_parquet, skew_aware_join
from ticketlake.sources.tables import create_local_df


def with_row_position(df: DataFrame) -> DataFrame:
    """Add or replace ``position``, a zero-based row number across the Parquet files in write order.

    Input that is not read directly from Parquet is materialised first. Nulls and duplicate rows are numbered like any
    others. Only one count per file is collected to the driver, and the result does not depend on how files are split.
    """
    if not _is_parquet(df):
        df = materialize_as_parquet(df)
    metadata = df.metadataColumn("_metadata")
    indexed = df.select(
        F.struct("*"), metadata["file_path"], metadata["row_index"]
    ).toDF("row", "file", "index")
    # Part numbers have five or more digits, so sort by name length first to get numeric order.
    row_counts = dict(
        sorted(
            indexed.groupBy("file").count().collect(),
            key=lambda row: (len(row.file), row.file),
        )
    )
    file_offsets = list(
        zip(row_counts, accumulate(row_counts.values(), initial=0), strict=False)
    )
    offsets_df = create_local_df(
        df.sparkSession, "file string, start long", file_offsets
    )
    position = F.col("start") + F.col("index")
    joined = skew_aware_join(indexed, offsets_df, ["file"], ["index"], "inner")
    return joined.select(
        F.col("row").withField("position", position).alias("row")
    ).select("row.*")


def _is_parquet(df: DataFrame) -> bool:
    try:
        return (
            "row_index"
            in df.select(df.metadataColumn("_metadata")).schema[0].dataType.names
        )
    except AnalysisException:
        return False
