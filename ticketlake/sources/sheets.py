"""Reader and writer for CSV files maintained in spreadsheets: the gazetteer and the city weights."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlake.sources.raw import number_rows_in_file_order
from ticketlake.sources.tables import conform_to_schema

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def column_name(header: str) -> str:
    """Normalize a header to snake case, stripping accents, quotes and any byte-order mark."""
    ascii_header = (
        unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
    )
    return "_".join(re.findall("[a-z0-9]+", ascii_header.lower()))


def read_csv(
    spark: SparkSession, path: str, schema: str, separator: str = ","
) -> DataFrame:
    """Read the string columns listed in ``schema``, with ``row_no`` increasing in file order.

    Headers are matched regardless of order, case and spacing. A path ending in ``.parquet`` contains
    rows that are already numbered.
    """
    is_parquet = path.rstrip("/").endswith(".parquet")
    if is_parquet:
        df = spark.read.parquet(path)
    else:
        df = number_rows_in_file_order(
            spark.read.csv(path, sep=separator, multiLine=True, **_CSV_OPTIONS),
            "row_no",
        )
    df = df.toDF(*map(column_name, df.columns))
    missing_cols = [
        name for name in StructType.fromDDL(schema).names if name not in df.columns
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    return conform_to_schema(df, schema)


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write UTF-8 CSV with a header to a new directory. Raises if the path already exists."""
    df.write.csv(path, sep=separator, encoding="UTF-8", **_CSV_OPTIONS)
