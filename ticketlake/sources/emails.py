"""Reader for raw emails, stored as Parquet or as the JSON Lines that mail fetchers write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake import schemas

# In JSON input, the address fields are named after their mail headers.
_HEADER_NAMES = {"from_address": "from", "to_addresses": "to", "cc_addresses": "cc"}


def read_emails(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read emails as ``schemas.RAW_EMAILS``. Malformed JSON lines become all-null rows, which validation counts."""
    if file_format == "parquet":
        return spark.read.schema(schemas.RAW_EMAILS).parquet(path)
    json_schema = schemas.RAW_EMAILS
    for column, header in _HEADER_NAMES.items():
        json_schema = json_schema.replace(column, f"`{header}`")
    email_type = StructType.fromDDL(schemas.RAW_EMAILS)["email"].dataType
    return (
        spark.read.schema(json_schema)
        .json(path)
        .withColumn("email", F.col("email").cast(email_type))
    )
