"""Normalize ids so that differently formatted UUIDs resolve to the same event or ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.domain import TICKET_CREATED
from ticketlake.functions.text import normalize_uuid
from ticketlake.operators.merge import first_per_key
from ticketlake.operators.skew import salted_join
from ticketlake.session import materialize

LOADABLE_OUTCOMES = ("linked", "relinked")
UNLOADABLE_OUTCOMES = ("bad_id", "orphan")


def with_canonical_ids(events_df: DataFrame) -> DataFrame:
    """Normalize the ids of stored Bronze events, keep the originals as ``sent_*``, and add an ``outcome`` column.

    The outcome is ``bad_id`` if either id is not a UUID, or ``duplicate`` for all but an event's first line.
    Any other line is ``linked`` if a deduplicated creation event has the same raw ticket id,
    ``relinked`` if one matches only on the canonical id, and ``orphan`` otherwise.
    """
    id_columns = ("event_id", "ticket_id")
    raw_ids = {f"sent_{name}": F.col(name) for name in id_columns}
    normalized_df = events_df.withColumns(
        raw_ids | {name: normalize_uuid(name) for name in id_columns}
    )
    is_creation = (F.col("event_type") == TICKET_CREATED).alias("is_creation")
    valid_df = normalized_df.dropna(subset=list(id_columns)).select(
        "line_no", *id_columns, "sent_ticket_id", is_creation
    )
    deduplicated_df = materialize(
        first_per_key(valid_df, ["event_id"], "line_no").drop("event_id")
    )

    id_variants_df = deduplicated_df.groupBy("ticket_id", "sent_ticket_id").agg(
        F.bool_or("is_creation").alias("is_exact")
    )
    tickets_df = id_variants_df.groupBy("ticket_id").agg(
        F.bool_or("is_exact").alias("is_known")
    )
    link_status = (
        F.when(F.col("is_exact"), "linked")
        .when(F.col("is_known"), "relinked")
        .otherwise("orphan")
    )
    links_df = id_variants_df.join(tickets_df, "ticket_id").select(
        "sent_ticket_id", link_status.alias("link")
    )
    line_links_df = salted_join(
        deduplicated_df, links_df, ["sent_ticket_id"], ["line_no"], "inner"
    ).select("line_no", "link")

    has_invalid_id = F.col("event_id").isNull() | F.col("ticket_id").isNull()
    outcome = F.when(has_invalid_id, "bad_id").otherwise(
        F.coalesce("link", F.lit("duplicate"))
    )
    return (
        normalized_df.join(line_links_df, "line_no", "left")
        .withColumn("outcome", outcome)
        .drop("link")
    )
