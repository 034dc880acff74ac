"""Serving schema constraints: required columns, max lengths, UUID format, unique keys and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.rows import first_failed_rule, record
from ticketlake.functions.text import is_uuid
from ticketlake.operators.merge import union_all
from ticketlake.operators.skew import salted_join


@dataclass(frozen=True)
class Constraints:
    """Constraints for one dataset, whose rows are uniquely identified by ``row_id``.

    Among rows with a duplicate ``key``, the lowest ``row_id`` is kept, or the highest if ``last_wins`` is set.
    """

    row_id: str
    required: tuple[str, ...]
    widths: Mapping[str, int]
    uuids: tuple[str, ...]
    key: tuple[str, ...] = ()
    last_wins: bool = False


CONSTRAINTS = {
    "tickets": Constraints(
        row_id="ticket_id",
        required=("source_channel", "pqrs_type", "created_at"),
        widths={
            "external_id": 50,
            "source_channel": 20,
            "pqrs_type": 1,
            "priority": 10,
            "current_status": 20,
        },
        uuids=("ticket_id",),
    ),
    "messages": Constraints(
        row_id="message_id",
        required=("ts",),
        widths={"role": 10},
        uuids=("message_id", "ticket_id"),
    ),
    "status_events": Constraints(
        row_id="arrival",
        required=("ts", "status_to"),
        widths={"status_from": 20, "status_to": 20, "actor_role": 10, "reason": 255},
        uuids=("event_id", "ticket_id"),
        key=("event_id",),
    ),
    "predictions": Constraints(
        row_id="arrival",
        required=("model_version", "predicted_type", "predicted_priority", "score"),
        widths={
            "model_type": 30,
            "model_version": 50,
            "predicted_type": 1,
            "predicted_priority": 10,
        },
        uuids=("ticket_id",),
        key=("ticket_id", "run_id", "model_version"),
        last_wins=True,
    ),
    "dim_geo": Constraints(
        row_id="row_no",
        required=(),
        widths={
            "department_name": 50,
            "city_name": 100,
            "dane_department_code": 3,
            "dane_city_code": 5,
        },
        uuids=(),
        key=("region_name", "department_name", "city_name"),
    ),
}


def _known_ticket_ids(tickets_df: DataFrame) -> DataFrame:
    return tickets_df.select("ticket_id", F.lit(True).alias("known"))


def with_rejection_reason(
    rows: DataFrame,
    required_columns: Sequence[str],
    tickets_df: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add a ``refusal`` column with the reason a row cannot be loaded, or null for valid rows.

    If ``tickets_df`` is given, each row must also reference an existing ticket. In that case, passing
    ``row_count`` avoids an extra scan of ``rows``.
    """
    rules = {f"missing_{name}": F.col(name).isNotNull() for name in required_columns}
    if tickets_df is not None:
        salt_columns = [
            name for name in ("arrival", "message_id") if name in rows.columns
        ]
        rows = salted_join(
            rows,
            _known_ticket_ids(tickets_df),
            ["ticket_id"],
            salt_columns,
            "left",
            row_count,
        )
        rules["unknown_ticket"] = F.col("known")
    return rows.withColumn("refusal", first_failed_rule(rules)).drop("known")


def _find_invalid_values(rows: DataFrame, rules: Constraints) -> DataFrame:
    checks = [
        *((name, "missing", F.col(name).isNull()) for name in rules.required),
        *(
            (name, "too_long", F.length(name) > width)
            for name, width in rules.widths.items()
        ),
        *((name, "not_uuid", ~is_uuid(name)) for name in rules.uuids),
    ]
    violations = (
        F.when(failed, record(column_name=F.lit(name), rule=F.lit(rule)))
        for name, rule, failed in checks
    )
    invalid_df = rows.filter(reduce(or_, (failed for _, _, failed in checks)))
    return invalid_df.select(
        F.col(rules.row_id).alias("row_id"),
        F.inline(F.array_compact(F.array(*violations))),
    )


def _find_duplicate_keys(rows: DataFrame, rules: Constraints) -> DataFrame:
    agg_func = F.max if rules.last_wins else F.min
    duplicate_keys_df = (
        rows.groupBy(*rules.key)
        .agg(agg_func(rules.row_id).alias("winner"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates_df = salted_join(
        rows, duplicate_keys_df, rules.key, [rules.row_id], "inner"
    )
    return duplicates_df.filter(F.col(rules.row_id) != F.col("winner")).select(
        F.col(rules.row_id).alias("row_id"),
        F.lit("key").alias("column_name"),
        F.lit("repeated_key").alias("rule"),
    )


def find_violations(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per invalid value or duplicate key, as defined by ``CONSTRAINTS``."""
    violation_dfs = []
    for name, df in datasets.items():
        rules = CONSTRAINTS[name]
        for check in (
            (_find_invalid_values, _find_duplicate_keys)
            if rules.key
            else (_find_invalid_values,)
        ):
            result_df = check(df, rules).withColumn(
                "row_id", F.col("row_id").cast("string")
            )
            violation_dfs.append(result_df.select(F.lit(name).alias("dataset"), "*"))
    return union_all(violation_dfs)


def find_orphans(
    tickets_df: DataFrame, child_datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ticket ids that each child dataset references but that are missing from ``tickets_df``.

    Rows are aggregated per id before the join, so a hot ticket id cannot skew it.
    """
    references_df = union_all(
        df.select(
            F.lit(name).alias("dataset"), "ticket_id", *({"ts"} & set(df.columns))
        )
        for name, df in child_datasets.items()
    )
    if "ts" not in references_df.columns:
        references_df = references_df.withColumn("ts", F.lit(None).cast("timestamp"))
    summary_df = references_df.groupBy("dataset", "ticket_id").agg(
        F.count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    # Use a left join and a filter because Spark would push an anti join below the aggregation.
    joined_df = summary_df.join(_known_ticket_ids(tickets_df), "ticket_id", "left")
    return joined_df.filter(F.col("known").isNull()).select(*summary_df.columns)
