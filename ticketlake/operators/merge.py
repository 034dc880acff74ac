"""Key-based deduplication and upserts.

Deduplication uses aggregates instead of ranking windows. With partial aggregation, each task
shuffles at most one row per key, regardless of how many duplicates the key has.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def collapse_upserts(
    df: DataFrame,
    keys: Sequence[str],
    immutable_columns: Sequence[str] = (),
    order_by: str = "arrival",
) -> DataFrame:
    """Return one row per key, as if the rows were upserted in ``order_by`` order.

    ``immutable_columns`` come from the key's first row and all other columns from its last.
    Rows with a null ``order_by`` value sort first.
    """
    value_columns = [name for name in df.columns if name not in keys]
    sort_key = F.coalesce(order_by, F.lit(-(2**63)))
    agg_specs = {
        "first": (
            F.min_by,
            [name for name in value_columns if name in immutable_columns],
        ),
        "last": (
            F.max_by,
            [name for name in value_columns if name not in immutable_columns],
        ),
    }
    agg_exprs = {
        alias: agg_func(F.struct(*names), sort_key)
        for alias, (agg_func, names) in agg_specs.items()
        if names
    }
    aggregated_df = df.groupBy(*keys).agg(
        *(expr.alias(alias) for alias, expr in agg_exprs.items())
    )
    return aggregated_df.select(*keys, *(f"{alias}.*" for alias in agg_exprs)).select(
        *df.columns
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "arrival"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` value."""
    return collapse_upserts(df, keys, df.columns, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "arrival"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` value."""
    return collapse_upserts(df, keys, (), order_by)


def filter_new_keys(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    few: bool = False,
) -> DataFrame:
    """Return the source rows whose key is not in the target. Only the target's key columns are read.

    Set ``few`` when the source keys are small enough to broadcast, to avoid shuffling the target keys.
    """
    keys, existing_keys_df = list(keys), target_df.select(*keys)
    if few:
        existing_keys_df = F.broadcast(
            existing_keys_df.join(
                F.broadcast(source_df.select(*keys)), keys, "left_semi"
            )
        )
    return source_df.join(existing_keys_df, keys, "left_anti")


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    immutable_columns: Sequence[str] = (),
    *,
    few: bool = False,
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``. Keys must be unique in each input.

    A source row overwrites everything except ``immutable_columns``, even where its values are null.
    Set ``few`` when the source is small enough to broadcast, to avoid shuffling the target.
    """
    value_columns = [name for name in target_df.columns if name not in keys]
    old_df = target_df.select(*keys, F.struct(*value_columns).alias("old"))
    new_df = source_df.select(*keys, F.struct(*value_columns).alias("new"))
    earliest = F.coalesce("old", "new")
    latest = F.coalesce("new", "old")
    merged_columns = [
        (earliest if name in immutable_columns else latest)[name].alias(name)
        for name in value_columns
    ]
    if few:
        joined_df = union_all(
            [
                old_df.join(F.broadcast(new_df), list(keys), "left"),
                filter_new_keys(old_df, new_df, keys, few=True),
            ]
        )
    else:
        joined_df = old_df.join(new_df, list(keys), "full")
    return joined_df.select(*keys, *merged_columns).select(*target_df.columns)


def apply_ticket_updates(tickets: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each ticket, replacing or inserting the whole record."""
    return upsert(tickets, last_per_key(updates, ["ticket_id"]), ["ticket_id"])
