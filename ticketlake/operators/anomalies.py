"""Anomaly detection on daily time series: sustained level shifts, and bursts in a key's share of tickets.

Inputs have one row per key and day, so the date range bounds the size of a series regardless of ticket skew.
Spark preprocesses and summarises the series, and each task runs an exact dynamic programming solver on its groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.numbers import zero_if_null
from ticketlake.operators.series import COUNT_COLUMN
from ticketlake.session import materialize
from ticketlake.solvers.bursts import label_bursts
from ticketlake.solvers.segments import label_segments


def _with_segment_id(
    series_df: DataFrame,
    keys: Sequence[str],
    input_columns: Sequence[str],
    solver: Callable[..., np.ndarray],
) -> DataFrame:
    """Add a segment ID, ``stretch``, by running ``solver`` on each series' ``input_columns`` sorted by day."""

    def assign_segment_ids(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        return table.append_column(
            "stretch",
            pa.array(solver(*(table[name].to_numpy() for name in input_columns))),
        )

    schema = series_df.withColumn("stretch", F.lit(None).cast("long")).schema
    return series_df.groupBy(*keys).applyInArrow(assign_segment_ids, schema)


def detect_level_shifts(
    series_df: DataFrame,
    keys: Sequence[str],
    min_segment_days: int = 28,
    penalty_factor: int = 8,
) -> DataFrame:
    """Split each gap-free series into segments at its change points (sustained level shifts).

    ``adjusted_count`` is the daily count minus the series' median for that weekday, and ``level`` is its median over
    the segment. The segmentation minimises the total absolute deviation between the two, plus a per-segment penalty:
    ``penalty_factor`` times the median absolute day-to-day change (floored at 1). Medians and ``min_segment_days``
    make the result robust to short spikes of any size. ``level_change`` is null in the first segment.
    """
    series_window = Window.partitionBy(*keys)
    segment_window = Window.partitionBy(*keys, "stretch")
    weekday_median = F.median(COUNT_COLUMN).over(
        Window.partitionBy(*keys, F.weekday("day"))
    )
    adjusted_count = F.col("adjusted_count")
    level = F.col("level")
    prepared_df = (
        series_df.withColumn("adjusted_count", F.col(COUNT_COLUMN) - weekday_median)
        .withColumn(
            "step",
            F.abs(
                adjusted_count
                - F.lag(adjusted_count).over(series_window.orderBy("day"))
            ),
        )
        .withColumn(
            "penalty",
            penalty_factor
            * F.greatest(F.median("step").over(series_window), F.lit(1.0)),
        )
    )

    def segment_series(counts: np.ndarray, penalties: np.ndarray) -> np.ndarray:
        # Medians of medians are multiples of 0.25, so scaling by 4 gives exact integer costs and ties.
        return label_segments(
            (4 * counts).astype(np.int64), int(4 * penalties[0]), min_segment_days
        )

    segments_df = _with_segment_id(
        prepared_df, keys, ["adjusted_count", "penalty"], segment_series
    ).withColumns(
        {
            "segment_start": F.min("day").over(segment_window),
            "level": F.median(adjusted_count).over(segment_window),
        }
    )
    running_window = series_window.orderBy("day")
    previous_day_level = F.col("previous_day")
    previous_level = F.last(
        F.when(F.col("day") == F.col("segment_start"), previous_day_level),
        ignorenulls=True,
    ).over(running_window)
    return segments_df.withColumn(
        "previous_day", F.lag(level).over(running_window)
    ).select(
        *keys,
        "day",
        COUNT_COLUMN,
        adjusted_count,
        "segment_start",
        level,
        (level - previous_level).alias("level_change"),
    )


def detect_bursts(
    counts_df: DataFrame, key: str, burst_ratio: float = 2.0, min_penalty: float = 3.0
) -> DataFrame:
    """Detect bursts in each ``key``'s share of the daily ``tickets_count`` using Kleinberg's two-state model.

    Every key gets a row for each day that has tickets; days without any do not break a burst. A day's cost is the
    negated binomial log-likelihood of its count at the key's overall share, or at ``burst_ratio`` times that share
    during a burst. Each burst incurs a penalty of log(number of days), floored at ``min_penalty``, so a few tickets
    cannot trigger one. ``burst_weight`` is the total cost reduction over the burst's days. A key never bursts if its
    share times ``burst_ratio`` is 1 or more.
    """
    counts_df = materialize(counts_df)
    daily_totals_df = counts_df.groupBy("day").agg(F.sum(COUNT_COLUMN).alias("total"))
    daily_totals_array = daily_totals_df.agg(
        F.collect_list(F.struct("day", "total"))
    ).scalar()
    date_spine_df = (
        counts_df.select(key).distinct().select(key, F.inline(daily_totals_array))
    )
    series_window = Window.partitionBy(key)
    share = F.col("share")
    count = F.col(COUNT_COLUMN)
    complement_log_ratio = F.log1p(-burst_ratio * share) - F.log1p(-share)
    gain = F.when(
        burst_ratio * share < 1,
        count * F.log(F.lit(burst_ratio))
        + (F.col("total") - count) * complement_log_ratio,
    )
    prepared_df = (
        date_spine_df.join(counts_df, [key, "day"], "left")
        .withColumn(COUNT_COLUMN, zero_if_null(COUNT_COLUMN))
        .withColumn(
            "share",
            F.sum(count).over(series_window) / F.sum("total").over(series_window),
        )
        .withColumn(
            "charge",
            F.greatest(F.log(F.count("*").over(series_window)), F.lit(min_penalty)),
        )
        .withColumn("gain", zero_if_null(gain))
    )
    labelled_df = _with_segment_id(
        prepared_df,
        [key],
        ["gain", "charge"],
        lambda gains, penalties: label_bursts(gains, penalties[0]),
    )
    burst_aggregates = {
        "burst_start": F.min("day"),
        "burst_end": F.max("day"),
        "burst_weight": F.sum("gain"),
    }
    burst_window = Window.partitionBy(key, "stretch")
    is_bursting = F.col("stretch") > 0
    return labelled_df.select(
        key,
        "day",
        count,
        (share * F.col("total")).alias("expected_count"),
        *(
            F.when(is_bursting, aggregate.over(burst_window)).alias(name)
            for name, aggregate in burst_aggregates.items()
        ),
    )
