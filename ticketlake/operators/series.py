"""Daily time series: gap filling, running balances and trends.

Inputs are aggregated to one row per key and day. Window partition size is therefore bounded by
the date range, however skewed the tickets are across keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketlake.functions.numbers import zero_if_null, percent, rounded_ratio
from ticketlake.functions.rows import holds, record

COUNT_COLUMN = "tickets_count"


def _daily_window(keys: Sequence[str | Column]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("day")


def total_by(volume: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Roll up ``tickets_count`` to a coarser grain."""
    return volume.groupBy(*keys).agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN))


def fill_gaps(counts: DataFrame, keys: Sequence[str], step_days: int = 1) -> DataFrame:
    """Zero-fill ``tickets_count`` for each key across the table's full date range.

    Each row is exploded up to the key's next row, so no date spine join is needed and later windows on the
    same keys avoid a shuffle. A single outlier date extends every series, so filter ``day`` beforehand.
    """
    date_range = counts.agg(record(first=F.min("day"), last=F.max("day"))).scalar()
    window = _daily_window(keys)
    start = F.when(F.lag("day").over(window).isNull(), date_range["first"]).otherwise(
        F.col("day")
    )
    stop = F.coalesce(
        F.date_sub(F.lead("day").over(window), step_days), date_range["last"]
    )
    days = F.sequence("start", "stop", F.make_interval(days=F.lit(step_days)))
    return (
        counts.select(
            *keys,
            COUNT_COLUMN,
            F.col("day").alias("counted"),
            start.alias("start"),
            stop.alias("stop"),
        )
        .withColumn("day", F.explode(days))
        .select(
            "day",
            *keys,
            F.when(F.col("day") == F.col("counted"), F.col(COUNT_COLUMN))
            .otherwise(0)
            .alias(COUNT_COLUMN),
        )
    )


def running_balance(
    changes: DataFrame, keys: Sequence[str], end_date: Column
) -> DataFrame:
    """Accumulate ``backlog_change`` into a daily ``backlog_count`` per key through ``end_date``, keeping positive counts."""
    window = _daily_window(keys)
    intervals = changes.select(
        *keys,
        "day",
        F.sum("backlog_change").over(window).alias("backlog_count"),
        F.least(F.date_sub(F.lead("day").over(window), 1), end_date).alias("until"),
    )
    positive_intervals = intervals.filter(
        (F.col("backlog_count") > 0) & (F.col("day") <= F.col("until"))
    )
    return positive_intervals.select(
        F.explode(F.sequence("day", "until")).alias("day"), *keys, "backlog_count"
    )


def forward_fill_backlog(
    changes: DataFrame, keys: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Accumulate each key's ``backlog_change`` into ``backlog_count`` and forward-fill it onto reporting days.

    ``calendar`` has a row with an ``is_reported`` flag for each ``day`` in ``changes``, optionally per a
    subset of the keys. Each change is emitted for the first reporting day on or after its date and, if its
    count is positive, for every later one, stopping before the key's next change. ``since`` is the date of
    the change. Reporting day indexes are exploded instead of dates, so cost scales with the output rather
    than the date range. The calendar is broadcast; its size is bounded by the number of dates.
    """
    calendar_keys = calendar.drop("day", "is_reported").columns
    reported_count = F.count_if("is_reported")
    indexed_calendar = calendar.withColumns(
        {
            "number": reported_count.over(
                _daily_window(calendar_keys).rowsBetween(Window.unboundedPreceding, -1)
            ),
            "numbers": reported_count.over(Window.partitionBy(*calendar_keys)),
        }
    )
    window = _daily_window(keys)
    intervals = changes.join(
        F.broadcast(indexed_calendar.drop("is_reported")), [*calendar_keys, "day"]
    ).withColumns(
        {
            "backlog_count": F.sum("backlog_change").over(window),
            "until": F.coalesce(F.lead("number").over(window), "numbers") - 1,
        }
    )
    end_index = F.when(F.col("backlog_count") > 0, F.col("until")).otherwise(
        F.col("number")
    )
    filled = intervals.filter("number <= until").withColumn(
        "number", F.explode(F.sequence("number", end_index))
    )
    reporting_days = F.broadcast(
        indexed_calendar.filter("is_reported").select(*calendar_keys, "number", "day")
    )
    return (
        filled.withColumnRenamed("day", "since")
        .join(reporting_days, [*calendar_keys, "number"])
        .drop("number", "numbers", "until")
    )


def with_trends(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the 7-day moving average and the day-over-day and week-over-week changes to a gap-free series."""
    window = _daily_window(keys)
    week_window = window.rowsBetween(-6, 0)
    windowed = series.withColumns(
        {
            "week_total": F.sum(COUNT_COLUMN).over(week_window),
            "week_days": F.count(COUNT_COLUMN).over(week_window),
            "day_before": F.lag(COUNT_COLUMN, 1).over(window),
            "week_before": F.lag(COUNT_COLUMN, 7).over(window),
        }
    )
    return windowed.select(*series.columns, *_trend_columns())


@cache
def _trend_columns() -> list[Column]:
    def pct_change(lag_col: str) -> Column:
        return zero_if_null(
            rounded_ratio((F.col(COUNT_COLUMN) - F.col(lag_col)) * 100, F.col(lag_col))
        )

    return [
        rounded_ratio(F.col("week_total"), F.col("week_days")).alias("tickets_mavg_7d"),
        pct_change("day_before").alias("pct_vs_prev_day"),
        pct_change("week_before").alias("pct_vs_prev_week"),
    ]


def with_period_totals(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add month-to-date and year-to-date totals."""

    def running_total(period: str) -> Column:
        return F.sum(COUNT_COLUMN).over(_daily_window([*keys, F.trunc("day", period)]))

    return series.withColumns(
        {"mtd_count": running_total("month"), "ytd_count": running_total("year")}
    )


def with_spikes(
    series: DataFrame, keys: Sequence[str], baseline_days: int = 28, min_z: float = 3.0
) -> DataFrame:
    """Compare each day of a gap-free series with its trailing baseline and flag spikes.

    The quartiles and the z-score are null until a full baseline window is available.
    """
    window = _daily_window(keys)
    baseline_window = window.rowsBetween(-baseline_days, -1)
    count = F.col(COUNT_COLUMN)
    moving_avg = F.avg(count).over(window.rowsBetween(-6, 0))
    has_baseline = F.row_number().over(window) > baseline_days
    z_score = F.try_divide(
        count - F.avg(count).over(baseline_window),
        F.stddev_samp(count).over(baseline_window),
    )
    scored = series.withColumns(
        {
            "pct_vs_mavg_7d": zero_if_null(percent(count - moving_avg, moving_avg)),
            "band": F.when(
                has_baseline, F.percentile(count, [0.25, 0.75]).over(baseline_window)
            ),
            "z_score": F.when(has_baseline, z_score),
        }
    )
    return scored.select(
        *series.columns,
        "pct_vs_mavg_7d",
        F.col("band")[0].alias("p25"),
        F.col("band")[1].alias("p75"),
        "z_score",
        holds(F.round("z_score", 6) >= min_z).alias("is_spike"),
    )


def attribute_spikes(
    series: DataFrame, keys: Sequence[str], dimension_col: str, baseline_days: int = 28
) -> DataFrame:
    """Break down each spike's excess over its baseline by ``dimension_col``, such as ticket type.

    ``series`` must be gap-free per ``keys`` and ``dimension_col``. The shares of each spike sum to 100.
    """
    spike_keys = ["day", *keys]
    spikes = with_spikes(total_by(series, spike_keys), keys, baseline_days).filter(
        "is_spike"
    )
    baseline_avg = F.avg(COUNT_COLUMN).over(
        _daily_window([*keys, dimension_col]).rowsBetween(-baseline_days, -1)
    )
    excess = F.col(COUNT_COLUMN) - F.col("usual_count")
    breakdown = series.withColumn("usual_count", baseline_avg).join(
        spikes, spike_keys, "left_semi"
    )
    return breakdown.withColumn(
        "excess_share_pct",
        percent(excess, F.sum(excess).over(Window.partitionBy(*spike_keys))),
    )
