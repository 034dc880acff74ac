"""Survival analysis of ticket wait times, including waits that have not ended.

Averaging only completed waits is biased in favour of slow offices, whose longest waits are still open. Open waits are
treated as *right-censored*: they contribute their observed duration so far. Waits are first aggregated into hourly
buckets, so downstream data size is bounded by the time range rather than the number of tickets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticketlake.functions.numbers import Z_95, zero_if_null
from ticketlake.functions.rows import holds, unpivot_values
from ticketlake.functions.times import HOUR, timestamp_literal, micros_between
from ticketlake.operators.kpis import with_labels
from ticketlake.operators.skew import salted_join
from ticketlake.session import materialize


def compute_wait_times(
    tickets: DataFrame,
    messages: DataFrame,
    keys: Sequence[str],
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute ``wait_hours`` (rounded up) and a ``has_ended`` flag for each ticket and ``measure``.

    ``closure`` ends when the ticket closes. ``first_response`` ends at the first agent message between creation and
    closure, and is censored if the ticket closes unanswered. Events after ``as_of`` (default: now) are ignored.
    Tickets with no creation time, or closed before it, are excluded.
    """
    now = timestamp_literal(as_of)
    created_at = F.col("created_at")
    closed_at = F.col("closed_at")
    valid_tickets = (
        with_labels(tickets)
        .filter((created_at <= now) & ~holds(closed_at < created_at))
        .select(
            "ticket_id",
            *keys,
            created_at,
            F.when(closed_at <= now, closed_at).alias("closed_at"),
        )
    )
    observation_end = F.coalesce(closed_at, now)
    replies = messages.filter(F.col("role") == "AGENT").select(
        "message_id", "ticket_id", "ts"
    )
    first_replies = (
        salted_join(
            replies, valid_tickets.drop(*keys), ["ticket_id"], ["message_id"], "inner"
        )
        .filter(F.col("ts").between(created_at, observation_end))
        .groupBy("ticket_id")
        .agg(F.min("ts").alias("replied_at"))
    )
    end_times = unpivot_values(
        {"first_response": F.col("replied_at"), "closure": closed_at},
        "measure",
        "ended_at",
    )
    wait_micros = micros_between(created_at, F.coalesce("ended_at", observation_end))
    return (
        valid_tickets.join(first_replies, "ticket_id", "left")
        .select("*", end_times)
        .select(
            "measure",
            *keys,
            F.call_function("div", wait_micros + HOUR - 1, F.lit(HOUR)).alias(
                "wait_hours"
            ),
            F.col("ended_at").isNotNull().alias("has_ended"),
        )
    )


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("wait_hours")


def _aggregate_hourly(wait_times: DataFrame, keys: Sequence[str]) -> DataFrame:
    has_ended = F.col("has_ended")
    counts = F.count_if(has_ended).alias("event_count"), F.count_if(~has_ended).alias(
        "censored_count"
    )
    return wait_times.groupBy(*keys, "wait_hours").agg(*counts)


def _with_at_risk(hourly_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("wait_hours"))
    at_risk = F.sum(F.col("event_count") + F.col("censored_count")).over(
        descending_window
    )
    return hourly_counts.select(
        *keys, "wait_hours", at_risk.alias("at_risk"), "event_count", "censored_count"
    )


def _survival_quantile_hours(survival_prob: float) -> Column:
    """Return an aggregate for the first hour at which the survival curve is at or below ``survival_prob``."""
    return F.min(
        F.when(F.round("waiting_share", 9) <= survival_prob, F.col("wait_hours"))
    )


def kaplan_meier_curves(wait_times: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate (the share still waiting) at each hour with an event or censoring.

    ``median_hours`` is the median of the whole curve, or null if survival never falls to 0.5.
    """
    conditional_survival = 1 - F.col("event_count") / F.col("at_risk")
    return (
        _with_at_risk(_aggregate_hourly(wait_times, keys), keys)
        .withColumn(
            "waiting_share",
            F.product(conditional_survival).over(_cumulative_window(keys)),
        )
        .withColumn(
            "median_hours",
            _survival_quantile_hours(0.5).over(Window.partitionBy(*keys)),
        )
    )


def summaries(curves: DataFrame, keys: Sequence[str], horizon_hours: int) -> DataFrame:
    """Summarize each curve in one row: quantiles, and survival at the horizon with Greenwood's 95% confidence interval.

    ``mean_hours`` is the restricted mean survival time, the area under the curve up to the horizon.
    ``naive_mean_hours`` is the same capped mean over completed waits only; the gap is the bias from dropping censored waits.
    """
    hours = F.col("wait_hours")
    events = F.col("event_count")
    at_risk = F.col("at_risk").cast("double")
    is_within_horizon = hours <= horizon_hours
    survival_drop = F.lag("waiting_share", 1, 1.0).over(
        _cumulative_window(keys)
    ) - F.col("waiting_share")
    relative_variance = F.sum(
        F.when(is_within_horizon, F.try_divide(events, at_risk * (at_risk - events)))
    )
    horizon_survival = F.coalesce(
        F.min(F.when(is_within_horizon, F.col("waiting_share"))), F.lit(1.0)
    )
    margin = Z_95 * horizon_survival * F.sqrt(zero_if_null(relative_variance))
    area_above_curve = F.sum(
        F.col("fall") * F.greatest(horizon_hours - hours, F.lit(0))
    )
    uncensored_hours = F.sum(events * F.least(hours, F.lit(horizon_hours)))
    return (
        curves.withColumn("fall", survival_drop)
        .groupBy(*keys)
        .agg(
            F.max("at_risk").alias("tickets_count"),
            F.sum("censored_count").alias("censored_count"),
            _survival_quantile_hours(0.5).alias("median_hours"),
            _survival_quantile_hours(0.1).alias("p90_hours"),
            (horizon_hours - area_above_curve).alias("mean_hours"),
            F.try_divide(uncensored_hours, F.sum(events)).alias("naive_mean_hours"),
            horizon_survival.alias("horizon_share"),
            F.greatest(horizon_survival - margin, F.lit(0.0)).alias("low_share"),
            F.least(horizon_survival + margin, F.lit(1.0)).alias("high_share"),
        )
    )


def log_rank_test(
    wait_times: DataFrame, group_col: str, strata: Sequence[str], min_z: float = 3.0
) -> DataFrame:
    """Run a stratified log-rank test of each group in ``group_col`` against all others, per ``measure``.

    ``expected_count`` is the number of events expected under the pooled hazard within the same ``strata``, which
    controls for a group having more tickets of a slow type. ``z_score`` is the test statistic, or null if the variance
    is zero. The pooled hazard is accumulated first, so each group only needs rows for its own hours.
    """
    keys = ["measure", *strata]
    hourly_counts = materialize(_aggregate_hourly(wait_times, [*keys, group_col]))
    sums = (F.sum(name).alias(name) for name in ("event_count", "censored_count"))
    events = F.col("event_count")
    at_risk = F.col("at_risk").cast("double")
    variance_factor = zero_if_null(
        F.try_divide(events * (at_risk - events), at_risk - 1)
    )
    increments = {
        "hazard": events / at_risk,
        "linear": variance_factor / at_risk,
        "quadratic": variance_factor / at_risk**2,
    }
    pooled = _with_at_risk(
        hourly_counts.groupBy(*keys, "wait_hours").agg(*sums), keys
    ).select(
        *keys,
        "wait_hours",
        *(
            F.sum(increment).over(_cumulative_window(keys)).alias(name)
            for name, increment in increments.items()
        ),
    )

    exit_count = events + F.col("censored_count")
    observed = F.sum(events)
    expected = F.sum(exit_count * F.col("hazard"))
    variance = F.sum(
        exit_count * (F.col("linear") - (2 * at_risk - exit_count) * F.col("quadratic"))
    )
    # A group that is alone in its strata has zero variance, apart from floating-point error.
    z_score = F.when(
        variance > 1e-9 * expected, (observed - expected) / F.sqrt(variance)
    )
    verdict = (
        F.when(z_score <= -min_z, "slower")
        .when(z_score >= min_z, "faster")
        .otherwise("typical")
    )
    return (
        _with_at_risk(hourly_counts, [*keys, group_col])
        .join(pooled, [*keys, "wait_hours"])
        .groupBy("measure", group_col)
        .agg(
            F.sum(exit_count).alias("tickets_count"),
            observed.alias("ended_count"),
            expected.alias("expected_count"),
            z_score.alias("z_score"),
            verdict.alias("verdict"),
        )
    )
