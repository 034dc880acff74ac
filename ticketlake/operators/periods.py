"""Volume, backlog and SLA compliance by day, week and month."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.numbers import rounded_ratio
from ticketlake.functions.rows import record
from ticketlake.functions.times import explode_periods
from ticketlake.operators import kpis, series
from ticketlake.operators.dashboard import NO_FILTERS, Selection
from ticketlake.session import materialize

ALL = "all"


def period_kpis(tickets: DataFrame, selection: Selection = NO_FILTERS) -> DataFrame:
    """Compute per-period KPIs for the selected tickets, nationally and by department and priority.

    A period is reported if a selected ticket was created or closed in it, and a group if it has a count
    above 0. Backlog is measured at the end of the period. The date range in ``selection`` filters on
    period start; tickets created before that range still count while they remain open.
    """
    labels = ("department_name", "priority")
    filter_values = {"pqrs_type": selection.pqrs_types, "channel": selection.channels}
    filter_columns = [name for name in filter_values if filter_values[name]]
    movements_df = replace(selection, first_day=None, last_day=None).apply(
        kpis.movements(tickets, [*labels, *filter_columns])
    )
    rollup_levels = F.array(
        record(geo_level=F.lit("department"), **{name: F.col(name) for name in labels}),
        record(geo_level=F.lit("national"), **{name: F.lit(ALL) for name in labels}),
    )
    keys = ["grain", "geo_level", *labels]
    exploded_df = movements_df.select(
        "day", *kpis.MEASURES, F.inline(rollup_levels)
    ).select("*", explode_periods(F.col("day")))
    totals_df = materialize(
        kpis.daily_totals(exploded_df.withColumn("day", F.col("period_start")), keys)
    )
    calendar_df = totals_df.select(
        "grain", "day", F.lit(True).alias("is_reported")
    ).distinct()

    period_measures = {
        name: F.when(F.col("since") == F.col("day"), F.col(name)).otherwise(0)
        for name in kpis.MEASURES
    }
    report_df = Selection(selection.first_day, selection.last_day).apply(
        series.forward_fill_backlog(totals_df, keys, calendar_df)
    )
    return report_df.select(
        "grain",
        F.col("day").alias("period_start"),
        "geo_level",
        *labels,
        period_measures["opened"].alias("tickets_count"),
        period_measures["closed"].alias("closed_count"),
        "backlog_count",
        period_measures["late"].alias("overdue_count"),
        rounded_ratio(
            period_measures["on_time"] * 100, period_measures["closed"]
        ).alias("within_sla_pct"),
    )
