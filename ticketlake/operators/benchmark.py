"""Compare rates across areas of very different size using empirical Bayes shrinkage.

Raw rates are unreliable for small samples: a village with one late ticket would rank worst in the country. Each rate
is therefore shrunk toward the national rate, more strongly for fewer tickets and lower between-area variance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.numbers import Z_95
from ticketlake.functions.rows import unpivot_values
from ticketlake.operators import kpis

LEVELS = {"department": "department_name", "city": "dane_city_code"}


def with_shrunk_rates(
    areas_df: DataFrame, group_col: str, trials_col: str, successes_col: str
) -> DataFrame:
    """Add ``observed_rate``, the ``pooled_rate`` per ``group_col``, and ``shrunk_rate``, a weighted average of the two.

    The between-area variance is estimated by the method of moments: the weighted variance of the observed rates minus
    the expected sampling variance. ``low_rate`` and ``high_rate`` bound a 95% interval. With no between-area variance,
    as for a single area, the shrunk rate and both bounds equal the pooled rate.
    """

    def sum_over_group(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy(group_col))

    trials = F.col(trials_col).cast("double")
    observed_rate = F.col("observed_rate")
    pooled_rate = F.col("pooled_rate")
    within_var = pooled_rate * (1 - pooled_rate)
    degrees_of_freedom = sum_over_group(F.lit(1)) - 1
    between_var = F.col("between")
    excess_variation = (
        sum_over_group(trials * (observed_rate - pooled_rate) ** 2)
        - degrees_of_freedom * within_var
    )
    var_estimate = F.when(
        degrees_of_freedom > 0,
        excess_variation
        / (sum_over_group(trials) - sum_over_group(trials**2) / sum_over_group(trials)),
    )
    reliability = F.when(
        between_var > 0, between_var / (between_var + within_var / trials)
    ).otherwise(0.0)
    shrunk_rate = pooled_rate + reliability * (observed_rate - pooled_rate)
    margin = Z_95 * F.sqrt(between_var * (1 - reliability))
    bounds = {
        "low_rate": F.greatest(shrunk_rate - margin, F.lit(0.0)),
        "high_rate": F.least(shrunk_rate + margin, F.lit(1.0)),
    }
    return (
        areas_df.withColumn("observed_rate", F.col(successes_col) / trials)
        .withColumn(
            "pooled_rate", sum_over_group(F.col(successes_col)) / sum_over_group(trials)
        )
        .withColumn("between", F.greatest(var_estimate, F.lit(0.0)))
        .withColumns({"shrunk_rate": shrunk_rate, **bounds})
        .drop("between")
    )


def sla_compliance(tickets_df: DataFrame) -> DataFrame:
    """Compute the shrunk on-time closure rate of each department and city, ranked worst first.

    ``verdict`` is "below" or "above" only if the whole interval lies on that side of the pooled rate. A ticket without
    a due time does not count as on time. Tickets are scanned once, and the window functions run on one row per area.
    """
    areas_df = (
        kpis.closures(tickets_df, list(LEVELS.values()))
        .select(
            "closed",
            "on_time",
            unpivot_values(
                {name: F.col(key) for name, key in LEVELS.items()}, "geo_level", "area"
            ),
        )
        .groupBy("geo_level", "area")
        .agg(F.sum("closed").alias("closed_count"), F.sum("on_time").alias("on_time"))
    )
    low_rate, shrunk_rate, high_rate, pooled_rate = (
        F.round(f"{name}_rate", 9) for name in ("low", "shrunk", "high", "pooled")
    )
    comparison_columns = {
        "verdict": F.when(high_rate < pooled_rate, "below")
        .when(low_rate > pooled_rate, "above")
        .otherwise("typical"),
        "ranking": F.row_number().over(
            Window.partitionBy("geo_level").orderBy(shrunk_rate, "area")
        ),
    }
    rates_df = with_shrunk_rates(areas_df, "geo_level", "closed_count", "on_time")
    return rates_df.withColumns(comparison_columns).drop("on_time", "pooled_rate")
