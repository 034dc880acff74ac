"""Data-quality checks, reconciliation between layers, and content checksums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from ticketlake.domain import DEFAULT_TYPE, UNKNOWN_CITY_CODE
from ticketlake.functions.numbers import zero_if_null, percent
from ticketlake.functions.rows import holds, record, unpivot_values
from ticketlake.functions.text import normalize_city_code, label
from ticketlake.functions.times import to_utc_date
from ticketlake.operators.merge import union_all
from ticketlake.operators.skew import broadcast_if_small

MIN_GEO_COVERAGE_PCT = 95

# Expected distribution of channels, request types and priorities.
EXPECTED_MIX = {
    "source_channel": {
        "email": 0.38,
        "webform": 0.31,
        "chat": 0.14,
        "call": 0.11,
        "other_digital": 0.06,
    },
    "pqrs_type": {"P": 0.30, "Q": 0.25, "R": 0.30, "S": 0.15},
    "priority": {"alta": 0.1, "media": 0.5, "baja": 0.4},
}

# Load metadata, excluded from checksums because it is not part of a row's content.
LINEAGE_COLUMNS = (
    "run_id",
    "arrival",
    "line_no",
    "ingested_at",
    "calculated_at",
    "inference_timestamp",
)


@dataclass(frozen=True, eq=False)
class Check:
    """A check on an aggregate. ``threshold`` is an inclusive upper bound, or a lower bound if ``at_least`` is set."""

    name: str
    observed: Column
    critical: bool = True
    threshold: float = 0
    at_least: bool = False

    def outcome(self) -> Column:
        observed = self.observed.cast("double")
        passed = (
            observed >= self.threshold if self.at_least else observed <= self.threshold
        )
        result = (
            F.when(passed, "PASS")
            .when(~passed, "FAIL" if self.critical else "WARN")
            .otherwise("SKIPPED")
        )
        threshold = F.lit(float(self.threshold))
        return record(
            check_name=F.lit(self.name),
            observed=observed,
            threshold=threshold,
            result=result,
        )


def run_checks(dataset: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate the checks in a single pass over ``df`` and return one row per check."""
    outcomes_df = df.agg(
        F.array(*(check.outcome() for check in checks)).alias("outcomes")
    )
    return outcomes_df.select(F.lit(dataset).alias("dataset"), F.inline("outcomes"))


def silver_checks(
    tickets: DataFrame,
    status_events: DataFrame,
    predictions: DataFrame,
    geo_dimension: DataFrame,
) -> DataFrame:
    """Run the data-quality checks required for every run's Silver tables."""
    # The geo dimension may contain duplicate codes, and a blank code does not identify a city.
    known_cities_df = geo_dimension.select(
        F.col("dane_city_code").alias("known_city")
    ).distinct()
    known_cities_df = broadcast_if_small(
        known_cities_df.filter(F.col("known_city") != UNKNOWN_CITY_CODE)
    )
    has_events_df = (
        status_events.select("ticket_id")
        .distinct()
        .withColumn("has_events", F.lit(True))
    )
    enriched_df = tickets.join(
        known_cities_df,
        normalize_city_code("dane_city_code") == F.col("known_city"),
        "left",
    ).join(has_events_df, "ticket_id", "left")
    ticket_checks = [
        Check("missing_created_at", F.count_if(F.col("created_at").isNull())),
        Check(
            "closed_before_created",
            F.count_if(F.col("closed_at") < F.col("created_at")),
        ),
        Check("missing_due", F.count_if(F.col("sla_due_at").isNull()), critical=False),
        Check(
            "tickets_without_events",
            F.count_if(F.col("has_events").isNull()),
            critical=False,
        ),
        Check(
            "geo_coverage_pct",
            percent(F.count("known_city"), F.count("*")),
            critical=False,
            threshold=MIN_GEO_COVERAGE_PCT,
            at_least=True,
        ),
    ]
    event_checks = [
        Check("duplicate_events", F.count("*") - F.count_distinct("event_id"))
    ]
    prediction_checks = [
        Check("missing_model_version", F.count_if(F.col("model_version").isNull())),
        Check("score_out_of_range", F.count_if(~holds(F.col("score").between(0, 1)))),
    ]
    return union_all(
        [
            run_checks("tickets", enriched_df, ticket_checks),
            _volume_check(tickets),
            run_checks("status_events", status_events, event_checks),
            run_checks("predictions", predictions, prediction_checks),
        ]
    )


def _volume_check(tickets: DataFrame) -> DataFrame:
    """Count days with less than half or more than twice the mean volume, including days with no tickets."""
    daily_counts_df = (
        tickets.dropna(subset=["created_at"])
        .groupBy(to_utc_date("created_at").alias("day"))
        .count()
    )
    totals = daily_counts_df.agg(
        record(days=F.datediff(F.max("day"), F.min("day")) + 1, tickets=F.sum("count"))
    ).scalar()
    scaled_count = F.col("count") * F.col("span.days")
    is_in_range = (scaled_count * 2 >= F.col("span.tickets")) & (
        scaled_count <= F.col("span.tickets") * 2
    )
    outlier_days = zero_if_null(F.max("span.days")) - F.count_if(is_in_range)
    return run_checks(
        "tickets",
        daily_counts_df.withColumn("span", totals),
        [Check("odd_volume_days", outlier_days, critical=False)],
    )


def reconcile(
    tickets: DataFrame, volume_daily: DataFrame, sla_daily: DataFrame
) -> DataFrame:
    """Reconcile Gold daily volume and overdue counts with counts recomputed from the Silver tickets.

    The counts are recomputed independently of the KPI builders so that bugs in those are also detected.
    """
    measure_dates = {
        "volume": to_utc_date("created_at"),
        "overdue": F.when(
            F.col("closed_at") > F.col("sla_due_at"), to_utc_date("closed_at")
        ),
    }
    silver_df = tickets.select(
        unpivot_values(measure_dates, "measure", "day"),
        label("pqrs_type", DEFAULT_TYPE).alias("pqrs_type"),
        F.lit(1).alias("silver_count"),
    )
    gold_sources = (
        ("volume", volume_daily, "tickets_count"),
        ("overdue", sla_daily, "overdue_count"),
    )
    gold_dfs = [
        df.select(
            F.lit(measure).alias("measure"),
            "day",
            "pqrs_type",
            F.col(count_column).alias("gold_count"),
        )
        for measure, df, count_column in gold_sources
    ]
    gold_count = F.col("gold_count")
    silver_count = F.col("silver_count")
    return (
        union_all([silver_df.filter(F.col("day").isNotNull()), *gold_dfs])
        .groupBy("measure", "day", "pqrs_type")
        .agg(
            zero_if_null(F.sum(gold_count)).alias("gold_count"),
            zero_if_null(F.sum(silver_count)).alias("silver_count"),
        )
        .filter((gold_count > 0) | (silver_count > 0))
        .withColumn("matches", gold_count == silver_count)
    )


def compare_distributions(
    tickets: DataFrame,
    city_shares: DataFrame,
    expected_mix: Mapping[str, Mapping[str, float]] = EXPECTED_MIX,
) -> DataFrame:
    """Compare the observed and expected share of every channel, type, priority and city."""
    dimension_columns = {
        name: F.col(name) for name in (*expected_mix, "dane_city_code")
    }
    raw_counts_df = (
        tickets.select(unpivot_values(dimension_columns, "dimension", "category"))
        .groupBy("dimension", "category")
        .count()
    )
    normalized_category = F.when(
        F.col("dimension") == "dane_city_code", normalize_city_code("category")
    ).otherwise(label("category"))
    observed_df = raw_counts_df.withColumn("category", normalized_category)
    expected_structs = (
        record(dimension=F.lit(dimension), category=F.lit(category), share=F.lit(share))
        for dimension, shares in expected_mix.items()
        for category, share in shares.items()
    )
    expected_labels_df = tickets.sparkSession.tvf.inline(F.array(*expected_structs))
    expected_cities_df = city_shares.select(
        F.lit("dane_city_code").alias("dimension"),
        F.col("dane_city_code").alias("category"),
        F.col("probability").alias("share"),
    )
    return (
        union_all([observed_df, expected_labels_df, expected_cities_df])
        .groupBy("dimension", "category")
        .agg(
            zero_if_null(F.sum("count")).alias("observed_count"),
            zero_if_null(F.sum("share")).alias("expected_share"),
        )
        .withColumn(
            "observed_share",
            zero_if_null(
                F.try_divide("observed_count", tickets.agg(F.count("*")).scalar())
            ),
        )
        .withColumn("deviation_ratio", F.try_divide("observed_share", "expected_share"))
        .select(
            "dimension",
            "category",
            "observed_count",
            "observed_share",
            "expected_share",
            "deviation_ratio",
        )
    )


def checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for a content checksum that ignores row order and lineage columns.

    Row hashes are summed rather than XOR-ed so that duplicate rows cannot cancel out. Spark's hash
    skips nulls, so each value is hashed with a null flag. Nested values are serialised to JSON.
    """
    hash_inputs = []
    for field in sorted(df.schema, key=lambda field: field.name):
        if field.name not in LINEAGE_COLUMNS:
            value = F.col(field.name)
            hash_inputs += [
                value.isNull(),
                value if isinstance(field.dataType, AtomicType) else F.to_json(value),
            ]
    hash_sum = zero_if_null(F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)")))
    return F.sha2(F.concat_ws(":", F.count("*"), hash_sum), 256)


def summarise_runs(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, ticket count and checksum per dataset and run.

    The ticket count is null for datasets without a ``ticket_id`` column, such as the KPI tables.
    """

    def summarise_dataset(name: str, df: DataFrame) -> DataFrame:
        ticket_count = (
            F.count_distinct("ticket_id")
            if "ticket_id" in df.columns
            else F.lit(None).cast("long")
        )
        return df.groupBy(F.lit(name).alias("dataset"), "run_id").agg(
            F.count("*").alias("row_count"),
            ticket_count.alias("ticket_count"),
            checksum(df).alias("checksum"),
        )

    return union_all(summarise_dataset(name, df) for name, df in datasets.items())
