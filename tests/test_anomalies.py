"""Tests for level shift and burst detection, using exhaustive search and series with injected anomalies."""

import math
import random
from functools import cache
from itertools import groupby, pairwise, product
from statistics import median

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.build import january_date, records, values
from tests.compare import run_sql
from ticketlake.operators import anomalies
from ticketlake.queries import insights
from ticketlake.queries.kpis import gap_filled_volume_sql
from ticketlake.queries.service import EMERGING_TOPICS_SQL
from ticketlake.solvers.bursts import label_bursts
from ticketlake.solvers.segments import label_segments
from ticketlake.sources.tables import create_local_df

WEEKLY_PATTERN = (90, 100, 30, 20, 120, 110, 100)


def make_daily_counts_df(spark, **series):
    rows = [
        (name, january_date(day), count)
        for name, counts in series.items()
        for day, count in enumerate(counts, 1)
    ]
    return create_local_df(spark, "name string, day date, tickets_count long", rows)


def group_by_series(df, *keys):
    rows = records(df.orderBy(*keys, "day"))
    return {
        key: list(days)
        for key, days in groupby(rows, lambda row: tuple(row[name] for name in keys))
    }


def volume(days):
    return sum(day["tickets_count"] for day in days)


def enumerate_segmentations(start, length, min_length):
    yield (start,)
    for next_start in range(start + min_length, length - min_length + 1):
        yield from (
            (start, *rest)
            for rest in enumerate_segmentations(next_start, length, min_length)
        )


def spread(counts):
    return np.abs(np.array(counts) - median(counts)).sum()


@settings(max_examples=400)
@given(
    st.lists(st.integers(-3, 3), min_size=1, max_size=12),
    st.integers(0, 4),
    st.integers(2, 4),
)
def test_segments_match_exhaustive_search_including_ties(counts, penalty, min_length):
    def sort_key(starts):
        cost = sum(
            spread(counts[start:stop]) + penalty
            for start, stop in pairwise([*starts, len(counts)])
        )
        return cost, len(starts), starts

    segment_ids = label_segments(np.array(counts), penalty, min_length)
    assert tuple(np.flatnonzero(np.diff(segment_ids, prepend=-1))) == min(
        enumerate_segmentations(0, len(counts), min_length), key=sort_key
    )


def test_detects_step_change_and_ignores_weekly_seasonality_and_surges(spark):
    rng = random.Random(0)
    noisy_counts = [
        WEEKLY_PATTERN[day % 7] + rng.randint(-15, 15) for day in range(180)
    ]
    series_df = make_daily_counts_df(
        spark,
        step=[count + 40 * (day >= 130) for day, count in enumerate(noisy_counts)],
        surge=[
            count * (4 if 60 <= day < 68 else 1)
            for day, count in enumerate(noisy_counts)
        ],
        weekly=WEEKLY_PATTERN * 26,
        short=[0] * 28 + [500] * 27,
        single=[3],
    )
    shifts_df = anomalies.detect_level_shifts(series_df, ["name"]).filter(
        "day = segment_start AND level_change IS NOT NULL"
    )
    [(name, day, change)] = values(shifts_df, "name", "day", "level_change")
    assert (
        name == "step" and abs((day - january_date(131)).days) <= 2 and 30 < change < 50
    )


def test_sample_level_shifts_match_reference_implementation(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    series = group_by_series(
        insights.volume_level_shifts(spark, data_dir), "geo_level", "department_name"
    )
    national = series.pop(("national", "all"))
    counts = [
        (day["day"], name, day["tickets_count"])
        for (_, name), days in series.items()
        for day in days
    ]
    assert sorted(counts) == sorted(
        zip(
            *run_sql(gap_filled_volume_sql("department_name"), data_dir)
            .to_pydict()
            .values()
        )
    )
    assert [day["tickets_count"] for day in national] == list(
        map(volume, zip(*series.values(), strict=True))
    )
    for days in (national, *sorted(series.values(), key=volume)[-7:]):
        assert [tuple(day.values())[4:] for day in days] == list(
            reference_level_shifts(days)
        )


def reference_level_shifts(days):
    counts = [day["tickets_count"] for day in days]
    adjusted = [count - median(counts[i % 7 :: 7]) for i, count in enumerate(counts)]
    penalty = max(
        8, 8 * median(abs(later - earlier) for earlier, later in pairwise(adjusted))
    )

    @cache
    def find_best_segmentation(start):
        if start == len(days):
            return 0, 0, ()
        candidates = (
            (end, find_best_segmentation(end))
            for end in [*range(start + 28, len(days) - 27), len(days)]
        )
        return min(
            (cost + spread(adjusted[start:end]) + penalty, n + 1, (end, *rest))
            for end, (cost, n, rest) in candidates
        )

    previous_level = None
    for start, end in pairwise([0, *find_best_segmentation(0)[2]]):
        level = median(adjusted[start:end])
        change = None if previous_level is None else level - previous_level
        yield from (
            (count, days[start]["day"], level, change) for count in adjusted[start:end]
        )
        previous_level = level


@settings(max_examples=400)
@given(st.lists(st.integers(-4, 4), min_size=1, max_size=9), st.integers(1, 4))
def test_bursts_match_exhaustive_search_including_ties(gains, transition_cost):
    def total_cost(labels):
        return transition_cost * sum(label for label, _ in groupby(labels)) - sum(
            g * label for g, label in zip(gains, labels)
        )

    burst_ids = label_bursts(
        np.array(gains) * math.log(2), transition_cost * math.log(2)
    )
    assert tuple(burst_ids > 0) == min(
        product((0, 1), repeat=len(gains)), key=total_cost
    )
    assert [burst_id for burst_id, _ in groupby(burst_ids) if burst_id] == list(
        range(1, burst_ids.max() + 1)
    )


def test_burst_spans_missing_day_and_low_volume_growth_is_ignored(spark):
    series_df = make_daily_counts_df(
        spark,
        most=[100] * 11 + [0] + [100] * 8,
        water=[5] * 10 + [40, 0, 40] + [5] * 7,
        tiny=[1] * 11 + [0] + [1] * 7 + [3],
    )
    result_df = anomalies.detect_bursts(series_df.filter("tickets_count > 0"), "name")
    assert result_df.count() == 3 * 19
    burst_rows = sorted(
        values(result_df.dropna(), "name", "day", "burst_start", "burst_end")
    )
    assert burst_rows == [
        ("water", day, january_date(11), january_date(13))
        for day in (january_date(11), january_date(13))
    ]


def test_sample_bursts_match_viterbi_reference(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    series = group_by_series(insights.topic_bursts(spark, data_dir), "topic")
    totals = list(map(volume, zip(*series.values(), strict=True)))
    assert sum(totals) == sum(
        run_sql(EMERGING_TOPICS_SQL, data_dir)["tickets_count"].to_pylist()
    )
    assert any(day["burst_weight"] for days in series.values() for day in days)
    for days in series.values():
        share, transition_cost = volume(days) / sum(totals), max(3, math.log(len(days)))
        costs = [
            [
                -(count * math.log(rate) + (total - count) * math.log(1 - rate))
                for rate in (share, 2 * share)
            ]
            for count, total in zip((day["tickets_count"] for day in days), totals)
        ]
        paths = [(0, ()), (math.inf, ())]
        for cost in costs:
            paths = [
                min(
                    (
                        path_cost + cost[state] + transition_cost * (state > prev),
                        (*path, state),
                    )
                    for prev, (path_cost, path) in enumerate(paths)
                )
                for state in (0, 1)
            ]
        for is_burst, indices in groupby(range(len(days)), min(paths)[1].__getitem__):
            indices = list(indices)
            weight = pytest.approx(sum(costs[n][0] - costs[n][1] for n in indices))
            burst = (
                (days[indices[0]]["day"], days[indices[-1]]["day"], weight)
                if is_burst
                else (None,) * 3
            )
            assert all(
                tuple(days[n].values())[3:]
                == (pytest.approx(share * totals[n]), *burst)
                for n in indices
            )


@pytest.mark.parametrize("query", [insights.volume_level_shifts, insights.topic_bursts])
def test_handles_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, query):
    assert records(query(spark, awkward_dir)) and not records(query(spark, empty_dir))
