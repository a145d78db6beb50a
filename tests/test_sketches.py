"""Test that approximate reports stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

import pytest

from feedweir.reports.air_quality import estimate_pm25_quantiles
from feedweir.reports.feed_quality import (
    find_heavy_hitter_sensors,
    estimate_distinct_readings,
)
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def lines():
    """Generate rows with enough distinct sensors to exceed sketch capacity.

    Include a few heavy hitters and one day with a single reading.
    """
    rng = random.Random(1)
    rows = []
    for _ in range(60_000):
        long_tail_id = rng.randrange(20_000)
        [sensor_id] = rng.choices([1, 2, 3, None, long_tail_id], [330, 22, 8, 9, 631])
        [pm25] = rng.choices([rng.expovariate(0.05), -999.0, float("nan")], [98, 1, 1])
        nanos = rng.choice(["1", " 1", "2", "3", None])
        day = rng.choice([1, 2])
        city = rng.choice(["a", "a", "A", None])
        rows.append(
            (sensor_id, city, nanos, pm25, None, None, "f", datetime(2024, 3, day, 23))
        )
    return [*rows, (7, "tiny", "1", 4.0, None, None, "f", datetime(2024, 3, 9))]


@pytest.fixture
def sensors(spark, lines):
    return make_df(spark, lines, "sensor_readings")


def test_distinct_reading_estimates_are_within_error_bounds(sensors, lines):
    keys = [
        (f"{row[7].date()}", row[0], row[2])
        for row in lines
        if None not in (row[0], row[2])
    ]
    estimates = estimate_distinct_readings(sensors).collect()
    assert {row.period for row in estimates} == {
        "all",
        "2024-03-01",
        "2024-03-02",
        "2024-03-09",
    }
    for period, row_count, distinct_estimate in estimates:
        period_keys = [
            (sensor_id, nanos)
            for day, sensor_id, nanos in keys
            if period in (day, "all")
        ]
        assert row_count == len(period_keys)
        assert distinct_estimate == pytest.approx(len(set(period_keys)), rel=0.03)


def test_distinct_readings_returns_total_row_for_empty_input(spark):
    assert_rows(
        estimate_distinct_readings(make_df(spark, [], "sensor_readings")),
        [("all", 0, 0)],
    )


def test_heavy_hitter_sensors_are_within_error_bounds(sensors, lines):
    counts = Counter((row[7].date(), row[0]) for row in lines if row[0] is not None)
    daily_counts = Counter(day for day, _ in counts.elements())
    heavy_hitters = {
        (row.upload_date, row.sensor_id): row
        for row in find_heavy_hitter_sensors(sensors).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.02 * daily_counts[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row.day_rows == daily_counts[key[0]]
        assert counts[key] >= 0.01 * row.day_rows
        assert abs(row.sensor_rows - counts[key]) <= 0.0015 * row.day_rows


def test_pm25_quantiles_are_within_rank_error_bounds(sensors, lines):
    city_rows = estimate_pm25_quantiles(sensors).collect()
    assert {row.city for row in city_rows} == {"a", "A", "tiny"}
    for city, reading_count, *estimates in city_rows:
        values = sorted(row[3] for row in lines if row[1] == city and row[3] >= 0)
        assert reading_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank_tolerance = 0.002 * reading_count + 1
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - rank_tolerance
                <= quantile * reading_count
            )
            assert (
                bisect_right(values, estimate) + rank_tolerance
                >= quantile * reading_count
            )
