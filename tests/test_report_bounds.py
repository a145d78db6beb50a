"""Test time-series reports at their exact window and threshold boundaries."""

from datetime import datetime, timedelta

from feedweir.reports.air_quality import (
    find_pm25_episodes,
    join_weather_asof,
    compute_rolling_pm25,
    find_reading_gaps,
)
from tests.support import assert_rows, make_df

EVENING = datetime(2024, 2, 29, 22)


def at(hours: int, seconds: int = 0) -> datetime:
    return EVENING + timedelta(hours=hours, seconds=seconds)


def pollution(spark, readings):
    rows = [
        (1, "a", str(time), pm25, None, None, None, "f", EVENING)
        for time, pm25 in readings
    ]
    return make_df(spark, rows, "pollution_readings")


def test_episode_spans_six_hour_gap_and_invalid_values_but_ends_at_threshold(spark):
    readings = [(at(0), 51.0), (at(1), -999.0), (at(6), 10.0), (at(6), 70.0)]
    readings += [(at(12, 1), 60.0), (at(13), 50.0), (at(14), 55.0)]
    assert_rows(
        find_pm25_episodes(pollution(spark, readings)).drop("station_id"),
        [
            (at(0), at(6), 2, 70.0),
            (at(12, 1), at(12, 1), 1, 60.0),
            (at(14), at(14), 1, 55.0),
        ],
    )


def test_rolling_mean_excludes_reading_exactly_24_hours_old(spark):
    readings = [(at(0), 10.0), (at(24, -1), 20.0), (at(24), 60.0)]
    means_df = compute_rolling_pm25(pollution(spark, readings))
    expected = [(at(0), 1, 10.0), (at(24, -1), 2, 15.0), (at(24), 2, 40.0)]
    assert_rows(means_df.select("reading_time", "readings_24h", "mean_24h"), expected)


def test_weather_join_matches_within_three_hours_even_with_invalid_values(spark):
    rows = [
        (1, "a", str(time), temperature, None, None, None, None, None, "f", EVENING)
        for time, temperature in ((at(0), 5.0), (at(1), -999.0))
    ]
    pollution_df = pollution(
        spark, [(time, 1.0) for time in (at(0, -1), at(0), at(4), at(4, 1))]
    )
    joined_df = join_weather_asof(
        pollution_df, make_df(spark, rows, "weather_readings")
    )
    matched = [(at(0), at(0), 5.0), (at(4), at(1), None)]
    unmatched = [(at(0, -1), None, None), (at(4, 1), None, None)]
    assert_rows(
        joined_df.select("reading_time", "weather_time", "temperature"),
        matched + unmatched,
    )


def test_reading_gap_must_exceed_two_hours_in_whole_seconds(spark):
    def to_epoch_nanos(time: datetime, fraction_digit: str) -> str:
        return (
            f"{int((time - datetime(1970, 1, 1)).total_seconds())}{fraction_digit * 9}"
        )

    times = [
        to_epoch_nanos(at(0), "0"),
        to_epoch_nanos(at(2), "9"),
        to_epoch_nanos(at(4, 1), "0"),
    ]
    rows = [(1, "a", time, None, None, None, "f", EVENING) for time in times]
    assert_rows(
        find_reading_gaps(make_df(spark, rows, "sensor_readings")),
        [(1, at(2), at(4, 1), 7201)],
    )
