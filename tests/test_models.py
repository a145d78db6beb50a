"""Tests for the models using brute-force references, injected effects and holdout days."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
from pyspark.sql.functions import col, when

from feedweir.feeds import POLLUTION, WEATHER
from feedweir.models.calibration import fit_calibration_lines, estimate_sensor_biases
from feedweir.models.dust import DAY_QUARTERS, cluster_days, predict_dust
from feedweir.models.faults import rank_sensors_for_maintenance
from feedweir.models.regression import fit_linear
from feedweir.models.visitors import forecast_visitors
from feedweir.queries import models
from feedweir.reports.air_quality import (
    find_pm25_outliers,
    correlate_visitors_with_pm25,
)
from feedweir.sources.tables import read_feeds
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import assert_rows, make_df, collect_sorted_rows, sample_dir

START = datetime(2024, 3, 1)
ESTIMATES_SCHEMA = "place string, for_date date, estimated_no_people bigint"


def make_sensor_row(sensor_id, city, hours, pm25):
    nanos = (1_709_251_200 + int(hours * 3600)) * 10**9
    return sensor_id, city, str(nanos), pm25, None, None, "f", START


def make_station_row(station_id, city, hours, pm25):
    return (
        station_id,
        city,
        str(START + timedelta(hours=hours)),
        pm25,
        None,
        None,
        None,
        "f",
        START,
    )


def group_means(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: fmean(values) for key, values in groups.items()}


def error_ratio(predictions_pdf, actual) -> float:
    """Return the ratio of the model's total absolute error to the baseline's."""
    return (predictions_pdf.predicted - actual).abs().sum() / (
        predictions_pdf.baseline - actual
    ).abs().sum()


def test_biases_match_reference_implementation_for_small_and_large_cities(spark):
    rng = random.Random(1)
    readings = [
        (sensor_id, city, rng.uniform(0, 30), rng.gauss(20 + 3 * sensor_id, 2))
        for city, count in (("large", 40), ("small", 6))
        for sensor_id in range(4)
        for _ in range(count)
    ]
    readings.append((0, "lonely", 1, 50.0))
    hourly_means = group_means(
        ((city, s, int(hours)), pm25) for s, city, hours, pm25 in readings
    )
    bias = defaultdict(float)
    for _ in range(10):
        city_level = group_means(
            ((c, h), x - bias[c, s]) for (c, s, h), x in hourly_means.items()
        )
        bias = group_means(
            ((c, s), x - city_level[c, h]) for (c, s, h), x in hourly_means.items()
        )
    expected = [
        (*key, sum(hour_key[:2] == key for hour_key in hourly_means), b)
        for key, b in bias.items()
    ]

    invalid_readings = [
        (None, "small", 1, 9.0),
        (1, None, 1, 9.0),
        (1, "small", 1, -999.0),
    ]
    sensor_df = make_df(
        spark,
        [make_sensor_row(*row) for row in readings + invalid_readings],
        "sensor_readings",
    )
    assert_rows(estimate_sensor_biases(sensor_df, max_city_hours=30), expected)


def test_outliers_match_for_skewed_and_non_skewed_sensor_keys(spark):
    rng = random.Random(2)
    values = [rng.gauss(20, 1) for _ in range(200)] + [90.0, -50.0]
    rows = [
        make_sensor_row(sensor_id, "a", *point)
        for sensor_id in (1, 2)
        for point in enumerate(values)
    ]
    rows += [make_sensor_row(2, "a", 200, 90.0)] * 300
    rows += [make_sensor_row(3, "a", n, 5.0 if n else 900.0) for n in range(400)]
    median = sorted(values)[100]
    mad = sorted(abs(value - median) for value in values)[100]
    outliers_df = find_pm25_outliers(
        make_df(spark, rows, "sensor_readings"), max_group_rows=300
    )
    expected = [
        (sensor_id, value, median, mad)
        for sensor_id in (1, 2)
        for value in (90.0, -50.0)
    ]
    assert_rows(outliers_df.drop("time_nano"), expected)


def test_calibration_recovers_coefficients_and_skips_constant_or_short_series(spark):
    sensor_rows = [make_sensor_row(1, "a", hour, 3.7 * hour) for hour in range(12)]
    sensor_rows += [make_sensor_row(2, "a", hour, 5.0) for hour in range(12)]
    sensor_rows += [make_sensor_row(3, "a", hour, float(hour)) for hour in range(9)]
    station_rows = [
        make_station_row(None, "a", hour, 4.1 + 0.3 * 3.7 * hour) for hour in range(12)
    ]
    calibration_df = fit_calibration_lines(
        make_df(spark, sensor_rows, "sensor_readings"),
        make_df(spark, station_rows, "pollution_readings"),
    )
    assert_rows(calibration_df, [("a", 1, 12, 0.3, 4.1, 0.0)])


def test_correlation_requires_three_days_and_variance_in_both_series(spark):
    series_by_city = {
        "rising": [(1, 10), (2, 30), (3, 50)],
        "brief": [(1, 10), (2, 30)],
    }
    series_by_city |= {
        "same dust": [(0.1, 10), (0.1, 30), (0.1, 50)],
        "same crowd": [(1, 7), (2, 7), (3, 7)],
    }
    station_rows, visitor_rows = [], []
    for city, series in series_by_city.items():
        for n, (pm25, visitor_count) in enumerate(series):
            station_rows += [make_station_row(1, city, 24 * n, float(pm25))] * (n + 1)
            visitor_rows.append((city, START.date() + timedelta(n), visitor_count))
    report_df = correlate_visitors_with_pm25(
        make_df(spark, station_rows, "pollution_readings"),
        make_df(spark, visitor_rows, ESTIMATES_SCHEMA),
    )
    expected = [(city, 1.0 if city == "rising" else None) for city in series_by_city]
    assert_rows(report_df.select("city", "correlation"), expected)


def test_least_squares_handles_constant_and_duplicate_features(spark):
    rows = [(float(x), float(x), 3.0, 2.0 * x + 5) for x in range(10)]
    training_df = make_df(
        spark, rows, "x double, same double, constant double, y double"
    )
    prediction_col = fit_linear(training_df, ["x", "same", "constant"], "y")
    assert_rows(training_df.select(prediction_col), [(row[3],) for row in rows])


def test_injected_faults_rank_first_and_are_classified_correctly(spark):
    rng = random.Random(3)
    faults = {
        "drifting": lambda hour, value: value * (1 + hour / 240),
        "stuck": lambda hour, value: 25.0 if 100 <= hour < 150 else value,
        "spiking": lambda hour, value: value * 30 if hour % 8 < 1 else value,
        "failing": lambda hour, value: -999.0 if hour % 3 < 1 else value,
        "silent": lambda hour, value: value if hour < 72 else None,
    }
    labels = [*faults, *["ok"] * 10]
    sensor_rows, station_rows = [], []
    for hour in np.arange(0, 240, 0.5).tolist():
        true_pm25 = 30 + 15 * math.sin(hour / 5)
        station_rows.append(make_station_row(1, "a", hour, true_pm25))
        for sensor_id, label in enumerate(labels):
            value = true_pm25 * (1.6 - sensor_id / 10) * rng.gauss(1, 0.03)
            value = faults[label](hour, value) if label in faults else value
            if value is not None:
                sensor_rows.append(make_sensor_row(sensor_id, "a", hour, value))
    ranking_df = rank_sensors_for_maintenance(
        make_df(
            spark, sensor_rows + EDGE_CASE_ROWS["sensor_readings"], "sensor_readings"
        ),
        make_df(
            spark,
            station_rows + EDGE_CASE_ROWS["pollution_readings"],
            "pollution_readings",
        ),
        make_df(spark, EDGE_CASE_ROWS["weather_readings"], "weather_readings"),
    )
    rows = ranking_df.orderBy("rank").collect()
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    simulated_rows = [row for row in rows if row.city == "a"]
    assert {row.sensor_id: row.verdict for row in simulated_rows} == dict(
        enumerate(labels)
    )
    assert {row.verdict for row in simulated_rows[: len(faults)]} == set(faults)


def test_pm25_weather_model_beats_baseline_without_target_leakage(spark):
    predictions_df = models.pm25_weather_model(spark, sample_dir())
    holdout_pdf = predictions_df.toPandas()
    assert (
        len(holdout_pdf) > 1000
        and np.isfinite(holdout_pdf.predicted).all()
        and (holdout_pdf.predicted >= 0).all()
    )
    assert error_ratio(holdout_pdf, holdout_pdf.pm25) < 0.6

    feeds = read_feeds(spark, sample_dir())
    is_holdout = (col("time_date") >= str(models.HOLDOUT_START_DATE)) & (
        col("pm25") >= 0
    )
    perturbed_df = feeds[POLLUTION].withColumn(
        "pm25", col("pm25") + when(is_holdout, 50).otherwise(0)
    )
    new_predictions_df = predict_dust(
        perturbed_df, feeds[WEATHER], models.HOLDOUT_START_DATE
    )
    assert_rows(
        new_predictions_df.drop("pm25"),
        collect_sorted_rows(predictions_df.drop("pm25")),
    )


def test_pm25_predictions_stay_in_range_for_edge_case_rows(spark):
    pollution_df, weather_df = (
        make_df(spark, EDGE_CASE_ROWS[name], name)
        for name in ("pollution_readings", "weather_readings")
    )
    rows = predict_dust(pollution_df, weather_df, date(2024, 3, 13)).collect()
    assert rows and all(0 <= row.predicted <= 61 for row in rows)


def test_visitor_forecast_beats_mean_baseline_on_holdout_days(spark):
    holdout_pdf = models.visitor_forecast(spark, sample_dir()).toPandas()
    assert (holdout_pdf.groupby("place").size() == 7).all() and (
        holdout_pdf.predicted >= 0
    ).all()
    assert error_ratio(holdout_pdf, holdout_pdf.actual) < 0.5


def test_forecast_follows_weekly_seasonality_and_ignores_future_estimates(spark):
    monday = date(2024, 3, 25)
    training_days = [monday - timedelta(n) for n in range(1, 22)]
    rows = [("full", day, 100 + day.weekday()) for day in training_days] + [
        ("full", monday, 10**6)
    ]
    rows += [("no mondays", day, -5) for day in training_days if day.weekday()]
    rows += [("brief", day, 1) for day in training_days[:13]]
    forecast_df = forecast_visitors(make_df(spark, rows, ESTIMATES_SCHEMA), monday)
    forecast_days = [monday + timedelta(n) for n in range(7)]
    expected = [
        ("full", day, None if n else 10**6, 103.0, 100.0 + n)
        for n, day in enumerate(forecast_days)
    ]
    assert_rows(
        forecast_df,
        expected + [("no mondays", day, None, -5.0, 0.0) for day in forecast_days],
    )


def test_day_clusters_converge_and_explain_most_variance(spark):
    days_pdf = models.pollution_day_clusters(spark, sample_dir()).toPandas()
    points = days_pdf[DAY_QUARTERS].to_numpy()
    centroids = days_pdf.groupby("cluster")[DAY_QUARTERS].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == days_pdf.cluster).mean() >= 0.98
    within_cluster_sse = squared_distances[
        np.arange(len(days_pdf)), days_pdf.cluster
    ].sum()
    assert within_cluster_sse <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()


def test_clustering_skips_incomplete_days_and_handles_small_inputs(spark):
    rows = [
        make_station_row(1, "a", hour, float(hour)) for hour in (0, 5, 6, 17, 23, 24)
    ]
    rows.append(make_station_row(1, "a", 1, math.nan))
    clusters_df = cluster_days(make_df(spark, rows, "pollution_readings"))
    assert_rows(clusters_df, [(1, START.date(), 2.5, 6.0, 17.0, 23.0, 0)])
    assert cluster_days(make_df(spark, rows[:3], "pollution_readings")).isEmpty()
