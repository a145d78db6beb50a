"""Fit models on the feeds. Predictions use the last week of March 2024 as the holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedweir.feeds import POLLUTION, SENSOR, WEATHER
from feedweir.models.calibration import fit_calibration_lines, estimate_sensor_biases
from feedweir.models.dust import cluster_days, predict_dust
from feedweir.models.faults import rank_sensors_for_maintenance
from feedweir.models.visitors import forecast_visitors
from feedweir.operators.estimates import get_current_estimates
from feedweir.queries import sql_parts as sql
from feedweir.scratch import materialize
from feedweir.sources.tables import read_feed, read_feeds, read_table, spread

HOLDOUT_START_DATE = date(2024, 3, 25)


def sensor_bias_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's constant bias relative to the other sensors in its city."""
    return estimate_sensor_biases(read_feed(spark, data_dir, SENSOR))


def sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per sensor to calibrate its PM2.5 against its city's stations."""
    feed_dfs = read_feeds(spark, data_dir)
    return fit_calibration_lines(feed_dfs[SENSOR], feed_dfs[POLLUTION])


_PM25_IN_RANGE = f"{sql.usable('pm25')} BETWEEN 0 AND 150"

SENSOR_CALIBRATION_SQL = f"""
WITH hourly AS (
    SELECT * FROM (
        SELECT city, sensor_id, date_trunc('hour', reading_time) AS hour, avg(pm25) AS x
        FROM {sql.TIMED_SENSORS} WHERE sensor_id IS NOT NULL AND {_PM25_IN_RANGE} GROUP BY ALL)
    JOIN (SELECT city, date_trunc('hour', reading_time) AS hour, avg(pm25) AS y
          FROM {sql.TIMED_POLLUTION} WHERE {_PM25_IN_RANGE} GROUP BY ALL) USING (city, hour)),
fits AS (
    SELECT city, sensor_id, count(*) AS hours, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM hourly GROUP BY ALL HAVING count(*) >= 10 AND max(x) - min(x) > 0.001)
SELECT fits.*, sqrt(avg(pow(y - slope * x - intercept, 2))) AS rmse
FROM fits JOIN hourly USING (city, sensor_id) GROUP BY ALL
"""


def sensor_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drifting, stuck or failing sensors using neighbouring readings and weather data."""
    feed_dfs = read_feeds(spark, data_dir)
    return rank_sensors_for_maintenance(
        feed_dfs[SENSOR], feed_dfs[POLLUTION], feed_dfs[WEATHER]
    )


def pm25_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict station PM2.5 for the holdout week using only weather features."""
    feed_dfs = read_feeds(spark, data_dir)
    return predict_dust(feed_dfs[POLLUTION], feed_dfs[WEATHER], HOLDOUT_START_DATE)


def pollution_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station-days into five clusters by their intraday PM2.5 profile."""
    return cluster_days(read_feed(spark, data_dir, POLLUTION))


def visitor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's visitor counts for the holdout week from its earlier estimates."""
    calls_df = spread(read_table(spark, data_dir, "estimate_responses"))
    return forecast_visitors(
        materialize(get_current_estimates(calls_df), "estimates"), HOLDOUT_START_DATE
    )
