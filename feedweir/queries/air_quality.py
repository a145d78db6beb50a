"""Queries on PM2.5, weather and visitor estimates."""

from pyspark.sql import DataFrame, SparkSession

from feedweir.feeds import POLLUTION, SENSOR, WEATHER
from feedweir.functions.times import date_from_timestamp
from feedweir.operators.estimates import get_current_estimates
from feedweir.queries import sql_parts as sql
from feedweir.reports import air_quality
from feedweir.reports.hourly_series import resample_pollutants_hourly
from feedweir.scratch import scratch_path
from feedweir.sources.dated_table import read_dated, write_by_date
from feedweir.sources.tables import (
    read_feed,
    read_feeds,
    read_table,
    spread,
    stream_table,
)
from feedweir.streaming.readings import (
    PAIRS_SCHEMA,
    latest_pm25_table,
    stream_dust_wind_pairs,
    stream_latest_pm25,
)

_STATION_PM25 = f"""(
    SELECT station_id, reading_time, max(pm25) AS pm25 FROM {sql.TIMED_POLLUTION}
    WHERE station_id IS NOT NULL AND {sql.usable("pm25")} IS NOT NULL GROUP BY ALL)"""

_SENSOR_PM25 = f"""(
    SELECT DISTINCT sensor_id, time_nano, reading_time, pm25 FROM {sql.TIMED_SENSORS}
    WHERE sensor_id IS NOT NULL AND {sql.usable("pm25")} IS NOT NULL)"""


def _read_current_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_estimates(
        spread(read_table(spark, data_dir, "estimate_responses"))
    )


def sensor_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sensor readings into hourly PM2.5 statistics per sensor."""
    return air_quality.aggregate_hourly_pm25(read_feed(spark, data_dir, SENSOR))


SENSOR_HOURLY_ROLLUP_SQL = f"""
SELECT sensor_id, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings,
       avg(pm25) AS mean_pm25, min(pm25) AS min_pm25, max(pm25) AS max_pm25
FROM {_SENSOR_PM25} GROUP BY ALL
"""


def pollution_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly pollutant values per station, interpolating gaps of up to five hours."""
    target = scratch_path(spark, "hours")
    hourly_df = resample_pollutants_hourly(read_feed(spark, data_dir, POLLUTION))
    dated_df = hourly_df.withColumn(
        "date", date_from_timestamp(hourly_df["hour_start"])
    )
    write_by_date(dated_df, target)
    return read_dated(spark, target, dated_df.schema).drop("date")


POLLUTION_GAP_FILL_SQL = f"""
WITH readings AS (
    SELECT station_id, pollutant, reading_time, max(value) AS value
    FROM (UNPIVOT {sql.TIMED_POLLUTION} ON pm25, pm10, no2, o3 INTO NAME pollutant VALUE value)
    WHERE station_id IS NOT NULL AND {sql.usable("value")} IS NOT NULL GROUP BY ALL),
hours AS (
    SELECT station_id, pollutant, date_trunc('hour', reading_time) AS hour_start,
           avg(value) AS value, count(*) AS readings
    FROM readings GROUP BY ALL),
gaps AS (
    SELECT a.*, b.value AS next, date_diff('hour', a.hour_start, b.hour_start) AS gap
    FROM hours a ASOF JOIN hours b
      ON a.station_id = b.station_id AND a.pollutant = b.pollutant AND a.hour_start < b.hour_start)
SELECT *, false AS filled FROM hours
UNION ALL
SELECT station_id, pollutant, hour_start + to_hours(n),
       (value * (gap - n) + next * n) / gap, 0, true
FROM gaps JOIN range(1, 6) steps(n) ON n < gap WHERE gap <= 6
"""


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's outages: more than two hours without a reading."""
    return air_quality.find_reading_gaps(read_feed(spark, data_dir, SENSOR))


SENSOR_SILENCES_SQL = f"""
SELECT *, date_diff('second', silent_from, silent_until) AS silent_seconds
FROM (SELECT sensor_id, reading_time AS silent_from,
             lead(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time) AS silent_until
      FROM {sql.TIMED_SENSORS} WHERE sensor_id IS NOT NULL)
WHERE silent_seconds > 7200
"""


def sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PM2.5 outliers per sensor using the median absolute deviation."""
    return air_quality.find_pm25_outliers(read_feed(spark, data_dir, SENSOR))


SENSOR_OUTLIERS_SQL = f"""
SELECT *, quantile_disc(abs(pm25 - median_pm25), 0.5) OVER (PARTITION BY sensor_id) AS deviation
FROM (SELECT sensor_id, time_nano, pm25,
             quantile_disc(pm25, 0.5) OVER (PARTITION BY sensor_id) AS median_pm25
      FROM {_SENSOR_PM25})
QUALIFY deviation > 0 AND abs(pm25 - median_pm25) > 10 * deviation
"""


def approx_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of PM2.5 per city from sensor readings."""
    return air_quality.estimate_pm25_quantiles(read_feed(spark, data_dir, SENSOR))


def pollution_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join pollution readings to their station's weather, with a three-hour lookback."""
    pollution, weather = (
        read_feed(spark, data_dir, feed) for feed in (POLLUTION, WEATHER)
    )
    return air_quality.join_weather_asof(pollution, weather)


POLLUTION_WEATHER_ASOF_SQL = f"""
WITH weather AS (
    SELECT station_id, reading_time AS weather_time,
           max({sql.usable("temperature")}) AS temperature,
           max({sql.usable("wind_speed")}) AS wind_speed, max({sql.usable("rain_mm")}) AS rain_mm
    FROM {sql.TIMED_WEATHER} GROUP BY ALL),
matched AS (
    SELECT p.*, max(weather_time) AS weather_time
    FROM {_STATION_PM25} p LEFT JOIN weather w ON p.station_id = w.station_id
     AND weather_time BETWEEN reading_time - INTERVAL 3 HOUR AND reading_time
    GROUP BY ALL)
SELECT * FROM matched LEFT JOIN weather USING (station_id, weather_time)
"""


def pollution_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's trailing 24-hour mean PM2.5 at every reading."""
    return air_quality.compute_rolling_pm25(read_feed(spark, data_dir, POLLUTION))


POLLUTION_ROLLING_MEAN_SQL = f"""
SELECT *, count(*) OVER last_day AS readings_24h, avg(pm25) OVER last_day AS mean_24h
FROM {_STATION_PM25}
WINDOW last_day AS (PARTITION BY station_id ORDER BY reading_time
                    RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW)
"""


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a station's PM2.5 exceeded 50 micrograms per cubic meter."""
    return air_quality.find_pm25_episodes(read_feed(spark, data_dir, POLLUTION))


POLLUTION_EPISODES_SQL = f"""
WITH steps AS (
    SELECT *, coalesce(lag(pm25) OVER by_time > 50
                  AND reading_time <= lag(reading_time) OVER by_time + INTERVAL 6 HOUR, false)
                  AS goes_on
    FROM {_STATION_PM25} WINDOW by_time AS (PARTITION BY station_id ORDER BY reading_time))
SELECT station_id, min(reading_time) AS start_time, max(reading_time) AS end_time,
       count(*) AS readings, max(pm25) AS peak_pm25
FROM (SELECT *, sum((NOT goes_on)::INT) OVER (PARTITION BY station_id ORDER BY reading_time) AS n
      FROM steps WHERE pm25 > 50)
GROUP BY station_id, n
"""


def city_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily summary of weather, pollution, sensor readings and visitors per city."""
    feeds = read_feeds(spark, data_dir)
    daily_df = air_quality.city_days(
        feeds[WEATHER],
        feeds[POLLUTION],
        feeds[SENSOR],
        _read_current_estimates(spark, data_dir),
    )
    target = scratch_path(spark, "city-days")
    write_by_date(daily_df, target)
    return read_dated(spark, target, daily_df.schema).select(*daily_df.columns)


CITY_DAY_SUMMARY_SQL = f"""
SELECT days.*, estimated_no_people AS visitors
FROM (SELECT city, date, count(*) FILTER (feed = 'weather') AS weather_rows,
             count(*) FILTER (feed = 'pollution') AS pollution_rows,
             count(*) FILTER (feed = 'sensor') AS sensor_rows,
             avg({sql.usable("wind_speed")}) AS mean_wind_speed,
             max({sql.usable("temperature")}) FILTER (feed = 'weather') AS max_temperature,
             avg({sql.usable("pm25")}) FILTER (feed = 'pollution') AS station_pm25,
             avg({sql.usable("pm25")}) FILTER (feed = 'sensor') AS sensor_pm25
      FROM {sql.DATED_FEEDS} WHERE city IS NOT NULL AND date IS NOT NULL GROUP BY ALL) days
LEFT JOIN {sql.CURRENT_ESTIMATES} ON place = city AND for_date = date
"""


def visitor_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily visitor counts and PM2.5 for each city."""
    pollution = read_feed(spark, data_dir, POLLUTION)
    return air_quality.correlate_visitors_with_pm25(
        pollution, _read_current_estimates(spark, data_dir)
    )


VISITOR_POLLUTION_CORRELATION_SQL = f"""
SELECT city, count(*) AS days, avg(estimated_no_people) AS mean_visitors, avg(pm25) AS mean_pm25,
       CASE WHEN count(*) >= 3 AND count(DISTINCT pm25) > 1
             AND count(DISTINCT estimated_no_people) > 1
            THEN corr(estimated_no_people, pm25) END AS correlation
FROM (SELECT city, reading_time::DATE AS date, avg(pm25) AS pm25 FROM {sql.TIMED_POLLUTION}
      WHERE {sql.usable("pm25")} IS NOT NULL GROUP BY ALL)
JOIN {sql.CURRENT_ESTIMATES} ON place = city AND for_date = date GROUP BY city
"""


def station_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pollution feed into a table of the latest PM2.5 value per station."""
    root = scratch_path(spark, "latest-pm25")
    table = latest_pm25_table(spark, f"{root}/table")
    pollution = stream_table(spark, data_dir, "pollution_readings")
    stream_latest_pm25(pollution, table, f"{root}/checkpoint").awaitTermination()
    return table.read()


STATION_LATEST_STREAM_SQL = f"""
SELECT station_id, reading_time, pm25, {sql.utc("uploaded_at")} AS uploaded_at
FROM {sql.TIMED_POLLUTION} WHERE station_id IS NOT NULL AND {sql.usable("pm25")} IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY reading_time DESC, uploaded_at DESC, pm25 DESC) = 1
"""


def weather_pollution_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the PM2.5 and wind streams by station, matching readings at most one hour apart."""
    root = scratch_path(spark, "dust-wind")
    pollution = stream_table(spark, data_dir, "pollution_readings")
    weather = stream_table(spark, data_dir, "weather_readings")
    query = stream_dust_wind_pairs(
        pollution, weather, f"{root}/pairs", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return read_dated(spark, f"{root}/pairs", PAIRS_SCHEMA).drop("date")


WEATHER_POLLUTION_JOIN_STREAM_SQL = f"""
SELECT DISTINCT station_id, p.reading_time AS pollution_time, pm25,
       w.reading_time AS weather_time, wind_speed
FROM {sql.TIMED_POLLUTION} p JOIN {sql.TIMED_WEATHER} w USING (station_id)
WHERE abs(date_diff('second', p.reading_time, w.reading_time)) <= 3600
  AND {sql.usable("pm25")} IS NOT NULL AND {sql.usable("wind_speed")} IS NOT NULL
"""
