"""Load and maintain date-partitioned tables of feed readings."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from feedweir.feeds import POLLUTION, SENSOR, WEATHER, Feed
from feedweir.functions.times import start_of_day
from feedweir.operators.csv_files import filter_landed_csv_files
from feedweir.operators.readings import prepare_for_load, preview, with_date
from feedweir.plans.incremental import ingest_new_uploads
from feedweir.plans.ingest import align_by_header, quarantine_undated
from feedweir.plans.maintenance import merge_corrections, reload_dates
from feedweir.queries import sql_parts as sql
from feedweir.reports.air_quality import summarize_daily_weather
from feedweir.reports.feed_quality import count_daily_readings
from feedweir.scratch import scratch_path
from feedweir.session import run_concurrently
from feedweir.sources.dated_table import read_date_range, read_dated, write_by_date
from feedweir.sources.tables import (
    read_feed,
    read_feeds,
    read_table,
    spread,
    stream_table,
)
from feedweir.streaming.readings import stream_ingest


def _uploaded_before(cutoff_date: date) -> Column:
    return col("uploaded_at") < start_of_day(cutoff_date)


def daily_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds, then count the readings and devices stored for each day."""
    base_path = scratch_path(spark, "lake")
    feed_dfs = {
        feed: prepare_for_load(raw_df, feed)
        for feed, raw_df in read_feeds(spark, data_dir).items()
    }

    def load_feed(feed: Feed) -> DataFrame:
        write_by_date(feed_dfs[feed], f"{base_path}/{feed.name}")
        return read_dated(spark, f"{base_path}/{feed.name}", feed_dfs[feed].schema)

    loaded_dfs = run_concurrently(
        spark, [partial(load_feed, feed) for feed in feed_dfs]
    )
    return count_daily_readings(dict(zip(feed_dfs, loaded_dfs)))


DAILY_VALID_READINGS_SQL = f"""
SELECT feed, date, count(*) AS readings, count(DISTINCT device_id) AS devices
FROM {sql.DATED_FEEDS} WHERE date IS NOT NULL GROUP BY ALL
"""


def time_conversion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the parsed timestamp and date of the 20 most recently uploaded sensor rows."""
    raw_df = read_feed(spark, data_dir, SENSOR)
    latest_df = preview(raw_df, [desc("uploaded_at"), "source_key", "time_nano"])
    converted_df = with_date(latest_df, SENSOR)
    return converted_df.select(
        "position", "source_key", "time_nano", "timestamp", "date"
    )


TIME_CONVERSION_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY uploaded_at DESC, source_key, time_nano NULLS FIRST))::INT
           AS position,
       source_key, time_nano, timestamp, date
FROM {sql.DATED_SENSORS} QUALIFY position <= 20
"""


def sensor_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated sensor readings into a date-partitioned table."""
    base_path = scratch_path(spark, "sensor-stream")
    stream_df = stream_table(spark, data_dir, "sensor_readings")
    stream_ingest(
        stream_df, SENSOR, f"{base_path}/table", f"{base_path}/checkpoint"
    ).awaitTermination()
    return read_dated(
        spark, f"{base_path}/table", prepare_for_load(stream_df, SENSOR).schema
    )


SENSOR_INGEST_STREAM_SQL = f"""
SELECT DISTINCT * EXCLUDE (source_key, uploaded_at) FROM {sql.DATED_SENSORS} WHERE date IS NOT NULL
"""


def sensor_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incrementally as of 4 March, 18 March and now; count rows and files per run and date."""
    target_path = scratch_path(spark, "sensor")
    raw_df = read_feed(spark, data_dir, SENSOR)
    for as_of, run_no in ((date(2024, 3, 4), 1), (date(2024, 3, 18), 2)):
        ingest_new_uploads(
            raw_df.filter(_uploaded_before(as_of)), SENSOR, target_path, run_no
        )
    ingest_new_uploads(raw_df, SENSOR, target_path, run_no=3)
    return (
        read_dated(spark, target_path, "run_no int, source_key string, date date")
        .groupBy("run_no", "date")
        .agg(count("*").alias("row_count"), count_distinct("source_key").alias("files"))
    )


SENSOR_INCREMENTAL_INGEST_SQL = f"""
SELECT CASE WHEN {sql.utc("uploaded_at")} < '2024-03-04' THEN 1
            WHEN {sql.utc("uploaded_at")} < '2024-03-18' THEN 2 ELSE 3 END AS run_no,
       date, count(*) AS row_count, count(DISTINCT source_key) AS files
FROM {sql.DATED_SENSORS} WHERE date IS NOT NULL GROUP BY ALL
"""


def pollution_date_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows uploaded before 18 March, then overwrite the prior week to include late data."""
    target_path = scratch_path(spark, "pollution")
    raw_df = read_feed(spark, data_dir, POLLUTION)
    initial_df = prepare_for_load(
        raw_df.filter(_uploaded_before(date(2024, 3, 18))), POLLUTION
    )
    write_by_date(initial_df.withColumn("load_no", lit(1)), target_path)
    reload_df = prepare_for_load(raw_df, POLLUTION).withColumn("load_no", lit(2))
    reload_dates(reload_df, target_path, date(2024, 3, 11), date(2024, 3, 17))
    return read_dated(spark, target_path, reload_df.schema).select(*reload_df.columns)


POLLUTION_DATE_OVERWRITE_SQL = f"""
SELECT * EXCLUDE (source_key, uploaded_at),
       CASE WHEN date BETWEEN '2024-03-11' AND '2024-03-17' THEN 2 ELSE 1 END AS load_no
FROM {sql.DATED_POLLUTION}
WHERE date IS NOT NULL AND (load_no = 2 OR {sql.utc("uploaded_at")} < '2024-03-18')
"""


def weather_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather rows uploaded before 11 March, then upsert later rows and corrections."""
    target_path = scratch_path(spark, "clean-weather")
    raw_df = read_feed(spark, data_dir, WEATHER)
    before_cutoff = _uploaded_before(date(2024, 3, 11))
    merge_corrections(raw_df.filter(before_cutoff), WEATHER, target_path)
    return merge_corrections(raw_df.filter(~before_cutoff), WEATHER, target_path).drop(
        "date"
    )


WEATHER_CORRECTIONS_MERGE_SQL = f"""
SELECT station_id, reading_time, temperature, humidity, pressure, wind_speed, rain_mm,
       {sql.utc("uploaded_at")} AS uploaded_at
FROM {sql.TIMED_WEATHER} WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, reading_time
    ORDER BY uploaded_at DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST,
             pressure DESC NULLS LAST, wind_speed DESC NULLS LAST, rain_mm DESC NULLS LAST) = 1
"""


def undated_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows without a valid date, labelling each time value as missing or unreadable."""
    quarantined_df = quarantine_undated(
        read_feeds(spark, data_dir), scratch_path(spark, "quarantine")
    )
    return quarantined_df.select(
        "feed", "source_key", "device_id", "raw_time", "reason"
    )


UNDATED_ROWS_QUARANTINE_SQL = rf"""
SELECT feed, source_key, device_id, nullif(raw_time, '') AS raw_time,
       CASE WHEN regexp_matches(raw_time, '\S') THEN 'unreadable' ELSE 'missing' END AS reason
FROM {sql.DATED_FEEDS} WHERE date IS NULL
"""


def csv_align_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align pollution CSV files with differing headers to one schema, excluding malformed rows."""
    files_df = filter_landed_csv_files(
        read_table(spark, data_dir, "lake_objects"), [POLLUTION.prefix]
    )
    return align_by_header(
        spread(files_df), POLLUTION, scratch_path(spark, "broken-lines")
    )


CSV_ALIGN_BY_HEADER_SQL = rf"""
SELECT object_key, {sql.cast_if_matches(sql.cell_by_name("station_id"), r"[+-]?\d+", "BIGINT")} AS station_id,
       {sql.cell_by_name("city")} AS city, {sql.cell_by_name("time_date")} AS time_date,
       {sql.cast_if_matches(sql.cell_by_name("pm25"), sql.DECIMAL, "DOUBLE")} AS pm25,
       {sql.cast_if_matches(sql.cell_by_name("pm10"), sql.DECIMAL, "DOUBLE")} AS pm10,
       {sql.cast_if_matches(sql.cell_by_name("no2"), sql.DECIMAL, "DOUBLE")} AS no2,
       {sql.cast_if_matches(sql.cell_by_name("o3"), sql.DECIMAL, "DOUBLE")} AS o3
FROM {sql.data_lines(sql.landing_csv_files("'^raw/pollution/'"))} WHERE len(cells) = len(names)
"""


def weather_date_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather feed, then summarise 4 to 17 March, reading only those date partitions."""
    target_path = scratch_path(spark, "weather")
    weather_df = prepare_for_load(read_feed(spark, data_dir, WEATHER), WEATHER)
    write_by_date(weather_df, target_path)
    range_df = read_date_range(
        spark, target_path, date(2024, 3, 4), date(2024, 3, 17), weather_df.schema
    )
    return summarize_daily_weather(range_df)


WEATHER_DATE_RANGE_SUMMARY_SQL = f"""
SELECT city, date, count(*) AS readings, min({sql.usable("temperature")}) AS min_temperature,
       max({sql.usable("temperature")}) AS max_temperature,
       avg({sql.usable("humidity")}) AS mean_humidity,
       max({sql.usable("wind_speed")}) AS max_wind_speed
FROM {sql.DATED_WEATHER}
WHERE city IS NOT NULL AND date BETWEEN '2024-03-04' AND '2024-03-17' GROUP BY ALL
"""
