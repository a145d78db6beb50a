"""Queries that show how each load step transforms the feed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, split_part

from feedweir.feeds import POLLUTION, SENSOR, WEATHER
from feedweir.functions import times
from feedweir.operators import readings
from feedweir.queries import sql_parts as sql
from feedweir.scratch import scratch_path
from feedweir.sources.dated_table import read_dated, write_by_date
from feedweir.sources.tables import read_feed


def date_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each weather row's time string into a date, or null if it is invalid."""
    date_col = times.date_from_text(col("time_date")).alias("date")
    return read_feed(spark, data_dir, WEATHER).select("time_date", date_col)


DATE_FROM_TEXT_SQL = f"SELECT time_date, date FROM {sql.DATED_WEATHER}"


def timestamp_from_nanos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sensor row's epoch nanoseconds to a timestamp, or null if invalid."""
    timestamp_col = times.timestamp_from_nanos(col("time_nano")).alias("timestamp")
    return read_feed(spark, data_dir, SENSOR).select("time_nano", timestamp_col)


TIMESTAMP_FROM_NANOS_SQL = f"SELECT time_nano, timestamp FROM {sql.DATED_SENSORS}"


def date_from_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest sensor timestamp for each date."""
    date_col = times.date_from_timestamp(col("timestamp")).alias("date")
    timestamps_df = timestamp_from_nanos(spark, data_dir)
    return timestamps_df.groupBy(date_col).agg(
        F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest")
    )


DATE_FROM_TIMESTAMP_SQL = f"""
SELECT date, min(timestamp) AS earliest, max(timestamp) AS latest
FROM {sql.DATED_SENSORS} GROUP BY date
"""


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollution rows that have a valid date."""
    pollution_df = readings.with_date(read_feed(spark, data_dir, POLLUTION), POLLUTION)
    return readings.drop_undated(pollution_df).select("station_id", "time_date", "date")


DROP_UNDATED_SQL = f"""
SELECT station_id, time_date, date FROM {sql.DATED_POLLUTION} WHERE date IS NOT NULL
"""


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensor rows before and after the date filter."""
    return readings.row_audit(
        readings.with_date(read_feed(spark, data_dir, SENSOR), SENSOR)
    )


ROW_AUDIT_SQL = (
    f"SELECT count(*) AS rows_in, count(date) AS rows_valid FROM {sql.DATED_SENSORS}"
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently uploaded weather rows with their parsed dates."""
    raw_df = read_feed(spark, data_dir, WEATHER)
    latest_df = readings.preview(
        raw_df, [desc("uploaded_at"), "source_key", "time_date"]
    )
    return readings.with_date(latest_df, WEATHER).select(
        "position", "source_key", "time_date", "date"
    )


PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY uploaded_at DESC, source_key, time_date NULLS FIRST))::INT
           AS position,
       source_key, time_date, date
FROM {sql.DATED_WEATHER} QUALIFY position <= 20
"""


def parquet_append_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pollution rows to a date-partitioned table and count the rows per partition."""
    target_path = scratch_path(spark, "pollution")
    pollution_df = readings.prepare_for_load(
        read_feed(spark, data_dir, POLLUTION), POLLUTION
    )
    write_by_date(pollution_df, target_path)
    partition_dir_col = split_part("_metadata.file_path", lit("/"), lit(-2)).alias(
        "folder"
    )
    loaded_df = read_dated(spark, target_path, pollution_df.schema)
    return loaded_df.groupBy(partition_dir_col).agg(count("*").alias("row_count"))


PARQUET_APPEND_BY_DATE_SQL = f"""
SELECT 'date=' || date AS folder, count(*) AS row_count
FROM {sql.DATED_POLLUTION} WHERE date IS NOT NULL GROUP BY date
"""
