"""Data quality checks for feed rows and the schemas of their source CSV files."""

from pyspark.sql import DataFrame, SparkSession

from feedweir.feeds import FEEDS, SENSOR
from feedweir.operators.csv_files import filter_landed_csv_files
from feedweir.queries import sql_parts as sql
from feedweir.reports import csv_layout, feed_quality
from feedweir.sources.tables import read_feed, read_feeds, read_table, spread


def ingest_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rows before and after the date filter, and the files with dropped rows."""
    return feed_quality.audit_row_counts(read_feeds(spark, data_dir))


INGEST_ROW_AUDIT_SQL = f"""
SELECT feed, count(source_key) AS rows_in, count(date) AS rows_valid,
       count(DISTINCT source_key) AS files,
       count(DISTINCT source_key) FILTER (date IS NULL) AS files_with_losses
FROM (SELECT unnest({list(FEEDS)}) AS feed) LEFT JOIN {sql.DATED_FEEDS} USING (feed) GROUP BY feed
"""


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measurement column of the three feeds."""
    return feed_quality.profile_columns(read_feeds(spark, data_dir))


_MEASUREMENTS = " UNION ALL ".join(
    f"SELECT '{name}' AS feed, '{column}' AS column_name, {column} AS x FROM {name}_readings"
    for name, feed in FEEDS.items()
    for column in feed.measurements
)

FEED_COLUMN_PROFILE_SQL = f"""
SELECT feed, column_name, count(*) - count(x) AS nulls, count(x) - count(good) AS faults,
       count(good) AS usable, min(good) AS min_value, max(good) AS max_value,
       avg(good) AS mean_value, stddev_samp(good) AS stddev_value
FROM (SELECT *, {sql.usable("x")} AS good FROM ({_MEASUREMENTS})) GROUP BY ALL
"""


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per feed and city, to help size the lookback window for reloads."""
    return feed_quality.compute_arrival_lag(read_feeds(spark, data_dir))


LATE_READING_REPORT_SQL = f"""
SELECT *, sum(readings) OVER (PARTITION BY feed, city ORDER BY lag_days)
          / sum(readings) OVER (PARTITION BY feed, city) AS share_arrived
FROM (SELECT feed, city, ({sql.utc("uploaded_at")}::DATE - reading_time::DATE)::INT AS lag_days,
             count(*) AS readings, count(DISTINCT source_key) AS files
      FROM (SELECT 'weather' AS feed, * FROM {sql.TIMED_WEATHER}
            UNION ALL BY NAME SELECT 'pollution' AS feed, * FROM {sql.TIMED_POLLUTION}
            UNION ALL BY NAME SELECT 'sensor' AS feed, * FROM {sql.TIMED_SENSORS})
      WHERE city IS NOT NULL GROUP BY ALL)
"""


def misfiled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files containing rows whose date differs from the folder date in the file's path."""
    return feed_quality.misfiled_lines(read_feeds(spark, data_dir))


MISFILED_READINGS_SQL = rf"""
SELECT feed, source_key, folder_date, count(*) AS dated_lines,
       count(*) FILTER (date <> folder_date) AS misfiled_lines,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, try_strptime(split_part(source_key, '/', 4), '%d-%m-%Y')::DATE AS folder_date
      FROM {sql.DATED_FEEDS}
      WHERE date IS NOT NULL AND regexp_matches(source_key, '^([^/]+/){{3}}\d\d-\d\d-\d{{4}}/'))
GROUP BY feed, source_key, folder_date HAVING misfiled_lines > 0
"""


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sensor readings per upload day, to monitor the duplicate rate."""
    return feed_quality.estimate_distinct_readings(read_feed(spark, data_dir, SENSOR))


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sensors: all with at least 2% of an upload day's rows, none below 1%."""
    return feed_quality.find_heavy_hitter_sensors(read_feed(spark, data_dir, SENSOR))


def overlapping_upload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensor files that share readings, so that each group can be deduplicated together."""
    return feed_quality.group_overlapping_files(read_feed(spark, data_dir, SENSOR))


OVERLAPPING_UPLOAD_GROUPS_SQL = r"""
WITH RECURSIVE links AS (
    SELECT DISTINCT a.source_key AS one, b.source_key AS other
    FROM sensor_readings a JOIN sensor_readings b USING (sensor_id, time_nano)
    WHERE regexp_full_match(time_nano, '\d{19}')),
reach(source_key, reached) AS (
    SELECT source_key, source_key FROM sensor_readings
    UNION SELECT source_key, other FROM reach JOIN links ON reached = one)
SELECT source_key, min(reached) AS group_key, count(*) AS group_files FROM reach GROUP BY source_key
"""


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from all of its stored CSV files."""
    files_df = filter_landed_csv_files(read_table(spark, data_dir, "lake_objects"))
    return csv_layout.infer_column_types(spread(files_df))


CSV_SCHEMA_REPORT_SQL = rf"""
WITH headers AS (
    SELECT feed, column_name, min(place)::INT - 1 AS position, count(DISTINCT object_key) AS files
    FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
          FROM (SELECT *, {sql.cells("lines[1]")} AS names FROM {sql.file_lines(sql.landing_csv_files())}))
    WHERE column_name <> '' GROUP BY ALL),
types AS (
    SELECT feed, column_name, CASE
        WHEN bool_and({sql.cast_if_matches("cell", r"[+-]?\d+", "INT")} IS NOT NULL) THEN 'int'
        WHEN bool_and({sql.cast_if_matches("cell", r"[+-]?\d+", "BIGINT")} IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '{sql.DECIMAL}|NaN')) THEN 'double'
        WHEN bool_and({sql.exact_time("cell")} IS NOT NULL) THEN 'timestamp'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean' END AS data_type
    FROM (SELECT feed, unnest(names) AS column_name, unnest(cells) AS cell
          FROM {sql.data_lines(sql.landing_csv_files())} WHERE len(cells) = len(names))
    WHERE cell <> '' GROUP BY ALL)
SELECT feed, column_name, position, coalesce(data_type, 'string') AS data_type, files
FROM headers LEFT JOIN types USING (feed, column_name)
"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the header variants in each feed's stored files."""
    return csv_layout.detect_header_drift(
        filter_landed_csv_files(read_table(spark, data_dir, "lake_objects"))
    )


CSV_HEADER_DRIFT_SQL = f"""
SELECT * EXCLUDE (usual), CASE
    WHEN header = usual THEN 'usual'
    WHEN list_sort(string_split(header, ',')) = list_sort(string_split(usual, ',')) THEN 'reordered'
    WHEN starts_with(header, usual || ',') THEN 'extended' ELSE 'different' END AS verdict
FROM (SELECT *, first_value(header) OVER (PARTITION BY feed ORDER BY files DESC, header) AS usual
      FROM (SELECT feed, lines[1] AS header, count(*) AS files,
                   {sql.utc("min(last_modified)")} AS first_seen, min(object_key) AS example_key
            FROM {sql.file_lines(sql.landing_csv_files())} WHERE len(lines) > 0 GROUP BY ALL))
"""
