"""Read-only queries that plan archive runs and audit storage using the lake objects table."""

from pyspark.sql import DataFrame, SparkSession

from feedweir.operators.manifests import (
    dry_run_summary,
    list_task_folders,
    prefix_filter,
    resolve_task_settings,
)
from feedweir.operators.notifications import (
    arrivals,
    build_ledger_entries,
    parse_notifications,
)
from feedweir.plans.relay import relay_requests
from feedweir.queries import sql_parts as sql
from feedweir.reports import storage
from feedweir.sources.objects import filter_succeeded
from feedweir.sources.tables import read_table, spread


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.build_manifest(read_table(spark, data_dir, "lake_objects"))


def _read_task_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_task_settings(read_table(spark, data_dir, "archive_tasks"))


def archive_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each archive task's dry run: copied and failed files, bytes and status message."""
    settings = _read_task_settings(spark, data_dir)
    return dry_run_summary(
        prefix_filter(_read_manifest(spark, data_dir), settings), settings
    )


ARCHIVE_RUN_SUMMARY_SQL = f"""
SELECT task_id, count(content) AS copied, count(object_key) - count(content) AS failed,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS bytes_copied, 200 AS status_code,
       'Copied ' || count(content) || ' objects' || CASE WHEN t.loader = 'sensor'
           THEN ' for days ' || t.min_day || '-' || t.max_day ELSE '' END AS message
FROM {sql.TASK_SETTINGS} t LEFT JOIN {sql.PLANNED_COPIES} USING (task_id)
GROUP BY task_id, t.loader, t.min_day, t.max_day
"""


def archive_folders_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date folders each sensor archive task scans, flagging those it selects."""
    settings = _read_task_settings(spark, data_dir).filter("by_day")
    return list_task_folders(
        prefix_filter(_read_manifest(spark, data_dir), settings), settings
    )


ARCHIVE_FOLDERS_SEEN_SQL = f"""
SELECT task_id, date_folder,
       (row_number() OVER (PARTITION BY task_id ORDER BY date_folder))::INT AS position,
       count(*) AS objects, coalesce(bool_or(day BETWEEN min_day AND max_day), false) AS selected
FROM {sql.TASK_OBJECTS} WHERE loader = 'sensor' GROUP BY task_id, date_folder
"""


def archive_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived files whose source is missing or no longer selected by any task."""
    return storage.find_orphaned_copies(
        _read_manifest(spark, data_dir), _read_task_settings(spark, data_dir)
    )


ARCHIVE_ORPHANS_SQL = f"""
SELECT bucket_name, object_key, octet_length(content) AS size_bytes,
       {sql.utc("last_modified")} AS last_modified
FROM lake_objects o
WHERE object_key NOT LIKE '%/'
  AND EXISTS (FROM archive_tasks
              WHERE dest_bucket = o.bucket_name AND starts_with(o.object_key, dest_prefix))
  AND (bucket_name, object_key) NOT IN (SELECT (dest_bucket, dest_key) FROM {sql.PLANNED_COPIES})
"""


def folder_size_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and sizes for every folder at every depth."""
    return storage.compute_folder_sizes(_read_manifest(spark, data_dir))


FOLDER_SIZE_ROLLUP_SQL = f"""
SELECT bucket_name, left(object_key, n) AS folder,
       (len(string_split(folder, '/')) - 1)::INT AS depth, count(*) AS files,
       coalesce(sum(size), 0)::BIGINT AS size_bytes, {sql.utc("max(last_modified)")} AS newest
FROM (SELECT bucket_name, object_key, last_modified, octet_length(content) AS size,
             unnest(range(length(object_key) + 1)) AS n
      FROM lake_objects WHERE object_key NOT LIKE '%/')
WHERE n = 0 OR object_key[n] = '/' GROUP BY bucket_name, folder
"""


def missing_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city delivered no file for a feed."""
    return storage.find_missing_days(_read_manifest(spark, data_dir))


MISSING_DAY_FOLDERS_SQL = rf"""
WITH deliveries AS (
    SELECT DISTINCT split_part(object_key, '/', 2) AS feed, split_part(object_key, '/', 3) AS city,
           try_strptime(split_part(object_key, '/', 4), '%d-%m-%Y')::DATE AS day
    FROM lake_objects
    WHERE bucket_name = 'landing' AND octet_length(content) > 0 AND object_key NOT LIKE '%/'
      AND regexp_matches(object_key, {sql.FEED_KEY} || '[^/]+/\d\d-\d\d-\d{{4}}/')),
calendar AS (
    SELECT feed, city, unnest(range(min(day), max(day), INTERVAL 1 DAY))::DATE AS missing_date
    FROM deliveries GROUP BY feed, city)
SELECT feed, city, missing_date, max(day) AS last_delivery
FROM calendar JOIN deliveries USING (feed, city) WHERE day <= missing_date
GROUP BY ALL HAVING max(day) < missing_date
"""


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files within a bucket, which a load would double-count."""
    return storage.find_duplicate_files(_read_manifest(spark, data_dir))


DUPLICATE_OBJECTS_SQL = """
SELECT bucket_name, object_key,
       first_value(object_key) OVER (same ORDER BY last_modified, object_key) AS original_key,
       octet_length(content) AS size_bytes, count(*) OVER same AS copies
FROM lake_objects WHERE octet_length(content) > 0 AND object_key NOT LIKE '%/'
WINDOW same AS (PARTITION BY bucket_name, content) QUALIFY object_key <> original_key
"""


def ledger_storage_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with storage, flagging files with no entry and entries with no file."""
    messages = spread(read_table(spark, data_dir, "arrival_messages"))
    entries = build_ledger_entries(arrivals(parse_notifications(messages)))
    return storage.reconcile_ledger(entries, _read_manifest(spark, data_dir))


LEDGER_STORAGE_RECONCILE_SQL = f"""
WITH announced AS (
    SELECT DISTINCT coalesce({sql.DECODED_FILENAME}, filename) AS object_key, true AS in_ledger
    FROM (SELECT object_key AS filename FROM {sql.ARRIVALS})),
stored AS (
    SELECT * FROM lake_objects
    WHERE bucket_name = 'landing' AND regexp_matches(object_key, {sql.FEED_KEY}))
SELECT object_key,
       CASE WHEN in_ledger IS NULL THEN 'unannounced' WHEN bucket_name IS NULL THEN 'no_file'
            WHEN content IS NULL THEN 'unreadable' ELSE 'matched' END AS state,
       octet_length(content) AS size_bytes
FROM announced FULL JOIN stored USING (object_key) WHERE object_key NOT LIKE '%/'
"""


def relay_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file name collisions that cause overwrites in the relay's flat destination folder."""
    requests = filter_succeeded(
        relay_requests(read_table(spark, data_dir, "relay_events"))
    )
    return storage.find_name_collisions(requests, _read_manifest(spark, data_dir))


RELAY_NAME_COLLISIONS_SQL = f"""
SELECT dest, count(DISTINCT (bucket_name, object_key)) AS sources, count(*) AS events,
       max(event_id) AS winning_event_id,
       count(DISTINCT (bucket_name, object_key)) FILTER (content <> kept) AS lost_sources
FROM (SELECT *, arg_max(content, event_id) OVER (PARTITION BY dest) AS kept
      FROM {sql.RELAYED_EVENTS})
GROUP BY dest HAVING sources > 1
"""
