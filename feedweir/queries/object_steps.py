"""Queries that show how each archive and relay step processes object keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedweir.functions import keys
from feedweir.operators import manifests
from feedweir.plans.relay import OUTPUT_PREFIX
from feedweir.queries import sql_parts as sql
from feedweir.scratch import scratch_path
from feedweir.sources import objects
from feedweir.sources.object_store import EncodedStore
from feedweir.sources.objects import DESTINATION_COLUMNS, SOURCE_COLUMNS
from feedweir.sources.tables import read_table, spread


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_objects").select(*SOURCE_COLUMNS)


def _read_listing_and_settings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    settings_df = manifests.resolve_task_settings(
        read_table(spark, data_dir, "archive_tasks")
    )
    return (
        manifests.prefix_filter(_read_manifest(spark, data_dir), settings_df),
        settings_df,
    )


def _read_task_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.match_task_objects(*_read_listing_and_settings(spark, data_dir))


def skip_folder_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object manifest without folder markers."""
    return manifests.skip_folder_markers(_read_manifest(spark, data_dir))


SKIP_FOLDER_MARKERS_SQL = """
SELECT bucket_name, object_key FROM lake_objects WHERE object_key NOT LIKE '%/'
"""


def prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files under each archive task's prefix."""
    return _read_task_objects(spark, data_dir).select("task_id", "prefix", "object_key")


PREFIX_FILTER_SQL = f"SELECT task_id, prefix, object_key FROM {sql.TASK_OBJECTS}"


def folder_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor task's files with the day parsed from the path, or null if it has none."""
    return (
        _read_task_objects(spark, data_dir)
        .filter("by_day")
        .select("task_id", "object_key", "day")
    )


FOLDER_DAY_SQL = (
    f"SELECT task_id, object_key, day FROM {sql.TASK_OBJECTS} WHERE loader = 'sensor'"
)


def day_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files within each sensor task's day range."""
    in_range_df = manifests.day_range_filter(
        _read_task_objects(spark, data_dir).filter("by_day")
    )
    return in_range_df.select("task_id", "object_key", "day", "min_day", "max_day")


DAY_RANGE_FILTER_SQL = f"""
SELECT task_id, object_key, day, min_day, max_day FROM {sql.PLANNED_COPIES} WHERE loader = 'sensor'
"""


def rebase_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned destination bucket and key for each archive task's files."""
    copy_plan_df = manifests.plan_copies(*_read_listing_and_settings(spark, data_dir))
    return copy_plan_df.select("task_id", "object_key", *DESTINATION_COLUMNS)


REBASE_KEY_SQL = (
    f"SELECT task_id, object_key, dest_bucket, dest_key FROM {sql.PLANNED_COPIES}"
)


def flatten_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relay destination key for each stored file."""
    dest_key_col = keys.flatten_key(col("object_key"), OUTPUT_PREFIX)
    return skip_folder_markers(spark, data_dir).withColumn("dest", dest_key_col)


FLATTEN_KEY_SQL = f"""
SELECT *, 'processed/' || string_split(object_key, '/')[-1] AS dest FROM ({SKIP_FOLDER_MARKERS_SQL})
"""


def object_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the objects table as files, then read each file back and return its checksum."""
    store = EncodedStore(scratch_path(spark, "restored"))
    objects_df = read_table(spark, data_dir, "lake_objects").dropna(subset="content")
    files_df = spread(objects_df.select(*SOURCE_COLUMNS, "content")).toDF(
        *DESTINATION_COLUMNS, "content"
    )
    written_df = objects.require_all_succeeded(objects.write_objects(store, files_df))
    manifest_df = written_df.select(*DESTINATION_COLUMNS).toDF(*SOURCE_COLUMNS)
    return objects.require_all_succeeded(objects.checksum_objects(store, manifest_df))


OBJECT_WRITE_SQL = """
SELECT bucket_name, object_key, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM lake_objects WHERE content IS NOT NULL
"""
