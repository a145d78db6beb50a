"""Storage audit reports for missing, duplicate and overwritten files.

The reports take a manifest with ``bucket_name``, ``object_key``, ``last_modified``, ``size_bytes``
and ``sha256``; the last two are null for an object that can't be read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    explode,
    lead,
    lit,
    max_by,
    octet_length,
    sequence,
    sha2,
    size,
    split,
    struct,
    when,
)

from feedweir.feeds import FEED_PREFIXES, LANDING_BUCKET
from feedweir.functions.keys import decode_key, folder_date, starts_with_any
from feedweir.operators.manifests import (
    deduplicate_settings,
    plan_copies,
    prefix_filter,
    skip_folder_markers,
)
from feedweir.operators.relational import join_aggregate, latest_per_key, with_computed
from feedweir.scratch import materialize


def build_manifest(objects: DataFrame) -> DataFrame:
    """Build a manifest by replacing each object's ``content`` with its size and checksum."""
    metadata_columns = {
        "size_bytes": octet_length("content").cast("bigint"),
        "sha256": sha2("content", 256),
    }
    return objects.withColumns(metadata_columns).drop("content")


def _filter_feed_files(
    manifest: DataFrame, bucket: str, prefixes: Sequence[str]
) -> DataFrame:
    matches_prefix = starts_with_any(col("object_key"), prefixes)
    return skip_folder_markers(manifest).filter(
        (col("bucket_name") == bucket) & matches_prefix
    )


def compute_folder_sizes(manifest: DataFrame) -> DataFrame:
    """Compute the file count, total size and latest modification time of each folder.

    Totals include subfolders. A bucket's root folder is ``''``.
    """
    folder_segments = F.slice("segments", 1, col("depth"))
    return (
        skip_folder_markers(manifest)
        .withColumn("segments", split("object_key", "/"))
        .withColumn("depth", explode(sequence(lit(0), size("segments") - 1)))
        .withColumn("folder", array_join(array_append(folder_segments, ""), "/"))
        .groupBy("bucket_name", "folder", "depth")
        .agg(
            count("*").alias("files"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("size_bytes"),
            F.max("last_modified").alias("newest"),
        )
    )


def find_missing_days(manifest: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Find dates with no data between the first and last delivery for each feed and city."""
    key = col("object_key")
    files = _filter_feed_files(manifest, bucket, FEED_PREFIXES).filter(
        col("size_bytes") > 0
    )
    dated_files = with_computed(files, "day", folder_date(key))
    segments = split(key, "/")
    deliveries = dated_files.select(
        segments[1].alias("feed"), segments[2].alias("city"), "day"
    )
    # Each window partition has one row per day, regardless of how many files the city sends.
    next_day = lead("day").over(Window.partitionBy("feed", "city").orderBy("day"))
    gap_dates = sequence(date_add("day", 1), date_sub("next_day", 1))
    return (
        deliveries.dropna()
        .distinct()
        .withColumn("next_day", next_day)
        .filter(date_diff("next_day", "day") > 1)
        .select("feed", "city", explode(gap_dates).alias("missing_date"), "day")
        .withColumnRenamed("day", "last_delivery")
    )


def find_duplicate_files(manifest: DataFrame) -> DataFrame:
    """Find non-empty duplicate files within each bucket, with the key of the earliest copy."""
    group_keys = ["bucket_name", "sha256", "size_bytes"]
    files = skip_folder_markers(manifest).filter(col("size_bytes") > 0)
    files = materialize(
        files.select(*group_keys, "last_modified", "object_key"), "checksums"
    )
    original_key = F.min(struct("last_modified", "object_key"))["object_key"]
    duplicate_groups = (
        files.groupBy(*group_keys)
        .agg(original_key.alias("original_key"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_aggregate(files, duplicate_groups, group_keys)
        .filter(col("object_key") != col("original_key"))
        .select("bucket_name", "object_key", "original_key", "size_bytes", "copies")
    )


def reconcile_ledger(
    ledger: DataFrame,
    manifest: DataFrame,
    bucket: str = LANDING_BUCKET,
    prefixes: Sequence[str] = FEED_PREFIXES,
) -> DataFrame:
    """Reconcile the ledger against the manifest.

    Each key's ``state`` is ``matched``, ``unreadable``, ``unannounced`` or ``no_file``.
    """
    filename = col("filename")
    keys = ledger.select(coalesce(decode_key(filename), filename).alias("object_key"))
    ledger_files = (
        skip_folder_markers(keys).distinct().withColumn("announced", lit(True))
    )
    stored_files = _filter_feed_files(manifest, bucket, prefixes)
    state = (
        when(col("announced").isNull(), "unannounced")
        .when(col("bucket_name").isNull(), "no_file")
        .when(col("size_bytes").isNull(), "unreadable")
        .otherwise("matched")
    )
    joined_df = stored_files.join(ledger_files, "object_key", "full")
    return joined_df.select("object_key", state.alias("state"), "size_bytes")


def find_removed_files(arrivals: DataFrame) -> DataFrame:
    """Find files whose latest event is a removal, which the ledger records like any other event."""
    events = arrivals.select(
        col("object_key").alias("filename"),
        "message_id",
        "pos",
        "event_name",
        "received_at",
    )
    latest_events = latest_per_key(events, ["filename"], ["message_id", "pos"])
    return latest_events.filter(col("event_name").startswith("ObjectRemoved")).drop(
        "pos"
    )


def find_orphaned_copies(manifest: DataFrame, settings: DataFrame) -> DataFrame:
    """Find files under an archive task's destination that are not in the current copy plan."""
    destinations = settings.select("dest_bucket", "dest_prefix").toDF(
        "bucket_name", "prefix"
    )
    archived_files = skip_folder_markers(prefix_filter(manifest, destinations))
    join_keys = ["bucket_name", "object_key"]
    copy_plan = plan_copies(
        prefix_filter(manifest, settings), deduplicate_settings(settings)
    )
    expected_files = copy_plan.select("dest_bucket", "dest_key").toDF(*join_keys)
    orphaned_files = archived_files.join(expected_files, join_keys, "left_anti")
    return orphaned_files.select(*join_keys, "size_bytes", "last_modified").distinct()


def find_name_collisions(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find destination keys that multiple sources map to in the relay ``requests``.

    ``lost_sources`` counts the sources whose checksum differs from the latest event's source.
    """
    source_keys = ["bucket_name", "object_key"]
    events_by_source = requests.groupBy(
        *source_keys, col("dest_key").alias("dest")
    ).agg(count("*").alias("events"), F.max("event_id").alias("event_id"))
    readable_files = skip_folder_markers(manifest).filter(col("size_bytes").isNotNull())
    counts_by_checksum = (
        events_by_source.join(readable_files, source_keys)
        .groupBy("dest", "sha256")
        .agg(
            count("*").alias("sources"),
            F.sum("events").alias("events"),
            F.max("event_id").alias("event_id"),
        )
    )
    return (
        counts_by_checksum.groupBy("dest")
        .agg(
            F.sum("sources").alias("sources"),
            F.sum("events").alias("events"),
            F.max("event_id").alias("winning_event_id"),
            (F.sum("sources") - max_by("sources", "event_id")).alias("lost_sources"),
        )
        .filter(col("sources") > 1)
    )
