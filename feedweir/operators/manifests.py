"""Select the objects each archive task copies and compute their destination keys.

A task has ``task_id``, ``loader``, ``source_bucket``, ``dest_bucket``, ``city_prefix``,
``dest_prefix``, ``min_day`` and ``max_day``. The sensor loader treats its prefix as a folder and
filters by day of the month; other loaders select every key that starts with their prefix.
A listing has one row per ``bucket_name``, ``prefix`` and ``object_key`` under that prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    format_string,
    left,
    length,
    lit,
    right,
    struct,
    when,
)

from feedweir.functions.keys import (
    first_segment,
    folder_day,
    folder_prefix,
    is_folder_marker,
    rebase_key,
    relative_key,
)
from feedweir.operators.relational import join_skewed
from feedweir.operators.sequences import assign_row_numbers, assign_range_blocks

BY_DAY_LOADER = "sensor"
# Default day-of-month range for the sensor loader.
DEFAULT_MIN_DAY = 21
DEFAULT_MAX_DAY = 31

_SCOPE_KEY = ["bucket_name", "prefix"]


def skip_folder_markers(manifest: DataFrame) -> DataFrame:
    """Filter out folder markers, keeping only file keys."""
    return manifest.filter(~is_folder_marker(col("object_key")))


def resolve_task_settings(tasks: DataFrame) -> DataFrame:
    """Return each task's effective settings, with a null day range where it doesn't apply."""
    is_by_day = col("loader") == BY_DAY_LOADER
    prefix = col("city_prefix")
    return tasks.select(
        "task_id",
        col("source_bucket").alias("bucket_name"),
        when(is_by_day, folder_prefix(prefix)).otherwise(prefix).alias("prefix"),
        "dest_bucket",
        "dest_prefix",
        is_by_day.alias("by_day"),
        when(is_by_day, coalesce("min_day", lit(DEFAULT_MIN_DAY))).alias("min_day"),
        when(is_by_day, coalesce("max_day", lit(DEFAULT_MAX_DAY))).alias("max_day"),
    )


def deduplicate_settings(settings: DataFrame) -> DataFrame:
    """Deduplicate tasks with identical settings, keeping the highest ``task_id``."""
    dedup_cols = settings.drop("task_id").columns
    return settings.groupBy(*dedup_cols).agg(F.max("task_id").alias("task_id"))


def prefix_filter(manifest: DataFrame, settings: DataFrame) -> DataFrame:
    """Build the equivalent of ``list_objects`` for the task prefixes from a manifest.

    The prefix match is rewritten as an equi-join on each key's candidate prefixes: those with the
    same length and last character as some task prefix. That set stays small for any task count.
    """
    signature = struct(
        length("prefix").alias("n"), right("prefix", lit(1)).alias("last")
    )
    prefix = col("prefix")
    candidates = (
        manifest.withColumn("endings", settings.agg(collect_set(signature)).scalar())
        .withColumn("ending", explode("endings"))
        .withColumn("prefix", left("object_key", col("ending.n")))
        .filter(
            prefix.endswith(col("ending.last")) & (length(prefix) == col("ending.n"))
        )
        .drop("endings", "ending")
    )
    return join_skewed(candidates, settings, _SCOPE_KEY, "left_semi")


def _relative_object_key() -> Column:
    return relative_key(col("object_key"), col("prefix"))


def _in_day_range(day: Column) -> Column:
    return coalesce(day.between(col("min_day"), col("max_day")), lit(False))


def match_task_objects(listing: DataFrame, settings: DataFrame) -> DataFrame:
    """Join each task to the files under its prefix and add ``day``."""
    matched = join_skewed(skip_folder_markers(listing), settings, _SCOPE_KEY)
    return matched.withColumn("day", folder_day(_relative_object_key()))


def day_range_filter(matched: DataFrame) -> DataFrame:
    """Drop rows whose ``day`` is outside their task's range, if it has one."""
    return matched.filter(~col("by_day") | _in_day_range(col("day")))


def plan_copies(listing: DataFrame, settings: DataFrame) -> DataFrame:
    """Return one row per task and object to copy, with its ``day`` and destination."""
    dest_key = rebase_key(col("object_key"), col("prefix"), col("dest_prefix"))
    selected = day_range_filter(match_task_objects(listing, settings))
    return selected.select(
        "task_id",
        "bucket_name",
        "object_key",
        "day",
        "dest_bucket",
        dest_key.alias("dest_key"),
    )


def list_task_folders(listing: DataFrame, settings: DataFrame) -> DataFrame:
    """List each by-day task's folders, numbered lexicographically, with a ``selected`` flag."""
    by_day_tasks = settings.filter("by_day")
    matched = join_skewed(
        skip_folder_markers(listing), by_day_tasks, _SCOPE_KEY, "left_semi"
    )
    folders = matched.groupBy(
        *_SCOPE_KEY, first_segment(_relative_object_key()).alias("date_folder")
    ).agg(count("*").alias("objects"))
    # Files directly under a prefix count as folders, so the folder count per prefix is unbounded.
    blocks = assign_range_blocks(folders, *_SCOPE_KEY, "date_folder")
    numbered = assign_row_numbers(blocks, _SCOPE_KEY, ["date_folder"], "position")
    return join_skewed(numbered, by_day_tasks, _SCOPE_KEY).select(
        "task_id",
        "date_folder",
        col("position").cast("int"),
        "objects",
        _in_day_range(folder_day(col("date_folder"))).alias("selected"),
    )


def copy_summary(outcomes: DataFrame, settings: DataFrame) -> DataFrame:
    """Summarize copy results per task, including tasks that matched no objects.

    Each row of ``outcomes`` holds a count of ``objects``, their total ``size_bytes`` and a
    ``copied`` flag. Failed copies are counted, but don't fail their task.
    """
    is_copied = col("copied")
    task_totals = outcomes.groupBy("task_id").agg(
        F.sum(when(is_copied, col("objects"))).alias("copied"),
        F.sum(when(~is_copied, col("objects"))).alias("failed"),
        F.sum(when(is_copied, col("size_bytes"))).alias("bytes_copied"),
    )
    metric_cols = ["copied", "failed", "bytes_copied"]
    day_suffix = when(
        col("by_day"), format_string("for days %d-%d", "min_day", "max_day")
    )
    message = concat_ws(" ", format_string("Copied %d objects", "copied"), day_suffix)
    return (
        settings.join(task_totals, "task_id", "left")
        .fillna(0, metric_cols)
        .select(
            "task_id",
            *metric_cols,
            lit(200).alias("status_code"),
            message.alias("message"),
        )
    )


def dry_run_summary(listing: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute ``copy_summary`` without copying, treating objects with a null size as unreadable.

    Objects are aggregated before the join with tasks, so tasks that share a prefix add no cost.
    """
    totals = (
        skip_folder_markers(listing)
        .groupBy(
            *_SCOPE_KEY,
            folder_day(_relative_object_key()).alias("day"),
            col("size_bytes").isNotNull().alias("copied"),
        )
        .agg(count("*").alias("objects"), F.sum("size_bytes").alias("size_bytes"))
    )
    return copy_summary(
        day_range_filter(join_skewed(totals, settings, _SCOPE_KEY)), settings
    )
