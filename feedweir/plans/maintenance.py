"""Jobs that rewrite existing date partitions: reloads, corrections and compaction."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, least, pmod, xxhash64
from pyspark.sql.types import StructType

from feedweir.feeds import Feed
from feedweir.functions.times import date_from_timestamp
from feedweir.operators.readings import get_valid_readings
from feedweir.operators.relational import latest_per_key
from feedweir.plans.ingest import IngestReport, ingest_csv
from feedweir.scratch import materialize
from feedweir.sources.dated_table import (
    collect_distinct_dates,
    read_dated,
    rebalanced,
    recover_interrupted_rewrites,
    rewrite_dates,
    list_partition_dates,
    write_by_date,
)
from feedweir.sources.tables import empty_table

_SIZE_COLUMNS = ["rows_before", "rows_after", "files_before", "files_after"]


def reload_dates(df: DataFrame, target: str, start: date, end: date) -> int:
    """Overwrite the partitions from ``start`` to ``end`` and return the number of rows written.

    Partitions outside the range or with no rows in ``df`` are left untouched, so a missing source
    can't empty the table. If the reload is interrupted, rerun it.
    """
    in_range = df.filter(col("date").between(start, end))
    return write_by_date(in_range, target, "replace_dates").rows_valid


def reload_csv(
    spark: SparkSession,
    feed: Feed,
    source: str,
    target: str,
    start: date,
    end: date,
    **ingest_options,
) -> IngestReport:
    """Like ``reload_dates``, but read a CSV directory via ``ingest_csv`` with ``ingest_options``.

    If headers differ, columns are matched by name, and rows from any skipped files are missing from
    the new partitions. The report counts the skipped files and the rows within the date range.
    """

    def filter_and_rebalance(df: DataFrame) -> DataFrame:
        return rebalanced(df.filter(col("date").between(start, end)))

    return ingest_csv(
        spark,
        feed,
        source,
        target,
        mode="replace_dates",
        layout=filter_and_rebalance,
        **ingest_options,
    )


def merge_corrections(lines: DataFrame, feed: Feed, target: str) -> DataFrame:
    """Upsert corrections into a table keyed by device and reading time, and return the table.

    The latest upload replaces the entire row, with ties broken by the highest measurements, so
    batch order doesn't matter. Only the date partitions affected by ``lines`` are rewritten.
    """
    spark = lines.sparkSession
    keys = [feed.device, "reading_time"]
    incoming = get_valid_readings(lines, feed).select(
        *keys,
        *feed.measurements,
        "uploaded_at",
        date_from_timestamp(col("reading_time")).alias("date"),
    )

    def merge(existing: DataFrame) -> DataFrame:
        versions = existing.unionByName(incoming)
        # Including the date in the keys lets date filters be pushed down below the shuffle.
        latest = latest_per_key(
            versions, [*keys, "date"], ["uploaded_at", *feed.measurements]
        )
        return latest.select(*incoming.columns)

    rewrite_dates(
        spark, target, incoming.schema, collect_distinct_dates(incoming), merge
    )
    return read_dated(spark, target, incoming.schema)


def _get_partition_stats(table: DataFrame, suffix: str) -> DataFrame:
    file_stats = table.groupBy(
        "date", "_metadata.file_name", "_metadata.file_size"
    ).count()
    return file_stats.groupBy("date").agg(
        F.sum("count").alias(f"rows_{suffix}"),
        count("*").alias(f"files_{suffix}"),
        F.sum("file_size").alias(f"bytes_{suffix}"),
    )


def compact(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    dates: Collection[date] | None = None,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Deduplicate rows and compact small files in the partitions for ``dates`` (default: all).

    This removes the exact duplicates left by a repeated load. ``file_bytes`` is the target file
    size, and a partition's file count never increases. Returns the row and file counts of each
    partition before and after compaction.
    """
    recovered_dates = recover_interrupted_rewrites(spark, path)
    existing_dates = set(list_partition_dates(spark, path))
    dates = (
        existing_dates if dates is None else existing_dates & {*recovered_dates, *dates}
    )
    if not dates:
        return empty_table(
            spark, "date date, " + ", ".join(f"{name} bigint" for name in _SIZE_COLUMNS)
        )
    table = read_dated(spark, path, schema, dates)
    stats_before = materialize(_get_partition_stats(table, "before"), "sizes")
    num_files = least("files_before", ceil(col("bytes_before") / file_bytes))

    def repartition_for_compaction(df: DataFrame) -> DataFrame:
        # Small enough to broadcast: there is only one row per date.
        files_per_date = broadcast(
            stats_before.select("date", num_files.alias("_files"))
        )
        file_index = pmod(xxhash64(*df.columns), col("_files"))
        repartitioned = df.join(files_per_date, "date", "left").repartition(
            "date", file_index
        )
        return repartitioned.select(*df.columns)

    rewrite_dates(
        spark,
        path,
        table.schema,
        dates,
        lambda df: df.distinct(),
        repartition_for_compaction,
    )
    stats_after = _get_partition_stats(
        read_dated(spark, path, table.schema, dates), "after"
    )
    return stats_before.join(stats_after, "date").select("date", *_SIZE_COLUMNS)
