"""Parquet tables partitioned by ``date``. Each table supports only one writer at a time."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from feedweir.operators.readings import audit_counts, drop_undated
from feedweir.scratch import materialize
from feedweir.session import run_concurrently
from feedweir.sources.column_types import conform_to_stored_schema, record_schema
from feedweir.sources.folders import Folder
from feedweir.sources.tables import append_table, empty_table, build_isolated_writer

Transform = Callable[[DataFrame], DataFrame]

WRITE_MODES = ("append", "overwrite", "replace_dates")
# Small Parquet pages let readers skip most of a sorted file.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "parquet.page.row.count.limit": 2000,
}


class WriteStats(NamedTuple):
    """Input row count, count of rows with a non-null date, and the dates written, as strings."""

    rows_in: int
    rows_valid: int
    dates: list[str]


def rebalanced(rows: DataFrame) -> DataFrame:
    """Rebalance by date, the default layout: small partitions get one file, large ones several."""
    return rows.hint("rebalance", "date")


def unshuffled(rows: DataFrame) -> DataFrame:
    """Keep the existing partitioning. Use this layout when each input split has few dates."""
    return rows


def write_by_date(
    rows: DataFrame, path: str, mode: str = "append", layout: Transform = rebalanced
) -> WriteStats:
    """Write the rows with a non-null date, and return row counts before and after that filter.

    ``replace_dates`` overwrites the partitions in ``rows``; ``overwrite`` then also truncates all
    others. In both modes, Spark stages the output and swaps partitions only after every row is
    written. Existing column types are preserved except in ``overwrite`` mode. ``layout``
    distributes the rows across write tasks, each of which produces one file per date.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"The mode must be one of {WRITE_MODES}, not {mode!r}")
    rows = rows if mode == "overwrite" else conform_to_stored_schema(rows, path)
    # Observe in the write stage so that counts stay exact when lost map output is recomputed.
    observation = Observation()
    dates = collect_set("date").cast("array<string>").alias("dates")
    valid_df = drop_undated(layout(rows).observe(observation, *audit_counts(), dates))
    writer = build_isolated_writer(valid_df).mode(
        "append" if mode == "append" else "overwrite"
    )
    writer.options(**_WRITE_OPTIONS).partitionBy("date").parquet(path)
    stats = WriteStats(**observation.get)
    if mode == "overwrite":
        _finish_overwrite(rows.sparkSession, path, rows.schema, stats.dates)
    return stats


def _finish_overwrite(
    spark: SparkSession, path: str, schema: StructType, kept: list[str]
) -> None:
    def truncate_partition(folder: str) -> None:
        empty_table(spark, schema).drop("date").write.parquet(
            f"{path}/{folder}", "overwrite"
        )

    stale_partitions = set(Folder(spark, path).names("date=*")) - {
        f"date={day}" for day in kept
    }
    run_concurrently(
        spark, [partial(truncate_partition, folder) for folder in stale_partitions]
    )
    record_schema(spark, path, schema)


def list_partition_dates(spark: SparkSession, path: str) -> list[date]:
    """List the dates for which the table has a partition."""
    partition_names = Folder(spark, path).names("date=????-??-??")
    return [date.fromisoformat(name.removeprefix("date=")) for name in partition_names]


def collect_distinct_dates(rows: DataFrame) -> set[date]:
    """Collect the distinct non-null dates in ``rows``. Their low cardinality makes this safe."""
    return {row.date for row in drop_undated(rows).select("date").distinct().collect()}


def read_dated(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Read a table, or only the given ``dates`` without listing files in other partitions.

    With a ``schema``, a missing table reads as empty. Without one, the schemas in all file footers
    are merged, so columns present in only some loads are preserved.
    """
    if dates is None:
        paths = [path] if Folder(spark, path).exists() else []
    else:
        paths = [
            f"{path}/date={day}"
            for day in list_partition_dates(spark, path)
            if day in dates
        ]
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"No data at {path} to take a schema from")
        return empty_table(spark, schema)
    reader = (
        spark.read.option("mergeSchema", True)
        if schema is None
        else spark.read.schema(schema)
    )
    return reader.option("basePath", path).parquet(*paths)


def read_date_range(
    spark: SparkSession,
    path: str,
    start: date,
    end: date,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the partitions from ``start`` to ``end``, inclusive."""
    dates = {day for day in list_partition_dates(spark, path) if start <= day <= end}
    return read_dated(spark, path, schema, dates).filter(
        col("date").between(start, end)
    )


def _read_matching_partitions(rows: DataFrame, path: str) -> DataFrame:
    return read_dated(
        rows.sparkSession, path, rows.schema, collect_distinct_dates(rows)
    ).select(*rows.columns)


def append_distinct(rows: DataFrame, path: str) -> None:
    """Idempotently append the distinct rows that are not already in the table.

    Only partitions for the dates in ``rows`` are compared. Null equals null and NaN equals NaN.
    """
    new_df = rows.distinct()
    if list_partition_dates(rows.sparkSession, path):
        new_df = materialize(new_df, "incoming")
        # Intersect first so Spark can broadcast a small batch instead of shuffling existing rows.
        new_df = new_df.subtract(
            _read_matching_partitions(new_df, path).intersect(new_df)
        )
    write_by_date(new_df, path)


def resume_append(rows: DataFrame, path: str, batch_filter: Column) -> None:
    """Resume an interrupted append by writing the missing ``rows``, preserving duplicates.

    ``batch_filter`` selects the rows that the interrupted append already wrote.
    """
    write_by_date(
        rows.exceptAll(_read_matching_partitions(rows, path).filter(batch_filter)), path
    )


def list_interrupted_rewrites(spark: SparkSession, path: str) -> list[str]:
    """List the names of the staging folders left by interrupted ``rewrite_dates`` calls."""
    rewrites = Folder(spark, path) / "_rewrites"
    return [
        name
        for name in rewrites.names("rows-*")
        if (rewrites / "started" / name).exists()
        and not (rewrites / "finished" / name).exists()
    ]


def recover_interrupted_rewrites(spark: SparkSession, path: str) -> set[date]:
    """Restore the rows staged by interrupted ``rewrite_dates`` calls, and return their dates."""
    rewrites = Folder(spark, path) / "_rewrites"
    recovered_dates = set()
    for name in list_interrupted_rewrites(spark, path):
        staged_df = spark.read.parquet((rewrites / name).path)
        append_distinct(staged_df, path)
        recovered_dates |= collect_distinct_dates(staged_df)
    return recovered_dates


def rewrite_dates(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dates: Collection[date],
    merge: Transform,
    layout: Transform = rebalanced,
) -> None:
    """Rewrite the partitions for ``dates`` by applying ``merge``, with no data loss if interrupted.

    Spark replaces a partition by deleting it and then renaming the new one. The result for existing
    partitions is therefore staged under ``_rewrites`` first, so the next call can recover it after
    a failure. New partitions have no data at risk and are written directly. ``merge`` must process
    each date independently, tolerate duplicate input rows, and return distinct rows.
    """
    recovered_dates = recover_interrupted_rewrites(spark, path)
    existing_dates = {*dates, *recovered_dates}.intersection(
        list_partition_dates(spark, path)
    )
    has_partition = col("date").isin(*existing_dates)
    rewrites = Folder(spark, path) / "_rewrites"
    output_df = merge(empty_table(spark, schema)).filter(~has_partition)
    with rewrites.subfolder_until_done("rows") as staging:
        if existing_dates:
            merged_df = merge(read_dated(spark, path, schema, existing_dates))
            append_table(merged_df.filter(has_partition), staging.path)
            (rewrites / "started").touch(staging.name)
            output_df = output_df.unionByName(
                spark.read.schema(schema).parquet(staging.path)
            )
        write_by_date(output_df, path, "replace_dates", layout)
        for name in list_interrupted_rewrites(spark, path):
            (rewrites / "finished").touch(name)
