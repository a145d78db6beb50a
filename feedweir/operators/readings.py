"""Derive dates for feed rows and select readings with valid timestamps for reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, isnotnull, lit, nullif, row_number

from feedweir.feeds import Feed
from feedweir.functions.numbers import is_valid_measurement
from feedweir.functions.times import (
    date_from_text,
    date_from_timestamp,
    exact_nanos,
    exact_timestamp,
    nanos_to_seconds,
    timestamp_from_nanos,
)
from feedweir.operators.relational import union_all, with_computed


def with_date(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``date``, plus ``timestamp`` for sensors; both are null if the time can't be parsed."""
    raw_time = col(feed.time)
    if not feed.counts_nanos:
        return with_computed(df, "date", date_from_text(raw_time))
    parsed = with_computed(df, "timestamp", timestamp_from_nanos(raw_time))
    return parsed.withColumn("date", date_from_timestamp(col("timestamp")))


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows with a null date, which have no partition in a date-partitioned table."""
    return df.filter(col("date").isNotNull())


def prepare_for_load(df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Project rows to the stored schema: the feed's columns, ``extra_cols`` and the date.

    Empty strings become null, as they do when read from CSV.
    """
    feed_cols = [
        nullif(col(name), lit("")).alias(name) if dtype == "string" else name
        for name, dtype in feed.columns.items()
    ]
    return with_date(df.select(*feed_cols, *extra_cols), feed)


def audit_counts() -> list[Column]:
    """Return aggregate expressions that count rows before and after ``drop_undated``."""
    return [count("*").alias("rows_in"), count("date").alias("rows_valid")]


def row_audit(df: DataFrame) -> DataFrame:
    """Return one row with the total row count and the count of rows with a date."""
    return df.agg(*audit_counts())


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 20) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task keeps only its own top ``n``."""
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def union_feeds(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the DataFrames of several feeds, adding a ``feed`` column to identify the source."""
    return union_all(
        df.select(lit(feed.name).alias("feed"), "*") for feed, df in feed_dfs.items()
    )


def filter_valid_timestamps(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep rows with a complete, well-formed timestamp, added as ``reading_time`` in whole seconds.

    Sensor rows also get their exact ``nanos``.
    """
    raw_time = col(feed.time)
    if feed.counts_nanos:
        parsed = with_computed(df, "nanos", exact_nanos(raw_time)).filter(
            isnotnull("nanos")
        )
        return parsed.withColumn("reading_time", nanos_to_seconds(col("nanos")))
    parsed = with_computed(df, "reading_time", exact_timestamp(raw_time))
    return parsed.filter(col("reading_time").isNotNull())


def get_valid_readings(
    df: DataFrame, feed: Feed, measurement: str | None = None
) -> DataFrame:
    """Return rows with a device, a valid timestamp and, if specified, a valid ``measurement``."""
    readings = df.filter(col(feed.device).isNotNull())
    return filter_valid_timestamps(
        readings.filter(is_valid_measurement(measurement)) if measurement else readings,
        feed,
    )
