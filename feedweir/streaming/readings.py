"""Streaming queries over the measurement feeds.

Readings can be redelivered or arrive months late, so no watermark is safe, and Spark's state store
would grow as large as the data lake. These streams use their date-partitioned tables as state
instead, and each micro-batch reads back only the rows around its own devices and time range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, make_dt_interval, sequence
from pyspark.sql.streaming import StreamingQuery

from feedweir.feeds import POLLUTION, WEATHER, Feed
from feedweir.functions.keys import is_csv_file
from feedweir.functions.times import HOUR, date_from_timestamp, slot
from feedweir.operators.csv_files import bind_by_name
from feedweir.operators.readings import (
    get_valid_readings,
    drop_undated,
    prepare_for_load,
    union_feeds,
)
from feedweir.operators.relational import join_skewed, latest_per_key
from feedweir.plans.ingest import filter_loadable_files
from feedweir.scratch import materialize
from feedweir.sources.csv_lines import read_csv_lines
from feedweir.sources.csv_tree import stream_file_manifest
from feedweir.sources.distinct_table import DistinctTable
from feedweir.sources.keyed_table import KeyedTable
from feedweir.sources.object_store import FolderStore
from feedweir.streaming.batches import start_batches, start_upserts

PAIRS_SCHEMA = (
    "station_id bigint, pollution_time timestamp, pm25 double, weather_time timestamp,"
    " wind_speed double, date date"
)


def _readings_table(spark: SparkSession, feed: Feed, path: str) -> DistinctTable:
    if feed.counts_nanos:
        return DistinctTable(spark, path, feed.device, "timestamp")
    return DistinctTable(spark, path, feed.device, feed.time, time_is_text=True)


def stream_ingest(
    lines_df: DataFrame,
    feed: Feed,
    target_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate and append rows that have a date. A corrected reading is appended as a new row."""
    dated_df = drop_undated(prepare_for_load(lines_df, feed))
    table = _readings_table(lines_df.sparkSession, feed, target_path)
    return start_batches(
        dated_df,
        lambda batch_df, _: table.add(batch_df),
        checkpoint_path,
        trigger_interval,
    )


def stream_ingest_files(
    spark: SparkSession,
    feed: Feed,
    source_path: str,
    target_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like ``stream_ingest``, for CSV files with varying headers arriving under ``source_path``.

    Columns are matched by name. A file that can't be read, or has no time column, is recorded in
    the target's ``set_aside_table`` and does not fail the stream.
    """
    store = FolderStore(source_path)
    table = _readings_table(spark, feed, target_path)

    def load_batch(files_df: DataFrame, _: str) -> None:
        loadable_df, _ = filter_loadable_files(
            store, files_df.filter(is_csv_file(col("object_key"))), feed, target_path
        )
        lines_df = bind_by_name(
            read_csv_lines(store, loadable_df), feed.columns, keep_nan=True
        )
        table.add(drop_undated(prepare_for_load(lines_df, feed)))

    return start_batches(
        stream_file_manifest(spark, source_path),
        load_batch,
        checkpoint_path,
        trigger_interval,
    )


def latest_pm25_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each station's latest reading. Ties go to the most recent upload."""
    schema = (
        "station_id bigint, reading_time timestamp, pm25 double, uploaded_at timestamp"
    )
    order_by = ["reading_time", "uploaded_at", "pm25"]
    return KeyedTable(spark, path, schema, ["station_id"], order_by)


def stream_latest_pm25(
    pollution_df: DataFrame,
    table: KeyedTable,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each station's latest PM2.5 reading. The state is one row per station."""
    readings_df = get_valid_readings(pollution_df, POLLUTION, "pm25").select(
        *table.keys, *table.order_by
    )
    latest_df = latest_per_key(readings_df, table.keys, table.order_by)
    return start_upserts(latest_df, table, checkpoint_path, trigger_interval)


def _join_readings(pollution_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Range-join each station's readings at most an hour apart, using two-hour bins as a join key."""

    def select_feed(readings_df: DataFrame, feed: Feed, measurement: str) -> DataFrame:
        return readings_df.filter(col("feed") == feed.name).select(
            "station_id",
            col("reading_time").alias(f"{feed.name}_time"),
            col("value").alias(measurement),
        )

    tolerance = make_dt_interval(hours=lit(1))
    pollution_time = col("pollution_time")
    earliest = col("weather_time") - tolerance
    latest = col("weather_time") + tolerance
    time_bins = sequence(slot(earliest, 2 * HOUR), slot(latest, 2 * HOUR))
    pm25_df = select_feed(pollution_df, POLLUTION, "pm25").withColumn(
        "block", slot(pollution_time, 2 * HOUR)
    )
    wind_df = select_feed(weather_df, WEATHER, "wind_speed").withColumn(
        "block", explode(time_bins)
    )
    pairs_df = join_skewed(pm25_df, wind_df, ["station_id", "block"]).filter(
        pollution_time.between(earliest, latest)
    )
    return pairs_df.drop("block").withColumn(
        "date", date_from_timestamp(pollution_time)
    )


def stream_dust_wind_pairs(
    pollution_df: DataFrame,
    weather_df: DataFrame,
    target_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join each PM2.5 reading to every wind speed measured at that station within an hour of it.

    The two feeds may arrive in any order. Each pair is appended once to the date-partitioned table
    at ``target_path``, when its second reading arrives. Join state is stored in
    ``<target_path>/_readings``.
    """
    spark = pollution_df.sparkSession
    pairs_table = DistinctTable(spark, target_path, "station_id", "pollution_time")
    state_table = DistinctTable(
        spark, f"{target_path}/_readings", "station_id", "reading_time"
    )

    def extract_measurement(
        lines_df: DataFrame, feed: Feed, measurement: str
    ) -> DataFrame:
        return get_valid_readings(lines_df, feed, measurement).select(
            "station_id",
            "reading_time",
            col(measurement).alias("value"),
            date_from_timestamp(col("reading_time")).alias("date"),
        )

    def join_batch(batch_df: DataFrame, _: str) -> None:
        incoming_df = materialize(batch_df.distinct(), "readings")
        existing_df = materialize(state_table.near(incoming_df, reach_hours=1), "near")
        new_df = materialize(state_table.unseen(incoming_df, existing_df), "unseen")
        # Write the pairs before the state, so a reading still counts as new if the batch is interrupted.
        pairs_table.add(
            _join_readings(new_df, new_df.unionByName(existing_df)).unionByName(
                _join_readings(existing_df, new_df)
            )
        )
        state_table.append(new_df)

    readings_df = union_feeds(
        {
            POLLUTION: extract_measurement(pollution_df, POLLUTION, "pm25"),
            WEATHER: extract_measurement(weather_df, WEATHER, "wind_speed"),
        }
    )
    return start_batches(readings_df, join_batch, checkpoint_path, trigger_interval)
