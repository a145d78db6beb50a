"""Data quality reports for the measurement feeds: completeness, timeliness and duplication."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from feedweir.feeds import Feed
from feedweir.functions.keys import folder_date
from feedweir.functions.numbers import is_valid_measurement, matches, usable
from feedweir.functions.times import date_from_timestamp
from feedweir.operators.components import connected_components
from feedweir.operators.readings import (
    audit_counts,
    drop_undated,
    filter_valid_timestamps,
    union_feeds,
    with_date,
)
from feedweir.operators.relational import join_aggregate
from feedweir.scratch import materialize


def _upload_date() -> Column:
    return date_from_timestamp(col("uploaded_at"))


def audit_row_counts(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each feed's rows before and after the date filter, and its files with dropped rows."""

    def audit_feed(feed: Feed, df: DataFrame) -> DataFrame:
        counts_by_file = with_date(df, feed).groupBy("source_key").agg(*audit_counts())
        return counts_by_file.agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("rows_in", "rows_valid")
            ),
            count("*").alias("files"),
            count_if(col("rows_valid") < col("rows_in")).alias("files_with_losses"),
        )

    return union_feeds({feed: audit_feed(feed, df) for feed, df in feeds.items()})


def count_daily_readings(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count readings and distinct devices per date in each loaded table."""
    readings = union_feeds(
        {
            feed: table.select("date", col(feed.device).alias("device"))
            for feed, table in tables.items()
        }
    )
    return readings.groupBy("feed", "date").agg(
        count("*").alias("readings"), count_distinct("device").alias("devices")
    )


def profile_columns(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile each measurement's nulls, invalid values and distribution in one scan per feed."""

    def build_column_stats(name: str) -> Column:
        value = usable(name)
        return struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("nulls"),
            count_if(~is_valid_measurement(name)).alias("faults"),
            count(value).alias("usable"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
        )

    def profile_feed(feed: Feed, df: DataFrame) -> DataFrame:
        column_stats = array(*map(build_column_stats, feed.measurements))
        return df.agg(column_stats.alias("columns")).select(inline("columns"))

    return union_feeds({feed: profile_feed(feed, df) for feed, df in feeds.items()})


def compute_arrival_lag(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count readings by feed, city and arrival lag in days, with the cumulative share arrived."""
    lag = date_diff(_upload_date(), date_from_timestamp(col("reading_time"))).alias(
        "lag_days"
    )
    lags = union_feeds(
        {
            feed: filter_valid_timestamps(df.dropna(subset="city"), feed).select(
                "city", lag, "source_key"
            )
            for feed, df in feeds.items()
        }
    )
    counts = lags.groupBy("feed", "city", "lag_days").agg(
        count("*").alias("readings"), count_distinct("source_key").alias("files")
    )
    # Each window partition has only one row per lag, regardless of the city's reading count.
    city_window = Window.partitionBy("feed", "city")
    running_total = F.sum("readings").over(city_window.orderBy("lag_days"))
    return counts.withColumn(
        "share_arrived", running_total / F.sum("readings").over(city_window)
    )


def misfiled_lines(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find files with rows that don't match the folder date, which by-day archiving misplaces."""
    dated_rows = union_feeds(
        {
            feed: drop_undated(with_date(df, feed)).select("source_key", "date")
            for feed, df in feeds.items()
        }
    )
    daily_counts = dated_rows.groupBy("feed", "source_key", "date").count()
    is_misfiled = col("date") != col("folder_date")
    return (
        daily_counts.withColumn("folder_date", folder_date(col("source_key")))
        .groupBy("feed", "source_key", "folder_date")
        .agg(
            F.sum("count").alias("dated_lines"),
            F.sum(when(is_misfiled, col("count"))).alias("misfiled_lines"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(col("misfiled_lines") > 0)
    )


def estimate_distinct_readings(sensors: DataFrame) -> DataFrame:
    """Count rows and estimate distinct readings per upload date and overall (period ``all``).

    Only one HyperLogLog sketch of at most 16 kB is shuffled per task and day. The standard error
    is 0.6%.
    """
    reading_hash = xxhash64("sensor_id", "time_nano")
    daily_sketches = (
        sensors.dropna(subset=["sensor_id", "time_nano"])
        .groupBy(_upload_date().alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(reading_hash, 15).alias("sketch"),
        )
    )
    overall = daily_sketches.agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("sketch").alias("sketch")
    )
    return daily_sketches.unionByName(overall, allowMissingColumns=True).select(
        coalesce(col("day").cast("string"), lit("all")).alias("period"),
        coalesce("row_count", lit(0)).alias("row_count"),
        hll_sketch_estimate("sketch").alias("readings"),
    )


def find_heavy_hitter_sensors(
    sensors: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find sensors whose estimated share of a day's uploaded rows is at least ``min_share``.

    A frequent-items sketch bounds each count's error at ``min_share / 10`` of the day's rows. At
    most ``1 / min_share`` sensors can qualify, so requesting twice as many misses none.
    """
    k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    top_k = call_function(
        "approx_top_k", col("sensor_id"), lit(k), lit(max_items_tracked)
    )
    return (
        sensors.dropna(subset="sensor_id")
        .groupBy(_upload_date().alias("upload_date"))
        .agg(top_k.alias("top"), count("*").alias("day_rows"))
        .select(
            "upload_date", inline("top").alias("sensor_id", "sensor_rows"), "day_rows"
        )
        .filter(col("sensor_rows") >= min_share * col("day_rows"))
    )


def group_overlapping_files(sensors: DataFrame) -> DataFrame:
    """Group files that share readings, directly or transitively, into connected components.

    Each file containing a shared reading gets an edge to that reading's minimum ``source_key``,
    rather than to every other file containing it.
    """
    reading_keys = ["sensor_id", "time_nano"]
    readings = sensors.filter(
        col("sensor_id").isNotNull() & matches(col("time_nano"), r"\d{19}")
    ).select(*reading_keys, "source_key", xxhash64(*reading_keys).alias("hash"))
    # Duplicates are rare, so prefilter by counting hashes, which costs eight bytes per row. Hash
    # collisions are harmless because the edges are built from the actual reading keys.
    duplicate_hashes = readings.groupBy("hash").count().filter(col("count") > 1)
    candidates = join_aggregate(
        readings, duplicate_hashes, ["hash"], "left_semi"
    ).distinct()
    candidates = materialize(candidates, "resent")
    min_source_keys = candidates.groupBy(*reading_keys).agg(
        F.min("source_key").alias("least")
    )
    edges = join_aggregate(candidates, min_source_keys, reading_keys).select(
        "source_key", "least"
    )
    roots = connected_components(edges)

    group_sizes = roots.groupBy("root").agg((count("*") + 1).alias("group_files"))
    files = sensors.select(col("source_key").alias("node")).distinct()
    grouped = files.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return join_aggregate(grouped, group_sizes, ["root"], "left").select(
        col("node").alias("source_key"),
        col("root").alias("group_key"),
        coalesce("group_files", lit(1)).alias("group_files"),
    )
