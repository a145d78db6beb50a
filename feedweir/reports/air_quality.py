"""PM2.5 and weather reports by station, sensor and city, from raw feed rows or loaded tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    lead,
    lit,
    make_dt_interval,
    percentile_approx,
    stddev_pop,
    try_divide,
    unix_seconds,
    when,
)

from feedweir.feeds import POLLUTION, SENSOR, WEATHER
from feedweir.functions.numbers import is_valid_measurement, usable
from feedweir.functions.times import (
    DAY,
    HOUR,
    date_from_timestamp,
    hour_start,
    nanos_to_seconds,
    slot,
)
from feedweir.operators.medians import exact_median
from feedweir.operators.readings import (
    get_valid_readings,
    drop_undated,
    filter_valid_timestamps,
    with_date,
)
from feedweir.operators.relational import (
    MAX_GROUP_ROWS,
    dispatch_by_group_size,
    join_skewed,
    union_all,
)
from feedweir.operators.sequences import asof_join, find_runs_in_blocks, trailing_mean
from feedweir.scratch import materialize

JOINED_WEATHER_COLUMNS = ["temperature", "wind_speed", "rain_mm"]


def _get_station_pm25(pollution: DataFrame) -> DataFrame:
    """Deduplicate readings by station and time, keeping the maximum valid ``pm25``."""
    readings = get_valid_readings(pollution, POLLUTION, "pm25")
    return readings.groupBy("station_id", "reading_time").agg(
        F.max("pm25").alias("pm25")
    )


def _get_sensor_pm25(sensors: DataFrame) -> DataFrame:
    """Return valid PM2.5 readings with numeric timestamps, which are cheaper to shuffle."""
    return get_valid_readings(sensors, SENSOR, "pm25").select(
        "sensor_id", "nanos", "pm25"
    )


def summarize_daily_weather(weather: DataFrame) -> DataFrame:
    """Aggregate weather statistics by city and day. The input must have a ``date`` column."""
    return (
        weather.filter(col("city") != "")
        .groupBy("city", "date")
        .agg(
            count("*").alias("readings"),
            F.min(usable("temperature")).alias("min_temperature"),
            F.max(usable("temperature")).alias("max_temperature"),
            avg(usable("humidity")).alias("mean_humidity"),
            F.max(usable("wind_speed")).alias("max_wind_speed"),
        )
    )


def aggregate_hourly_pm25(sensors: DataFrame) -> DataFrame:
    """Compute hourly PM2.5 statistics per sensor from deduplicated readings."""
    hour = hour_start(nanos_to_seconds(col("nanos"))).alias("hour_start")
    return (
        _get_sensor_pm25(sensors)
        .distinct()
        .groupBy("sensor_id", hour)
        .agg(
            count("*").alias("readings"),
            avg("pm25").alias("mean_pm25"),
            F.min("pm25").alias("min_pm25"),
            F.max("pm25").alias("max_pm25"),
        )
    )


def estimate_pm25_quantiles(sensors: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate PM2.5 p50, p90 and p99 per city, with relative rank error at most ``rank_error``."""
    quantiles = percentile_approx("pm25", [0.5, 0.9, 0.99], int(1 / rank_error))
    return (
        sensors.filter(col("city").isNotNull() & is_valid_measurement("pm25"))
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def join_weather_asof(
    pollution: DataFrame, weather: DataFrame, tolerance_hours: int = 3
) -> DataFrame:
    """As-of join each PM2.5 reading to its station's latest weather within ``tolerance_hours``."""
    weather_readings = (
        get_valid_readings(weather, WEATHER)
        .groupBy("station_id", col("reading_time").alias("weather_time"))
        .agg(*(F.max(usable(name)).alias(name) for name in JOINED_WEATHER_COLUMNS))
    )
    pm25_readings = _get_station_pm25(pollution)
    return asof_join(
        pm25_readings,
        weather_readings,
        ["station_id"],
        "reading_time",
        "weather_time",
        tolerance_hours * HOUR,
    )


def compute_rolling_pm25(pollution: DataFrame) -> DataFrame:
    """Compute each station's trailing 24-hour mean PM2.5 at every reading."""
    means = trailing_mean(
        _get_station_pm25(pollution), ["station_id"], "reading_time", "pm25", DAY
    )
    return means.withColumnsRenamed({"count": "readings_24h", "mean": "mean_24h"})


def find_pm25_episodes(
    pollution: DataFrame, threshold: float = 50.0, max_gap_hours: int = 6
) -> DataFrame:
    """Find each station's runs of PM2.5 above ``threshold``, split at gaps over ``max_gap_hours``."""
    readings = _get_station_pm25(pollution).withColumns(
        {"high": col("pm25") > threshold, "block": slot(col("reading_time"), DAY)}
    )
    max_gap = make_dt_interval(hours=lit(max_gap_hours))
    runs = find_runs_in_blocks(
        readings,
        ["station_id"],
        order="reading_time",
        state="high",
        adjoins=lambda prev_time, next_time: next_time <= prev_time + max_gap,
        peaks=["pm25"],
    )
    return runs.filter("high").select(
        "station_id",
        col("first").alias("start_time"),
        col("last").alias("end_time"),
        col("length").alias("readings"),
        col("pm25").alias("peak_pm25"),
    )


def find_reading_gaps(
    sensors: DataFrame, threshold_seconds: int = 2 * HOUR
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a sensor's consecutive readings.

    No such gap fits inside a time bucket of that width, so only each bucket's first and last
    readings matter. At the default threshold, the window sorts at most 12 rows per sensor per day,
    regardless of reporting frequency.
    """
    reading_time = col("reading_time")
    bucket_bounds = (
        get_valid_readings(sensors, SENSOR)
        .groupBy("sensor_id", slot(reading_time, threshold_seconds))
        .agg(
            F.min(reading_time).alias("first"), F.max(reading_time).alias("silent_from")
        )
    )
    next_reading_time = lead("first").over(
        Window.partitionBy("sensor_id").orderBy("first")
    )
    gap_seconds = unix_seconds("silent_until") - unix_seconds("silent_from")
    return (
        bucket_bounds.select(
            "sensor_id", "silent_from", next_reading_time.alias("silent_until")
        )
        .withColumn("silent_seconds", gap_seconds)
        .filter(col("silent_seconds") > threshold_seconds)
    )


def _abs_deviation() -> Column:
    return F.abs(col("pm25") - col("median_pm25"))


def _add_median_mad_by_sorting(sensors: DataFrame) -> DataFrame:
    """Deduplicate and add each sensor's median and median absolute deviation in one shuffle."""

    def sensor_median(col_name: str) -> Column:
        median_expr = expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col_name})")
        return median_expr.over(Window.partitionBy("sensor_id"))

    readings = _get_sensor_pm25(sensors).repartition("sensor_id").distinct()
    with_deviations = readings.withColumn(
        "median_pm25", sensor_median("pm25")
    ).withColumn("distance", _abs_deviation())
    return with_deviations.withColumn("deviation", sensor_median("distance"))


def _add_median_mad_by_counting(sensors: DataFrame) -> DataFrame:
    """Deduplicate and add the median and MAD for sensors with too many readings for one task."""
    keys = ["sensor_id"]
    readings = materialize(_get_sensor_pm25(sensors).distinct(), "readings")
    medians = exact_median(readings, keys, "pm25").withColumnRenamed(
        "median", "median_pm25"
    )
    with_deviations = join_skewed(readings, medians, keys).withColumn(
        "distance", _abs_deviation()
    )
    mad_by_sensor = exact_median(with_deviations, keys, "distance").withColumnRenamed(
        "median", "deviation"
    )
    return join_skewed(with_deviations, mad_by_sensor, keys)


def find_pm25_outliers(
    sensors: DataFrame,
    mad_threshold: float = 10.0,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find readings more than ``mad_threshold`` MADs from their sensor's median.

    Sensors with a MAD (median absolute deviation) of 0 are treated as stuck and excluded, since
    they provide no baseline for detecting outliers.
    """
    readings = dispatch_by_group_size(
        sensors,
        ["sensor_id"],
        _add_median_mad_by_sorting,
        _add_median_mad_by_counting,
        max_group_rows,
    )
    mad = col("deviation")
    outliers = readings.filter((mad > 0) & (col("distance") > mad_threshold * mad))
    time_nano = col("nanos").cast("string").alias("time_nano")
    return outliers.select("sensor_id", time_nano, "pm25", "median_pm25", "deviation")


def _select_daily_visitors(estimates: DataFrame) -> DataFrame:
    return estimates.select("place", "for_date", "estimated_no_people").toDF(
        "city", "date", "visitors"
    )


def city_days(
    weather: DataFrame, pollution: DataFrame, sensors: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Aggregate all feeds by city and date, and join the current ``visitors`` estimate.

    The feeds are unioned before aggregating, which needs one small shuffle and avoids outer joins
    between them.
    """
    feed_specs = [
        (
            WEATHER,
            weather,
            {"wind": usable("wind_speed"), "warmth": usable("temperature")},
        ),
        (POLLUTION, pollution, {"station_pm25": usable("pm25")}),
        (SENSOR, sensors, {"sensor_pm25": usable("pm25")}),
    ]
    unioned = union_all(
        drop_undated(with_date(df.filter(col("city") != ""), feed))
        .withColumns({**metrics, feed.name: lit(True)})
        .select("city", "date", feed.name, *metrics)
        for feed, df, metrics in feed_specs
    )
    daily_stats = unioned.groupBy("city", "date").agg(
        *(count(feed.name).alias(f"{feed.name}_rows") for feed, _, _ in feed_specs),
        avg("wind").alias("mean_wind_speed"),
        F.max("warmth").alias("max_temperature"),
        avg("station_pm25").alias("station_pm25"),
        avg("sensor_pm25").alias("sensor_pm25"),
    )
    return daily_stats.join(_select_daily_visitors(estimates), ["city", "date"], "left")


def correlate_visitors_with_pm25(
    pollution: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation between daily visitors and mean PM2.5 for each city.

    The correlation is null if there are fewer than three days or either series is constant.
    """
    daily_pm25 = (
        filter_valid_timestamps(
            pollution.filter(is_valid_measurement("pm25")), POLLUTION
        )
        .groupBy("city", date_from_timestamp(col("reading_time")).alias("date"))
        .agg(avg("pm25").alias("pm25"))
    )
    # Use a tolerance because means of a constant value can differ by floating-point error.
    pm25_varies = stddev_pop("pm25") > 1e-13 * F.abs(avg("pm25"))
    correlation = try_divide(
        covar_pop("visitors", "pm25"), stddev_pop("visitors") * stddev_pop("pm25")
    )
    return (
        daily_pm25.join(_select_daily_visitors(estimates), ["city", "date"])
        .groupBy("city")
        .agg(
            count("*").alias("days"),
            avg("visitors").alias("mean_visitors"),
            avg("pm25").alias("mean_pm25"),
            when((count("*") >= 3) & pm25_varies, correlation).alias("correlation"),
        )
    )
