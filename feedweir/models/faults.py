"""Rank sensors for maintenance by their deviation from what peers, stations and weather predict."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    isnull,
    lag,
    lit,
    log1p,
    percentile_approx,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    shiftright,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedweir.feeds import POLLUTION, SENSOR, WEATHER
from feedweir.functions.numbers import clamp, usable
from feedweir.models.calibration import HOUR_KEY, SENSOR_KEY, with_city_hour
from feedweir.models.regression import fit_linear
from feedweir.operators.readings import get_valid_readings, filter_valid_timestamps
from feedweir.operators.relational import join_aggregate, union_all
from feedweir.operators.sequences import assign_row_numbers, assign_range_blocks
from feedweir.scratch import materialize

# Maps each fault type to its metric and the threshold at which maintenance is needed.
TOLERANCES = {
    "drifting": ("drift", 0.15),
    "stuck": ("stuck_share", 0.03),
    "spiking": ("spike_share", 0.05),
    "failing": ("fault_share", 0.1),
    "silent": ("silent_days", 6),
}

_MIN_DAYS_FOR_DRIFT = 5
# An hourly log residual further than this from the daily median (a factor of about 2.7) is a spike.
_SPIKE_THRESHOLD = 1.0


def _log_pm25() -> Column:
    return when(usable("pm25") >= 0, log1p("pm25"))


def _aggregate_sensor_hours(sensors: DataFrame) -> DataFrame:
    """Aggregate by sensor and hour. ``stuck`` flags a constant value repeated from the prior hour."""
    min_pm25 = F.min(usable("pm25"))
    max_pm25 = F.max(usable("pm25"))
    hourly = (
        with_city_hour(get_valid_readings(sensors, SENSOR))
        .groupBy(*SENSOR_KEY, "hour")
        .agg(
            count("*").alias("readings"),
            count(_log_pm25()).alias("usable"),
            avg(_log_pm25()).alias("dust"),
            when(min_pm25 == max_pm25, min_pm25).alias("only_value"),
        )
        .withColumn("day", floor(col("hour") / 24))
    )
    prev_value = lag("only_value").over(
        Window.partitionBy(*SENSOR_KEY, "day").orderBy("hour")
    )
    return hourly.withColumn("stuck", col("only_value") == prev_value).drop(
        "only_value"
    )


def _city_hour_features(
    hourly: DataFrame, pollution: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate sensor, station and weather readings by city and hour."""
    station_readings = with_city_hour(filter_valid_timestamps(pollution, POLLUTION))
    weather_readings = with_city_hour(filter_valid_timestamps(weather, WEATHER))
    sources = [
        hourly.select(*HOUR_KEY, "dust"),
        station_readings.select(*HOUR_KEY, _log_pm25().alias("official")),
        weather_readings.select(
            *HOUR_KEY,
            usable("humidity").alias("humidity"),
            usable("wind_speed").alias("wind"),
        ),
    ]
    return (
        union_all(sources)
        .groupBy(*HOUR_KEY)
        .agg(
            F.sum("dust").alias("dust_sum"),
            count("dust").alias("sensors"),
            *(avg(name).alias(name) for name in ("official", "humidity", "wind")),
        )
    )


def _with_residual(hourly: DataFrame, city_features: DataFrame) -> DataFrame:
    """Add the ``residual`` of hourly log PM2.5 from a linear model fitted across all sensors."""
    peer_mean = try_divide(col("dust_sum") - col("dust"), col("sensors") - 1)
    features = {
        "neighbours": coalesce(peer_mean, col("official")),
        "stations": coalesce(col("official"), peer_mean),
    }
    for name in ("humidity", "wind"):
        features[f"{name}_or_zero"] = clamp(coalesce(name, lit(0.0)), 0.0, 100.0)
        features[f"{name}_unknown"] = isnull(name).cast("double")
    examples = join_aggregate(hourly, city_features, HOUR_KEY).withColumns(features)
    examples = materialize(examples.select(*hourly.columns, *features), "examples")
    expected = fit_linear(
        examples.dropna(subset=["dust", "neighbours"]), list(features), "dust"
    )
    return examples.withColumn("residual", col("dust") - expected)


def _estimate_drift() -> Column:
    """Estimate the change in daily ``level`` from first to last day, shrunk by two standard errors."""
    level, day = col("level"), col("day")
    num_days = count(level)
    slope = regr_slope(level, day)
    residual_ss = greatest(
        regr_syy(level, day) - slope * regr_sxy(level, day), lit(0.0)
    )
    std_error = sqrt(try_divide(residual_ss, (num_days - 2) * regr_sxx(level, day)))
    shrunk_slope = signum(slope) * greatest(F.abs(slope) - 2 * std_error, lit(0.0))
    valid_day = when(level.isNotNull(), day)
    return when(
        num_days >= _MIN_DAYS_FOR_DRIFT,
        shrunk_slope * (F.max(valid_day) - F.min(valid_day)),
    )


def _compute_fault_metrics(residuals: DataFrame) -> DataFrame:
    """Compute daily median residuals (at most 24 values each), then fault metrics per sensor."""
    daily = residuals.groupBy(*SENSOR_KEY, "day").agg(
        count("*").alias("hours"),
        count_if("stuck").alias("stuck"),
        F.sum("readings").alias("readings"),
        F.sum("usable").alias("usable"),
        sort_array(collect_list("residual")).alias("residuals"),
    )
    daily_median = get("residuals", shiftright(size("residuals"), 1))
    spikes = F.filter(
        "residuals", lambda residual: F.abs(residual - col("level")) > _SPIKE_THRESHOLD
    )
    return (
        daily.withColumn("level", daily_median)
        .groupBy(*SENSOR_KEY)
        .agg(
            F.sum("hours").alias("hours"),
            avg("level").alias("bias"),
            _estimate_drift().alias("drift"),
            (F.sum("stuck") / F.sum("hours")).alias("stuck_share"),
            (F.sum(size(spikes)) / F.sum("hours")).alias("spike_share"),
            (1 - F.sum("usable") / F.sum("readings")).alias("fault_share"),
            F.max("day").alias("last_day"),
        )
    )


def rank_sensors_for_maintenance(
    sensors: DataFrame, pollution: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each sensor's fault metrics, most severe fault (``verdict``) and ``rank``.

    ``bias`` is the typical log residual, which calibration can remove, and ``drift`` is its change
    over time. ``stuck_share`` and ``spike_share`` are fractions of the sensor's hours, and
    ``fault_share`` is the fraction of unusable readings. ``silent_days`` is how far its last
    reporting day lags the city's median. ``score`` is the highest ratio of a metric to its
    tolerance; a score below 1 gets the verdict "ok".
    """
    hourly = materialize(_aggregate_sensor_hours(sensors), "sensor-hours")
    metrics = _compute_fault_metrics(
        _with_residual(hourly, _city_hour_features(hourly, pollution, weather))
    )
    last_days = hourly.groupBy(*SENSOR_KEY).agg(F.max("day").alias("day"))
    city_medians = last_days.groupBy("city").agg(
        percentile_approx("day", 0.5).alias("usual_last_day")
    )
    worst_fault = greatest(
        *(
            struct(
                (F.abs(metric) / tolerance).alias("score"),
                lit(verdict).alias("verdict"),
            )
            for verdict, (metric, tolerance) in TOLERANCES.items()
        )
    )
    silent_days = greatest(col("usual_last_day") - col("last_day"), lit(0))
    scored = (
        join_aggregate(metrics, city_medians, ["city"])
        .withColumn("silent_days", silent_days)
        .withColumn("score", worst_fault["score"])
        .withColumn(
            "verdict",
            when(worst_fault["score"] >= 1, worst_fault["verdict"]).otherwise("ok"),
        )
        .drop("last_day", "usual_last_day")
    )
    order_by = [desc("score"), *SENSOR_KEY]
    # Materialize so floating-point differences on recomputation cannot move a row between blocks.
    blocks = assign_range_blocks(materialize(scored, "scores"), *order_by)
    return assign_row_numbers(blocks, [], order_by, "rank")
