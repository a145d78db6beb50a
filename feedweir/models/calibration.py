"""Calibrate low-cost sensors against each other and against official reference stations."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from feedweir.feeds import POLLUTION, SENSOR
from feedweir.functions.times import HOUR, slot
from feedweir.operators.readings import get_valid_readings, filter_valid_timestamps
from feedweir.operators.relational import (
    dispatch_by_group_size,
    join_aggregate,
    join_skewed,
)
from feedweir.scratch import materialize

SENSOR_KEY = ["city", "sensor_id"]
HOUR_KEY = ["city", "hour"]


def with_city_hour(readings: DataFrame) -> DataFrame:
    """Drop readings with a null city and add the ``hour`` bucket index."""
    city_readings = readings.filter(col("city").isNotNull())
    return city_readings.withColumn("hour", slot(col("reading_time"), HOUR))


def _aggregate_sensor_hours(sensors: DataFrame) -> DataFrame:
    readings = with_city_hour(get_valid_readings(sensors, SENSOR, "pm25"))
    return readings.groupBy(*SENSOR_KEY, "hour").agg(avg("pm25").alias("observed"))


def _fit_biases_per_city(observations: DataFrame, sweeps: int) -> DataFrame:
    """Run all iterations for each city in a single task, since cities are independent."""

    def fit_city(group: pa.Table) -> pa.Table:
        observed = group["observed"].to_numpy()
        sensor_ids, sensor_idx = np.unique(
            group["sensor_id"].to_numpy(), return_inverse=True
        )
        _, hour_idx = np.unique(group["hour"].to_numpy(), return_inverse=True)
        hours_per_sensor = np.bincount(sensor_idx)
        sensors_per_hour = np.bincount(hour_idx)
        bias = np.zeros(len(sensor_ids))
        for _ in range(sweeps):
            level = (
                np.bincount(hour_idx, observed - bias[sensor_idx]) / sensors_per_hour
            )
            bias = (
                np.bincount(sensor_idx, observed - level[hour_idx]) / hours_per_sensor
            )
        city = group["city"][: len(sensor_ids)]
        return pa.table(
            {
                "city": city,
                "sensor_id": sensor_ids,
                "hours": hours_per_sensor,
                "bias": bias,
            }
        )

    schema = "city string, sensor_id bigint, hours bigint, bias double"
    return observations.groupBy("city").applyInArrow(fit_city, schema)


def _fit_biases_with_joins(observations: DataFrame, sweeps: int) -> DataFrame:
    """Run each iteration as joins and aggregations, for cities too large for a single task."""
    observations = materialize(observations, "large-cities")
    observed = col("observed")
    with_bias = observations.withColumn("bias", lit(0.0))
    for _ in range(sweeps):
        levels = with_bias.groupBy(*HOUR_KEY).agg(
            avg(observed - col("bias")).alias("level")
        )
        biases = (
            join_aggregate(observations, levels, HOUR_KEY)
            .groupBy(*SENSOR_KEY)
            .agg(count("*").alias("hours"), avg(observed - col("level")).alias("bias"))
        )
        biases = materialize(biases, "biases")
        with_bias = join_skewed(observations, biases, SENSOR_KEY)
    return biases


def estimate_sensor_biases(
    sensors: DataFrame, sweeps: int = 10, max_city_hours: int = 2_000_000
) -> DataFrame:
    """Estimate each sensor's constant offset from the other sensors in its city.

    Sensors report at different hours, so their raw means are not comparable. This fits
    ``observed = city-hour level + sensor bias`` with ``sweeps`` iterations of alternating least
    squares. Cities with up to ``max_city_hours`` sensor-hour rows (about 100 MB by default) are
    fitted in a single task.
    """
    return dispatch_by_group_size(
        materialize(_aggregate_sensor_hours(sensors), "sensor-hours"),
        ["city"],
        partial(_fit_biases_per_city, sweeps=sweeps),
        partial(_fit_biases_with_joins, sweeps=sweeps),
        max_city_hours,
    )


def fit_calibration_lines(
    sensors: DataFrame,
    pollution: DataFrame,
    max_pm25: float = 150.0,
    min_hours: int = 10,
) -> DataFrame:
    """Fit a least-squares line mapping each sensor's hourly means to its city's station means.

    Values outside 0 to ``max_pm25`` are excluded because low-cost sensors are nonlinear there.
    """
    in_range = col("pm25").between(0, max_pm25)
    station_means = (
        with_city_hour(filter_valid_timestamps(pollution.filter(in_range), POLLUTION))
        .groupBy(*HOUR_KEY)
        .agg(avg("pm25").alias("official"))
    )
    x, y = col("observed"), col("official")
    slope = try_divide(covar_pop(x, y), var_pop(x))
    residual_var = var_pop(y) - slope * covar_pop(x, y)
    # An exact fit leaves only floating-point error, which the square root would amplify.
    rmse = when(residual_var > 1e-14 * var_pop(y), sqrt(residual_var)).otherwise(0.0)
    return (
        join_aggregate(
            _aggregate_sensor_hours(sensors.filter(in_range)), station_means, HOUR_KEY
        )
        .groupBy(*SENSOR_KEY)
        .agg(
            count("*").alias("hours"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            rmse.alias("rmse"),
            (F.max(x) - F.min(x)).alias("span"),
        )
        .filter((col("hours") >= min_hours) & (col("span") > 0.001))
        .drop("span")
    )
