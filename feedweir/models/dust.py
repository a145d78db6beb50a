"""Station PM2.5 models: regression on weather and clustering of daily profiles."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    sin,
    struct,
    weekday,
    when,
)

from feedweir.feeds import POLLUTION
from feedweir.functions.numbers import clamp
from feedweir.functions.times import (
    DAY,
    date_from_timestamp,
    start_of_day,
    second_of_day,
)
from feedweir.models.regression import fit_linear
from feedweir.operators.readings import get_valid_readings
from feedweir.operators.relational import join_skewed
from feedweir.reports.air_quality import JOINED_WEATHER_COLUMNS, join_weather_asof
from feedweir.scratch import materialize, materialize_with_metric

DAY_QUARTERS = ["night", "morning", "afternoon", "evening"]


def _clipped_log1p(col_name: str) -> Column:
    return log1p(greatest(col_name, lit(0.0)))


def _weather_features() -> dict[str, Column]:
    """Build the weather and time features.

    Wind and rain reduce PM2.5, cold increases heating, and traffic has daily and weekly cycles.
    """
    reading_time = col("reading_time")
    phase = second_of_day(reading_time) * (2 * math.pi / DAY)
    return {
        "warmth": clamp(col("temperature"), -60.0, 60.0),
        "wind": clamp(col("wind_speed"), 0.0, 20.0),
        "log_wind": _clipped_log1p("wind_speed"),
        "log_rain": _clipped_log1p("rain_mm"),
        "weekend": (weekday(date_from_timestamp(reading_time)) >= 5).cast("double"),
        "daily_sin": sin(phase),
        "daily_cos": cos(phase),
        "twice_daily_sin": sin(2 * phase),
        "twice_daily_cos": cos(2 * phase),
    }


def predict_dust(pollution: DataFrame, weather: DataFrame, start: date) -> DataFrame:
    """Predict PM2.5 for each reading from ``start`` on, using only station, time and weather.

    Log PM2.5 is modelled as a station fixed effect plus a linear weather effect shared by all
    stations. Demeaning by station removes the fixed effects, so the regression does not grow with
    the number of stations. ``baseline`` is the station's mean before ``start``.
    """
    features = _weather_features()
    terms = {**features, "log_dust": _clipped_log1p("pm25")}
    readings = join_weather_asof(pollution, weather).dropna(
        subset=JOINED_WEATHER_COLUMNS
    )
    examples = materialize(readings, "examples").withColumns(terms)
    is_training = col("reading_time") < start_of_day(start)

    station_stats = (
        examples.filter(is_training)
        .groupBy("station_id")
        .agg(
            avg("pm25").alias("baseline"),
            F.max("log_dust").alias("highest"),
            struct(*(avg(name).alias(name) for name in terms)).alias("usual"),
        )
    )
    demeaned = join_skewed(
        examples, materialize(station_stats, "stations"), ["station_id"]
    ).withColumns({name: col(name) - col(f"usual.{name}") for name in terms})
    effect = fit_linear(demeaned.filter(is_training), list(features), "log_dust")
    predicted = expm1(clamp(col("usual.log_dust") + effect, 0.0, col("highest")))
    return demeaned.filter(~is_training).select(
        "station_id", "reading_time", "pm25", "baseline", predicted.alias("predicted")
    )


def cluster_days(
    pollution: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster station-days with k-means on their mean PM2.5 in each quarter of the day."""
    reading_time = col("reading_time")
    quarter = floor(second_of_day(reading_time) / (DAY // 4))
    means = [
        avg(when(quarter == index, col("pm25"))).alias(name)
        for index, name in enumerate(DAY_QUARTERS)
    ]
    readings = get_valid_readings(pollution, POLLUTION, "pm25")
    daily = readings.groupBy(
        "station_id", date_from_timestamp(reading_time).alias("date")
    ).agg(*means)
    profile = array(*DAY_QUARTERS)
    daily, has_variation = materialize_with_metric(
        daily.dropna(), "days", F.min(profile) != F.max(profile)
    )
    if not has_variation:
        return daily.withColumn("cluster", lit(0))

    points = daily.withColumn("features", array_to_vector(profile))
    # The convergence tolerance matches the stations' resolution of 0.1 micrograms per cubic metre.
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.1, predictionCol="cluster"
    ).fit(points)
    return model.transform(points).drop("features")
