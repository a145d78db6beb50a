"""Resample each station's pollutants to an hourly series, interpolating short gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from feedweir.feeds import POLLUTION
from feedweir.functions.numbers import usable
from feedweir.functions.times import HOUR, slot
from feedweir.operators.readings import get_valid_readings


def resample_pollutants_hourly(
    pollution: DataFrame, max_gap_hours: int = 6
) -> DataFrame:
    """Compute hourly means per station and pollutant, using the maximum value at each timestamp.

    Missing hours between observed hours that start at most ``max_gap_hours`` apart are linearly
    interpolated and flagged as ``filled``. Window partitions hold one row per hour, so their size
    is bounded by the time range for any station.
    """
    pollutants = POLLUTION.measurements
    grouped = get_valid_readings(pollution, POLLUTION).groupBy(
        "station_id", "reading_time"
    )
    hourly_means = (
        grouped.agg(*(F.max(usable(name)).alias(name) for name in pollutants))
        .unpivot(["station_id", "reading_time"], pollutants, "pollutant", "value")
        .dropna(subset="value")
        .groupBy(
            "station_id", "pollutant", slot(col("reading_time"), HOUR).alias("hour")
        )
        .agg(avg("value").alias("value"), count("*").alias("readings"))
    )
    window = Window.partitionBy("station_id", "pollutant").orderBy("hour")
    hour, value, gap, step = map(col, ("hour", "value", "gap", "step"))
    lead_cols = {
        "gap": lead(hour).over(window) - hour,
        "next": lead(value).over(window),
    }
    steps = sequence(lit(0), when(gap <= max_gap_hours, gap - 1).otherwise(0))
    interpolated = value + (col("next") - value) * step / gap
    return (
        hourly_means.withColumns(lead_cols)
        .withColumn("step", explode(steps))
        .select(
            "station_id",
            "pollutant",
            timestamp_seconds((hour + step) * HOUR).alias("hour_start"),
            when(step > 0, interpolated).otherwise(value).alias("value"),
            when(step > 0, 0).otherwise(col("readings")).alias("readings"),
            (step > 0).alias("filled"),
        )
    )
