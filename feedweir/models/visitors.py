"""Forecast daily visitors."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_diff,
    exp,
    explode,
    greatest,
    lit,
    ln,
    map_from_entries,
    median,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    try_divide,
    try_element_at,
    weekday,
)

from feedweir.functions.numbers import clamp

# Fraction of a place's historical trend that is assumed to continue.
_TREND_DAMPING = 0.7


def forecast_visitors(
    estimates: DataFrame, start: date, days: int = 7, min_history: int = 14
) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each place with enough history.

    The forecast is the place's weekday median, which is robust to occasional zeros and holidays,
    multiplied by its damped trend. ``baseline`` is the historical mean and ``actual`` is the
    estimate reported for that day. There is one estimate per place and day, so group sizes are
    bounded by the number of days.
    """
    day_offset = date_diff("for_date", lit(start))
    visitors = col("estimated_no_people")
    weekday_stats = (
        estimates.filter(day_offset < 0)
        .groupBy("place", weekday("for_date").alias("weekday"))
        .agg(
            count("*").alias("days"),
            F.sum(visitors.cast("double")).alias("total"),
            struct(
                median(visitors).alias("level"), avg(day_offset).alias("centre")
            ).alias("usual"),
            regr_sxy(ln(visitors), day_offset).alias("co_spread"),
            regr_sxx(ln(visitors), day_offset).alias("spread"),
        )
    )
    place_stats = (
        weekday_stats.groupBy("place")
        .agg(
            F.sum("days").alias("days"),
            (F.sum("total") / F.sum("days")).alias("baseline"),
            map_from_entries(collect_list(struct("weekday", "usual"))).alias("week"),
            try_divide(F.sum("co_spread"), F.sum("spread")).alias("daily_growth"),
        )
        .filter(col("days") >= min_history)
    )
    horizon = sequence(lit(start), lit(start + timedelta(days - 1)))
    seasonal = try_element_at("week", weekday("for_date"))
    growth = coalesce(
        _TREND_DAMPING * col("daily_growth") * (day_offset - seasonal["centre"]), lit(0)
    )
    predicted = coalesce(
        seasonal["level"] * exp(clamp(growth, -0.3, 0.3)), col("baseline")
    )
    return (
        place_stats.withColumn("for_date", explode(horizon))
        .join(
            estimates.filter(day_offset.between(0, days - 1)),
            ["place", "for_date"],
            "left",
        )
        .select(
            "place",
            "for_date",
            visitors.alias("actual"),
            "baseline",
            greatest(predicted, lit(0.0)).alias("predicted"),
        )
    )
