"""Exact medians per key, computed from histograms without sorting or collecting the values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    floor,
    lit,
    log1p,
    shiftright,
    signum,
)

from feedweir.operators.relational import join_skewed, union_all
from feedweir.scratch import materialize_with_metric


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int = 4096
) -> DataFrame:
    """Return each key's ``median``: the value at rank ceil(n/2) among its n finite values.

    Each pass builds a histogram and keeps the bin containing the median. The first histogram is
    logarithmic and each later one subdivides that bin, until one distinct value remains. This
    takes one or two passes over ``df`` for measurement data, and a task only ever needs a key's
    histogram rather than all of its rows.
    """
    value = col(value_col)
    low = col("low")
    high = col("high")
    rank = col("place")
    key_window = Window.partitionBy(*keys)
    cumulative = key_window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    candidates = df.withColumns(
        {
            "bin": floor(signum(value) * log1p(F.abs(value)) * bins),
            "place": lit(None).cast("bigint"),
        }
    )
    median_dfs = []
    unresolved = True
    while unresolved:
        histogram = candidates.groupBy(*keys, "bin").agg(
            count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            first(rank).alias("place"),
        )
        median_rank = shiftright(F.sum("size").over(key_window) + 1, 1)
        preceding_count = F.sum("size").over(cumulative) - col("size")
        median_bins = (
            histogram.withColumn("place", coalesce(rank, median_rank) - preceding_count)
            .filter(rank.between(1, col("size")))
            .select(*keys, low, high, rank)
        )
        median_bins, unresolved = materialize_with_metric(
            median_bins, "median-bins", count_if(low < high)
        )
        median_dfs.append(
            median_bins.filter(low == high).select(*keys, low.alias("median"))
        )
        candidates = (
            join_skewed(df, median_bins.filter(low < high), keys)
            .filter(value.between(low, high))
            .withColumn("bin", floor((value - low) / (high - low) * bins))
        )
    return union_all(median_dfs)
