"""Relational helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct

from feedweir.scratch import materialize_with_metric
from feedweir.session import enable_skew_splitting

# Maximum rows per key to process in a single task; sorting this many takes about a second.
MAX_GROUP_ROWS = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without having downstream filters recompute it.

    Predicate pushdown through a projection inlines the expression at every reference in the
    filter. Spark doesn't push the filter below a generator, so ``expr`` is evaluated only once.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with null sorting lowest and NaN highest.

    The remaining columns break ties, so the result doesn't depend on row order. Unlike a ranking
    window, this aggregates map-side: a hot key shuffles only one row per task.
    """
    other_cols = [
        name for name in df.columns if name not in {*keys, *order_by, *aggregates}
    ]
    aggs = [expr.alias(name) for name, expr in aggregates.items()]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("latest"), *aggs
    )
    return latest.select(*keys, "latest.*", *aggregates)


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    Spark broadcasts ``lookup`` if it is small enough, and otherwise splits the skewed partitions
    of ``df`` across several tasks.
    """
    enable_skew_splitting(df.sparkSession)
    return df.join(lookup, list(keys), how)


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``join_skewed`` to a lookup table that was just aggregated by the join keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and such a
    lookup wouldn't need one. The rebalance hint adds a shuffle to restore the split.
    """
    return join_skewed(df, aggregated.hint("rebalance"), keys, how)


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
    limit: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``small`` to keys with at most ``limit`` rows, and ``large`` to the others.

    Both must produce the same result. ``small`` may process a key in one task, usually with a
    single shuffle, so only hot keys incur the cost of being distributed across tasks. Rows with
    a null key belong to no group and go to ``small``.
    """
    hot_keys = (
        df.groupBy(*keys).count().filter(col("count") > limit).dropna().select(*keys)
    )
    hot_keys, hot_key_count = materialize_with_metric(hot_keys, "hot-keys", count("*"))
    if not hot_key_count:
        return small(df)
    small_result = small(join_skewed(df, hot_keys, keys, "left_anti"))
    return small_result.unionByName(large(join_skewed(df, hot_keys, keys, "left_semi")))
