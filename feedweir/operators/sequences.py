"""Ordered per-key operations for keys with too many rows to sort in one task.

Each key's rows are split into blocks: contiguous sort ranges identified by an ascending ``block``
column. Window functions run within a block, and only block summaries are combined across blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    make_dt_interval,
    max_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
)

from feedweir.functions.times import slot
from feedweir.operators.relational import union_all
from feedweir.scratch import materialize

# Takes the order values of two consecutive rows and returns whether they can be in the same run.
AdjacencyPredicate = Callable[[Column, Column], Column]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def assign_range_blocks(df: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition rows into even blocks, materialized because the boundaries are sampled."""
    blocks = df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    return materialize(blocks, "blocks")


def assign_row_numbers(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Replace ``block`` with a 1-based row number per key. Scans ``blocks`` twice."""
    # This window covers an entire key, but has only one row per block.
    prior_count = F.sum("count").over(
        _preceding_window(Window.partitionBy(*keys).orderBy("block"))
    )
    block_sizes = blocks.groupBy(*keys, "block").count()
    offsets = block_sizes.select(
        *keys, "block", coalesce(prior_count, lit(0)).alias("offset")
    )
    block_row_number = row_number().over(
        Window.partitionBy(*keys, "block").orderBy(*order)
    )
    numbered = blocks.withColumn(output_col, block_row_number).join(
        offsets, [*keys, "block"]
    )
    return numbered.withColumn(output_col, col("offset") + col(output_col)).drop(
        "block", "offset"
    )


def _merge_adjacent_runs(
    segments: DataFrame,
    group_cols: Sequence[str],
    state: str,
    adjoins: AdjacencyPredicate | None,
    peaks: Sequence[str],
) -> DataFrame:
    """Merge consecutive run segments within each group and number the results as ``run``."""
    window = Window.partitionBy(*group_cols).orderBy("first")
    previous, first = col("before"), col("first")
    # A segment with a non-null ``following`` already ended within its block.
    continues_run = previous["following"].isNull() & previous[state].eqNullSafe(
        col(state)
    )
    if adjoins:
        continues_run &= adjoins(previous["last"], first)
    starts_run = previous.isNull() | ~continues_run
    lag_lead_cols = {
        "before": lag(struct(state, "last", "following")).over(window),
        "following": coalesce("following", lead(first).over(window)),
    }
    return (
        segments.withColumns(lag_lead_cols)
        .withColumn(
            "run", F.sum(starts_run.cast("int")).over(_cumulative_window(window))
        )
        .groupBy(*group_cols, "run")
        .agg(
            F.first(state).alias(state),
            F.min(first).alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            max_by("following", "last").alias("following"),
            *(F.max(name).alias(name) for name in peaks),
        )
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    state: str,
    adjoins: AdjacencyPredicate | None = None,
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``state`` into runs (gaps and islands).

    ``order`` must be unique per key. Each run has a ``run`` number, its ``first``, ``last`` and
    ``following`` order values, its ``length`` and the maximum of each ``peaks`` column. Each key
    is sorted in one task, so use ``find_runs_in_blocks`` for keys of unbounded size.
    """
    value = col(order)
    segments = df.withColumns(
        {
            "first": value,
            "last": value,
            "length": lit(1),
            "following": when(lit(False), value),
        }
    )
    return _merge_adjacent_runs(segments, keys, state, adjoins, peaks)


def find_runs_in_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    order: str,
    state: str,
    adjoins: AdjacencyPredicate | None = None,
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Apply ``find_runs`` to keys of any size. Runs have their last ``block`` instead of ``run``."""
    segments = find_runs(blocks, [*keys, "block"], order, state, adjoins, peaks)
    # Only a block's first and last runs can cross a block boundary. These are merged in one group
    # per key, while inner runs stay grouped by block.
    is_inner = (col("run") > 1) & col("following").isNotNull()
    segments = segments.withColumn("inner_block", when(is_inner, col("block")))
    merged = _merge_adjacent_runs(
        segments, [*keys, "inner_block"], state, adjoins, [*peaks, "block"]
    )
    return merged.drop("inner_block", "run")


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_seconds: int,
) -> DataFrame:
    """Add a rolling ``count`` and ``mean`` over ``(t - window_seconds, t]`` for each row's time t.

    Assumes at most one row per key and second. Blocks are as long as the window, so every window
    is a prefix of its own block plus a suffix of the previous one. Two running sums compute both
    in linear time, whereas a sliding frame would recompute the sum for each row.
    """
    replicated = df.withColumn("ahead", explode(lit([0, 1]))).withColumns(
        {
            "block": slot(col(time_col), window_seconds) + col("ahead"),
            "offset": pmod(unix_seconds(time_col), lit(window_seconds)),
        }
    )
    block_window = Window.partitionBy(*keys, "block")
    prefix_window = _cumulative_window(block_window.orderBy("offset", "ahead"))
    suffix_window = _cumulative_window(block_window.orderBy(desc("offset"), "ahead"))
    is_current = col("ahead") == 0
    current = when(is_current, col(value_col))
    previous = when(~is_current, col(value_col))
    totals = replicated.withColumns(
        {
            "count": count(current).over(prefix_window)
            + count(previous).over(suffix_window),
            "total": F.sum(current).over(prefix_window)
            + coalesce(F.sum(previous).over(suffix_window), lit(0.0)),
        }
    )
    mean = (col("total") / col("count")).alias("mean")
    return totals.filter(is_current).select(*df.columns, "count", mean)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join each left row to its key's latest right row that is at most ``tolerance_seconds`` older.

    ``right`` must be unique by key and time. To avoid a range join, both sides are unioned and
    sorted in blocks, and a right row near the end of a block is replicated into the next.
    """
    block_seconds = 16 * max(tolerance_seconds, 1)
    tolerance = make_dt_interval(secs=lit(tolerance_seconds))
    right_cols = [name for name in right.columns if name not in keys]

    right_ts = col(right_time)
    blocks = sequence(
        slot(right_ts, block_seconds), slot(right_ts + tolerance, block_seconds)
    )
    right_rows = right.select(
        *keys,
        explode(blocks).alias("block"),
        right_ts.alias("at"),
        struct(*right_cols).alias("offer"),
        lit(False).alias("asks"),
    )
    left_ts = col(left_time)
    left_rows = left.withColumns(
        {"block": slot(left_ts, block_seconds), "at": left_ts, "asks": lit(True)}
    )
    window = _cumulative_window(
        Window.partitionBy(*keys, "block").orderBy("at", "asks")
    )
    right_match = col("offer")
    return (
        union_all([left_rows, right_rows])
        .withColumn("offer", last(right_match, ignorenulls=True).over(window))
        .filter("asks")
        .withColumn(
            "offer", when(right_match[right_time] + tolerance >= left_ts, right_match)
        )
        .select(*left.columns, "offer.*")
    )
