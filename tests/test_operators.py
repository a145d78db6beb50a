"""Test skew-resistant operators against plain Python reference implementations."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    sha1,
    spark_partition_id,
    when,
    xxhash64,
)

from feedweir.operators.components import connected_components
from feedweir.operators.medians import exact_median
from feedweir.operators.relational import (
    dispatch_by_group_size,
    join_aggregate,
    join_skewed,
    latest_per_key,
    with_computed,
)
from feedweir.operators.sequences import (
    asof_join,
    assign_row_numbers,
    assign_range_blocks,
    find_runs_in_blocks,
    trailing_mean,
)
from feedweir.scratch import materialize
from tests.support import assert_rows, make_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def at(seconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def generate_points(seed: int, count: int, span: int) -> list[tuple]:
    """Generate sorted rows with unique (key, second) pairs around the epoch and random values."""
    rng = random.Random(seed)
    key_times = {(rng.choice("aab"), rng.randrange(-span, span)) for _ in range(count)}
    return [(key, second, rng.uniform(0, 100)) for key, second in sorted(key_times)]


def test_latest_per_key_orders_null_lowest_and_nan_highest(spark):
    rows = [
        ("a", None, 1),
        ("a", -1.0, 2),
        ("b", math.nan, 3),
        ("b", math.inf, 4),
        (None, 1.0, 5),
    ]
    df = make_df(spark, rows, "key string, version double, payload int")
    latest_df = latest_per_key(df, ["key"], ["version"], versions=F.count("*"))
    assert_rows(
        latest_df, [("a", -1.0, 2, 2), ("b", math.nan, 3, 2), (None, 1.0, 5, 1)]
    )


def test_filter_does_not_reevaluate_computed_column(spark, capsys):
    df = with_computed(spark.range(9), "digest", sha1(col("id").cast("string")))
    df.filter(col("digest").between("1", "8")).explain()
    assert capsys.readouterr().out.count("sha1(") == 1


@pytest.mark.parametrize(
    "stored, partitions", [(True, "32"), (False, "32"), (False, "2500")]
)
def test_aggregate_join_splits_hot_key_across_tasks(
    spark, settings, stored, partitions
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 999).alias("key")
    df = spark.range(0, 90_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    max_df = df.groupBy("key").agg(F.max("value").alias("top"))
    if stored:
        joined_df = join_skewed(df, materialize(max_df, "tops"), ["key"])
    else:
        joined_df = join_aggregate(df, max_df, ["key"])
    hot_key_count = count_if((col("key") == -1) & (col("value") <= col("top")))
    task_counts = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id()).agg(hot_key_count).collect()
    ]
    assert sum(task_counts) == 30_000
    assert max(task_counts) <= 7_500


def test_dispatch_by_group_size_routes_each_row_to_one_handler(spark):
    df = make_df(spark, [("hot",)] * 3 + [("cold",)] * 2 + [(None,)], "key string")
    tagged_df = dispatch_by_group_size(
        df,
        ["key"],
        small=lambda small_df: small_df.withColumn("method", lit("small")),
        large=lambda large_df: large_df.withColumn("method", lit("large")),
        limit=2,
    )
    assert_rows(
        tagged_df, [("hot", "large")] * 3 + [("cold", "small")] * 2 + [(None, "small")]
    )


def test_rows_are_numbered_across_blocks(spark, settings):
    settings(NO_COALESCE_CONF)
    rows = [(key, f"{second}") for key, second, _ in generate_points(1, 400, 1000)]
    blocks_df = assign_range_blocks(
        make_df(spark, rows, "key string, name string"), "key", "name"
    )
    assert blocks_df.filter(col("key") == "a").select("block").distinct().count() > 3
    expected = [
        (key, name, sum(k == key and n <= name for k, n in rows)) for key, name in rows
    ]
    assert_rows(assign_row_numbers(blocks_df, ["key"], ["name"], "number"), expected)


@pytest.mark.parametrize("block_width", [1, 40])
def test_runs_are_merged_across_blocks(spark, block_width):
    rows = [
        (key, n, value > 15 or None, value)
        for key, n, value in generate_points(2, 900, 600)
    ]
    expected = []
    for key, n, state, value in rows:
        last_run = expected[-1] if expected and expected[-1][0] == key else None
        if last_run and last_run[1] == state and n - last_run[3] <= 6:
            last_run[3:6] = n, last_run[4] + 1, max(last_run[5], value)
            continue
        if last_run:
            last_run[6] = n
        expected.append([key, state, n, n, 1, value, None])
    blocks_df = make_df(
        spark, rows, "key string, n int, state boolean, value double"
    ).withColumn("block", floor(col("n") / block_width))
    runs_df = find_runs_in_blocks(
        blocks_df, ["key"], "n", "state", lambda a, b: b - a <= 6, ["value"]
    )
    columns = ["key", "state", "first", "last", "length", "value", "following"]
    assert_rows(runs_df.select(columns), expected)


def test_trailing_mean_excludes_window_start_and_keeps_precision_after_outlier(spark):
    rows = [
        *generate_points(3, 500, 200),
        ("c", 0, 1e300),
        ("c", 19, 1.0),
        ("c", 20, 2.0),
    ]
    expected = []
    for key, second, value in rows:
        window = [v for k, s, v in rows if k == key and second - 20 < s <= second]
        expected.append(
            (key, at(second), value, len(window), sum(window) / len(window))
        )
    timestamped_rows = [(key, at(second), value) for key, second, value in rows]
    df = make_df(spark, timestamped_rows, "key string, time timestamp, v double")
    assert_rows(trailing_mean(df, ["key"], "time", "v", 20), expected)


def test_asof_join_matches_latest_row_within_tolerance(spark):
    left = generate_points(4, 600, 400)
    right = generate_points(5, 300, 400)
    expected = []
    for key, second, value in left:
        candidates = [
            (at(s), v) for k, s, v in right if k == key and second - 3 <= s <= second
        ]
        expected.append(
            (key, at(second), value, *max(candidates, default=(None, None)))
        )

    def to_df(rows, side):
        timestamped_rows = [(key, at(second), value) for key, second, value in rows]
        return make_df(
            spark,
            timestamped_rows,
            f"key string, {side}_time timestamp, {side}_value double",
        )

    joined_df = asof_join(
        to_df(left, "l"), to_df(right, "r"), ["key"], "l_time", "r_time", 3
    )
    assert_rows(joined_df, expected)


def test_exact_median_returns_lower_middle_value(spark):
    rng = random.Random(6)
    groups = {
        "dense": [20 + rng.random() * 1e-7 for _ in range(2000)],
        "wide": [(-1) ** n * 10 ** rng.uniform(-300, 300) for n in range(500)],
        "ties": [float(rng.randrange(3)) for _ in range(101)],
        "two": [1.0, math.nextafter(1.0, 2.0)],
        "one": [-5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = exact_median(
        make_df(spark, rows, "key string, value double"), ["key"], "value"
    )
    assert dict(medians_df.collect()) == {
        key: sorted(values)[(len(values) - 1) // 2] for key, values in groups.items()
    }


@pytest.mark.parametrize("edges_at_once", [20, 1_000_000])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_at_once):
    rng = random.Random(7)
    nodes = [f"{rng.choice('aZé🌧')}{n}" for n in range(200)]
    rng.shuffle(nodes)
    edges = list(zip(nodes[:60], nodes[1:61]))
    edges += [(nodes[70], leaf) for leaf in nodes[70:120]] * 2
    edges += [tuple(rng.sample(nodes[120:], 2)) for _ in range(40)]

    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    result_df = connected_components(
        make_df(spark, edges, "one string, other string"), edges_at_once
    )
    assert_rows(result_df, expected)
