"""Tests for keyed tables, date-partitioned tables and scratch storage."""

import math
import os
import shutil
from dataclasses import replace
from datetime import date
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, rand, when

from feedweir import scratch
from feedweir.session import run_concurrently
from feedweir.sources.dated_table import (
    append_distinct,
    read_date_range,
    read_dated,
    rebalanced,
    list_partition_dates,
    unshuffled,
    write_by_date,
)
from feedweir.sources.folders import Folder
from feedweir.sources.keyed_table import KeyedTable
from tests.support import assert_rows, list_data_files, make_df, interrupted

KEYED_SCHEMA = "key string, version int, hits bigint"
DATED_SCHEMA = "value double, date date"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
FRIDAY = date(2024, 3, 8)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "keyed"), KEYED_SCHEMA, ["key"], ["version"], ["hits"]
    )


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "dated")


def test_upsert_is_atomic_and_idempotent(spark, keyed):
    keyed.upsert(make_df(spark, [("a", 2, 1), ("a", 1, 1)], KEYED_SCHEMA), "first")
    second_batch_df = make_df(spark, [("a", 0, 1), ("b", 1, 1)], KEYED_SCHEMA)
    with interrupted(Folder, "touch"):
        keyed.upsert(second_batch_df, "second")
    assert_rows(keyed.read(), [("a", 2, 2)])
    keyed.upsert(second_batch_df, "second")
    keyed.upsert(second_batch_df, "second")
    assert_rows(keyed.read(), [("a", 2, 3), ("b", 1, 1)])
    assert_rows(
        keyed.lookup(make_df(spark, [("b",), ("c",)], "key string")), [("b", 1, 1)]
    )


@pytest.mark.parametrize("name", ["../up", "a*", "_hidden"])
def test_upsert_rejects_invalid_batch_names(spark, keyed, name):
    with pytest.raises(ValueError):
        keyed.upsert(make_df(spark, [], KEYED_SCHEMA), name)


def test_snapshot_supersedes_earlier_batches(spark, keyed):
    for version in range(3):
        keyed.upsert(make_df(spark, [("a", version, 1)], KEYED_SCHEMA), f"v{version}")
        if version < 2:
            keyed.snapshot()
    keyed.upsert(make_df(spark, [("a", 0, 1)], KEYED_SCHEMA), "v0")
    assert_rows(keyed.read(), [("a", 2, 3)])
    input_dirs = {
        file.split("/")[-2].split("@")[0][:12] for file in keyed.read().inputFiles()
    }
    assert input_dirs == {"generation-2", "v2"}


def test_upsert_snapshots_automatically_at_max_batches(spark, keyed):
    keyed = replace(keyed, max_batches=3)
    for version in [*range(8), 0, 7]:
        keyed.upsert(make_df(spark, [("a", version, 1)], KEYED_SCHEMA), f"v{version}")
        assert len({file.rpartition("/")[0] for file in keyed.read().inputFiles()}) < 3
    assert_rows(keyed.read(), [("a", 7, 8)])


def test_read_limits_path_lookups_with_thousands_of_generations(spark, keyed):
    keyed.upsert(make_df(spark, [("a", 1, 1)], KEYED_SCHEMA))
    keyed.snapshot()
    for generation in range(2, 5000):
        shutil.copy(
            f"{keyed.path}/_generations/1", f"{keyed.path}/_generations/{generation}"
        )
    with mock.patch.object(
        Folder, "_resolve", autospec=True, side_effect=Folder._resolve
    ) as spy:
        assert_rows(keyed.read(), [("a", 1, 1)])
    assert spy.call_count < 30
    keyed.snapshot()
    assert os.path.exists(f"{keyed.path}/_generations/5000")


@pytest.mark.parametrize("layout", [rebalanced, unshuffled])
def test_failed_overwrite_preserves_existing_rows(spark, path, layout):
    existing_rows = [(1.0, MONDAY), (2.0, TUESDAY)]
    write_by_date(make_df(spark, existing_rows, DATED_SCHEMA), path)

    def fail_during_write(input_df):
        return layout(input_df).withColumn(
            "value", when(col("value") < 9, 0.0).otherwise(raise_error("cut"))
        )

    df = make_df(spark, [(float(n), MONDAY) for n in range(10)], DATED_SCHEMA)
    with pytest.raises(Exception, match="cut"):
        write_by_date(df.repartition(3), path, "overwrite", fail_during_write)
    assert_rows(read_dated(spark, path), existing_rows)


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("append", [(1.0, MONDAY), (2.0, TUESDAY), (3.0, TUESDAY)]),
        ("replace_dates", [(1.0, MONDAY), (3.0, TUESDAY)]),
        ("overwrite", [(3.0, TUESDAY)]),
    ],
)
def test_write_modes(spark, path, mode, expected):
    initial_df = make_df(
        spark, [(1.0, MONDAY), (2.0, TUESDAY), (9.0, None)], DATED_SCHEMA
    )
    assert write_by_date(initial_df, path)[:2] == (3, 2)
    assert write_by_date(
        make_df(spark, [(3.0, TUESDAY)], DATED_SCHEMA), path, mode, unshuffled
    )[:2] == (1, 1)
    assert_rows(read_dated(spark, path), expected)


def test_uncommitted_output_from_killed_write_is_not_published(spark, path):
    stale_task_dir = f"{path}/_temporary/0/task_202403040000_0001_m_000000"
    make_df(spark, [(9.0, MONDAY)], DATED_SCHEMA).write.partitionBy("date").parquet(
        stale_task_dir
    )
    write_by_date(make_df(spark, [(1.0, MONDAY)], DATED_SCHEMA), path)
    assert_rows(read_dated(spark, path), [(1.0, MONDAY)])


def test_missing_table_reads_and_empty_writes(spark, path):
    assert read_dated(spark, path, DATED_SCHEMA).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_dated(spark, path)
    assert write_by_date(make_df(spark, [], DATED_SCHEMA), path)[:2] == (0, 0)
    assert write_by_date(make_df(spark, [(1.0, None)], DATED_SCHEMA), path)[:2] == (
        1,
        0,
    )
    assert list_partition_dates(spark, path) == []


def test_write_splits_only_skewed_partitions_across_tasks(spark, path, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    day = when(col("id") % 1000 == 0, lit(TUESDAY)).otherwise(lit(MONDAY))
    df = spark.range(0, 100_000, numPartitions=8).select(
        rand(1).alias("v"), day.alias("date")
    )
    write_by_date(df, path)
    partition_dirs = [file.split("/")[0] for file in list_data_files(path)]
    assert partition_dirs.count(f"date={MONDAY}") >= 4
    assert partition_dirs.count(f"date={TUESDAY}") == 1


def test_read_date_range_lists_only_partitions_in_range(spark, path):
    write_by_date(
        make_df(spark, [(1.0, MONDAY), (2.0, TUESDAY), (3.0, FRIDAY)], DATED_SCHEMA),
        path,
    )
    df = read_date_range(spark, path, TUESDAY, FRIDAY)
    assert_rows(df, [(2.0, TUESDAY), (3.0, FRIDAY)])
    assert not [file for file in df.inputFiles() if str(MONDAY) in file]


def test_append_distinct_deduplicates_null_and_nan_values(spark, path):
    rows = [(None, MONDAY), (math.nan, MONDAY), (1.0, date.min)]
    append_distinct(make_df(spark, rows * 2, DATED_SCHEMA), path)
    append_distinct(make_df(spark, [*rows, (None, TUESDAY)], DATED_SCHEMA), path)
    assert_rows(read_dated(spark, path, DATED_SCHEMA), [*rows, (None, TUESDAY)])


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.scratch_path(spark, "x").startswith(f"file:{checkpoint_dir}/")


def test_short_lived_scratch_cleans_up_only_tables_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.short_lived_scratch(spark):
        [scoped_df] = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(3), "passing")]
        )
        files = [Folder(spark, file) for file in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "x")
