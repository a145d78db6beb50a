"""Tests for reloads, corrections and compaction of date-partitioned tables."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from feedweir.feeds import POLLUTION
from feedweir.plans.maintenance import (
    compact,
    merge_corrections,
    reload_csv,
    reload_dates,
)
from feedweir.sources import dated_table
from feedweir.sources.dated_table import read_dated, unshuffled, write_by_date
from tests.support import assert_rows, list_data_files, make_df, interrupted, put_all

DATED_SCHEMA = "value double, date date"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
FRIDAY = date(2024, 3, 8)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def list_partition_files(path, day):
    return {file for file in list_data_files(path) if file.startswith(f"date={day}")}


def test_reload_overwrites_only_partitions_in_date_range(spark, path):
    write_by_date(make_df(spark, [(1.0, MONDAY), (2.0, TUESDAY)], DATED_SCHEMA), path)
    monday_files = list_partition_files(path, MONDAY)
    reload_df = make_df(
        spark, [(7.0, MONDAY), (8.0, TUESDAY), (9.0, FRIDAY)], DATED_SCHEMA
    )
    for _ in range(2):
        assert reload_dates(reload_df, path, TUESDAY, FRIDAY) == 2
    assert_rows(read_dated(spark, path), [(1.0, MONDAY), (8.0, TUESDAY), (9.0, FRIDAY)])
    assert list_partition_files(path, MONDAY) == monday_files


def test_reload_csv_tolerates_header_changes(spark, store, path):
    write_by_date(
        make_df(spark, [(1.0, MONDAY), (2.0, TUESDAY)], "pm25 double, date date"), path
    )
    files = {
        "a.csv": f"time_date,pm25\n{MONDAY},7\n{TUESDAY},8\n",
        "b.csv": f"PM25,time_date\n9,{FRIDAY}\n",
        "timeless.csv": "pm25,pm10\n1,2\n",
    }
    put_all(store, "landing", {name: text.encode() for name, text in files.items()})
    report = reload_csv(
        spark, POLLUTION, f"{store.root}/landing", path, TUESDAY, FRIDAY
    )
    assert (report.rows_valid, report.files_set_aside) == (2, 1)
    table_df = read_dated(spark, path).select("pm25", "date")
    assert_rows(table_df, [(1.0, MONDAY), (8.0, TUESDAY), (9.0, FRIDAY)])


def test_correction_replaces_entire_row_and_is_not_reverted_by_replay(spark, path):
    def make_readings_df(*readings):
        rows = [
            (
                1,
                "a",
                f"{day} 10:00:00",
                pm25,
                1.0,
                1.0,
                1.0,
                "f",
                datetime(2024, 3, upload_day),
            )
            for day, pm25, upload_day in readings
        ]
        return make_df(spark, rows, "pollution_readings")

    original_df = make_readings_df(
        (MONDAY, 5.0, 10), (TUESDAY, 5.0, 10), (TUESDAY, math.nan, 10)
    )
    merge_corrections(original_df, POLLUTION, path)
    tuesday_files = list_partition_files(path, TUESDAY)
    merge_corrections(
        make_readings_df((MONDAY, None, 11), (FRIDAY, 7.0, 11)), POLLUTION, path
    )
    assert list_partition_files(path, TUESDAY) == tuesday_files
    table_df = merge_corrections(original_df, POLLUTION, path)
    assert_rows(
        table_df.select("date", "pm25"),
        [(MONDAY, None), (TUESDAY, math.nan), (FRIDAY, 7.0)],
    )


def test_merge_stages_only_existing_partitions_and_recovers_from_interruption(
    spark, path
):
    def make_readings_df(pm25, *days):
        common_values = (pm25, 1.0, 1.0, 1.0, "f", datetime(2024, 3, 10))
        rows = [(1, "a", f"{day} 10:00:00", *common_values) for day in days]
        return make_df(spark, rows, "pollution_readings")

    merge_corrections(make_readings_df(1.0, MONDAY), POLLUTION, path)
    with interrupted(dated_table, "write_by_date"):
        merge_corrections(make_readings_df(2.0, MONDAY, FRIDAY), POLLUTION, path)
    [rewrite_id] = dated_table.list_interrupted_rewrites(spark, path)
    assert_rows(
        spark.read.parquet(f"{path}/_rewrites/{rewrite_id}").select("date"), [(MONDAY,)]
    )
    table_df = merge_corrections(make_readings_df(2.0, FRIDAY), POLLUTION, path)
    assert_rows(table_df.select("date", "pm25"), [(MONDAY, 2.0), (FRIDAY, 2.0)])


def test_compaction_removes_only_exact_duplicates(spark, path, tmp_path):
    rows = [(math.nan, MONDAY), (None, MONDAY), (1.0, MONDAY), (1.0, TUESDAY)]
    for _ in range(2):
        write_by_date(make_df(spark, rows, DATED_SCHEMA), path)
    assert_rows(compact(spark, path), [(MONDAY, 6, 3, 2, 1), (TUESDAY, 2, 1, 2, 1)])
    assert_rows(compact(spark, path, dates=[MONDAY]), [(MONDAY, 3, 3, 1, 1)])
    assert_rows(read_dated(spark, path), rows)
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_compacting_missing_table_returns_empty_report(spark, path):
    assert compact(spark, path).isEmpty()
    assert compact(spark, path, dates=[MONDAY]).isEmpty()


def test_compaction_splits_large_partition_without_increasing_file_count(
    spark, path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 4000, numPartitions=4).withColumn("date", lit(MONDAY))
    write_by_date(df, path, layout=unshuffled)
    report = compact(spark, path, file_bytes=100).first()
    assert report.rows_after == 4000
    assert 1 < report.files_after <= report.files_before == 4


def test_compaction_preserves_columns_present_in_only_some_files(spark, path):
    write_by_date(make_df(spark, [(1.0, MONDAY)], DATED_SCHEMA), path)
    write_by_date(
        make_df(spark, [(1.0, TUESDAY, "v2")], f"{DATED_SCHEMA}, firmware string"), path
    )
    compact(spark, path)
    table_df = read_dated(spark, path)
    assert_rows(table_df.select("date", "firmware"), [(MONDAY, None), (TUESDAY, "v2")])


def test_interrupted_partition_swap_loses_no_rows(spark, path):
    rows = [(1.0, MONDAY), (2.0, TUESDAY)]
    write_by_date(make_df(spark, rows * 2, DATED_SCHEMA), path)

    def truncate_monday_partition(*_):
        make_df(spark, [], "value double").write.parquet(
            f"{path}/date={MONDAY}", "overwrite"
        )

    with interrupted(
        dated_table, "write_by_date", before_stop=truncate_monday_partition
    ):
        compact(spark, path)
    write_by_date(make_df(spark, [(3.0, MONDAY)], DATED_SCHEMA), path)
    compact(spark, path, dates=[TUESDAY])
    assert_rows(read_dated(spark, path), [*rows, (3.0, MONDAY)])
