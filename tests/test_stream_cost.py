"""Test that micro-batch cost scales with batch size rather than target table size."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from feedweir.feeds import SENSOR
from feedweir.plans.ingest import set_aside_table
from feedweir.sources import dated_table
from feedweir.sources.dated_table import read_dated
from feedweir.sources.distinct_table import DistinctTable
from feedweir.streaming.readings import stream_ingest_files
from tests.support import assert_rows, list_data_files, make_df, interrupted, put_all

READINGS_SCHEMA = "device bigint, at timestamp, date date"
START = datetime(2024, 3, 31)


def readings(spark, devices, *minutes):
    times = [START + timedelta(minutes=minute) for minute in minutes]
    return make_df(
        spark,
        [(device, ts, ts.date()) for device in devices for ts in times],
        READINGS_SCHEMA,
    )


def count_scanned_rows(df) -> int:
    """Collect ``df`` and return the number of rows output by its file scans before filtering."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_scanned_rows_and_file_count_stay_bounded_across_batches(spark, tmp_path):
    table = DistinctTable(spark, f"{tmp_path}/table", "device", "at", spare_files=8)
    devices = [None, *range(499)]
    month_ago_offset = -30 * 24 * 60
    scanned_counts = []
    table.add(readings(spark, devices, month_ago_offset))
    for batch_id in range(20):
        batch_df = readings(
            spark,
            devices,
            month_ago_offset,
            *range(10 * batch_id - 1, 10 * batch_id + 10),
        )
        scanned_counts.append(count_scanned_rows(table.near(batch_df)))
        table.add(batch_df)
        assert (
            max(
                Counter(
                    file.split("/")[0] for file in list_data_files(table.path)
                ).values()
            )
            <= 8
        )
    assert max(scanned_counts) <= 2 * batch_df.count()
    assert read_dated(spark, table.path).count() == 500 * 202


def test_late_single_device_batch_scans_one_page_per_quarter_hour(spark, tmp_path):
    table = DistinctTable(spark, f"{tmp_path}/table", "device", "at")
    table.add(readings(spark, range(20_000), 0, 10, 20))
    assert (
        3 <= count_scanned_rows(table.near(readings(spark, [7], 0, 1439))) <= 2 * 2000
    )


@pytest.mark.parametrize("stations", [10, 1200])
def test_string_timestamp_lookup_scans_only_matching_hours(spark, tmp_path, stations):
    table = DistinctTable(
        spark, f"{tmp_path}/table", "station", "at", time_is_text=True
    )

    def make_batch(*times):
        rows = [
            (station, ts, START.date()) for station in range(stations) for ts in times
        ]
        return make_df(spark, rows, "station bigint, at string, date date")

    times = [
        " 2024-03-31",
        "2024-3-31T07:00",
        *(f"2024-03-31 {h:02}:10:00" for h in range(24)),
    ]
    table.add(make_batch(*times[:-1]))
    assert (
        stations <= count_scanned_rows(table.near(make_batch(*times[-2:]))) <= 2 * 2000
    )
    assert count_scanned_rows(table.near(make_batch("2024-03-31T23:59"))) <= 2000
    table.add(make_batch(*times[:3], *times[-2:]))
    assert read_dated(spark, table.path).count() == stations * len(times)


def test_lookup_matches_special_character_empty_and_null_keys(spark, tmp_path):
    table = DistinctTable(spark, f"{tmp_path}/table", "name", "at")
    names = ["it's", "a\\b", "${x}", "é\n", "", None]
    rows = [(name, START, START.date()) for name in names]
    rows.append((None, datetime(2024, 3, 1), datetime(2024, 3, 1).date()))
    batch_df = make_df(spark, rows, "name string, at timestamp, date date")
    table.add(batch_df)
    assert_rows(table.near(batch_df), rows)


def test_interrupted_compaction_completes_before_next_lookup(spark, tmp_path):
    table = DistinctTable(spark, f"{tmp_path}/table", "device", "at", spare_files=1)

    def truncate_partition(*_):
        partition_path = f"{table.path}/date={START.date()}"
        readings(spark, []).drop("date").write.parquet(partition_path, "overwrite")

    table.add(readings(spark, [1], 0))
    with interrupted(dated_table, "write_by_date", before_stop=truncate_partition):
        table.add(readings(spark, [1], 1))
    table.add(readings(spark, [1], 1, 2))
    assert read_dated(spark, table.path).count() == 3


def test_csv_stream_tolerates_header_drift_and_malformed_files(spark, store, tmp_path):
    paths = f"{store.root}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    # The malformed file is synthetic test data.
    put_all(
        store,
        "landing",
        {"a b/1.csv": b"time_nano,pm25\n0,1\n", "junk.csv": b"\xff\x00\n1\n"},
    )
    stream_ingest_files(spark, SENSOR, *paths).awaitTermination()
    store.put("landing", "x=1/2.csv", b"PM25,new,time_nano\n1,,0\n2,x,0\n")
    stream_ingest_files(spark, SENSOR, *paths).awaitTermination()
    assert_rows(
        read_dated(spark, paths[1]).select("time_nano", "pm25"),
        [("0", 1.0), ("0", 2.0)],
    )
    rejected_df = set_aside_table(spark, paths[1]).read().select("object_key", "reason")
    assert_rows(rejected_df, [("junk.csv", "no_time_column")])
