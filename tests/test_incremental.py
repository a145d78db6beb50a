"""Tests that each file is ingested exactly once, even across interrupted or repeated runs."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from feedweir.feeds import SENSOR, WEATHER
from feedweir.plans import incremental
from feedweir.plans.ingest import set_aside_table
from feedweir.plans.ledger import ledger_table
from feedweir.sources.dated_table import read_dated, write_by_date
from feedweir.sources.folders import Folder
from tests.support import assert_rows, list_data_files, make_df, interrupted, put_all

FIRST, SECOND = date(1970, 1, 1), date(1970, 1, 2)
NANOS = {FIRST: "0", SECOND: "86400000000000"}


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "table")


def make_sensor_readings_df(spark, *readings):
    rows = [
        (1, "a", NANOS[day], None, None, None, key, datetime(2024, 3, upload_day))
        for key, upload_day, day in readings
    ]
    return make_df(spark, rows, "sensor_readings")


def read_target(spark, target):
    return read_dated(spark, target).select("source_key", "date", "run_no")


def test_run_appends_only_new_uploads_and_preserves_existing_files(spark, target):
    initial_readings = [("a", 1, FIRST), ("a", 1, FIRST)]
    incremental.ingest_new_uploads(
        make_sensor_readings_df(spark, *initial_readings), SENSOR, target
    )
    files_before = list_data_files(target)
    all_readings_df = make_sensor_readings_df(
        spark, *initial_readings, ("a", 2, FIRST), ("b", 1, SECOND)
    )
    for run_no in (1, None, None):
        incremental.ingest_new_uploads(all_readings_df, SENSOR, target, run_no)
    expected = [("a", FIRST, 1), ("a", FIRST, 1), ("a", FIRST, 2), ("b", SECOND, 2)]
    assert_rows(read_target(spark, target), expected)
    assert files_before < list_data_files(target)


def test_next_run_recovers_partial_commit(spark, target):
    readings = [("a", 1, FIRST), ("a", 1, FIRST), ("a", 1, SECOND)]

    def commit_one_row(df, path):
        write_by_date(df.filter(col("date") == FIRST).limit(1), path)

    with interrupted(incremental, "write_by_date", before_stop=commit_one_row):
        incremental.ingest_new_uploads(
            make_sensor_readings_df(spark, *readings), SENSOR, target, run_no=1
        )
    readings.append(("b", 2, FIRST))
    incremental.ingest_new_uploads(
        make_sensor_readings_df(spark, *readings), SENSOR, target, run_no=2
    )
    expected = [("a", FIRST, 1), ("a", FIRST, 1), ("a", SECOND, 1), ("b", FIRST, 2)]
    assert_rows(read_target(spark, target), expected)


def test_interrupted_run_cannot_complete_without_its_input_rows(spark, target):
    first_df = make_sensor_readings_df(spark, ("a", 1, FIRST))
    second_df = make_sensor_readings_df(spark, ("b", 2, FIRST))
    incremental.ingest_new_uploads(first_df, SENSOR, target, run_no=1)
    with interrupted(incremental, "write_by_date"):
        incremental.ingest_new_uploads(second_df, SENSOR, target, run_no=2)
    incremental.ingest_new_uploads(first_df, SENSOR, target, run_no=1)
    with pytest.raises(ValueError, match="run 2 takes the lines of b"):
        incremental.ingest_new_uploads(first_df, SENSOR, target, run_no=3)
    incremental.ingest_new_uploads(second_df, SENSOR, target, run_no=2)
    assert_rows(read_target(spark, target), [("a", FIRST, 1), ("b", FIRST, 2)])


def test_new_files_are_discovered_by_listing(spark, store, target):
    store.put("landing", "raw/weather/a.csv", b"time_date\n1970\n")
    incremental.ingest_new_files(spark, store, WEATHER, target)
    store.put("landing", "raw/weather/x/b.csv", b"city,time_date\nc,1970-1-2\nc,\n")
    incremental.ingest_new_files(spark, store, WEATHER, target)
    expected = [("raw/weather/a.csv", FIRST, 1), ("raw/weather/x/b.csv", SECOND, 2)]
    assert_rows(read_target(spark, target), expected)


def test_missing_file_does_not_block_interrupted_run_recovery(
    spark, store, target, tmp_path
):
    put_all(
        store,
        "landing",
        {f"raw/weather/{name}.csv": b"time_date\n1970\n" for name in "ab"},
    )
    with interrupted(incremental, "write_by_date"):
        incremental.ingest_new_files(spark, store, WEATHER, target)
    original_path = Path(store.root, "landing/raw/weather/a.csv")
    moved_path = original_path.rename(tmp_path / "elsewhere")
    store.put("landing", "raw/weather/c.csv", b"time_date\n1970\n")
    assert incremental.ingest_new_files(spark, store, WEATHER, target).isEmpty()
    skipped_files_df = (
        set_aside_table(spark, target).read().select("object_key", "reason")
    )
    assert_rows(skipped_files_df, [("raw/weather/a.csv", "unreadable")])

    moved_path.rename(original_path)
    incremental.ingest_new_files(spark, store, WEATHER, target)
    expected = [
        (f"raw/weather/{name}.csv", FIRST, run_no)
        for run_no, name in enumerate("bca", 1)
    ]
    assert_rows(read_target(spark, target), expected)


def test_unreadable_file_is_reported_and_left_for_retry(spark, store, target):
    store.put("landing", "here.csv", b"time_date\n1970\n")
    files = [("landing", "here.csv", 1), ("landing", "gone.csv", 1)]
    manifest_df = make_df(
        spark, files, "bucket_name string, object_key string, version int"
    )
    unreadable_df = incremental.ingest_unprocessed_files(
        store, manifest_df, "version", WEATHER, target
    )
    assert_rows(unreadable_df, [("landing", "gone.csv")])


def test_ledger_files_are_ingested_once_and_marked_only_after_loading(
    spark, store, target
):
    files = {
        "raw/sensor/a b.csv": b"time_nano\n0\n0\nsoon\n",
        "raw/weather/empty.csv": b"",
    }
    put_all(store, "landing", files)
    ledger = ledger_table(spark, f"{target}-ledger")
    keys = ["raw/sensor/a+b.csv", "raw/sensor/a%20b.csv", "raw/weather/empty.csv"]
    keys.append("raw/pollution/late.csv")

    def upsert_pending_entries(message_id):
        ledger.upsert(
            make_df(spark, [(key, 0, 0, message_id) for key in keys], ledger.schema)
        )

    upsert_pending_entries(1)
    with interrupted(
        Folder, "touch", when=lambda folder, _: "/_finished/" in folder.path
    ):
        incremental.ingest_pending_ledger_files(ledger, store, target)
    assert_rows(ledger.read().select("status"), [(0,)] * 4)

    expected_loaded = [(keys[0], 1, 3, 2), (keys[1], 1, 3, 2), (keys[2], 1, 0, 0)]
    report_df = incremental.ingest_pending_ledger_files(ledger, store, target)
    assert_rows(report_df, [*expected_loaded, (keys[3], 0, None, None)])

    upsert_pending_entries(2)
    store.put("landing", keys[3], b"TIME_DATE\n1970\n")
    report_df = incremental.ingest_pending_ledger_files(ledger, store, target)
    assert_rows(report_df, [*expected_loaded, (keys[3], 1, 1, 1)])
    assert_rows(
        read_target(spark, f"{target}/sensor"), [("raw/sensor/a b.csv", FIRST, 1)] * 2
    )
    assert_rows(read_target(spark, f"{target}/pollution"), [(keys[3], FIRST, 3)])
