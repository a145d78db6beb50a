"""Tests for full CSV loads. Malformed rows are synthetic test data."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from feedweir.feeds import POLLUTION, SENSOR, WEATHER
from feedweir.plans.ingest import (
    align_by_header,
    ingest_csv,
    quarantine_undated,
    scan_by_position,
    set_aside_table,
)
from feedweir.queries import sql_parts as sql
from feedweir.sources.column_types import ColumnTypeError
from feedweir.sources.csv_tree import read_feed_csv
from feedweir.sources.dated_table import read_dated, list_partition_dates
from tests.support import assert_matches_sql, assert_rows, make_df, put_all, sample_dir

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def source(store):
    return f"{store.root}/landing"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "table")


def test_ingest_infers_types_reads_nested_folders_and_returns_report(
    spark, store, source, target
):
    header = b"time_date,level,note\n"
    files = {
        "a/shift=2/one.csv": header
        + b'2024-03-01 02:31:00,1," say ""hi"", twice"\njunk,2,x\n',
        "b/deep/er/two.csv": header + b"2024-3-2,2.5,\n",
        "b/_hidden.csv": header + b"2024-03-09,9,x\n",
    }
    put_all(store, "landing", files)
    report = ingest_csv(spark, WEATHER, source, target, job_name="nightly")
    assert (report.rows_in, report.rows_valid) == (3, 2)
    assert (
        report.input_schema.simpleString()
        == "struct<time_date:string,level:double,note:string>"
    )
    assert str(report).startswith("nightly: 3 rows read, 2 with a date written")
    assert "2024-3-2 | 2024-03-02" in str(report)
    assert list_partition_dates(spark, target) == [FIRST, SECOND]
    expected = [
        ("2024-03-01 02:31:00", 1.0, ' say "hi", twice', FIRST),
        ("2024-3-2", 2.5, None, SECOND),
    ]
    assert_rows(read_dated(spark, target), expected)

    ingest_csv(spark, WEATHER, source, target, schema=report.input_schema)
    assert_rows(read_dated(spark, target), expected * 2)
    ingest_csv(
        spark, WEATHER, source, target, schema=report.input_schema, mode="overwrite"
    )
    assert_rows(read_dated(spark, target), expected)


def test_utc_offset_does_not_shift_date_when_all_timestamps_are_valid(
    spark, store, source, target
):
    store.put("landing", "a.csv", b"TIME_DATE\n2024-03-01T23:30:00-02:00\n")
    ingest_csv(spark, POLLUTION, source, target)
    assert_rows(read_dated(spark, target), [("2024-03-01T23:30:00-02:00", FIRST)])


def test_sensor_ingest_preserves_nanoseconds_and_trims_paths(
    spark, store, source, target
):
    store.put("landing", "a.csv", b"time_nano\n1709337599999999999\n")
    ingest_csv(spark, SENSOR, f" {source}\n", f"\t{target} ")
    assert_rows(
        read_dated(spark, target),
        [("1709337599999999999", datetime(2024, 3, 2), SECOND)],
    )


@pytest.mark.parametrize("schema", [None, POLLUTION.schema])
def test_differing_headers_are_resolved_by_name_and_invalid_files_skipped(
    spark, store, source, target, schema
):
    files = {
        "a.csv": b"time_date,o3\n2024-3-1,1\n",
        "b.csv": b"O3,v1.0,time_date\nERR,x,2024-3-2\n",
    }
    put_all(
        store,
        "landing",
        {**files, "junk.csv": bytes(range(128, 256)), "empty.csv": b""},
    )
    report = ingest_csv(spark, POLLUTION, source, target, schema=schema)
    table_df = read_dated(spark, target)
    assert (report.rows_in, report.rows_valid, report.files_set_aside) == (2, 2, 2)
    assert_rows(
        table_df.select("source_key", "o3", "date"),
        [("a.csv", 1.0, FIRST), ("b.csv", None, SECOND)],
    )
    assert ("v1.0" in table_df.columns) == (schema is None)
    skipped_files_df = (
        set_aside_table(spark, target).read().select("object_key", "reason")
    )
    assert_rows(
        skipped_files_df,
        [("junk.csv", "no_time_column"), ("empty.csv", "no_time_column")],
    )


def test_dirty_sample_data_ingest_matches_reference_sql(spark, store, source, target):
    lake_objects = pq.read_table(
        f"{sample_dir('sf0.01')}/lake_objects.parquet"
    ).to_pylist()
    for obj in lake_objects:
        key, content = obj["object_key"], obj["content"]
        if (
            obj["bucket_name"] == "landing"
            and content is not None
            and not key.endswith("/")
        ):
            store.put("landing", key, content)
    ingest_csv(
        spark, WEATHER, f"{source}/{WEATHER.prefix}", target, schema=WEATHER.schema
    )
    lines_sql = sql.data_lines(sql.landing_csv_files("'^raw/weather/'"))
    expected_sql = f"""
        SELECT {sql.cell_by_name("city")} AS city,
               {sql.text_date(sql.cell_by_name("time_date"))} AS date
        FROM {lines_sql} WHERE date IS NOT NULL
    """
    table_df = read_dated(spark, target).select("city", "date")
    assert_matches_sql(table_df, expected_sql, sample_dir("sf0.01"))


def test_columns_are_resolved_by_position_without_header_check(
    spark, store, source, target
):
    put_all(
        store,
        "landing",
        {"a.csv": b"time_date,x\n2024,a\n", "b.csv": b"x,time_date\nb,2024\n"},
    )
    schema = "time_date string, x string"
    report = ingest_csv(
        spark, WEATHER, source, target, schema=schema, check_headers=False
    )
    assert (report.rows_in, report.rows_valid) == (2, 1)


def test_table_stays_readable_under_schema_drift(spark, store, source, target):
    def ingest_file(content: bytes) -> None:
        store.put("landing", "a.csv", content)
        ingest_csv(spark, POLLUTION, source, target)

    ingest_file(b"time_date,pm25,level\n2024-3-1,5,0.5\n")
    ingest_file(b"time_date,PM25,level\n2024-3-1,5.5,1\n")
    ingest_file(b"time_date,pm25,note\n2024-3-2,ERR,new\n")
    with pytest.raises(ColumnTypeError, match="level is string here but double"):
        ingest_file(b"time_date,pm25,level\n2024-3-2,7,ERR\n")
    table_df = read_dated(spark, target).select("pm25", "level", "note")
    assert_rows(table_df, [(5.0, 0.5, None), (5.5, 1.0, None), (None, None, "new")])


def test_ingesting_empty_folder_requires_explicit_schema(spark, store, source, target):
    store.put("landing", "_SUCCESS", b"")
    assert ingest_csv(spark, SENSOR, source, target, schema=SENSOR.schema).rows_in == 0
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        ingest_csv(spark, SENSOR, source, target)


def test_scan_by_position_flags_header_mismatches(spark, store):
    standard_header = ",".join(SENSOR.columns).encode()
    files = {
        "raw/a.csv": standard_header + b"\n1,a\n",
        "raw/b.csv": b"city,sensor_id\nb,2,,,,,surplus\n",
    }
    put_all(
        store,
        "landing",
        {**files, "raw/.c.csv": standard_header + b"\n3\n", "raw/d.txt": b"a\n4\n"},
    )
    scanned_df = scan_by_position(spark, store, "landing", "raw/", SENSOR)
    nulls = [None] * 4
    expected = [
        ("raw/a.csv", True, "1", "a", *nulls),
        ("raw/b.csv", False, "b", "2", *nulls),
    ]
    assert_rows(scanned_df, expected)


def test_rows_with_wrong_column_count_are_quarantined_with_source_key(spark, target):
    content = b"O3,extra,station_id\n1.5,x,7\nERR,,8\n1.5,x\n1,2,3,4\n"
    files_df = make_df(spark, [("a.csv", content)], "object_key string, content binary")
    aligned_df = align_by_header(files_df, POLLUTION, target)
    assert_rows(
        aligned_df.select("station_id", "city", "o3"), [(7, None, 1.5), (8, None, None)]
    )
    malformed_rows = [
        ("a.csv", "1.5,x", "too_few_cells"),
        ("a.csv", "1,2,3,4", "too_many_cells"),
    ]
    assert_rows(spark.read.parquet(target), malformed_rows)


def test_quarantine_preserves_all_values_of_rows_without_valid_date(
    spark, store, source, target
):
    key = "raw/sensor/é/a+b 100%.csv"
    times = ["0", " ", "soon"]
    csv_lines = [
        ",".join(SENSOR.columns),
        *(f"1,a,{time},1.5,2.5,3.5" for time in times),
    ]
    store.put("landing", key, "\n".join(csv_lines).encode())
    os.utime(f"{source}/{key}", (60, 60))
    quarantine_undated({SENSOR: read_feed_csv(spark, source, SENSOR)}, target)
    common_values = (1.5, 2.5, 3.5, key, datetime(1970, 1, 1, 0, 1))
    reasons = {" ": "missing", "soon": "unreadable"}
    expected = [
        ("sensor", 1, "a", time, *common_values, reason)
        for time, reason in reasons.items()
    ]
    assert_rows(spark.read.parquet(target), expected)
