"""Test reports on small synthetic datasets against hand-calculated results."""

import json
import math
from datetime import date, datetime

import pytest

from feedweir.cli import discover_queries
from feedweir.sources.tables import SCHEMAS
from tests.odd_rows import make_notification, record
from tests.support import assert_rows, write_table

MARCH_4, MARCH_5, MARCH_6 = (datetime(2024, 3, day) for day in (4, 5, 6))
DAY = MARCH_4.date()
# Epoch nanoseconds for 10:00 on 4 March and the last nanosecond of that hour and day.
TEN = "1709546400000000000"
END_OF_HOUR = "1709549999999999999"
END_OF_DAY = "1709596799999999999"


def weather(
    time,
    temperature=None,
    wind=None,
    city="ash",
    station_id=1,
    file="w",
    uploaded_at=MARCH_5,
):
    return (
        station_id,
        city,
        time,
        temperature,
        None,
        None,
        wind,
        None,
        None,
        file,
        uploaded_at,
    )


def pollution(time, pm25=None, city="ash"):
    return 1, city, time, pm25, None, None, None, "p", MARCH_5


def sensor(time, pm25=None, device=1, city="ash"):
    return device, city, time, pm25, None, None, "s", MARCH_5


def make_object_row(key, content=b"x", bucket="landing", modified=MARCH_4):
    return key, bucket, modified, content


def messages(*bodies):
    return [
        (message_id, 0, MARCH_4, body) for message_id, body in enumerate(bodies)
    ] * 2


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **tables):
        for table in SCHEMAS:
            write_table(tmp_path / f"{table}.parquet", tables.get(table, []), table)
        return discover_queries()[name](spark, str(tmp_path))

    return run_report


def test_city_day_summary(report):
    estimates = [{"name": name, "estimated_no_people": 70} for name in (" Ash", "Elm")]
    response_body = json.dumps({"for_date": "2024-03-04", "info": estimates})
    result_df = report(
        "city_day_summary",
        weather_readings=[
            *[weather("2024-3-4", 3.0, 1.0)] * 2,
            weather("2024-03-04 x", -999.0, 4.0),
        ],
        pollution_readings=[
            pollution("2024-03-04", math.nan),
            pollution("2024-03-04", 1.0, ""),
        ],
        sensor_readings=[sensor(TEN, 8.0, city="Ash")],
        estimate_responses=[(1, 1, DAY, MARCH_4, 200, response_body)],
    )
    expected = [("ash", DAY, 3, 1, 0, 2.0, 3.0, None, None, 70)]
    assert_rows(
        result_df, [*expected, ("Ash", DAY, 0, 0, 1, None, None, None, 8.0, None)]
    )


def test_csv_schema_report(report):
    files = [
        make_object_row(
            "raw/sensor/a.csv",
            b"a,b,c,d,e,f\n1,1,1,2024-03-04 10:00:00,TRUE,\nshort,line\n",
        ),
        make_object_row("raw/sensor/b.csv", b"c,b,A\nNaN,2147483648, 1\n"),
        make_object_row("raw/sensor/_hidden/c.csv", b"a\nword\n"),
    ]
    columns = [
        ("a", 0, "int", 1),
        ("b", 1, "bigint", 2),
        ("c", 0, "double", 2),
        ("A", 2, "string", 1),
    ]
    columns += [("d", 3, "timestamp", 1), ("e", 4, "boolean", 1), ("f", 5, "string", 1)]
    assert_rows(
        report("csv_schema_report", lake_objects=files),
        [("sensor", *c) for c in columns],
    )


def test_csv_header_drift(report):
    contents = [
        b"b,a\n",
        b"b,a",
        b"a,b\n1,2\n",
        b"\xef\xbb\xbf\r\na,b\r\n",
        b"a,b,c",
        b"a,bc",
        b"\n",
    ]
    files = [
        make_object_row(f"raw/weather/{n}.csv", content)
        for n, content in enumerate(contents)
    ]
    variants = [("a,b", 2, 2, "usual"), ("b,a", 2, 0, "reordered")]
    variants += [("a,b,c", 1, 4, "extended"), ("a,bc", 1, 5, "different")]
    assert_rows(
        report("csv_header_drift", lake_objects=files),
        [
            ("weather", h, count, MARCH_4, f"raw/weather/{n}.csv", v)
            for h, count, n, v in variants
        ],
    )


def test_missing_day_folders(report):
    keys = [
        "27-02-2024/a",
        "02-03-2024/deep/a",
        "28-02-2024/",
        "1-3-2024/a",
        "31-04-2024/a",
    ]
    files = [make_object_row(f"raw/sensor/ash/{key}") for key in keys]
    files += [
        make_object_row("raw/sensor/ash/29-02-2024/a", b""),
        make_object_row("raw/sensor/elm/28-02-2024/a"),
    ]
    missing_dates = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    expected = [("sensor", "ash", day, date(2024, 2, 27)) for day in missing_dates]
    assert_rows(report("missing_day_folders", lake_objects=files), expected)


def test_ledger_storage_reconcile(report):
    notified_keys = [
        f"raw/sensor/{name}" for name in ("a+%C3%A9", "b+%zz", "locked", "folder%2F")
    ]
    message_rows = messages(
        make_notification(*notified_keys, record(None), "raw/sensor/unreached")
    )
    files = [
        make_object_row("raw/sensor/a é"),
        make_object_row("raw/sensor/locked", None),
        make_object_row("raw/sensor/unreached"),
    ]
    files += [make_object_row("raw/sensor/b+%zz", bucket="partner")]
    states = [("a é", "matched", 1), ("b+%zz", "no_file", None)]
    states += [("locked", "unreadable", None), ("unreached", "unannounced", 1)]
    result_df = report(
        "ledger_storage_reconcile", arrival_messages=message_rows, lake_objects=files
    )
    assert_rows(result_df, [(f"raw/sensor/{name}", *rest) for name, *rest in states])


def test_relay_name_collisions(report):
    files = [
        make_object_row("a/x", b"1"),
        make_object_row("b/x", b"2"),
        make_object_row("c/x", b"1"),
        make_object_row("d/x", None),
    ]
    keys = ["a/x", "b/x", "b/x", "c/x", "d/x", "a/y", "a/y"]
    events = [(n, MARCH_4, [record(key)]) for n, key in enumerate(keys)] * 2
    result_df = report(
        "relay_name_collisions",
        relay_events=events,
        lake_objects=[*files, make_object_row("a/y")],
    )
    assert_rows(result_df, [("processed/x", 3, 4, 3, 1)])


def test_folder_size_rollup(report):
    files = [
        make_object_row("a//b", b"12"),
        make_object_row("a/.c", None, modified=MARCH_5),
        make_object_row("d"),
    ]
    result_df = report(
        "folder_size_rollup",
        lake_objects=[*files, make_object_row("e/", modified=MARCH_6)],
    )
    folders = [
        ("", 0, 3, 3, MARCH_5),
        ("a/", 1, 2, 2, MARCH_5),
        ("a//", 2, 1, 2, MARCH_4),
    ]
    assert_rows(result_df, [("landing", *folder) for folder in folders])


def test_late_reading_report(report):
    rows = [
        *[weather("2024-03-04 23:59:59")] * 2,
        weather("2024-03-04 00:00:00", file="other"),
    ]
    rows += [
        weather("2024-03-06 00:00:00"),
        weather("2024-03-04"),
        weather("2024-03-01 00:00:00", city=None),
    ]
    result_df = report(
        "late_reading_report",
        weather_readings=rows,
        sensor_readings=[sensor(END_OF_DAY)],
    )
    expected = [("weather", "ash", -1, 1, 1, 0.25), ("weather", "ash", 1, 3, 2, 1.0)]
    assert_rows(result_df, [*expected, ("sensor", "ash", 1, 1, 1, 1.0)])


def test_feed_column_profile(report):
    rows = [
        sensor(None, value)
        for value in (1.0, 1.0, 4.0, None, math.nan, -math.inf, -999.0)
    ]
    result_df = report(
        "feed_column_profile",
        sensor_readings=rows,
        pollution_readings=[pollution("", 7.0)],
    )
    assert result_df.count() == 12
    assert_rows(
        result_df.filter("column_name IN ('pm25', 'rain_mm')"),
        [
            ("sensor", "pm25", 1, 3, 3, 1.0, 4.0, 2.0, math.sqrt(3)),
            ("pollution", "pm25", 0, 0, 1, 7.0, 7.0, 7.0, None),
            ("weather", "rain_mm", 0, 0, 0, None, None, None, None),
        ],
    )


def test_order_daily_report(report):
    amounts = [100, -30, "nan", "inf", True, "free"]
    bodies = [
        *(json.dumps({"order_id": "a", "amount": amount}) for amount in amounts),
        None,
        "[]",
    ]
    requests = [
        *((n, MARCH_4, body) for n, body in enumerate(bodies)),
        (9, MARCH_5, " "),
    ]
    expected = [(DAY, 8, 5, 1, 1, 1, 2, 71.0), (MARCH_5.date(), 1, 0, 1, 0, 0, 0, 0.0)]
    assert_rows(report("order_daily_report", order_requests=requests), expected)


def test_sensor_hourly_rollup(report):
    rows = [
        *[sensor(TEN, 1.0)] * 2,
        sensor(TEN, 2.0),
        sensor(END_OF_HOUR, 6.0),
        sensor(TEN, -999.0),
    ]
    rows += [sensor(f" {TEN}", 9.0), sensor(TEN, 9.0, device=None)]
    expected = [(1, datetime(2024, 3, 4, 10), 3, 3.0, 1.0, 6.0)]
    assert_rows(report("sensor_hourly_rollup", sensor_readings=rows), expected)


def test_weather_date_range_summary(report):
    rows = [
        weather(f"2024-03-{day}T23:30:00-05:00", 5.0, math.inf)
        for day in (3, 4, 4, 17, 18)
    ]
    rows += [weather("2024-03-04", -2.0, 3.0), weather("2024-03-04", 40.0, city="")]
    expected = [
        ("ash", DAY, 3, -2.0, 5.0, None, 3.0),
        ("ash", date(2024, 3, 17), 1, 5.0, 5.0, None, None),
    ]
    assert_rows(report("weather_date_range_summary", weather_readings=rows), expected)


def test_ingest_row_audit(report):
    rows = [
        weather(" 2024 "),
        weather("2024-02-30"),
        weather(""),
        weather("2024-3", file="whole"),
    ]
    result_df = report(
        "ingest_row_audit",
        weather_readings=rows,
        sensor_readings=[sensor("1e3"), sensor("NaN")],
    )
    assert_rows(
        result_df,
        [("weather", 4, 2, 2, 1), ("sensor", 2, 1, 1, 1), ("pollution", 0, 0, 0, 0)],
    )


def test_daily_valid_readings(report):
    rows = [
        sensor(TEN),
        sensor(TEN),
        sensor(END_OF_DAY, device=None),
        sensor("-1"),
        sensor("soon"),
    ]
    daily_counts = [(DAY, 2, 1), (MARCH_5.date(), 1, 0), (date(1970, 1, 1), 1, 1)]
    assert_rows(
        report("daily_valid_readings", sensor_readings=rows),
        [("sensor", *d) for d in daily_counts],
    )


def test_object_event_log(report):
    body = make_notification(
        "raw/sensor/a%20b", "raw/Sensor/a", record(17), "raw/sensor/a"
    )
    events = [("raw/sensor/a%20b", "recorded"), ("raw/Sensor/a", "skipped")]
    events += [(None, "invalid"), ("raw/sensor/a", "unreached")]
    assert_rows(
        report("object_event_log", arrival_messages=messages(body, f"{body} x")),
        [
            (0, n, "landing", key, "Put", outcome)
            for n, (key, outcome) in enumerate(events)
        ],
    )


def test_archive_run_summary(report):
    files = [
        make_object_row("a/21-x/1", b"12"),
        make_object_row("a/20/1"),
        make_object_row("a/31/1", None),
        make_object_row("ab/25/1"),
    ]
    tasks = [
        (1, "sensor", "landing", "archive", "a", "", None, None),
        (2, "weather", "landing", "archive", "a", "", 1, 2),
        (3, "sensor", "landing", "archive", "A", "", 5, 1),
    ]
    assert_rows(
        report(
            "archive_run_summary",
            lake_objects=[*files, make_object_row("a/22/")],
            archive_tasks=tasks,
        ),
        [
            (1, 1, 1, 2, 200, "Copied 1 objects for days 21-31"),
            (2, 3, 1, 4, 200, "Copied 3 objects"),
            (3, 0, 0, 0, 200, "Copied 0 objects for days 5-1"),
        ],
    )


def test_misfiled_readings(report):
    days_by_file = {
        "04-03-2024/a": (4, 4, 1, 99),
        "04-03-2024/b": (4,),
        "31-02-2024/a": (1,),
    }
    rows = [
        weather(f"2024-03-{day}", file=f"raw/weather/ash/{file}")
        for file, days in days_by_file.items()
        for day in days
    ]
    expected = (
        "weather",
        "raw/weather/ash/04-03-2024/a",
        DAY,
        3,
        1,
        date(2024, 3, 1),
        DAY,
    )
    assert_rows(report("misfiled_readings", weather_readings=rows), [expected])


def test_archive_orphans(report):
    archived_keys = [
        "old/21/kept",
        "old/21/gone",
        "old/20/untaken",
        "old/22/",
        "elsewhere",
    ]
    files = [
        make_object_row("a/21/kept"),
        make_object_row("a/20/untaken"),
        *(make_object_row(k, bucket="archive") for k in archived_keys),
    ]
    tasks = [(1, "sensor", "landing", "archive", "a", "old/", None, None)]
    result_df = report("archive_orphans", lake_objects=files, archive_tasks=tasks)
    assert_rows(result_df, [("archive", key, 1, MARCH_4) for key in archived_keys[1:3]])


def test_ledger_removed_files(report):
    deleted_key = "raw/sensor/gone"
    recreated_key = "raw/sensor/back"
    delete_events = [
        record(key) | {"eventName": "ObjectRemoved:Delete"}
        for key in (deleted_key, recreated_key, "other")
    ]
    message_rows = messages(
        make_notification(deleted_key, recreated_key),
        make_notification(*delete_events, recreated_key),
    )
    result_df = report("ledger_removed_files", arrival_messages=message_rows)
    assert_rows(result_df, [(deleted_key, 1, "ObjectRemoved:Delete", MARCH_4)])


def test_pollution_gap_fill(report):
    pm25_by_time = {
        "04 22:00": [1.0, 2.0],
        "04 22:30": [4.0],
        "05 04:10": [15.0],
        "05 11:00": [9.0, -999.0],
    }
    rows = [
        pollution(f"2024-03-{time}:00", v)
        for time, values in pm25_by_time.items()
        for v in values
    ]
    hourly_rows = [
        (4, 22, 3.0, 2),
        (4, 23, 5.0, 0),
        *((5, h, 7.0 + 2 * h, 0) for h in range(4)),
    ]
    hourly_rows += [(5, 4, 15.0, 1), (5, 11, 9.0, 1)]
    assert_rows(
        report("pollution_gap_fill", pollution_readings=rows),
        [
            (1, "pm25", datetime(2024, 3, d, h), value, n, not n)
            for d, h, value, n in hourly_rows
        ],
    )
