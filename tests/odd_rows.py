"""Edge-case rows for every raw table. All data, including the malformed text, is synthetic."""

import codecs
import json
import math
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedweir.sources.tables import SCHEMAS
from tests.support import make_arrow_table, sample_dir

JSON_MUTATION_CHARS = "{}[],:\"'\\ \t\n0-/.e"
NAN, INF = math.nan, math.inf
EARLY = datetime(2024, 3, 2, 1)
LATE = datetime(2024, 3, 25, 23, 59, 59, 999_999)

STRING_TIMESTAMPS = [
    *(
        "2024-03-12 10:00:00",
        "2024-03-12 11:00:00",
        "2024-03-12 13:00:00",
        "2024-03-12 23:59:59",
    ),
    *(
        "2024-03-13 00:00:00",
        "2024-03-13 10:00:00",
        "1969-12-31 23:30:00",
        "1500-03-01 00:00:00",
    ),
    *(
        "2024",
        "2024-3",
        "2024-3-5",
        "\t2024-03-12 ",
        "2024-03-12T23:30:00-05:00",
        "2024-03-12 x",
    ),
    *(
        "2024-02-30 00:00:00",
        "2024-03-12 24:00:00",
        "2024-03-12 10:00:60",
        "2024-03 10:00",
    ),
    *("12-03-2024", "20240312", "  ", "", None),
]
NANOSECOND_TIMESTAMPS = [
    *(
        "1710237600000000000",
        "1710244800000000000",
        "1710252001000000000",
        "1710287999999999871",
    ),
    *(
        "1710287999999999872",
        " 1710237600000000000",
        "1.7102376E18",
        "+1710237600000000000.5",
    ),
    *(
        "171023760000000000 ",
        "171023760000000000d",
        "2710237600000000000",
        "-86400000000001",
    ),
    *("1710237600", "0", ".5", "NaN", "Infinity", "0x1p3", " ", "", None),
]
VALUES = [60.5, 60.5, NAN, -999.0, None, INF, 0.0, 51.0, -3.25]
CITIES = ["oddby", "oddby", "Oddby", "", None, 'a,"b" ']
REMARKS = [' say "hi", twice ', "back\\slash\\", "two\nlines", "null", "", None, "❄"]


def _lines(timestamps: list, num_value_cols: int, remarks: bool = False) -> list[tuple]:
    rows = []
    for n in range(len(timestamps) * 7):
        values = [
            VALUES[(n + column) % len(VALUES)] for column in range(num_value_cols)
        ]
        remark = [REMARKS[n % len(REMARKS)]] if remarks else []
        device_id = None if n % 11 == 10 else n % 2 - 1
        upload = (f"odd/{n % 4}.csv", (EARLY, LATE)[n % 3 == 0])
        rows.append(
            (
                device_id,
                CITIES[n % 6],
                timestamps[n % len(timestamps)],
                *values,
                *remark,
                *upload,
            )
        )
    return rows + rows[:20]


_POLLUTION_HEADER = b"station_id,city,time_date,pm25,pm10,no2,o3"
LANDING_FILES = {
    "raw/pollution/odd/21-03-2024/a.csv": _POLLUTION_HEADER
    + b'\n1,"a,""b""",2024-03-21,1e2,.5,5.,-999',
    "raw/pollution/odd/25-03-2024/bom.csv": codecs.BOM_UTF8
    + b"\r\n\nPM25,pm25,\r\n1,2,\r\n\r\n",
    "raw/pollution/odd/25-03-2024/cut.csv": _POLLUTION_HEADER
    + b"\n 1,a\n1,,,NaN,1d,,\n,,,,,,,\n \n",
    "raw/pollution/odd2/31-02-2024/a.csv": b'"station_id",o3\n99999999999999999999,+1\n',
    "raw/sensor/odd/ +22 -x/a b+c%.csv": b"x,TIME_NANO\n1,1710237600000000000\n2\n3, 5 ,6\n",
    "raw/sensor/odd/25-notes.csv": b"time_nano\n1710237600000000000\n",
    "raw/sensor/odd/99999999999999999999/a.csv": b"time_nano\n0\n",
    "raw/sensor/odd/2_1/a.csv": b"time_nano\n0\n",
    "raw/sensor/odd/23-03-2024/_hidden.csv": b"time_nano\n0\n",
    "raw/sensor/odd/23-03-2024/locked.csv": None,
    "raw/sensor/odd/23-03-2024/": b"",
    "raw/weather/odd//twice.csv": b"time_date\n2024\n",
    "raw/weather/odd/../up.csv": b"time_date\n2024\n",
    "raw/weather/odd/shift=2/12:30 [1]*.csv": b"a\n1,2,3,4,5,6,7,8,9,10\n",
    "raw/weather/odd/empty.csv": b"",
    "raw/weather/odd/empty.csv/below.csv": b"time_date\ntime_date\n2024-03-01\n",
    f"raw/weather/odd/{'é' * 150}/{'long' * 80}.csv": b"TIME_DATE,temperature\n2024-3-2,ERR\n",
    "raw/weather/odd/~": b"a real file",
    "raw/weather/odd/blank.csv": b"\n\r\n",
    "raw/weather/odd/🌧.gz": bytes(range(256)),
}
LAKE_OBJECTS = [
    *((key, "landing", EARLY, content) for key, content in LANDING_FILES.items()),
    ("raw/sensor/odd/23-03-2024/locked.csv", "partner", EARLY, b"time_nano\n1\n"),
    (
        "raw/sensor/odd/25-notes.csv",
        "partner",
        LATE,
        b"time_nano\n1710237600000000001\n",
    ),
    ("odd/25-notes.csv", "archive", EARLY, b"time_nano\n1710237600000000002\n"),
    ("odd//empty.csv", "archive", EARLY, b""),
    ("odd//blank.csv", "archive", EARLY, None),
    ("a/x", "swap", EARLY, b"from a"),
    ("b/x", "swap", EARLY, b"from b"),
]
ARCHIVE_TASKS = [
    (1, "sensor", "partner", "archive", "raw/sensor/odd", "odd/", None, None),
    (2, "sensor", "landing", "archive", "raw/sensor/odd/", "odd/", 22, None),
    (3, "sensor", "landing", "archive", "", "all/", 5, 1),
    (4, "weather", "landing", "archive", "raw/weather/odd", "odd/", 1, 2),
    (5, "weather", "swap", "swap", "a/", "b/", None, None),
    (6, "weather", "swap", "swap", "b/", "a/", None, None),
    (7, "weather", "nowhere", "archive", "raw/", "", None, None),
    (8, "pollution", "landing", "vault", "raw/pollution/odd", "", None, None),
    (9, "pollution", "swap", "vault", "", "whole/", None, None),
    (10, "pollution", "landing", "vault", "raw/p_llution/%", "never/", None, None),
]


def record(key, bucket="landing") -> dict:
    return {
        "eventName": "Put",
        "s3": {"bucket": {"name": bucket}, "object": {"key": key}},
    }


def make_notification(*records) -> str:
    """Build an S3 event notification body. String arguments are treated as object keys."""
    return json.dumps(
        {"Records": [record(r) if isinstance(r, str) else r for r in records]}
    )


MESSAGE_BODIES = [
    make_notification("raw/sensor/odd/+%2B22+-x/a+b%2Bc%25.csv", "raw/other/a.csv"),
    make_notification(
        "raw/sensor/odd/%20%2b22%20-x/a%20b%2Bc%25.csv", "raw/sensor/odd/23-03-2024/"
    ),
    make_notification(
        "raw/sensor/odd/ +22 -x/a b+c%.csv", "raw/sensor/%+1.csv", "raw/Sensor/a.csv"
    ),
    make_notification(
        "raw/weather/odd/empty.csv", record(17), "raw/weather/unreached.csv", None
    ),
    make_notification(
        "raw/sensor/odd/23-03-2024/locked.csv", record("raw/other/a", bucket=True)
    ),
    make_notification("raw/pollution/odd/25-03-2024/bom.csv", {"s3": "flat"}, ["list"]),
    make_notification(record("raw/weather/a.csv") | {"eventName": 5}, record("", "")),
    make_notification(
        "raw/sensor/x", record("raw/sensor/x") | {"eventName": "ObjectRemoved:Delete"}
    ),
    make_notification("raw/weather/trailing.csv") + "]",
    make_notification("raw/weather/twice.csv") + "," + make_notification(),
    *(
        " {} ",
        '{"Records": []}',
        '{"Records": null}',
        '{"Records": {}}',
        '{"records": 1}',
    ),
    *(
        '{"Records": [],}',
        "{'Records': []}",
        "[]",
        "null",
        "12",
        '"text"',
        " ",
        "",
        None,
    ),
]
ARRIVAL_MESSAGES = [
    (n, n // 3, (LATE, EARLY)[n % 2], body) for n, body in enumerate(MESSAGE_BODIES)
] * 2

_RELAY_RECORDS = [
    [record("raw/sensor/odd/25-notes.csv"), record("raw/weather/odd/empty.csv")],
    [record("raw/sensor/odd/25-notes.csv", "partner")],
    [record("raw/sensor/odd/23-03-2024/locked.csv", "partner")],
    [record("raw/sensor/odd/23-03-2024/locked.csv")],
    *([record(key)] for key in LANDING_FILES if key.startswith("raw/weather/")),
    *(
        [record(key)]
        for key in ("raw/sensor/odd/23-03-2024/", "raw/sensor/odd", "", None)
    ),
    [record("sensor/odd/25-notes.csv", "landing/raw")],
    [record("../partner/raw/sensor/odd/25-notes.csv")],
    [None, record("raw/weather/odd/empty.csv")],
    *([{"s3": None}], [], None),
]
RELAY_EVENTS = [(n, EARLY, records) for n, records in enumerate(_RELAY_RECORDS)] * 2

_IDS = ["17", '"17"', '"0"', '" "', "true", "1.5", '[1,"a"]']
_IDS += ["0", "-0.0", "false", "[]", "{}", '""']
_AMOUNTS = [
    "100",
    "99.99",
    "true",
    "NaN",
    '"-NAN"',
    '" 1_0.5e1 "',
    '"inf"',
    '"1d"',
    "[1]",
    "null",
]
ORDER_BODIES = [
    *(
        f'{{"order_id": {order}, "amount": {amount}}}'
        for order in _IDS
        for amount in _AMOUNTS
    ),
    '{"order_id": "a", "order_id": "b", "amount": null, "amount": 2}',
    '{"nested": {"order_id": "a"}, "Amount": 1}',
    *('{"order_id": "a", "amount": 1} x', "{not-json", "[]", "null", " ", "", None),
]
ORDER_REQUESTS = [
    (n, (EARLY, datetime(2024, 3, 10), LATE)[n % 3], body)
    for n, body in enumerate(ORDER_BODIES)
]

_COUNTS = [7, "8", "-9", "+1", " 2", 3.0, 3.5, 2**63, str(2**63 - 1), True, None, [4]]
_ENTRIES = [
    {"name": name, "estimated_no_people": 5} for name in ("ÖDDBY", " ", 12, None)
]
_ENTRIES += [{"name": " Oddby ", "estimated_no_people": count} for count in _COUNTS]
RESPONSE_BODIES = [
    *(
        json.dumps({"for_date": day, "info": _ENTRIES})
        for day in ("2024-03-12", "2024-3-12", 5)
    ),
    json.dumps({"for_date": "2024-03-12", "info": _ENTRIES[:5]}),
    json.dumps({"for_date": "2024-02-30", "info": _ENTRIES[:5]}),
    *(
        json.dumps({"for_date": "2024-03-13", "info": info})
        for info in (None, {}, [None], [{}, 1])
    ),
    *('{"for_date": "2024-03-13"}', '{"info": []} x', "[]", "<html>", "", None),
]
ESTIMATE_RESPONSES = [
    (n, -1 - n % 2, date(2024, 3, 12 + n % 4), EARLY, status, body)
    for n, (status, body) in enumerate(
        (s, b) for s in (200, 503, None) for b in RESPONSE_BODIES
    )
]

EDGE_CASE_ROWS = {
    "weather_readings": _lines(STRING_TIMESTAMPS, 5, remarks=True),
    "pollution_readings": _lines(STRING_TIMESTAMPS, 4),
    "sensor_readings": _lines(NANOSECOND_TIMESTAMPS, 3),
    "lake_objects": LAKE_OBJECTS,
    "archive_tasks": ARCHIVE_TASKS,
    "arrival_messages": ARRIVAL_MESSAGES,
    "relay_events": RELAY_EVENTS,
    "order_requests": ORDER_REQUESTS,
    "estimate_responses": ESTIMATE_RESPONSES,
}


def mutate_texts(texts: list[str], alphabet: str, count: int = 5000) -> list[str]:
    """Return ``texts`` plus variants with a few random character edits.

    Each edit deletes a character, or inserts or substitutes one from ``alphabet``.
    """
    rng = random.Random(1)
    variants = set(texts)
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        variants.add(text)
    return sorted(variants)


def write_sample_with_edge_cases(output_dir: Path) -> str:
    """Write the smallest sample tables with edge-case rows appended and return the directory."""
    for name, rows in EDGE_CASE_ROWS.items():
        edge_cases = make_arrow_table(rows, SCHEMAS[name])
        sample = pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
