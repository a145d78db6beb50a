"""Fuzz the parsers against plain Python references using randomly mutated synthetic inputs."""

import json
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from feedweir.functions import times
from feedweir.operators.estimates import flatten_estimates
from feedweir.operators.notifications import parse_notifications, filter_valid_events
from tests.odd_rows import JSON_MUTATION_CHARS, mutate_texts, make_notification, record
from tests.support import assert_rows, make_df

EPOCH = datetime(1970, 1, 1)
TIMESTAMP_MUTATION_CHARS = "0123456789-: T\t\n.eEdx"


def call_or_none(func, *args):
    try:
        return func(*args)
    except (ValueError, TypeError, KeyError, OverflowError):
        return None


def lenient_date(text: str) -> date | None:
    date_part, *rest = re.split("[ T]", text.strip(), maxsplit=1)
    year, *parts = date_part.split("-")
    if re.fullmatch(r"0{0,3}\d{4}(-\d\d?){0,2}", date_part) and (
        len(parts) == 2 or not rest
    ):
        return date(int(year), *map(int, [*parts, 1, 1][:2]))
    return None


def full_time(text: str) -> datetime | None:
    parsed = datetime.fromisoformat(text)
    return parsed if len(text) == 19 and str(parsed) == text else None


def nano_time(text: str) -> datetime:
    return EPOCH + timedelta(microseconds=int(float(text) / 1e9 * 1e6))


@pytest.mark.parametrize(
    "function, in_python, whole",
    [
        (
            times.date_from_text,
            lenient_date,
            ["2024-02-29 23:59:59", "2024-3-1", "2024-3", "2024"],
        ),
        (
            times.exact_timestamp,
            full_time,
            ["2024-02-29 23:59:59", "1970-01-01 00:00:00"],
        ),
        (
            times.timestamp_from_nanos,
            nano_time,
            ["1709251199999999872", "-1.7e18", "5"],
        ),
    ],
)
def test_datetime_parsers_match_python_reference(spark, function, in_python, whole):
    texts = mutate_texts(whole, TIMESTAMP_MUTATION_CHARS)
    parsed_df = make_df(spark, zip(texts), "text string").select(
        "text", function(col("text"))
    )
    assert_rows(parsed_df, [(text, call_or_none(in_python, text)) for text in texts])


def get_string_at_path(value, *path) -> str | None:
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def read_message(body: str) -> tuple[str | None, list[str]]:
    """Return the rejection reason, if any, and the object keys before the first invalid record."""
    match call_or_none(lambda: [json.loads(body)]):
        case None:
            return "invalid_json", []
        case [{"Records": list(records)}]:
            keys = [
                get_string_at_path(entry, "s3", "bucket", "name")
                and get_string_at_path(entry, "s3", "object", "key")
                for entry in records
            ]
            valid_prefix_len = [*map(bool, keys), False].index(False)
            return (
                "missing_bucket_or_key" if valid_prefix_len < len(keys) else None
            ), keys[:valid_prefix_len]
        case [dict(document)] if "Records" not in document:
            return None, []
    return "bad_shape", []


def test_parse_notifications_matches_python_reference(spark):
    seed_bodies = [
        make_notification("a", record("7", "b"), "é"),
        '{"Records": [{}]}',
        "[1]",
    ]
    bodies = mutate_texts(seed_bodies, JSON_MUTATION_CHARS)
    parsed_df = parse_notifications(
        make_df(spark, enumerate(bodies), "message_id int, body string")
    )
    expected = list(enumerate(map(read_message, bodies)))
    assert_rows(
        parsed_df.select("message_id", "reason"),
        [(n, reason) for n, (reason, _) in expected],
    )
    keys = [(n, key) for n, (_, keys) in expected for key in keys]
    assert_rows(filter_valid_events(parsed_df).select("message_id", "object_key"), keys)


def test_flatten_estimates_matches_python_reference(spark):
    counts = [120, "-45", 2**63 - 1]
    seed_bodies = [
        json.dumps(
            {"for_date": "1", "info": [{"name": "2", "estimated_no_people": count}, {}]}
        )
        for count in counts
    ]
    bodies = mutate_texts(seed_bodies, JSON_MUTATION_CHARS, count=20_000)
    expected = []
    for n, body in enumerate(bodies):
        match call_or_none(json.loads, body):
            case {"info": list(info)} as response if all(
                isinstance(entry, dict) for entry in info
            ):
                for pos, entry in enumerate(info):
                    raw_count = str(entry.get("estimated_no_people"))
                    is_int64 = (
                        re.fullmatch(r"-?\d+", raw_count)
                        and -(2**63) <= int(raw_count) < 2**63
                    )
                    string_fields = get_string_at_path(
                        response, "for_date"
                    ), get_string_at_path(entry, "name")
                    expected.append(
                        (n, pos, *string_fields, int(raw_count) if is_int64 else None)
                    )
    responses_df = make_df(spark, enumerate(bodies), "call_id int, body string")
    estimates_df = flatten_estimates(responses_df.withColumn("http_status", lit(200)))
    columns = ["call_id", "pos", "for_date", "name", "estimated_no_people"]
    assert_rows(estimates_df.select(columns), expected)
