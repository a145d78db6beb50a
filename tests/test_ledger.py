"""Tests for processing notification batches. Malformed messages are synthetic test data."""

import time
from datetime import datetime

import pytest

from feedweir.operators.notifications import arrivals, parse_notifications
from feedweir.plans.ledger import (
    BadMessageError,
    dead_letter_table,
    ledger_table,
    record_arrivals,
    record_queue_batches,
    replay_dead_letters,
)
from tests.odd_rows import make_notification, record
from tests.support import assert_rows, make_df

NOON = datetime(1970, 1, 1, 12)


@pytest.fixture
def ledger(spark, tmp_path):
    return ledger_table(spark, str(tmp_path / "ledger"))


def test_keys_are_json_unescaped_and_duplicate_fields_use_last_value(spark):
    escaped_body = make_notification("raw/sensor/é+%20").replace("/", "\\/")
    duplicate_key_body = make_notification("raw/sensor/1st").replace(
        '1st"', '1st", "key": "raw/sensor/last"'
    )
    messages_df = make_df(
        spark,
        [(1, 1, NOON, escaped_body), (2, 1, NOON, duplicate_key_body)],
        "arrival_messages",
    )
    keys_df = arrivals(parse_notifications(messages_df)).select("object_key")
    assert_rows(keys_df, [("raw/sensor/é+%20",), ("raw/sensor/last",)])


def test_bad_message_fails_entire_batch_without_dead_letter_table(spark, ledger):
    valid = (1, 1, NOON, make_notification("in/a", "raw/sensor/b"))
    invalid = (2, 1, NOON, "{cut")
    with pytest.raises(BadMessageError, match="2: invalid_json"):
        record_arrivals(
            make_df(spark, [valid, invalid], "arrival_messages"), ledger, None, ["in/"]
        )
    assert ledger.read().isEmpty()
    record_arrivals(make_df(spark, [valid], "arrival_messages"), ledger, None, ["in/"])
    assert_rows(ledger.read(), [("in/a", 43_200, 0, 1)])


def test_missing_message_timestamp_defaults_to_current_time(spark, ledger):
    messages_df = make_df(
        spark,
        [(1, make_notification("raw/sensor/a"))],
        "message_id bigint, body string",
    )
    start_time = int(time.time())
    record_arrivals(messages_df, ledger, None)
    assert start_time <= ledger.read().first().timestamp <= time.time()


def test_failed_queue_batch_keeps_partial_writes_and_is_requeued_in_full(
    spark, ledger, tmp_path
):
    failing_batch = [
        (1, 1, NOON, make_notification("raw/sensor/a")),
        (
            2,
            1,
            NOON,
            make_notification(
                "raw/sensor/b", record("other/x", bucket=""), "raw/sensor/c"
            ),
        ),
        (3, 1, NOON, make_notification("raw/sensor/d")),
    ]
    valid_message = (
        4,
        2,
        NOON,
        make_notification("raw/sensor/e", "raw/sensor/e", "other/y"),
    )
    messages_df = make_df(
        spark, [*failing_batch, valid_message] * 2, "arrival_messages"
    )
    outcomes_df = record_queue_batches(messages_df, ledger, f"{tmp_path}/retries")
    assert_rows(outcomes_df, [(1, 3, False, 2, 1, 2), (2, 1, True, None, 0, 2)])
    assert_rows(
        ledger.read().select("filename"), [(f"raw/sensor/{name}",) for name in "abe"]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/retries"), failing_batch)


def test_replay_recovers_only_missed_records_and_preserves_newer_entries(
    spark, ledger, tmp_path
):
    bodies = [
        make_notification("in/kept", record(None), "in/after", record(5), "out/after"),
        make_notification("in/quoted", "in/later").replace('"', "'"),
        make_notification("in/trailing") + " ok",
        make_notification("in/cut")[:-9],
        None,
        make_notification("in/later"),
    ]
    rows = [(message_id, 1, NOON, body) for message_id, body in enumerate(bodies)]
    messages_df = make_df(spark, rows, "arrival_messages")
    dead_letters = dead_letter_table(spark, f"{tmp_path}/bad")
    record_arrivals(messages_df, ledger, dead_letters, ["in/"])
    recovered_df = replay_dead_letters(dead_letters, ledger, ["in/"])
    assert_rows(
        recovered_df.select("message_id", "pos"), [(0, 2), (1, 0), (1, 1), (2, 0)]
    )
    expected_entries = {
        "in/kept": 0,
        "in/after": 0,
        "in/quoted": 1,
        "in/trailing": 2,
        "in/later": 5,
    }
    assert_rows(
        ledger.read().select("filename", "message_id"), expected_entries.items()
    )
