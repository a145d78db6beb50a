"""File-arrival notifications: queue messages whose JSON ``body`` lists object events.

Records are processed in order, up to the first with a missing bucket or key. That record makes the
message invalid, but earlier records are kept. Keys remain URL-encoded, as they were sent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    from_json,
    get,
    lit,
    nullif,
    posexplode,
    struct,
    transform,
    unix_seconds,
    when,
)

from feedweir.feeds import FEED_PREFIXES
from feedweir.functions.keys import starts_with_any
from feedweir.operators.json_documents import json_string, with_json_object
from feedweir.operators.relational import join_aggregate, with_computed

# Ledger entry statuses: notification received, or rows loaded into the date-partitioned tables.
STATUS_NEW = 0
STATUS_LOADED = 1

_RECORDS_SCHEMA = (
    "array<struct<eventName: variant,"
    " s3: struct<bucket: struct<name: variant>, object: struct<key: variant>>>>"
)


def _parse_object_event(record: Column) -> Column:
    return struct(
        json_string(record["s3"]["bucket"]["name"]).alias("bucket_name"),
        json_string(record["s3"]["object"]["key"]).alias("object_key"),
        json_string(record["eventName"]).alias("event_name"),
    )


def _is_missing_bucket_or_key(bucket: Column, key: Column) -> Column:
    return ~coalesce((bucket != "") & (key != ""), lit(False))


def parse_notifications(messages: DataFrame) -> DataFrame:
    """Parse each message's ``records``, adding the ``reason`` and first ``bad_pos`` if invalid."""
    parsed = with_json_object(messages, "envelope", col("body"), ["Records"])
    raw_records = col("envelope.Records")
    parsed = with_computed(
        parsed,
        "records",
        transform(raw_records.try_cast(_RECORDS_SCHEMA), _parse_object_event),
    )

    invalid_flags = transform(
        "records",
        lambda r: _is_missing_bucket_or_key(r["bucket_name"], r["object_key"]),
    )
    bad_pos = nullif(array_position(invalid_flags, True), lit(0)) - 1
    is_malformed = col("envelope").isNull() | (
        raw_records.isNotNull() & col("records").isNull()
    )
    reason = (
        when(~col("is_json"), "invalid_json")
        .when(is_malformed, "bad_shape")
        .when(col("bad_pos").isNotNull(), "missing_bucket_or_key")
    )
    validated = parsed.withColumn("bad_pos", bad_pos.cast("int")).withColumn(
        "reason", reason
    )
    return validated.drop("is_json", "envelope")


def explode_object_events(parsed: DataFrame) -> DataFrame:
    """Explode records into rows of ``pos``, ``bucket_name``, ``object_key`` and ``event_name``."""
    records = parsed.select("*", posexplode("records").alias("pos", "record"))
    return records.select("*", "record.*").drop("body", "reason", "records", "record")


def first_object_event(events: DataFrame) -> DataFrame:
    """Replace each event's ``records`` with the bucket and key of its first record.

    Accepts the output of ``parse_notifications``, or typed records still nested under ``s3``.
    """
    first_record = get("records", 0)
    if "s3" in events.schema["records"].dataType.elementType.names:
        bucket = first_record["s3"]["bucket"]["name"]
        key = first_record["s3"]["object"]["key"]
    else:
        bucket = first_record["bucket_name"]
        key = first_record["object_key"]
    location_cols = {"bucket_name": bucket, "object_key": key}
    return events.withColumns(location_cols).drop("records")


def event_validate(events: DataFrame) -> DataFrame:
    """Set ``error`` on events whose bucket or key is null or empty."""
    is_invalid = _is_missing_bucket_or_key(col("bucket_name"), col("object_key"))
    return events.withColumn("error", when(is_invalid, "missing_bucket_or_key"))


def prefix_allowlist(
    events: DataFrame, prefixes: Sequence[str] = FEED_PREFIXES
) -> DataFrame:
    """Keep the events whose key starts with one of ``prefixes``, in any bucket."""
    return events.filter(starts_with_any(col("object_key"), prefixes))


def filter_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the records that precede their message's first invalid record, if any."""
    bad_pos = col("bad_pos")
    events = explode_object_events(parsed)
    return events.filter(bad_pos.isNull() | (col("pos") < bad_pos)).drop("bad_pos")


def arrivals(parsed: DataFrame, prefixes: Sequence[str] = FEED_PREFIXES) -> DataFrame:
    """Return the events for the ledger. An invalid record halts its message whatever its prefix."""
    return prefix_allowlist(filter_valid_events(parsed), prefixes)


def dead_letter_split(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into valid events and dead letters, which keep their original body."""
    invalid = parsed.filter(col("reason").isNotNull())
    dead_letters = invalid.select(
        "message_id", "received_at", "reason", "bad_pos", "body"
    )
    return filter_valid_events(parsed), dead_letters


def recover_dead_letter_events(dead_letters: DataFrame) -> DataFrame:
    """Recover valid, unprocessed records from dead-lettered messages.

    This covers records after an invalid one, and records in a body that is malformed only because
    of single quotes or trailing text.
    """
    raw_records = from_json("body", "Records variant")["Records"]
    records = transform(raw_records.try_cast(_RECORDS_SCHEMA), _parse_object_event)
    events = explode_object_events(with_computed(dead_letters, "records", records))
    was_dropped = col("bad_pos").isNull() | (col("pos") > col("bad_pos"))
    return (
        event_validate(events)
        .filter(was_dropped & col("error").isNull())
        .drop("bad_pos", "error")
    )


def build_ledger_entries(events: DataFrame) -> DataFrame:
    """Build a new ledger entry for each event, with its receipt time in epoch seconds."""
    return events.select(
        col("object_key").alias("filename"),
        unix_seconds("received_at").alias("timestamp"),
        lit(STATUS_NEW).alias("status"),
        "message_id",
    )


def build_event_log(
    parsed: DataFrame, prefixes: Sequence[str] = FEED_PREFIXES
) -> DataFrame:
    """Return every record with its ``outcome``: recorded, skipped, invalid or unreached."""
    outcome = (
        when(col("pos") > col("bad_pos"), "unreached")
        .when(col("pos") == col("bad_pos"), "invalid")
        .when(starts_with_any(col("object_key"), prefixes), "recorded")
        .otherwise("skipped")
    )
    return explode_object_events(parsed).select(
        "message_id",
        "pos",
        "bucket_name",
        "object_key",
        "event_name",
        outcome.alias("outcome"),
    )


def stop_at_first_error(parsed: DataFrame) -> DataFrame:
    """Add each queue batch's first ``failed_message_id``; flag messages up to it as ``reached``."""
    failures = (
        parsed.filter(col("reason").isNotNull())
        .groupBy("batch_id")
        .agg(F.min("message_id").alias("failed_message_id"))
    )
    is_reached = coalesce(col("message_id") <= col("failed_message_id"), lit(True))
    return join_aggregate(parsed, failures, ["batch_id"], "left").withColumn(
        "reached", is_reached
    )
