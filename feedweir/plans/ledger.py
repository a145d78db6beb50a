"""Maintain the arrival ledger, with one entry per file, from batches of queue notifications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, when

from feedweir.feeds import FEED_PREFIXES
from feedweir.operators.notifications import (
    arrivals,
    dead_letter_split,
    build_ledger_entries,
    parse_notifications,
    prefix_allowlist,
    recover_dead_letter_events,
    stop_at_first_error,
)
from feedweir.operators.relational import join_skewed
from feedweir.scratch import materialize
from feedweir.session import run_concurrently
from feedweir.sources.keyed_table import KeyedTable
from feedweir.sources.tables import append_table


class BadMessageError(ValueError):
    """Raised when a message is invalid and no dead-letter table is configured."""


def ledger_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the ledger table, keyed by filename.

    Entries are versioned by ``message_id`` rather than timestamp because of clock skew. Ties go to
    the highest status, so an entry's status never regresses for the same message.
    """
    schema = "filename string, timestamp bigint, status int, message_id bigint"
    return KeyedTable(
        spark, path, schema, keys=["filename"], order_by=["message_id", "status"]
    )


def dead_letter_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of invalid messages, deduplicated by ``message_id``."""
    schema = "message_id bigint, received_at timestamp, reason string, bad_pos int, body string"
    return KeyedTable(spark, path, schema, keys=["message_id"], order_by=[])


def record_arrivals(
    messages: DataFrame,
    ledger: KeyedTable,
    dead_letters: KeyedTable | None,
    prefixes: Sequence[str] = FEED_PREFIXES,
    batch_id: str | None = None,
) -> None:
    """Upsert the files under ``prefixes`` into the ledger and dead-letter invalid messages.

    If ``dead_letters`` is None, an invalid message raises before anything is written.
    If the ``received_at`` column is missing, it defaults to the current timestamp.
    """
    if "received_at" not in messages.columns:
        messages = messages.withColumn("received_at", current_timestamp())
    parsed = parse_notifications(messages)
    body_if_invalid = when(col("reason").isNotNull(), col("body"))
    parsed = materialize(parsed.withColumn("body", body_if_invalid), "messages")
    record_parsed_arrivals(parsed, ledger, dead_letters, prefixes, batch_id)


def record_parsed_arrivals(
    parsed: DataFrame,
    ledger: KeyedTable,
    dead_letters: KeyedTable | None,
    prefixes: Sequence[str] = FEED_PREFIXES,
    batch_id: str | None = None,
) -> None:
    """Like ``record_arrivals``, but for the materialized output of ``parse_notifications``."""
    events, invalid = dead_letter_split(parsed)
    writes = [
        lambda: ledger.upsert(
            build_ledger_entries(prefix_allowlist(events, prefixes)), batch_id
        )
    ]
    if dead_letters:
        writes.append(lambda: dead_letters.upsert(invalid, batch_id))
    elif first_invalid := invalid.orderBy("message_id").first():
        raise BadMessageError(
            f"Message {first_invalid.message_id}: {first_invalid.reason}"
        )
    run_concurrently(parsed.sparkSession, writes)


def replay_dead_letters(
    dead_letters: KeyedTable,
    ledger: KeyedTable,
    prefixes: Sequence[str] = FEED_PREFIXES,
) -> DataFrame:
    """Upsert recoverable events from the dead-letter table into the ledger and return them.

    Entries keep their original ``message_id``, so they never overwrite those of later messages.
    """
    events = prefix_allowlist(recover_dead_letter_events(dead_letters.read()), prefixes)
    ledger.upsert(build_ledger_entries(events))
    return events


def record_queue_batches(
    messages: DataFrame,
    ledger: KeyedTable,
    retry_queue_path: str,
    prefixes: Sequence[str] = FEED_PREFIXES,
) -> DataFrame:
    """Process each ``batch_id`` in order up to its first error and return a summary per batch.

    Entries written before the error are not rolled back. A failed batch is appended in full to
    ``retry_queue_path``, from which its messages can be reprocessed.
    """
    parsed = materialize(
        parse_notifications(messages.distinct()).drop("body"), "messages"
    )
    outcomes = stop_at_first_error(parsed)
    failed_message_id = col("failed_message_id")
    arrival_events = arrivals(outcomes.filter("reached"), prefixes)
    invalid = parsed.filter(col("reason").isNotNull())
    failed_batch_messages = join_skewed(messages, invalid, ["batch_id"], "left_semi")
    retry_messages = failed_batch_messages.select(*messages.columns).distinct()
    run_concurrently(
        messages.sparkSession,
        [
            lambda: ledger.upsert(build_ledger_entries(arrival_events)),
            lambda: append_table(retry_messages, retry_queue_path),
        ],
    )
    batches = outcomes.groupBy("batch_id").agg(
        count("*").alias("messages"),
        F.min(failed_message_id).isNull().alias("accepted"),
        F.min(failed_message_id).alias("failed_message_id"),
        count_if(~col("reached")).alias("messages_unreached"),
    )
    put_counts = arrival_events.groupBy("batch_id").agg(count("*").alias("puts"))
    return batches.join(put_counts, "batch_id", "left").fillna(0, ["puts"])
