"""Streaming jobs that consume the file-arrival notification queue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from feedweir.feeds import FEED_PREFIXES
from feedweir.functions.keys import extract_feed_name
from feedweir.functions.times import date_from_timestamp, hour_start
from feedweir.operators.notifications import arrivals, parse_notifications
from feedweir.plans.ledger import record_arrivals
from feedweir.scratch import materialize
from feedweir.sources.distinct_table import DistinctTable
from feedweir.sources.keyed_table import KeyedTable
from feedweir.sources.tables import spread
from feedweir.streaming.batches import start_batches


def stream_ledger(
    messages_df: DataFrame,
    ledger: KeyedTable,
    dead_letters: KeyedTable | None,
    checkpoint: str,
    prefixes: Sequence[str] = FEED_PREFIXES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert arrivals into the ledger. Without ``dead_letters``, a bad message fails the query."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        record_arrivals(spread(batch_df), ledger, dead_letters, prefixes, batch_name)

    return start_batches(messages_df, process_batch, checkpoint, trigger_interval)


def arrival_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly record and file counts per feed, summed across batches."""
    schema = "feed string, hour_start timestamp, records bigint, files bigint"
    return KeyedTable(
        spark, path, schema, ["feed", "hour_start"], [], totals=["records", "files"]
    )


def stream_arrival_rates(
    messages_df: DataFrame,
    rates: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count records and distinct files per feed and hour, deduplicating redelivered messages.

    A message can be redelivered at any time, so Spark's streaming state could never expire. Records
    are stored by date in ``<rates>/_records`` instead, where each batch looks up only its own keys.
    """
    dedup_table = DistinctTable(
        rates.spark, f"{rates.path}/_records", "object_key", "hour_start"
    )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        records_df = arrivals(parse_notifications(spread(batch_df))).select(
            "message_id",
            "pos",
            "object_key",
            hour_start(col("received_at")).alias("hour_start"),
            date_from_timestamp(col("received_at")).alias("date"),
        )
        records_df = materialize(records_df, "records")
        existing_df = materialize(dedup_table.near(records_df), "near")
        new_df = dedup_table.unseen(records_df, existing_df)
        keys = ["hour_start", "object_key"]
        per_file_df = new_df.groupBy(*keys).agg(count("*").alias("records"))
        counts_df = (
            per_file_df.join(
                existing_df.groupBy(*keys).agg(count("*").alias("earlier")),
                keys,
                "left",
            )
            .groupBy(extract_feed_name(col("object_key")).alias("feed"), "hour_start")
            .agg(
                F.sum("records").alias("records"),
                count_if(isnull("earlier")).alias("files"),
            )
        )
        # Upsert the counts first, so a batch replayed after a failure is fully counted or skipped.
        rates.upsert(counts_df, batch_name)
        dedup_table.append(new_df)

    return start_batches(messages_df, process_batch, checkpoint, trigger_interval)
