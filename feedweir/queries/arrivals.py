"""Queries that process the queue of file-arrival notifications."""

from pyspark.sql import DataFrame, SparkSession

from feedweir.operators.notifications import (
    arrivals,
    build_event_log,
    parse_notifications,
)
from feedweir.plans.ledger import (
    dead_letter_table,
    ledger_table,
    record_queue_batches,
    replay_dead_letters,
)
from feedweir.queries import sql_parts as sql
from feedweir.reports.storage import find_removed_files
from feedweir.scratch import scratch_path
from feedweir.sources.keyed_table import KeyedTable
from feedweir.sources.tables import read_table, spread, stream_table
from feedweir.streaming.arrivals import (
    arrival_rate_table,
    stream_arrival_rates,
    stream_ledger,
)


def _drain_queue(spark: SparkSession, data_dir: str) -> tuple[KeyedTable, KeyedTable]:
    root = scratch_path(spark, "arrivals")
    ledger = ledger_table(spark, f"{root}/ledger")
    dead_letters = dead_letter_table(spark, f"{root}/dead-letters")
    messages = stream_table(spark, data_dir, "arrival_messages")
    stream_ledger(
        messages, ledger, dead_letters, f"{root}/checkpoint"
    ).awaitTermination()
    return ledger, dead_letters


def arrival_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue into a ledger with one entry per weather, pollution or sensor file."""
    ledger, _ = _drain_queue(spark, data_dir)
    return ledger.read().select("filename", "timestamp", "status")


ARRIVAL_LEDGER_SQL = f"""
SELECT object_key AS filename,
       floor(epoch(arg_max(received_at, message_id)))::BIGINT AS timestamp, 0 AS status
FROM {sql.ARRIVALS} GROUP BY object_key
"""


def arrival_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue and return the dead-lettered messages for repair."""
    _, dead_letters = _drain_queue(spark, data_dir)
    return dead_letters.read().drop("received_at")


ARRIVAL_DEAD_LETTERS_SQL = f"""
SELECT message_id, reason, bad_pos, body FROM {sql.VALIDATED_MESSAGES} WHERE reason IS NOT NULL
"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue, then replay valid records from dead-lettered messages into the ledger."""
    ledger, dead_letters = _drain_queue(spark, data_dir)
    return replay_dead_letters(dead_letters, ledger).select(
        "message_id", "pos", "object_key"
    )


def arrival_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each queue batch up to its first error and report which are accepted or requeued."""
    root = scratch_path(spark, "arrivals")
    messages = read_table(spark, data_dir, "arrival_messages")
    return record_queue_batches(
        messages, ledger_table(spark, f"{root}/ledger"), f"{root}/retries"
    )


ARRIVAL_BATCH_OUTCOMES_SQL = f"""
SELECT batch_id, count(*) AS messages, failed_message_id IS NULL AS accepted, failed_message_id,
       count(*) FILTER (message_id > failed_message_id) AS messages_unreached,
       coalesce(sum(puts) FILTER (coalesce(message_id <= failed_message_id, true)), 0)::BIGINT
           AS puts
FROM (SELECT *, min(message_id) FILTER (reason IS NOT NULL) OVER (PARTITION BY batch_id)
                    AS failed_message_id
      FROM {sql.VALIDATED_MESSAGES})
LEFT JOIN (SELECT message_id, count(*) AS puts FROM {sql.ARRIVALS} GROUP BY ALL) USING (message_id)
GROUP BY batch_id, failed_message_id
"""


def arrival_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue into hourly counts of arrivals and distinct files per feed."""
    root = scratch_path(spark, "arrival-rates")
    rates = arrival_rate_table(spark, f"{root}/table")
    messages = stream_table(spark, data_dir, "arrival_messages")
    stream_arrival_rates(messages, rates, f"{root}/checkpoint").awaitTermination()
    return rates.read()


ARRIVAL_RATE_STREAM_SQL = f"""
SELECT split_part(object_key, '/', 2) AS feed,
       date_trunc('hour', {sql.utc("received_at")}) AS hour_start,
       count(*) AS records, count(DISTINCT object_key) AS files
FROM {sql.ARRIVALS} GROUP BY ALL
"""


def object_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode notifications into object events, each labeled with its ledger outcome."""
    messages = read_table(spark, data_dir, "arrival_messages").distinct()
    return build_event_log(parse_notifications(messages))


OBJECT_EVENT_LOG_SQL = f"""
SELECT message_id, pos, bucket_name, object_key, event_name,
       CASE WHEN pos > bad_pos THEN 'unreached' WHEN pos = bad_pos THEN 'invalid'
            WHEN regexp_matches(object_key, {sql.FEED_KEY}) THEN 'recorded'
            ELSE 'skipped' END AS outcome
FROM {sql.OBJECT_EVENTS}
"""


def ledger_removed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ledger entries whose latest event is a file deletion."""
    messages = spread(read_table(spark, data_dir, "arrival_messages"))
    return find_removed_files(arrivals(parse_notifications(messages)))


LEDGER_REMOVED_FILES_SQL = f"""
SELECT object_key AS filename, message_id, event_name, {sql.utc("received_at")} AS received_at
FROM {sql.ARRIVALS}
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY message_id DESC, pos DESC) = 1
    AND event_name LIKE 'ObjectRemoved%'
"""
