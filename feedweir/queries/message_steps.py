"""Queries for the individual steps that process notifications, orders and service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    to_json,
)

from feedweir.operators import estimates, notifications, orders
from feedweir.plans.ledger import ledger_table
from feedweir.plans.orders import build_responses
from feedweir.queries import sql_parts as sql
from feedweir.scratch import scratch_path
from feedweir.sources import estimate_service
from feedweir.sources.batch_log import BatchLog
from feedweir.sources.tables import read_table, spread, stream_table
from feedweir.streaming.batches import start_batches


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df = read_table(spark, data_dir, "arrival_messages").distinct()
    return notifications.parse_notifications(messages_df)


def _read_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "order_requests"))


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's record count and, if it is invalid, the failure reason."""
    record_count = coalesce(array_size("records"), lit(0)).alias("records")
    return _read_parsed_messages(spark, data_dir).select(
        "message_id", record_count, "reason"
    )


PARSE_NOTIFICATIONS_SQL = f"""
SELECT message_id, coalesce(json_array_length(document, '$.Records'), 0)::INT AS records, reason
FROM {sql.VALIDATED_MESSAGES}
"""


def explode_object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode messages into one row per record, with its bucket and object key."""
    events_df = notifications.explode_object_events(
        _read_parsed_messages(spark, data_dir)
    )
    return events_df.select("message_id", "pos", "bucket_name", "object_key")


EXPLODE_OBJECT_EVENTS_SQL = f"""
SELECT message_id, pos, bucket_name, object_key FROM {sql.OBJECT_EVENTS}
"""


def event_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all object events, setting an error on those missing a bucket or key."""
    return notifications.event_validate(explode_object_events(spark, data_dir))


EVENT_VALIDATE_SQL = f"""
SELECT *, CASE WHEN coalesce(bucket_name, '') = '' OR coalesce(object_key, '') = ''
               THEN 'missing_bucket_or_key' END AS error
FROM ({EXPLODE_OBJECT_EVENTS_SQL})
"""


def prefix_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object events whose key matches one of the three feed prefixes."""
    return notifications.prefix_allowlist(explode_object_events(spark, data_dir))


PREFIX_ALLOWLIST_SQL = f"""
SELECT * FROM ({EXPLODE_OBJECT_EVENTS_SQL}) WHERE regexp_matches(object_key, {sql.FEED_KEY})
"""


def dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dead-lettered message's failure reason and number of retained records."""
    events_df, dead_letter_df = notifications.dead_letter_split(
        _read_parsed_messages(spark, data_dir)
    )
    counts_df = events_df.groupBy("message_id").agg(count("*").alias("records_kept"))
    return (
        dead_letter_df.select("message_id", "reason")
        .join(counts_df, "message_id", "left")
        .fillna(0)
    )


DEAD_LETTER_SPLIT_SQL = f"""
SELECT message_id, reason, coalesce(bad_pos, 0)::BIGINT AS records_kept
FROM {sql.VALIDATED_MESSAGES} WHERE reason IS NOT NULL
"""


def ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ledger entries, before the upsert deduplicates them by filename."""
    return notifications.build_ledger_entries(
        notifications.arrivals(_read_parsed_messages(spark, data_dir))
    )


LEDGER_ENTRIES_SQL = f"""
SELECT object_key AS filename, floor(epoch(received_at))::BIGINT AS timestamp, 0 AS status,
       message_id
FROM {sql.ARRIVALS}
"""


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all ledger entries and return the latest row for each file, with its message ID."""
    ledger = ledger_table(spark, scratch_path(spark, "ledger"))
    ledger.upsert(ledger_entries(spark, data_dir))
    return ledger.read()


KEYED_UPSERT_SQL = f"""
SELECT * FROM ({LEDGER_ENTRIES_SQL})
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY message_id DESC) = 1
"""


def notification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the queue as a stream and count the deliveries of each message."""
    base_path = scratch_path(spark, "deliveries")
    log = BatchLog(spark, f"{base_path}/log", "message_id bigint")
    deliveries_df = stream_table(spark, data_dir, "arrival_messages").select(
        "message_id"
    )
    checkpoint_path = f"{base_path}/checkpoint"
    query = start_batches(
        deliveries_df, lambda df, batch_name: log.write(batch_name, df), checkpoint_path
    )
    query.awaitTermination()
    return log.read().groupBy("message_id").agg(count("*").alias("deliveries"))


NOTIFICATION_STREAM_SQL = """
SELECT message_id, count(*) AS deliveries FROM arrival_messages GROUP BY message_id
"""


def first_object_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object referenced by the first record of each relay event."""
    events_df = read_table(spark, data_dir, "relay_events").select(
        "event_id", "records"
    )
    return notifications.first_object_event(events_df).distinct()


FIRST_OBJECT_EVENT_SQL = f"SELECT * FROM {sql.RELAY_EVENTS}"


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request is a single JSON object and which required keys it contains."""
    return orders.parse_orders(_read_order_requests(spark, data_dir)).select(
        "seq",
        isnotnull("order").alias("is_object"),
        isnotnull("order.order_id").alias("names_id"),
        isnotnull("order.amount").alias("names_amount"),
    )


PARSE_ORDERS_SQL = (
    f"SELECT seq, is_object, names_id, names_amount FROM {sql.ORDER_FIELDS}"
)


def order_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's order ID as a string and whether it has both an ID and an amount."""
    parsed_df = orders.parse_orders(_read_order_requests(spark, data_dir))
    return orders.order_required_fields(parsed_df).select("seq", "order_id", "complete")


ORDER_REQUIRED_FIELDS_SQL = f"SELECT seq, order_id, complete FROM {sql.ORDER_FIELDS}"


def coerce_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's amount as a number, or null if it is not numeric."""
    amount_col = orders.coerce_amount(col("order.amount")).alias("amount")
    return orders.parse_orders(_read_order_requests(spark, data_dir)).select(
        "seq", amount_col
    )


COERCE_AMOUNT_SQL = f"SELECT seq, amount FROM {sql.ORDER_FIELDS}"


def order_flag_big(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each valid order's amount against the big-order threshold."""
    valid_df = orders.accepted(
        orders.validate_orders(_read_order_requests(spark, data_dir))
    )
    return orders.order_flag_big(valid_df).select("seq", "amount", "is_big")


ORDER_FLAG_BIG_SQL = (
    f"SELECT seq, amount, is_big FROM {sql.ORDERS} WHERE message IS NULL"
)


def order_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status code and message, assuming every write fails."""
    validated_df = orders.validate_orders(_read_order_requests(spark, data_dir))
    return orders.order_outcome(validated_df, lit(False)).select(
        "seq", "status_code", "message"
    )


ORDER_OUTCOME_SQL = f"""
SELECT seq, CASE WHEN message IS NULL THEN 500 ELSE 400 END AS status_code,
       coalesce(message, 'Failed to save order') AS message
FROM {sql.ORDERS}
"""


def order_response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's response, assuming every write succeeds."""
    validated_df = orders.validate_orders(_read_order_requests(spark, data_dir))
    responses_df = build_responses(validated_df, lit(True), orders.BIG_ORDER_THRESHOLD)
    return responses_df.select(
        "seq", "status_code", to_json("headers").alias("headers"), "body"
    )


def request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every backfill date in the call log's date range, with its existing call count."""
    calls_df = read_table(spark, data_dir, "estimate_responses")
    start_date, end_date = calls_df.agg(
        F.min("request_date"), F.max("request_date")
    ).first()
    call_counts_df = calls_df.groupBy("request_date").agg(count("*").alias("calls"))
    dates_df = estimate_service.request_dates(spark, start_date, end_date)
    return dates_df.join(call_counts_df, "request_date", "left").fillna(0)


REQUEST_DATES_SQL = """
SELECT request_date, count(call_id) AS calls
FROM (SELECT unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY))::DATE
                 AS request_date
      FROM estimate_responses)
LEFT JOIN estimate_responses USING (request_date) GROUP BY request_date
"""


def flatten_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into one row per entry, with its date, name and visitor estimate."""
    calls_df = spread(read_table(spark, data_dir, "estimate_responses"))
    return estimates.flatten_estimates(calls_df).select(
        "for_date", "name", "estimated_no_people"
    )


FLATTEN_ESTIMATES_SQL = (
    f"SELECT for_date, name, estimated_no_people FROM {sql.ESTIMATE_ENTRIES}"
)
