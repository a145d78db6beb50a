"""Ingest queue messages and order requests from JSON Lines files and report each one's outcome.

Invalid lines go to a rejected-lines table under the target table. Ingestion is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, isnull, lit

from feedweir.feeds import FEED_PREFIXES
from feedweir.functions.keys import starts_with_any
from feedweir.operators.notifications import parse_notifications
from feedweir.operators.orders import validate_orders
from feedweir.plans.ledger import record_parsed_arrivals
from feedweir.plans.orders import upsert_orders
from feedweir.scratch import materialize
from feedweir.sources.json_lines import read_json_lines, rejected_lines_table
from feedweir.sources.keyed_table import KeyedTable


def _summarize_deliveries(
    df: DataFrame, id_column: str, is_accepted: Column, put_count: Column
) -> DataFrame:
    outcomes = df.withColumns(
        {"accepted": is_accepted, "puts": put_count.cast("bigint")}
    )
    grouped = outcomes.groupBy(
        col(id_column).alias("id"), "received_at", "body", "accepted", "puts"
    )
    delivery_counts = grouped.agg(count("*").alias("deliveries"))
    return delivery_counts.select(
        "id", "deliveries", "received_at", "body", "accepted", "puts"
    )


def ingest_message_files(
    path: str, ledger: KeyedTable, dead_letters: KeyedTable
) -> DataFrame:
    """Record the messages and return each one's ``deliveries`` count and ``puts`` per delivery."""
    rejected_table = rejected_lines_table(ledger.spark, ledger.path)
    messages = read_json_lines(path, "arrival_messages", rejected_table)
    parsed = materialize(parse_notifications(messages), "messages")
    record_parsed_arrivals(parsed, ledger, dead_letters)
    processed_keys = F.slice(
        "records.object_key", 1, coalesce("bad_pos", array_size("records"))
    )
    put_count = array_size(
        F.filter(processed_keys, lambda key: starts_with_any(key, FEED_PREFIXES))
    )
    return _summarize_deliveries(
        parsed, "message_id", isnull("reason"), coalesce(put_count, lit(0))
    )


def ingest_order_files(path: str, table: KeyedTable) -> DataFrame:
    """Upsert the valid order requests and return a delivery summary for every request."""
    requests = read_json_lines(
        path, "order_requests", rejected_lines_table(table.spark, table.path)
    )
    validated = validate_orders(requests.withColumn("sent", col("body")))
    orders = materialize(validated.withColumnRenamed("sent", "body"), "orders")
    upsert_orders(orders, table)
    return _summarize_deliveries(orders, "seq", isnull("message"), isnull("message"))
