"""Ingest orders from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from feedweir.operators.orders import BIG_ORDER_THRESHOLD, validate_orders
from feedweir.plans.orders import build_responses, upsert_orders
from feedweir.scratch import materialize
from feedweir.sources.batch_log import BatchLog
from feedweir.sources.keyed_table import KeyedTable
from feedweir.sources.tables import spread
from feedweir.streaming.batches import start_batches


def response_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the batch log of responses to order requests."""
    schema = "seq bigint, status_code int, headers map<string, string>, body string"
    return BatchLog(spark, path, schema)


def stream_orders(
    requests_df: DataFrame,
    orders_table: KeyedTable,
    responses: BatchLog,
    checkpoint: str,
    threshold: float = BIG_ORDER_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the valid orders, then log exactly one response per request.

    If a write fails, the query stops and reprocesses the batch on restart.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        orders_df = materialize(validate_orders(spread(batch_df)), "orders")
        upsert_orders(orders_df, orders_table, batch_name)
        responses_df = build_responses(orders_df, lit(True), threshold)
        responses.write(
            batch_name, responses_df.select("seq", "status_code", "headers", "body")
        )

    return start_batches(requests_df, process_batch, checkpoint, trigger_interval)
