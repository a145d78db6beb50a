"""Validate a batch of order requests, upsert the valid ones and build a response for each."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedweir.operators.orders import (
    BIG_ORDER_THRESHOLD,
    accepted,
    order_flag_big,
    order_outcome,
    order_response_json,
    validate_orders,
)
from feedweir.scratch import materialize
from feedweir.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


def orders_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each order's latest amount (by ``seq``) and its ``puts`` count."""
    schema = "order_id string, amount double, last_seq bigint, puts bigint"
    return KeyedTable(
        spark,
        path,
        schema,
        ["order_id"],
        ["last_seq"],
        totals=["puts"],
        count_versions_once=True,
    )


def upsert_orders(
    orders: DataFrame, table: KeyedTable, batch_id: str | None = None
) -> None:
    """Upsert the orders that passed validation. Replayed requests are counted only once."""
    tracking_columns = {"last_seq": col("seq"), "puts": lit(1).cast("bigint")}
    table.upsert(accepted(orders).withColumns(tracking_columns), batch_id)


def build_responses(orders: DataFrame, is_saved: Column, threshold: float) -> DataFrame:
    """Add the big-order flag and the response status, headers and body to each validated order."""
    return order_response_json(
        order_outcome(order_flag_big(orders, threshold), is_saved)
    )


def process_orders(
    requests: DataFrame,
    table: KeyedTable,
    threshold: float = BIG_ORDER_THRESHOLD,
    closed: Column | None = None,
) -> DataFrame:
    """Upsert the valid requests and return a response for every request.

    If the write fails, none of the batch is stored and all its valid requests get status 500. The
    same applies to requests for which ``closed`` marks the store as unavailable, e.g. during an
    outage. Writes are idempotent, so batches may overlap or be replayed.
    """
    is_store_available = lit(True) if closed is None else ~closed.eqNullSafe(True)
    orders = materialize(
        validate_orders(requests.withColumn("saved", is_store_available)), "orders"
    )
    try:
        upsert_orders(orders.filter("saved"), table)
    except (OSError, Py4JJavaError, PySparkException):
        log.exception("The orders table at %s refused a batch", table.path)
        orders = orders.withColumn("saved", lit(False))
    return build_responses(orders, col("saved"), threshold).drop("saved")
