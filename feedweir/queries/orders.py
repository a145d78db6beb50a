"""Process and report on the logged order requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedweir.functions.times import date_from_timestamp, start_of_day
from feedweir.operators.orders import validate_orders
from feedweir.plans.orders import orders_table, upsert_orders, process_orders
from feedweir.queries import sql_parts as sql
from feedweir.reports.orders import build_amount_history, summarize_daily_orders
from feedweir.scratch import scratch_path
from feedweir.sources.tables import read_table, spread, stream_table
from feedweir.streaming.orders import response_log, stream_orders


def _read_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "order_requests"))


def order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests, store valid orders, flag big ones and return one response per request."""
    table = orders_table(spark, scratch_path(spark, "orders"))
    responses_df = process_orders(_read_order_requests(spark, data_dir), table)
    return responses_df.select(
        "seq", "status_code", "message", "order_id", "amount", "is_big"
    )


ORDER_INTAKE_SQL = f"""
SELECT seq, CASE WHEN message IS NULL THEN 200 ELSE 400 END AS status_code,
       message, order_id, amount, is_big
FROM {sql.ORDERS}
"""


def order_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the orders received before 11 March, then the rest, then replay the first batch."""
    table = orders_table(spark, scratch_path(spark, "orders"))
    orders_df = validate_orders(_read_order_requests(spark, data_dir))
    before_cutoff = col("received_at") < start_of_day(date(2024, 3, 11))
    for batch_filter in (before_cutoff, ~before_cutoff, before_cutoff):
        upsert_orders(orders_df.filter(batch_filter), table)
    return table.read().select("order_id", "amount")


ORDER_STORE_UPSERT_SQL = f"""
SELECT order_id, arg_max(amount, seq) AS amount
FROM {sql.ORDERS} WHERE message IS NULL GROUP BY order_id
"""


def order_responses_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's full response, simulating a store outage for all of 10 March."""
    table = orders_table(spark, scratch_path(spark, "orders"))
    during_outage = date_from_timestamp(col("received_at")) == date(2024, 3, 10)
    responses_df = process_orders(
        _read_order_requests(spark, data_dir), table, closed=during_outage
    )
    content_type_col = col("headers")["Content-Type"].alias("content_type")
    return responses_df.select(
        "seq", "status_code", "message", content_type_col, "body"
    )


def order_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into the orders table, logging one response for each."""
    base_path = scratch_path(spark, "orders")
    table = orders_table(spark, f"{base_path}/table")
    requests_df = stream_table(spark, data_dir, "order_requests")
    log = response_log(spark, f"{base_path}/responses")
    stream_orders(requests_df, table, log, f"{base_path}/checkpoint").awaitTermination()
    return table.read()


ORDER_INTAKE_STREAM_SQL = f"""
SELECT order_id, arg_max(amount, seq) AS amount, max(seq) AS last_seq, count(*) AS puts
FROM {sql.ORDERS} WHERE message IS NULL GROUP BY order_id
"""


def order_overwrite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each order's amount history, including values overwritten by later requests."""
    return build_amount_history(_read_order_requests(spark, data_dir))


ORDER_OVERWRITE_HISTORY_SQL = f"""
WITH changes AS (
    SELECT *, amount IS DISTINCT FROM lag(amount) OVER (PARTITION BY order_id ORDER BY seq) AS fresh
    FROM {sql.ORDERS} WHERE message IS NULL),
versions AS (
    SELECT *, (sum(fresh::INT) OVER (PARTITION BY order_id ORDER BY seq))::INT AS version
    FROM changes)
SELECT order_id, version, min(amount) AS amount, min(seq) AS first_seq, count(*) AS requests,
       lead(min(seq)) OVER (PARTITION BY order_id ORDER BY version) AS replaced_by_seq
FROM versions GROUP BY order_id, version
"""


def order_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of accepted, big and rejected orders, and the total order amount."""
    return summarize_daily_orders(_read_order_requests(spark, data_dir))


ORDER_DAILY_REPORT_SQL = f"""
SELECT {sql.utc("received_at")}::DATE AS date, count(*) AS requests, count(order_id) AS accepted,
       count(*) FILTER (message = 'Invalid JSON') AS invalid_json,
       count(*) FILTER (message = 'order_id and amount required') AS missing_field,
       count(*) FILTER (message = 'amount must be a number') AS bad_amount,
       count(*) FILTER (is_big) AS big_orders,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM {sql.ORDERS} GROUP BY ALL
"""
