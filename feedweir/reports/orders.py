"""Reports on the order request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from feedweir.functions.numbers import is_finite
from feedweir.functions.times import date_from_timestamp
from feedweir.operators.orders import (
    BAD_AMOUNT,
    BIG_ORDER_THRESHOLD,
    INVALID_JSON,
    MISSING_FIELD,
    accepted,
    order_flag_big,
    validate_orders,
)
from feedweir.operators.relational import MAX_GROUP_ROWS, dispatch_by_group_size
from feedweir.operators.sequences import (
    assign_row_numbers,
    assign_range_blocks,
    find_runs,
    find_runs_in_blocks,
)
from feedweir.scratch import materialize


def summarize_daily_orders(
    requests: DataFrame, threshold: float = BIG_ORDER_THRESHOLD
) -> DataFrame:
    """Count each day's requests by outcome and sum the finite amounts of accepted orders."""
    message = col("message")
    amount = col("amount")
    return (
        order_flag_big(validate_orders(requests), threshold)
        .groupBy(date_from_timestamp(col("received_at")).alias("date"))
        .agg(
            count("*").alias("requests"),
            count_if(message.isNull()).alias("accepted"),
            count_if(message == INVALID_JSON).alias("invalid_json"),
            count_if(message == MISSING_FIELD).alias("missing_field"),
            count_if(message == BAD_AMOUNT).alias("bad_amount"),
            count_if("is_big").alias("big_orders"),
            F.sum(when(is_finite(amount), amount).otherwise(0.0)).alias("total_amount"),
        )
    )


def build_amount_history(
    requests: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build the change history of each order's amount; the orders table keeps only the latest.

    Consecutive accepted requests with the same amount form one ``version``.
    """
    keys = ["order_id"]

    def build_versions(orders: DataFrame) -> DataFrame:
        return find_runs(orders, keys, "seq", "amount")

    def build_hot_key_versions(orders: DataFrame) -> DataFrame:
        runs = find_runs_in_blocks(
            assign_range_blocks(orders, *keys, "seq"), keys, "seq", "amount"
        )
        return assign_row_numbers(materialize(runs, "versions"), keys, ["first"], "run")

    accepted_orders = materialize(
        accepted(validate_orders(requests)).select(*keys, "seq", "amount"), "orders"
    )
    return dispatch_by_group_size(
        accepted_orders, keys, build_versions, build_hot_key_versions, max_group_rows
    ).select(
        "order_id",
        col("run").cast("int").alias("version"),
        "amount",
        col("first").alias("first_seq"),
        col("length").alias("requests"),
        col("following").alias("replaced_by_seq"),
    )
