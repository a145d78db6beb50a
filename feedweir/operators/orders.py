"""Validate JSON order requests and build their responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    is_variant_null,
    isnan,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    when,
    xxhash64,
)

from feedweir.functions.numbers import is_finite, matches
from feedweir.operators.json_documents import with_json_object
from feedweir.operators.relational import with_computed

BIG_ORDER_THRESHOLD = 100.0

# Content type and error messages returned to clients of the order service.
CONTENT_TYPE = "application/json"
INVALID_JSON = "Invalid JSON"
MISSING_FIELD = "order_id and amount required"
BAD_AMOUNT = "amount must be a number"
SAVE_FAILED = "Failed to save order"

_DIGITS = r"\d++(?:_\d++)*+"
_NUMBER = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_SPACE = r"\p{IsWhite_Space}"


def _id_to_compact_json(body: Column) -> Column:
    """Return the id as compact JSON. Numeric placeholders stop Spark quoting NaN and Infinity."""
    digest = lpad(pmod(xxhash64(body), lit(10**18)).cast("string"), 18, "0")
    placeholders = {
        "NaN": concat(lit("91"), digest),
        "Infinity": concat(lit("92"), digest),
    }
    for token, placeholder in placeholders.items():
        body = replace(body, lit(token), placeholder)
    compact_json = from_json(body, "order_id string")["order_id"]
    for token, placeholder in placeholders.items():
        compact_json = replace(compact_json, placeholder, lit(token))
    return compact_json


def _parse_order_id(value: Column, body: Column) -> Column:
    """Parse the id as text (non-strings as compact JSON); null if absent, null, false, 0 or empty."""
    dtype = schema_of_variant(value)
    text = value.cast("string")
    number = value.try_cast("double")
    # A variant sorts object fields and drops a trailing ".0", so uncommon id types are reparsed.
    compact_json = _id_to_compact_json(body)
    without_exponent = when(text.contains("."), text).otherwise(concat(text, lit(".0")))
    return (
        when(dtype == "STRING", nullif(text, lit("")))
        .when(text.isNull() | text.isin("[]", "{}") | (number == 0), None)
        .when(dtype.isin("BIGINT", "BOOLEAN") | ~is_finite(number), text)
        .when(
            dtype.startswith("DECIMAL") & compact_json.contains("E"), without_exponent
        )
        .otherwise(compact_json)
    )


def coerce_amount(value: Column) -> Column:
    """Cast a JSON number, boolean or numeric string to a double; return null for anything else.

    Strings may have surrounding whitespace, a sign and underscores between digits, or be
    ``nan``, ``inf`` or ``infinity`` (case-insensitive).
    """
    text = value.cast("string")

    def matches_numeric(pattern: str) -> Column:
        return matches(text, rf"{_SPACE}*+[+-]?(?:{pattern}){_SPACE}*+")

    number = regexp_replace(text, rf"[_{_SPACE}]", "").try_cast("double")
    return (
        when(schema_of_variant(value) != "STRING", value.try_cast("double"))
        .when(matches_numeric(rf"{_NUMBER}|(?i:inf|infinity)"), number)
        .when(matches_numeric("(?i:nan)"), float("nan"))
    )


def parse_orders(requests: DataFrame) -> DataFrame:
    """Add ``order`` with the id and amount as variants; null unless the body is one JSON object.

    A null or empty body is treated as an empty object.
    """
    body = coalesce(nullif(col("body"), lit("")), lit("{}"))
    return with_json_object(requests, "order", body, ["order_id", "amount"]).drop(
        "is_json"
    )


def order_required_fields(parsed: DataFrame) -> DataFrame:
    """Add ``order_id`` as a string, and flag orders with an id and an amount as ``complete``."""
    with_order_id = with_computed(
        parsed, "order_id", _parse_order_id(col("order.order_id"), col("body"))
    )
    amount = col("order.amount")
    has_amount = amount.isNotNull() & ~is_variant_null(amount)
    return with_order_id.withColumn(
        "complete", col("order_id").isNotNull() & has_amount
    )


def validate_orders(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with ``order_id`` and ``amount``, or with the first error ``message``."""
    orders = order_required_fields(parse_orders(requests))
    orders = with_computed(orders, "amount", coerce_amount(col("order.amount")))
    message = (
        when(col("order").isNull(), INVALID_JSON)
        .when(~col("complete"), MISSING_FIELD)
        .when(col("amount").isNull(), BAD_AMOUNT)
    )
    is_valid = col("message").isNull()
    return (
        orders.withColumn("message", message)
        .withColumns(
            {name: when(is_valid, col(name)) for name in ("order_id", "amount")}
        )
        .drop("body", "order", "complete")
    )


def accepted(orders: DataFrame) -> DataFrame:
    """Return the orders that passed validation."""
    return orders.filter(col("message").isNull())


def order_flag_big(
    orders: DataFrame, threshold: float = BIG_ORDER_THRESHOLD
) -> DataFrame:
    """Add the ``is_big`` flag. It is false for NaN, which Spark sorts above every number."""
    amount = col("amount")
    return orders.withColumn("is_big", (amount >= threshold) & ~isnan(amount))


def order_outcome(orders: DataFrame, is_saved: Column) -> DataFrame:
    """Add ``status_code``: 400 if invalid, 200 if saved, otherwise 500 with an error message."""
    is_rejected = col("message").isNotNull()
    return orders.withColumns(
        {
            "status_code": when(is_rejected, 400).when(is_saved, 200).otherwise(500),
            "message": when(is_rejected | is_saved, col("message")).otherwise(
                SAVE_FAILED
            ),
        }
    )


def order_response_json(outcomes: DataFrame) -> DataFrame:
    """Add the response ``headers`` and a JSON ``body`` with the order or the error message."""
    order_json = to_json(struct("order_id", "amount", "is_big"))
    body = when(col("status_code") == 200, order_json).otherwise(
        to_json(struct("message"))
    )
    headers = create_map(lit("Content-Type"), lit(CONTENT_TYPE))
    return outcomes.withColumns({"headers": headers, "body": body})
