"""Numeric parsing that is stricter than Spark's cast, which also accepts ``1d`` or ``0x1p3``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

# Sentinel value that a device reports when a measurement fails.
FAULT_CODE = -999.0

INTEGER = r"[+-]?\d++"
DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text to ``data_type`` if it matches ``pattern`` and is in range, else return null."""
    return when(matches(text, pattern), text.try_cast(data_type))


def cast_cell(cell: Column, data_type: str, keep_nan: bool = False) -> Column:
    """Cast a CSV cell to the SQL type ``data_type``, returning null if invalid."""
    patterns = {"bigint": INTEGER, "double": f"{DECIMAL}|NaN" if keep_nan else DECIMAL}
    return (
        parse_as(cell, patterns[data_type], data_type)
        if data_type in patterns
        else cell.try_cast(data_type)
    )


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < float("inf")


def is_valid_measurement(col_name: str) -> Column:
    """Check whether a measurement is finite and not the fault code."""
    value = col(col_name)
    return is_finite(value) & (value != FAULT_CODE)


def usable(col_name: str) -> Column:
    """Return the measurement if valid, otherwise null."""
    return when(is_valid_measurement(col_name), col(col_name))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
