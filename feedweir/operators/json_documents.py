"""Strict, type-preserving JSON parsing with built-in expressions (``0`` differs from ``"0"``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from feedweir.operators.relational import with_computed

# Infinity literals that only Spark's parser accepts. Unicode-escaping one letter leaves string
# values unchanged but turns an unquoted literal into a syntax error.
_NONSTANDARD_NUMBER_ESCAPES = {"INF": r"I\u004eF", "+Infinity": r"+I\u006efinity"}


def _parse_with_nan(text: Column) -> Column:
    """Parse a JSON array that may contain NaN or Infinity. Half as fast as ``try_parse_json``."""
    for literal, escaped in _NONSTANDARD_NUMBER_ESCAPES.items():
        text = replace(text, lit(literal), lit(escaped))
    return from_json(text, "array<variant>", {"allowSingleQuotes": "false"}).cast(
        "variant"
    )


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Parse ``fields`` into ``output_col`` and add ``is_json`` (true for exactly one JSON value).

    ``output_col`` is a struct of variants, or null if the value is not an object. A missing field
    is SQL null, which is distinct from JSON ``null``. Duplicate keys keep the last value, and
    unquoted ``NaN``, ``Infinity`` and ``-Infinity`` are parsed as numbers.

    Spark stops parsing after the first value and ignores trailing text. To detect it, the input is
    parsed as ``[text, hash of text]`` and is valid only if the second element equals that hash.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    pair = coalesce(
        try_parse_json(wrapped),
        when(text.rlike("NaN|Infinity"), _parse_with_nan(wrapped)),
    )
    schema = f"struct<{', '.join(f'{field}: variant' for field in fields)}>"
    is_json = try_variant_get(output_col, "$[1]", "bigint").eqNullSafe(sentinel)
    parsed = with_computed(df, output_col, pair).withColumn("is_json", is_json)
    value = when(col("is_json"), try_variant_get(output_col, "$[0]", schema))
    return with_computed(parsed, output_col, value)


def json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
