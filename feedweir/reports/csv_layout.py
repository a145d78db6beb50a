"""Per-feed schema inference and header drift detection for stored CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    get,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
)

from feedweir.functions.csv_text import first_line, split_cells
from feedweir.functions.keys import extract_feed_name
from feedweir.functions.numbers import DECIMAL, INTEGER, matches
from feedweir.functions.times import exact_timestamp
from feedweir.operators.csv_files import with_header
from feedweir.operators.relational import join_aggregate, with_computed
from feedweir.scratch import materialize

# The numeric types come first, in widening order.
_TYPES = ["int", "bigint", "double", "timestamp", "boolean", "string"]


def _narrowest_type_index(cell: Column) -> Column:
    """Return the index in ``_TYPES`` of the narrowest type that can represent the cell."""
    as_bigint = cell.try_cast("bigint")
    integer_type = (
        when(as_bigint.between(-(2**31), 2**31 - 1), _TYPES.index("int"))
        .when(as_bigint.isNotNull(), _TYPES.index("bigint"))
        .otherwise(_TYPES.index("double"))
    )
    return (
        when(matches(cell, INTEGER), integer_type)
        .when(matches(cell, f"{DECIMAL}|NaN"), _TYPES.index("double"))
        .when(exact_timestamp(cell).isNotNull(), _TYPES.index("timestamp"))
        .when(matches(cell, "(?i)true|false"), _TYPES.index("boolean"))
        .otherwise(_TYPES.index("string"))
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each feed's column types, along with each column's lowest position and file count.

    Empty cells and lines whose cell count differs from the header's are ignored. A large file may
    be split across several input rows, each including the header.
    """
    parsed_files = with_header(files).withColumn(
        "feed", extract_feed_name(col("object_key"))
    )
    lines = parsed_files.select("*", posexplode("lines").alias("line_no", "line"))
    cells = (
        with_computed(lines, "cells", split_cells(col("line")))
        .filter(size("cells") == size("names"))
        .select("*", posexplode("cells").alias("position", "cell"))
        .withColumn("column_name", get("names", "position"))
        .filter((col("cell") != "") & (col("column_name") != ""))
    )
    is_header = col("line_no") == 0
    typed_cells = cells.withColumn(
        "type", when(~is_header, _narrowest_type_index(col("cell")))
    )
    column_stats = typed_cells.groupBy("feed", "column_name").agg(
        F.min("position").alias("position"),
        F.min("type").alias("narrowest"),
        F.max("type").alias("widest"),
        count_distinct(when(is_header, col("object_key"))).alias("files"),
    )
    widest = col("widest")
    types_compatible = (widest <= _TYPES.index("double")) | (widest == col("narrowest"))
    data_type = when(types_compatible, get(lit(_TYPES), widest)).otherwise("string")
    return column_stats.select(
        "feed", "column_name", "position", data_type.alias("data_type"), "files"
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Classify each header variant by how it differs from its feed's most common header.

    A loader that maps columns by position would silently misread any drift except ``extended``.
    """
    header = col("header")
    baseline_header = col("usual")
    variants = (
        with_computed(files, "header", first_line(col("content")))
        .filter(header.isNotNull())
        .groupBy(extract_feed_name(col("object_key")).alias("feed"), "header")
        .agg(
            count("*").alias("files"),
            F.min("last_modified").alias("first_seen"),
            F.min("object_key").alias("example_key"),
        )
    )
    most_common_header = min_by(header, struct(-col("files"), header)).alias("usual")

    def sort_column_names(line: Column) -> Column:
        return sort_array(split(line, ","))

    drift_type = (
        when(header == baseline_header, "usual")
        .when(
            sort_column_names(header) == sort_column_names(baseline_header), "reordered"
        )
        .when(header.startswith(concat(baseline_header, lit(","))), "extended")
        .otherwise("different")
    )
    variants = materialize(variants, "headers")
    with_baseline = join_aggregate(
        variants, variants.groupBy("feed").agg(most_common_header), ["feed"]
    )
    return with_baseline.withColumn("verdict", drift_type).drop("usual")
