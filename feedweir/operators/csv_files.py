"""Parse rows containing a CSV file's ``content`` into one row per data line.

Spark's CSV source applies one schema to every file by position. Here each line keeps its own
file's header, which is required for feeds with schema drift.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    lit,
    size,
    transform,
)

from feedweir.feeds import FEED_PREFIXES, LANDING_BUCKET
from feedweir.functions.csv_text import ascii_lower, cell_at, split_cells, split_lines
from feedweir.functions.keys import is_csv_file, starts_with_any
from feedweir.functions.numbers import cast_cell
from feedweir.operators.relational import with_computed


def filter_landed_csv_files(
    objects: DataFrame,
    prefixes: Sequence[str] = FEED_PREFIXES,
    bucket: str = LANDING_BUCKET,
) -> DataFrame:
    """Return the CSV objects in ``bucket`` whose key starts with one of ``prefixes``."""
    key = col("object_key")
    in_bucket = col("bucket_name") == bucket
    return objects.filter(in_bucket & starts_with_any(key, prefixes) & is_csv_file(key))


def with_header(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the file's ``lines`` and the column ``names`` from its header."""
    with_lines = files.withColumn("lines", split_lines(col("content"))).drop("content")
    return with_lines.withColumn("names", split_cells(get("lines", 0)))


def with_column_names(files: DataFrame, header: Column) -> DataFrame:
    """Add the header's column ``names``, and their ASCII-lowercased form as ``folded``."""
    with_names = files.withColumn("names", split_cells(header))
    return with_names.withColumn("folded", transform("names", ascii_lower))


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per data ``line``, with headers from ``with_column_names``."""
    with_lines = files.withColumn("lines", split_lines(col("content"))).drop("content")
    data_line = explode(F.slice("lines", 2, size("lines")))
    return (
        with_column_names(with_lines, get("lines", 0))
        .withColumn("line", data_line)
        .drop("lines")
    )


def bind_by_position(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map the leading cells of ``explode_data_lines`` rows to string ``columns`` by position.

    ``header_ok`` indicates whether the file's header matches ``columns``.
    """
    with_cells = with_computed(lines, "cells", split_cells(col("line")))
    return with_cells.select(
        *lines.drop("names", "folded", "line").columns,
        (col("names") == lit(list(columns))).alias("header_ok"),
        *(
            cell_at(col("cells"), position).alias(name)
            for position, name in enumerate(columns)
        ),
    )


def bind_by_name(
    lines: DataFrame, columns: Mapping[str, str], keep_nan: bool = False
) -> DataFrame:
    """Extract typed ``columns`` from ``explode_data_lines`` rows by header name.

    Each column uses the first case-insensitive match. The result also includes the raw ``line``
    and ``surplus_cells``, which is negative if the line has fewer cells than the header.
    """

    def get_cell(name: str) -> Column:
        position = array_position("folded", ascii_lower(lit(name))) - 1
        return cell_at(col("cells"), position.cast("int"))

    with_cells = with_computed(lines, "cells", split_cells(col("line")))
    extracted = with_cells.withColumns(
        {f"cell_{n}": get_cell(name) for n, name in enumerate(columns)}
    )
    return extracted.select(
        *lines.drop("names", "folded").columns,
        *(
            cast_cell(col(f"cell_{n}"), data_type, keep_nan).alias(name)
            for n, (name, data_type) in enumerate(columns.items())
        ),
        (size("cells") - size("folded")).alias("surplus_cells"),
    )
