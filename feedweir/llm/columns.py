"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, transform

# A word is a sequence of Unicode letters, combining marks and digits, in any script.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
WORD = f"[{WORD_CHARACTERS}]+"


def clean_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and cleaned ``text`` to avoid collisions with temporary columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), clean_text().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: body(x))[0]
