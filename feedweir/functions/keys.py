"""Column expressions for object keys such as ``raw/sensor/<city>/<dd-MM-yyyy>/<name>.csv``.

Keys and prefixes are case-sensitive literals, never glob or regex patterns.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split_part,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from feedweir.functions.times import date_from_text

# Well-formed UTF-8 byte sequences (RFC 3629, section 4), with each byte percent-encoded as %XX.
_CONTINUATION_BYTE = "(?:%[89AB][0-9A-F])"
_ESCAPED_CHARACTER = (
    f"(?i)%[0-7][0-9A-F]|%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE}"
    f"|(?:%E0%[AB][0-9A-F]|%E[1-9A-CEF]{_CONTINUATION_BYTE}|%ED%[89][0-9A-F]){_CONTINUATION_BYTE}"
    f"|(?:%F0%[9AB][0-9A-F]|%F[1-3]{_CONTINUATION_BYTE}|%F4%8[0-9A-F]){_CONTINUATION_BYTE}{{2}}"
)


def is_folder_marker(key: Column) -> Column:
    """Check whether the key is a folder marker, as used by some object stores."""
    return key.endswith("/")


def is_hidden(key: Column) -> Column:
    """Check whether any path segment starts with ``_`` or ``.``."""
    return key.rlike(r"(?:\A|/)[_.]")


def is_csv_file(key: Column) -> Column:
    """Check whether the key is a non-hidden CSV file, and so eligible for ingestion."""
    return key.endswith(".csv") & ~is_hidden(key)


def starts_with_any(key: Column, prefixes: Iterable[str]) -> Column:
    return reduce(or_, (key.startswith(prefix) for prefix in prefixes), lit(False))


def extract_feed_name(key: Column) -> Column:
    """Extract the feed name from the key's second path segment."""
    return split_part(key, lit("/"), lit(2))


def folder_prefix(prefix: Column) -> Column:
    """Add a trailing slash if missing. An empty prefix means the whole bucket and stays empty."""
    is_normalized = (prefix == "") | prefix.endswith("/")
    return when(is_normalized, prefix).otherwise(concat(prefix, lit("/")))


def relative_key(key: Column, prefix: Column) -> Column:
    """Strip ``prefix`` from a key that is assumed to start with it."""
    return substr(key, length(prefix) + 1)


def rebase_key(key: Column, prefix: Column, dest_prefix: Column) -> Column:
    """Replace the key's ``prefix`` with ``dest_prefix``, without adding or removing slashes."""
    return concat(dest_prefix, relative_key(key, prefix))


def flatten_key(key: Column, prefix: str) -> Column:
    """Append the key's basename to ``prefix``."""
    return concat(lit(prefix), substring_index(key, "/", -1))


def first_segment(path: Column) -> Column:
    return substring_index(path, "/", 1)


def folder_day(path: Column) -> Column:
    """Parse the integer before the path's first ``-`` or ``/``, returning null if non-numeric.

    The date is not validated: ``31-02-2024/a`` returns 31 and ``2024-03-21/a`` returns 2024.
    """
    digits = regexp_extract(path, r"\A *\+?(\d+) *(?:[-/]|\z)", 1)
    return nullif(digits, lit("")).try_cast("int")


def folder_date(key: Column) -> Column:
    """Parse the key's date folder strictly as ``dd-MM-yyyy``, returning null if invalid."""
    pattern = r"(?s)\A(?:[^/]+/){3}(\d\d)-(\d\d)-(\d{4})/.*"
    return when(
        key.rlike(pattern), date_from_text(regexp_replace(key, pattern, "$3-$2-$1"))
    )


def decode_key(encoded: Column) -> Column:
    """URL-decode a notification's object key, returning null unless its escapes are valid UTF-8."""
    # The built-in decoder would parse "%+1" as a signed number and replace invalid bytes.
    is_malformed = regexp_replace(encoded, _ESCAPED_CHARACTER, "").contains("%")
    return when(~is_malformed, try_url_decode(encoded))
