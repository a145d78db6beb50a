"""Parse visitor API responses: ``{"for_date", "info": [{"name", "estimated_no_people"}]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    forall,
    lit,
    lower,
    max_by,
    posexplode,
    schema_of_variant,
    sequence,
    trim,
    when,
)

from feedweir.functions.numbers import parse_as
from feedweir.functions.times import parse_iso_date
from feedweir.operators.json_documents import json_string, with_json_object
from feedweir.operators.relational import latest_per_key, with_computed

_ENTRIES_SCHEMA = "array<struct<name: variant, estimated_no_people: variant>>"


def _parse_visitor_count(value: Column) -> Column:
    """Parse a quoted or unquoted integer. Return null for decimals, exponents and anything else."""
    count = parse_as(value.cast("string"), r"-?\d+", "bigint")
    return when(schema_of_variant(value).isin("BIGINT", "STRING"), count)


def parse_responses(calls: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``good`` validity flag, the ``for_date`` string and ``entries``.

    A valid response has status 200 and a single JSON object whose ``info`` is either missing or an
    array of objects.
    """
    body = when(col("http_status") == 200, col("body"))
    parsed = with_json_object(calls, "answer", body, ["for_date", "info"])
    info = col("answer.info")
    parsed = with_computed(parsed, "entries", info.try_cast(_ENTRIES_SCHEMA))
    is_object_array = coalesce(
        forall("entries", lambda entry: entry.isNotNull()), lit(False)
    )
    return parsed.withColumns(
        {
            "good": col("answer").isNotNull() & (info.isNull() | is_object_array),
            "for_date": json_string(col("answer.for_date")),
        }
    ).drop("is_json", "answer", "body")


def _explode_entries(responses: DataFrame) -> DataFrame:
    entries = responses.filter("good").select(
        "*", posexplode("entries").alias("pos", "entry")
    )
    with_name = with_computed(entries, "name", json_string(col("entry.name")))
    count = _parse_visitor_count(col("entry.estimated_no_people"))
    return with_computed(with_name, "estimated_no_people", count).drop(
        "good", "entries", "entry"
    )


def flatten_estimates(calls: DataFrame) -> DataFrame:
    """Explode valid responses into entry rows with ``pos``, ``name`` and ``estimated_no_people``."""
    return _explode_entries(parse_responses(calls))


def counting_entries(calls: DataFrame) -> DataFrame:
    """Return entries with a valid ``for_date``, name and count. ``place`` is the normalized name."""
    with_date = with_computed(
        parse_responses(calls), "for_date", parse_iso_date(col("for_date"))
    )
    with_place = with_computed(
        _explode_entries(with_date), "place", lower(trim("name"))
    )
    entries = with_place.select(
        "for_date", "place", "estimated_no_people", "call_id", "pos"
    )
    return entries.dropna().filter(col("place") != "")


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest valid entry for each date and place, with the number of ``versions``."""
    keys = ["for_date", "place"]
    latest = latest_per_key(entries, keys, ["call_id", "pos"], versions=F.count("*"))
    return latest.select(*keys, "estimated_no_people", "call_id", "versions")


def get_current_estimates(calls: DataFrame) -> DataFrame:
    """Return one estimate per date and place, taken from the latest call that provides one."""
    return get_latest_entries(counting_entries(calls))


def find_backfill_gaps(calls: DataFrame) -> DataFrame:
    """Find dates in the log's full range for which a service has no valid response, and why."""
    covers_date = col("good") & (col("for_date") == col("request_date").cast("string"))
    call_stats = (
        parse_responses(calls)
        .groupBy("service_id", "request_date")
        .agg(
            F.count("*").alias("calls"),
            bool_or("good").alias("any_good"),
            bool_or(covers_date).alias("covered"),
            max_by("http_status", "call_id").alias("last_status"),
        )
    )
    date_range = calls.agg(
        sequence(F.min("request_date"), F.max("request_date"))
    ).scalar()
    services = calls.select("service_id").distinct().withColumn("span", date_range)
    expected_dates = services.select(
        "service_id", explode("span").alias("request_date")
    )
    reason = (
        when(col("calls").isNull(), "never_asked")
        .when(col("any_good"), "wrong_date")
        .otherwise("failed")
    )
    return (
        expected_dates.join(call_stats, ["service_id", "request_date"], "left")
        .filter(~col("covered").eqNullSafe(True))
        .select(
            "service_id",
            "request_date",
            coalesce("calls", lit(0)).alias("calls"),
            reason.alias("reason"),
            "last_status",
        )
    )
