"""Fetch daily visitor estimates, upsert the latest ones, and backfill gaps in the call log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedweir.operators.estimates import (
    find_backfill_gaps,
    counting_entries,
    flatten_estimates,
    get_latest_entries,
)
from feedweir.operators.sequences import assign_row_numbers, assign_range_blocks
from feedweir.sources.estimate_service import (
    Fetch,
    Source,
    dated_json_source,
    request_dates,
)
from feedweir.sources.keyed_table import KeyedTable
from feedweir.sources.load_journal import Run, load_once
from feedweir.sources.tables import SCHEMAS, append_table


class ServiceError(RuntimeError):
    """Raised when a service returns a non-200 status or doesn't respond."""


def fetch_estimates(
    spark: SparkSession,
    source: Source,
    start: date | None = None,
    end: date | None = None,
    error_table: str | None = None,
) -> DataFrame:
    """Query ``source`` for each date in a range (default: today), returning one row per place.

    Any non-200 status is an error. If ``error_table`` is set, failed calls are appended to it with
    their bodies and the run continues; otherwise the earliest failure raises ``ServiceError``.
    """
    calls = source(request_dates(spark, start, end))
    failed_calls = calls.filter(~col("http_status").eqNullSafe(200))
    if error_table:
        append_table(failed_calls, error_table)
    elif call := failed_calls.orderBy("request_date").first():
        raise ServiceError(
            f"Status {call.http_status} for {call.request_date}: {call.body}"
        )
    return flatten_estimates(calls)


def estimates_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest estimate and ``versions`` count per date and place."""
    schema = "for_date date, place string, estimated_no_people bigint, call_id bigint, versions bigint"
    keys = ["for_date", "place"]
    return KeyedTable(
        spark, path, schema, keys, order_by=["call_id"], totals=["versions"]
    )


def upsert_estimates(calls: DataFrame, table: KeyedTable) -> None:
    """Upsert estimates from unprocessed calls only, so input batches can safely overlap."""

    def load(run: Run) -> None:
        table.upsert(get_latest_entries(run.claimed), str(run.number))

    load_once(f"{table.path}/_loads", calls, ["call_id"], load, ready=counting_entries)


def refetch_gaps(
    spark: SparkSession,
    call_log_path: str,
    fetch: Fetch,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Retry every service and date without a successful response, and log the new calls.

    ``call_log_path`` is a Parquet directory, and ``fetch`` also receives the ``service_id``.
    Returns the new calls, with ids continuing from the log's highest ``call_id``. A rerun requests
    only the dates that are still missing.
    """
    calls = spark.read.schema(SCHEMAS["estimate_responses"]).parquet(call_log_path)
    keys = ["service_id", "request_date"]
    gaps = find_backfill_gaps(calls).select(*keys)
    responses = dated_json_source(gaps, fetch, ["service_id"], parallel_calls)

    max_id = calls.agg(F.max("call_id")).first()[0] or 0
    numbered = assign_row_numbers(
        assign_range_blocks(responses, *keys), [], keys, "call_id"
    )
    new_calls = numbered.withColumn("call_id", col("call_id") + max_id).select(
        *calls.columns
    )
    append_table(new_calls, call_log_path)
    return new_calls
