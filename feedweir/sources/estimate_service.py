"""Sources of daily visitor estimates.

A source takes a DataFrame of requests with ``request_date`` and returns a call log that adds
``fetched_at``, ``http_status`` and ``body``. The status is null if no response was received.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, explode, lit, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.functions.times import date_from_timestamp
from feedweir.scratch import materialize
from feedweir.session import task_count

TIMEOUT_SECONDS = 30

# Takes a YYYY-MM-DD date and extra request columns as keyword arguments; returns (status, body).
Fetch = Callable[..., tuple[int | None, str | None]]
Source = Callable[[DataFrame], DataFrame]


def request_dates(
    spark: SparkSession, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Generate one ``request_date`` per day. ``end`` defaults to today and ``start`` to ``end``."""
    end_date = lit(end) if end else date_from_timestamp(current_timestamp())
    start_date = lit(start) if start else end_date
    dates = when(start_date <= end_date, sequence(start_date, end_date))
    return spark.range(1).select(explode(dates).alias("request_date"))


def http_fetch(url: str, token: str, timeout: float = TIMEOUT_SECONDS) -> Fetch:
    """Build a fetch function that sends ``GET url?date=...`` with a bearer token.

    The URL may use request columns as placeholders: ``https://example.org/{service_id}/visitors``.
    """

    def fetch(day: str, **params) -> tuple[int, str]:
        request_url = (
            url.format(**params)
            + ("&" if "?" in url else "?")
            + urlencode({"date": day})
        )
        request = Request(request_url)
        # Avoid leaking the token to another host on a redirect.
        request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", "replace")

    return fetch


def dated_json_source(
    requests: DataFrame,
    fetch: Fetch,
    parameters: Sequence[str] = (),
    parallel_calls: int | None = None,
) -> DataFrame:
    """Call ``fetch`` for every request, at most ``parallel_calls`` at a time.

    The columns named in ``parameters`` are passed as keyword arguments. Responses are materialized
    eagerly, so later actions don't repeat the calls.
    """
    response_schema = StructType.fromDDL(
        "fetched_at timestamp, http_status int, body string"
    )
    arrow_schema = to_arrow_schema(response_schema)

    def send_request(request_date: date, **params) -> tuple:
        fetched_at = time.time_ns() // 1_000
        try:
            return fetched_at, *fetch(request_date.isoformat(), **params)
        except (OSError, HTTPException) as error:
            return fetched_at, None, f"{type(error).__name__}: {error}"

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_requests = batch.select(["request_date", *parameters]).to_pylist()
            response_columns = zip(
                *(send_request(**request) for request in batch_requests)
            )
            for field, values in zip(arrow_schema, response_columns):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch

    requests_df = requests.repartition(
        parallel_calls or task_count(requests.sparkSession)
    )
    calls = requests_df.mapInArrow(
        fetch_partition, StructType([*requests.schema, *response_schema])
    )
    return materialize(calls, "calls")


def live_source(fetch: Fetch, parallel_calls: int | None = None) -> Source:
    """Build a source that calls a live service."""
    return lambda requests: dated_json_source(
        requests, fetch, parallel_calls=parallel_calls
    )


def recorded_source(call_log: DataFrame) -> Source:
    """Build a source that replays all logged calls for each requested date."""
    return lambda requests: call_log.join(requests, "request_date", "left_semi")
