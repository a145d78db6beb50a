"""Tests for visitor estimates. The URL, token and responses are fake; no requests are sent."""

import io
import json
from datetime import UTC, date, datetime
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from feedweir.plans.estimates import (
    ServiceError,
    estimates_table,
    fetch_estimates,
    refetch_gaps,
    upsert_estimates,
)
from feedweir.sources import estimate_service
from feedweir.sources.estimate_service import http_fetch, live_source, request_dates
from feedweir.sources.keyed_table import KeyedTable
from tests.support import assert_rows, make_df, interrupted, write_table

DAYS = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]


def answer(day, *counts) -> str:
    entries = [{"name": "Ash", "estimated_no_people": count} for count in counts]
    return json.dumps({"for_date": str(day), "info": entries})


def make_response_row(call_id, day, body, status=200, service=1):
    return call_id, service, day, datetime(2024, 3, 2), status, body


def make_flaky_source():
    success_body = answer(DAYS[0], 5, None)

    def fetch(day):
        if day == "2024-03-01":
            raise TimeoutError("timed out")
        return (200, success_body) if day == "2024-02-28" else (503, "back shortly")

    return live_source(fetch)


def test_date_range_defaults_to_today(spark):
    before = datetime.now(UTC).date()
    [(today,)] = request_dates(spark).collect()
    assert before <= today <= datetime.now(UTC).date()
    assert request_dates(spark, DAYS[1], DAYS[0]).isEmpty()


def test_failed_request_raises_with_status_and_body(spark):
    with pytest.raises(ServiceError, match="503 for 2024-02-29: back shortly"):
        fetch_estimates(spark, make_flaky_source(), DAYS[0], DAYS[2])


def test_failed_requests_can_be_quarantined(spark, tmp_path):
    estimates_df = fetch_estimates(
        spark, make_flaky_source(), DAYS[0], DAYS[2], str(tmp_path)
    )
    expected = [("2024-02-28", 0, "Ash", 5), ("2024-02-28", 1, "Ash", None)]
    assert_rows(
        estimates_df.select("for_date", "pos", "name", "estimated_no_people"), expected
    )
    errors_df = spark.read.parquet(str(tmp_path)).drop("fetched_at")
    expected_errors = [
        (DAYS[1], 503, "back shortly"),
        (DAYS[2], None, "TimeoutError: timed out"),
    ]
    assert_rows(errors_df, expected_errors)


def test_http_client_sends_date_and_token_with_timeout(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(
            (request.full_url, request.get_header("Authorization"), timeout)
        )
        if "/2/" in request.full_url:
            raise HTTPError(
                request.full_url, 403, "Forbidden", {}, io.BytesIO(b"no access")
            )
        return addinfourl(io.BytesIO("é".encode()), {}, request.full_url, 200)

    monkeypatch.setattr(estimate_service, "urlopen", fake_urlopen)
    fetch = http_fetch("https://example.org/{service_id}/visitors", "made-up-token")
    assert fetch("2024-03-01", service_id=1) == (200, "é")
    assert fetch("2024-03-01", service_id=2) == (403, "no access")
    assert requests[0] == (
        "https://example.org/1/visitors?date=2024-03-01",
        "Bearer made-up-token",
        30,
    )


def test_upsert_deduplicates_responses_across_overlapping_batches(spark, tmp_path):
    bodies = [answer(DAYS[0], 1), answer(DAYS[0], 2, 3), answer(DAYS[0], "?")]
    responses = [make_response_row(n, DAYS[0], body) for n, body in enumerate(bodies)]
    table = estimates_table(spark, str(tmp_path))
    for batch in (responses[1:], responses, responses):
        upsert_estimates(make_df(spark, batch, "estimate_responses"), table)
    assert_rows(table.read(), [(DAYS[0], "ash", 3, 1, 3)])


def test_interrupted_upsert_is_recovered_by_next_run_with_different_batch(
    spark, tmp_path
):
    first_df, second_df = (
        make_df(
            spark,
            [make_response_row(n, DAYS[0], answer(DAYS[0], n))],
            "estimate_responses",
        )
        for n in (1, 2)
    )
    table = estimates_table(spark, str(tmp_path))
    with interrupted(KeyedTable, "upsert"):
        upsert_estimates(second_df, table)
    upsert_estimates(first_df, table)
    assert_rows(table.read(), [(DAYS[0], "ash", 2, 2, 2)])


def test_refetch_backfills_each_gap_with_one_request(spark, tmp_path):
    log = [make_response_row(n, day, answer(day)) for n, day in enumerate(DAYS)]
    log.append(make_response_row(7, DAYS[0], "", status=500, service=2))
    log.append(make_response_row(8, DAYS[1], answer(DAYS[0]), service=2))
    write_table(tmp_path / "log" / "earlier.parquet", log, "estimate_responses")
    request_marker_dir = tmp_path / "asked"
    request_marker_dir.mkdir()

    def fetch(day, service_id):
        (request_marker_dir / f"{service_id} {day}").touch(exist_ok=False)
        return 200, json.dumps({"for_date": day})

    refetched_df = refetch_gaps(spark, f"{tmp_path}/log", fetch)
    expected = [(9 + n, 2, day, 200) for n, day in enumerate(DAYS)]
    assert_rows(refetched_df.drop("fetched_at", "body"), expected)
    assert refetch_gaps(spark, f"{tmp_path}/log", fetch).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/log").count() == 8


def test_failed_refetch_is_retried_on_next_run(spark, tmp_path):
    log = [make_response_row(n, day, "", status=503) for n, day in enumerate(DAYS)]
    write_table(tmp_path / "earlier.parquet", log, "estimate_responses")
    responses = {str(DAYS[0]): (500, "error"), str(DAYS[1]): (200, answer(DAYS[0], 1))}

    def fetch(day, service_id):
        if day not in responses:
            raise TimeoutError("timed out")
        return responses[day]

    for _ in range(2):
        refetched_df = refetch_gaps(spark, str(tmp_path), fetch).select(
            "request_date", "http_status"
        )
        assert_rows(refetched_df, zip(DAYS, [500, 200, None]))
    responses[str(DAYS[1])] = 200, answer(DAYS[1], 1)
    refetch_gaps(spark, str(tmp_path), fetch)
    remaining_gaps_df = refetch_gaps(spark, str(tmp_path), fetch).select("request_date")
    assert_rows(remaining_gaps_df, [(DAYS[0],), (DAYS[2],)])
