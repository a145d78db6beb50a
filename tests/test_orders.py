"""Test order intake. All request bodies, including the malformed ones, are synthetic."""

import json
import math
import random
from datetime import date, datetime
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from feedweir.operators.orders import (
    BAD_AMOUNT,
    INVALID_JSON,
    MISSING_FIELD,
    validate_orders,
)
from feedweir.plans.orders import orders_table, process_orders
from feedweir.queries.message_steps import order_response_json
from feedweir.queries.orders import order_responses_outage
from feedweir.reports.orders import build_amount_history
from feedweir.sources.tables import read_table
from tests.odd_rows import JSON_MUTATION_CHARS, ORDER_BODIES, mutate_texts
from tests.support import assert_rows, make_df, collect_sorted_rows, sample_dir


def make_requests_df(spark, bodies, first_seq=0):
    rows = [
        (seq, datetime(2024, 3, 1), body) for seq, body in enumerate(bodies, first_seq)
    ]
    return make_df(spark, rows, "order_requests")


def order(order_id, amount) -> str:
    return json.dumps({"order_id": order_id, "amount": amount})


def _attempt(convert, value):
    try:
        return convert(value)
    except (TypeError, ValueError):
        return None


def reference_validate_order(body: str | None) -> tuple:
    """Return the expected (message, order_id, amount) using Python's JSON and float parsing."""
    match _attempt(json.loads, body) if body else {}:
        case {"order_id": raw_id, "amount": raw_amount} if (
            raw_id and raw_amount is not None
        ):
            amount = _attempt(float, raw_amount)
            id_json = json.dumps(raw_id, separators=(",", ":"), ensure_ascii=False)
            order_id = raw_id if isinstance(raw_id, str) else id_json
            return (
                (BAD_AMOUNT, None, None) if amount is None else (None, order_id, amount)
            )
        case dict():
            return MISSING_FIELD, None, None
        case _:
            return INVALID_JSON, None, None


def assert_validation_matches_reference(spark, bodies):
    validated_df = validate_orders(make_requests_df(spark, bodies))
    expected = [
        (seq, *reference_validate_order(body)) for seq, body in enumerate(bodies)
    ]
    assert_rows(validated_df.select("seq", "message", "order_id", "amount"), expected)


@pytest.fixture
def table(spark, tmp_path):
    return orders_table(spark, str(tmp_path / "orders"))


def test_stores_valid_orders_and_responds_to_every_request(spark, table):
    bodies = [
        order("a", 40),
        order("b", 100),
        order("c", 99.99),
        '{"amount": 5}',
        "{broken",
    ]
    responses = (
        process_orders(make_requests_df(spark, bodies), table).orderBy("seq").collect()
    )
    assert [(row.status_code, json.loads(row.body)) for row in responses] == [
        (200, {"order_id": "a", "amount": 40.0, "is_big": False}),
        (200, {"order_id": "b", "amount": 100.0, "is_big": True}),
        (200, {"order_id": "c", "amount": 99.99, "is_big": False}),
        (400, {"message": "order_id and amount required"}),
        (400, {"message": "Invalid JSON"}),
    ]
    assert all(row.headers == {"Content-Type": "application/json"} for row in responses)
    assert_rows(
        table.read(), [("a", 40.0, 0, 1), ("b", 100.0, 1, 1), ("c", 99.99, 2, 1)]
    )


def test_is_big_uses_custom_threshold_and_is_false_for_nan(spark, table):
    requests_df = make_requests_df(
        spark, [order("a", 5), order("b", "nan"), order("c", "Infinity")]
    )
    flags_df = process_orders(requests_df, table, threshold=5).select(
        "order_id", "is_big"
    )
    assert_rows(flags_df, [("a", True), ("b", False), ("c", True)])


def test_write_failure_returns_500_only_for_valid_requests(spark, tmp_path):
    (tmp_path / "not-a-folder").write_text("")
    table = orders_table(spark, str(tmp_path / "not-a-folder" / "orders"))
    responses_df = process_orders(
        make_requests_df(spark, [order("a", 1), order("b", "free")]), table
    )
    expected = [(500, "Failed to save order"), (400, "amount must be a number")]
    assert_rows(responses_df.select("status_code", "message"), expected)
    assert table.read().isEmpty()


def test_requests_during_an_outage_are_not_stored(spark, table):
    requests_df = make_requests_df(spark, [order("a", 1), order("a", 2), order("b", 3)])
    responses_df = process_orders(requests_df, table, closed=col("seq") > 0)
    assert_rows(
        responses_df.select("seq", "status_code"), [(0, 200), (1, 500), (2, 500)]
    )
    assert_rows(table.read(), [("a", 1.0, 0, 1)])


def test_upsert_keeps_highest_seq_and_replay_is_idempotent(spark, table):
    older_df = make_requests_df(spark, [order(17, 1), order("b", 2)])
    newer_df = make_requests_df(spark, [order("17", 3), order("b", None)], first_seq=10)
    for batch_df in (newer_df, older_df, older_df.repartition(2)):
        process_orders(batch_df, table)
    assert_rows(table.read(), [("17", 3.0, 10, 2), ("b", 2.0, 1, 1)])


def test_overlapping_batches_count_each_request_once(spark, table):
    for count in (2, 3):
        process_orders(
            make_requests_df(spark, [order("a", n) for n in range(count)]), table
        )
        table.snapshot()
    process_orders(make_requests_df(spark, [order("a", 0)]), table)
    assert_rows(table.read(), [("a", 2.0, 2, 3)])


def test_validates_edge_case_ids_amounts_and_bodies(spark):
    ids = [
        "17.0",
        "4404998100.0",
        "12345678.5",
        "1e2",
        "0e5",
        str(10**45),
        '{"b": 1, "a": [2]}',
    ]
    ids += ["NaN", "-Infinity", "[NaN]", '{"NaN": ["Infinity", -Infinity]}']
    amounts = [
        "1e999",
        "-Infinity",
        "+Infinity",
        "-INF",
        "nan",
        "01",
        "0.1234567890123456789012",
    ]
    assert_validation_matches_reference(
        spark,
        [
            *ORDER_BODIES,
            *(f'{{"order_id": {text}, "amount": 1}}' for text in ids),
            *(f'{{"order_id": "NaN", "amount": {text}}}' for text in amounts),
            '{"order_id": "-INF +Infinity", "amount": NaN, "x": {"y": 1, "y": 2}}',
            order("a", "\N{NO-BREAK SPACE}1\n"),
            order("long", "1" * 50_000),
            order("a", 1) + ",1]",
        ],
    )


def test_amount_parsing_matches_python_float(spark):
    rng = random.Random(3)
    tokens = [
        "1",
        "25",
        "0",
        "_",
        ".",
        "e",
        "E",
        "+",
        "-",
        " ",
        "inf",
        "INFINITY",
        "nAn",
        "d",
        "x",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(6000)}
    assert_validation_matches_reference(
        spark, [order("a", text) for text in sorted(texts)]
    )


def test_mutated_body_validation_matches_python_json_parser(spark):
    valid_body = (
        '{"x": [1.5, {"y": null}], "order_id": "a\\"b", "amount": 12, "z": NaN}'
    )
    assert_validation_matches_reference(
        spark,
        mutate_texts(
            [valid_body, valid_body.replace("NaN", "true")], JSON_MUTATION_CHARS
        ),
    )


@pytest.mark.parametrize(
    "query, outage",
    [(order_responses_outage, date(2024, 3, 10)), (order_response_json, None)],
)
def test_sample_response_bodies_match_reference(spark, query, outage):
    data_dir = sample_dir("sf0.001")
    responses = {row.seq: row for row in query(spark, data_dir).collect()}
    requests = collect_sorted_rows(read_table(spark, data_dir, "order_requests"))
    assert len(responses) == len(requests)
    for seq, received_at, body in requests:
        message, order_id, amount = reference_validate_order(body)
        status = responses[seq].status_code
        payload = json.loads(responses[seq].body)
        if message:
            assert (status, payload) == (400, {"message": message})
        elif received_at.date() == outage:
            assert (status, payload) == (500, {"message": "Failed to save order"})
        else:
            assert float(payload.pop("amount")) == pytest.approx(amount, nan_ok=True)
            assert (status, payload) == (
                200,
                {"order_id": order_id, "is_big": amount >= 100},
            )


def test_amount_history_matches_reference_for_hot_and_cold_keys(spark):
    rng = random.Random(5)
    updates = [
        (rng.choice(["hot", "hot", f"cold-{rng.randrange(30)}"]), amount)
        for amount in rng.choices(["1", "2", "nan"], [8, 1, 3], k=600)
    ]
    expected = []
    for order_id in {order_id for order_id, _ in updates}:
        history = [
            (seq, amount)
            for seq, (key, amount) in enumerate(updates)
            if key == order_id
        ]
        versions = [
            list(run) for _, run in groupby(history, key=lambda update: update[1])
        ]
        replaced_by = [run[0][0] for run in versions[1:]] + [None]
        for version, (run, next_seq) in enumerate(zip(versions, replaced_by), 1):
            expected.append(
                (order_id, version, float(run[0][1]), run[0][0], len(run), next_seq)
            )
    requests_df = make_requests_df(spark, [order(*update) for update in updates])
    assert any(math.isnan(row[2]) and row[4] > 1 for row in expected)
    assert_rows(build_amount_history(requests_df, max_group_rows=50), expected)
