"""Test that streams match batch results despite out-of-order data, duplicates and restarts."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedweir.feeds import SENSOR
from feedweir.plans.ledger import dead_letter_table, ledger_table
from feedweir.plans.orders import orders_table
from feedweir.queries import air_quality, arrivals, loads, orders
from feedweir.sources import distinct_table
from feedweir.sources.dated_table import read_dated, write_by_date
from feedweir.sources.folders import Folder
from feedweir.sources.tables import stream_files
from feedweir.streaming import readings
from feedweir.streaming.arrivals import (
    arrival_rate_table,
    stream_arrival_rates,
    stream_ledger,
)
from feedweir.streaming.orders import response_log, stream_orders
from tests.support import (
    assert_matches_sql,
    list_data_files,
    interrupted,
    sample_dir,
    sha256,
    write_table,
)


@pytest.fixture
def sample():
    return sample_dir("sf0.001")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


class TwoBatchSource:
    """File source that delivers a shuffled sample table in two optionally overlapping batches."""

    def __init__(self, spark, base_dir: Path, name: str, repeats: bool = True):
        self.folder = base_dir / name
        self.folder.mkdir()
        self.stream = stream_files(spark, str(self.folder), name)
        table = pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet")
        table = table.take(random.Random(1).sample(range(len(table)), len(table)))
        midpoint = len(table) // 2
        self.halves = [
            table[:midpoint],
            table[midpoint // 2 if repeats else midpoint :],
        ]

    def deliver(self, mtime: int | None = None) -> None:
        staging_path = self.folder / "_arriving"
        pq.write_table(self.halves.pop(0), staging_path)
        if mtime:
            os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self.folder / f"{len(self.halves)}.parquet")


def run_with_crash_and_restart(start_query, sources, crash_context) -> None:
    """Process the first batches, run the second batches under ``crash_context``, then restart."""
    for source in sources:
        source.deliver()
    start_query().awaitTermination()
    for source in sources:
        source.deliver()
    with crash_context:
        start_query().awaitTermination()
    start_query().awaitTermination()


def crash_after_write(path_fragment: str):
    """Crash after writing to a path containing ``path_fragment``, before the checkpoint commit."""
    return interrupted(
        Folder, "touch", lambda folder, _: path_fragment in folder.path, Folder.touch
    )


def crash_after_partial_append():
    def write_partial_batch(df, path):
        write_by_date(df.limit(5), path)

    return interrupted(distinct_table, "write_by_date", before_stop=write_partial_batch)


def test_ledger_and_dead_letters(spark, tmp_path, checkpoint, sample):
    source = TwoBatchSource(spark, tmp_path, "arrival_messages")
    ledger = ledger_table(spark, f"{tmp_path}/entries")
    dead_letters = dead_letter_table(spark, f"{tmp_path}/bad")
    run_with_crash_and_restart(
        lambda: stream_ledger(source.stream, ledger, dead_letters, checkpoint),
        [source],
        interrupted(Folder, "touch", lambda folder, _: "/entries/" in folder.path),
    )
    assert_matches_sql(
        ledger.read().drop("message_id"), arrivals.ARRIVAL_LEDGER_SQL, sample
    )
    dead_letters_df = dead_letters.read().drop("received_at")
    assert_matches_sql(dead_letters_df, arrivals.ARRIVAL_DEAD_LETTERS_SQL, sample)


def test_arrival_rates(spark, tmp_path, checkpoint, sample):
    source = TwoBatchSource(spark, tmp_path, "arrival_messages")
    rates = arrival_rate_table(spark, f"{tmp_path}/table")
    run_with_crash_and_restart(
        lambda: stream_arrival_rates(source.stream, rates, checkpoint),
        [source],
        crash_after_write("/table/"),
    )
    assert_matches_sql(rates.read(), arrivals.ARRIVAL_RATE_STREAM_SQL, sample)


def test_orders_and_responses_are_recorded_exactly_once(
    spark, tmp_path, checkpoint, sample
):
    source = TwoBatchSource(spark, tmp_path, "order_requests", repeats=False)
    table = orders_table(spark, f"{tmp_path}/table")
    responses = response_log(spark, f"{tmp_path}/responses")
    run_with_crash_and_restart(
        lambda: stream_orders(source.stream, table, responses, checkpoint),
        [source],
        crash_after_write("/table/"),
    )
    assert_matches_sql(table.read(), orders.ORDER_INTAKE_STREAM_SQL, sample)
    status_sql = f"SELECT seq, status_code FROM ({orders.ORDER_INTAKE_SQL})"
    assert_matches_sql(
        responses.read().select("seq", "status_code"), status_sql, sample
    )


def test_sensor_readings_are_stored_exactly_once(spark, tmp_path, checkpoint, sample):
    source = TwoBatchSource(spark, tmp_path, "sensor_readings")
    target_path = f"{tmp_path}/table"
    run_with_crash_and_restart(
        lambda: readings.stream_ingest(source.stream, SENSOR, target_path, checkpoint),
        [source],
        crash_after_partial_append(),
    )
    assert_matches_sql(
        read_dated(spark, target_path), loads.SENSOR_INGEST_STREAM_SQL, sample
    )
    files_per_partition = Counter(
        file.split("/")[0] for file in list_data_files(target_path)
    )
    assert max(files_per_partition.values()) <= 3


def test_latest_pm25_per_station(spark, tmp_path, checkpoint, sample):
    source = TwoBatchSource(spark, tmp_path, "pollution_readings")
    table = readings.latest_pm25_table(spark, f"{tmp_path}/table")
    run_with_crash_and_restart(
        lambda: readings.stream_latest_pm25(source.stream, table, checkpoint),
        [source],
        crash_after_write("/table/"),
    )
    assert_matches_sql(table.read(), air_quality.STATION_LATEST_STREAM_SQL, sample)


def test_stream_join_matches_regardless_of_arrival_order(
    spark, tmp_path, checkpoint, sample
):
    sources = [
        TwoBatchSource(spark, tmp_path, f"{feed}_readings")
        for feed in ("pollution", "weather")
    ]
    streams = [source.stream for source in sources]
    target_path = f"{tmp_path}/table"
    run_with_crash_and_restart(
        lambda: readings.stream_dust_wind_pairs(*streams, target_path, checkpoint),
        sources,
        crash_after_partial_append(),
    )
    pairs_df = read_dated(spark, target_path, readings.PAIRS_SCHEMA).drop("date")
    assert_matches_sql(pairs_df, air_quality.WEATHER_POLLUTION_JOIN_STREAM_SQL, sample)
