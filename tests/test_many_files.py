"""Tests that ingesting many small files collects no per-file data to the driver."""

import os

import pytest

from feedweir.feeds import LANDING_BUCKET, WEATHER
from feedweir.operators.notifications import STATUS_LOADED, STATUS_NEW
from feedweir.plans.incremental import ingest_pending_ledger_files
from feedweir.plans.ingest import ingest_feeds, scan_by_position
from feedweir.plans.ledger import ledger_table
from feedweir.session import task_count
from feedweir.sources.csv_lines import probe_csv, read_csv_lines
from feedweir.sources.dated_table import read_dated
from feedweir.sources.objects import list_bucket_objects
from tests.support import assert_rows, make_df, put_all, sha256


@pytest.fixture
def many_keys(spark, store):
    """Create synthetic weather files whose combined keys exceed the driver's result size limit."""
    num_tasks = max(
        task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    names = (
        "".join(sha256(f"{n}{part}".encode()) for part in "abc")
        for n in range(200 * num_tasks)
    )
    keys = [f"{WEATHER.prefix}{name}.csv" for name in names]
    for n, key in enumerate(keys):
        store.put(
            LANDING_BUCKET,
            key,
            f"station_id,city,time_date\n{n},a,2024-03-01\n".encode(),
        )
    # The scheduler reads this limit from the SparkContext config, not the session config.
    context_conf = spark.sparkContext._conf
    limit_key = "spark.driver.maxResultSize"
    original_limit = context_conf.get(limit_key, "1g")
    context_conf.set(limit_key, f"{24 * num_tasks}k")
    yield keys
    context_conf.set(limit_key, original_limit)


def test_ledger_ingest_handles_file_list_exceeding_driver_result_limit(
    spark, store, tmp_path, many_keys
):
    ledger = ledger_table(spark, f"{tmp_path}/ledger")
    ledger.upsert(
        make_df(spark, [(key, 0, STATUS_NEW, 1) for key in many_keys], ledger.schema)
    )
    ingest_pending_ledger_files(ledger, store, f"{tmp_path}/tables").write.parquet(
        f"{tmp_path}/report"
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    outcomes_df = report_df.groupBy("status", "rows_in", "rows_valid").count()
    assert_rows(outcomes_df, [(STATUS_LOADED, 1, 1, len(many_keys))])
    table_df = read_dated(spark, f"{tmp_path}/tables/weather")
    assert_rows(table_df.select("station_id"), zip(range(len(many_keys))))


def test_read_fails_when_file_is_deleted_after_probe(spark, store):
    put_all(store, "b", {"stays": b"n\n1\n", "goes": b"n\n2\n"})
    lines_df = read_csv_lines(
        store, probe_csv(store, list_bucket_objects(spark, store, ["b"]))
    )
    os.remove(f"{store.root}/b/goes")
    with pytest.raises(Exception, match="Could not read b/goes"):
        lines_df.count()


def test_full_load_handles_file_list_exceeding_driver_result_limit(
    spark, store, tmp_path, many_keys
):
    store.put(LANDING_BUCKET, f"{WEATHER.prefix}timeless.csv", b"station_id\n1\n")
    files_df = list_bucket_objects(spark, store, [LANDING_BUCKET], "raw/")
    report = ingest_feeds(store, files_df, f"{tmp_path}/tables")[WEATHER]
    num_files = len(many_keys)
    assert (report.rows_in, report.rows_valid, report.files_set_aside) == (
        num_files,
        num_files,
        1,
    )
    table_df = read_dated(spark, f"{tmp_path}/tables/weather")
    assert_rows(table_df.select("station_id"), zip(range(num_files)))


def test_scan_collects_only_large_file_paths_to_driver(spark, store, many_keys):
    large_key = f"{WEATHER.prefix}large.csv"
    num_small_files = len(many_keys)
    long_lines = (f"{num_small_files + n},{'a' * 100_000}" for n in range(90))
    store.put(
        LANDING_BUCKET,
        large_key,
        "\n".join([",".join(WEATHER.columns), *long_lines]).encode(),
    )
    scanned_df = scan_by_position(spark, store, LANDING_BUCKET, WEATHER.prefix, WEATHER)
    indexed_files = [
        os.path.basename(path)
        for path in scanned_df.inputFiles()
        if path.endswith(".csv")
    ]
    assert indexed_files == ["large.csv"]
    expected = [(f"{n}", n >= num_small_files) for n in range(num_small_files + 90)]
    assert_rows(scanned_df.select("station_id", "header_ok"), expected)
