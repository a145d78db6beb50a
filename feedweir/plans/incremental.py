"""Incremental loads that ingest each file exactly once, even across reruns and interruptions.

Every row records its source file and the ``run_no`` that added it. Rows are never rewritten.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from feedweir.feeds import FEEDS, LANDING_BUCKET, Feed
from feedweir.functions.keys import decode_key, is_csv_file
from feedweir.operators.csv_files import filter_landed_csv_files
from feedweir.operators.notifications import STATUS_LOADED, STATUS_NEW
from feedweir.operators.readings import audit_counts, prepare_for_load
from feedweir.operators.relational import join_skewed, union_all
from feedweir.plans.ingest import read_feed_files, set_aside
from feedweir.scratch import materialize, materialize_with_metric
from feedweir.session import run_concurrently
from feedweir.sources.csv_lines import probe_csv
from feedweir.sources.dated_table import resume_append, read_dated, write_by_date
from feedweir.sources.keyed_table import KeyedTable
from feedweir.sources.load_journal import Run, load_once
from feedweir.sources.object_store import ObjectStore
from feedweir.sources.objects import (
    SOURCE_COLUMNS,
    list_bucket_objects,
    filter_succeeded,
)

_UPLOAD = ["source_key", "uploaded_at"]


def _append_idempotently(df: DataFrame, target: str, run: Run) -> None:
    df = df.withColumn("run_no", lit(run.number))
    if run.resumed:
        resume_append(df, target, col("run_no") == run.number)
    else:
        write_by_date(df, target)


def _quarantine_unreadable_files(
    store: ObjectStore, run: Run, root: str, tables: list[str]
) -> tuple[Run, DataFrame | None]:
    """Remove newly unreadable files from a resumed run; return the run and the files to release.

    Unreadable files are recorded in the ``set_aside_table`` of ``root``. A file stays claimed if
    the interrupted run already wrote rows from it, since reloading it would duplicate them.
    """
    if not run.resumed:
        return run, None
    probed, error_count = materialize_with_metric(
        probe_csv(store, run.claimed), "claim", count("error")
    )
    if not error_count:
        return run._replace(claimed=filter_succeeded(probed)), None
    schema = "source_bucket string, source_key string, run_no int, date date"
    existing = union_all(
        read_dated(probed.sparkSession, table, schema) for table in tables
    )
    run_rows = existing.filter(col("run_no") == run.number)
    row_counts = run_rows.groupBy("source_bucket", "source_key").count()
    unreadable = probed.filter(isnotnull("error")).join(
        row_counts.toDF(*SOURCE_COLUMNS, "rows"), SOURCE_COLUMNS, "left"
    )
    reason = when(isnull("rows"), "unreadable").otherwise("perhaps_incomplete")
    unreadable = materialize(
        unreadable.withColumns({"reason": reason, "detail": col("error")}), "gone"
    )
    set_aside(unreadable, root)
    return run._replace(claimed=filter_succeeded(probed)), unreadable.filter(
        isnull("rows")
    )


def ingest_new_uploads(
    df: DataFrame, feed: Feed, target: str, run_no: int | None = None
) -> None:
    """Append rows from unprocessed uploads, identified by ``source_key`` and ``uploaded_at``."""
    uploads = df.select(*_UPLOAD).distinct()

    def load(run: Run) -> None:
        if run.resumed and (missing := run.claimed.subtract(uploads).first()):
            raise ValueError(
                f"Finishing run {run.number} takes the lines of {missing.source_key}"
            )
        # This lower bound is pushed down to the scan, skipping older data that is already loaded.
        min_uploaded_at = run.claimed.agg(F.min("uploaded_at")).scalar()
        recent_rows = df.filter(col("uploaded_at") >= min_uploaded_at)
        claimed_rows = join_skewed(recent_rows, run.claimed, _UPLOAD, "left_semi")
        _append_idempotently(
            prepare_for_load(claimed_rows, feed, "source_key"), target, run
        )

    load_once(f"{target}/_loads", uploads, _UPLOAD, load, run_no)


def ingest_unprocessed_files(
    store: ObjectStore,
    manifest: DataFrame,
    version_col: str,
    feed: Feed,
    target: str,
    run_no: int | None = None,
) -> DataFrame:
    """Append the manifest's CSV files that haven't been loaded at their current ``version_col``.

    Unreadable files are deferred to a later run. Returns the deferred files.
    """

    def load(run: Run) -> DataFrame | None:
        run, files_to_release = _quarantine_unreadable_files(
            store, run, target, [target]
        )
        _append_idempotently(read_feed_files(store, run.claimed, feed), target, run)
        return files_to_release

    def filter_readable(files: DataFrame) -> DataFrame:
        return filter_succeeded(probe_csv(store, files))

    files = manifest.filter(is_csv_file(col("object_key")))
    deferred = load_once(
        f"{target}/_loads",
        files,
        [*SOURCE_COLUMNS, version_col],
        load,
        run_no,
        filter_readable,
    )
    return deferred.select(*SOURCE_COLUMNS)


def ingest_new_files(
    spark: SparkSession,
    store: ObjectStore,
    feed: Feed,
    target: str,
    bucket: str = LANDING_BUCKET,
    run_no: int | None = None,
) -> DataFrame:
    """Append new or modified files under the feed's prefix, and return any deferred files."""
    listing = list_bucket_objects(spark, store, [bucket], feed.prefix)
    return ingest_unprocessed_files(
        store, listing, "last_modified", feed, target, run_no
    )


def ingest_pending_ledger_files(
    ledger: KeyedTable,
    store: ObjectStore,
    tables_root: str,
    bucket: str = LANDING_BUCKET,
) -> DataFrame:
    """Load the ledger's new files into ``<tables_root>/<feed>`` and mark them as loaded.

    Storage is never listed, and only new files are opened. Entries that don't point to a readable
    CSV file keep ``STATUS_NEW``. Returns the ledger with row counts for the loaded files.
    """
    spark = ledger.spark
    counts_schema = "object_key string, rows_in bigint, rows_valid bigint"
    counts_table = KeyedTable(
        spark, f"{tables_root}/_row_counts", counts_schema, ["object_key"], []
    )
    location_cols = {
        "bucket_name": lit(bucket),
        "object_key": decode_key(col("filename")),
    }
    new_entries = (
        ledger.read().filter(col("status") == STATUS_NEW).withColumns(location_cols)
    )
    entries = materialize(
        filter_succeeded(probe_csv(store, filter_landed_csv_files(new_entries))),
        "entries",
    )

    def load_feed(run: Run, feed: Feed) -> DataFrame:
        files = run.claimed.filter(col("object_key").startswith(feed.prefix))
        df = materialize(read_feed_files(store, files, feed), f"{feed.name}-lines")
        _append_idempotently(df, f"{tables_root}/{feed.name}", run)
        return df.groupBy(col("source_key").alias("object_key")).agg(*audit_counts())

    def load(run: Run) -> DataFrame | None:
        tables = [f"{tables_root}/{name}" for name in FEEDS]
        run, files_to_release = _quarantine_unreadable_files(
            store, run, tables_root, tables
        )
        counts = run_concurrently(
            spark, [partial(load_feed, run, feed) for feed in FEEDS.values()]
        )
        counts_table.upsert(union_all(counts), str(run.number))
        return files_to_release

    files = entries.select(
        *SOURCE_COLUMNS, "size_bytes", "uri", "header"
    ).dropDuplicates(SOURCE_COLUMNS)
    load_once(f"{tables_root}/_loads", files, SOURCE_COLUMNS, load)
    ledger.upsert(entries.withColumn("status", lit(STATUS_LOADED)))

    def row_count_if_loaded(name: str) -> Column:
        return when(col("status") == STATUS_LOADED, coalesce(name, lit(0))).alias(name)

    # Force a sort-merge join: the counts have one row per file, but compress so well that Spark
    # would otherwise broadcast them.
    row_counts = counts_table.read().hint("merge")
    report = (
        ledger.read().withColumns(location_cols).join(row_counts, "object_key", "left")
    )
    return report.select(
        "filename",
        "status",
        row_count_if_loaded("rows_in"),
        row_count_if_loaded("rows_valid"),
    )
