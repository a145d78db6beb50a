"""Load a feed's CSV files into a Parquet table partitioned by date."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import StructField, StructType

from feedweir.feeds import FEEDS, Feed
from feedweir.functions.keys import is_csv_file
from feedweir.functions.numbers import matches
from feedweir.operators.csv_files import (
    bind_by_name,
    bind_by_position,
    explode_data_lines,
    with_column_names,
)
from feedweir.operators.readings import prepare_for_load, union_feeds, with_date
from feedweir.scratch import materialize_with_metric
from feedweir.session import run_concurrently
from feedweir.sources.csv_lines import probe_csv, read_csv_lines
from feedweir.sources.csv_tree import TREE_BUCKET, csv_infer_schema, csv_scan_recursive
from feedweir.sources.dated_table import (
    Transform,
    WriteStats,
    rebalanced,
    write_by_date,
)
from feedweir.sources.keyed_table import KeyedTable
from feedweir.sources.object_store import FolderStore, ObjectStore
from feedweir.sources.objects import (
    SOURCE_COLUMNS,
    list_bucket_objects,
    filter_succeeded,
)
from feedweir.sources.tables import append_table

log = logging.getLogger(__name__)

SAMPLE_ROWS = 20
MAX_COLUMNS = 2000


@dataclass(frozen=True)
class IngestReport:
    """Summary of a load. ``sample`` holds the first input rows and their parsed timestamps."""

    job_name: str
    feed: Feed
    input_schema: StructType
    table_schema: StructType
    sample: list[Row]
    rows_in: int
    rows_valid: int
    files_set_aside: int = 0

    def _sample_table(self, columns: list[str]) -> str:
        rows = [columns, *([row[name] for name in columns] for row in self.sample)]
        return "\n".join("  " + " | ".join(map(str, cells)) for cells in rows)

    def __str__(self) -> str:
        time_columns = (self.feed.time, "timestamp", "date")
        conversion_columns = [
            name for name in self.table_schema.names if name.lower() in time_columns
        ]
        return (
            f"{self.job_name}: {self.rows_in} rows read, {self.rows_valid} with a date written,"
            f" {self.files_set_aside} files set aside\n"
            f"Schema: {self.input_schema.simpleString()}\n"
            f"Input:\n{self._sample_table(self.input_schema.names)}\n"
            f"Time conversions:\n{self._sample_table(conversion_columns)}"
        )


def scan_feed(
    spark: SparkSession,
    feed: Feed,
    source: str,
    schema: StructType | str | None = None,
    check_headers: bool = True,
    **csv_options,
) -> DataFrame:
    """Recursively read the CSV files under ``source``, matching columns by position.

    Without a schema, the feed's known columns use their declared types, so they don't drift with
    the values in a given day's files. The types of any other columns are inferred.
    """
    if not schema:
        declared_types = {
            field.name: field.dataType for field in StructType.fromDDL(feed.schema)
        }
        schema = StructType(
            [
                StructField(
                    field.name, declared_types.get(field.name.lower(), field.dataType)
                )
                for field in csv_infer_schema(spark, source, **csv_options)
            ]
        )
    return csv_scan_recursive(spark, source, schema, check_headers, **csv_options)


def set_aside_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of files skipped by any load into ``target``, with the reason for each."""
    schema = "bucket_name string, object_key string, reason string, detail string, at timestamp"
    return KeyedTable(
        spark, f"{target}/_set_aside", schema, keys=SOURCE_COLUMNS, order_by=["at"]
    )


def set_aside(files: DataFrame, target: str) -> None:
    """Upsert skipped files, with their ``reason`` and ``detail``, into ``set_aside_table``."""
    set_aside_table(files.sparkSession, target).upsert(
        files.withColumn("at", current_timestamp())
    )


def filter_loadable_files(
    store: ObjectStore, manifest: DataFrame, feed: Feed, target: str
) -> tuple[DataFrame, int]:
    """Return the probed files that are readable and have a time column, and the number skipped."""
    probed = with_column_names(
        probe_csv(store, manifest.select(*SOURCE_COLUMNS).distinct()), col("header")
    )
    reason = when(isnotnull("error"), "unreadable")
    reason = reason.when(~array_contains("folded", feed.time), "no_time_column")
    validated = probed.withColumns(
        {"reason": reason, "detail": coalesce("error", "header")}
    )
    validated, skipped_count = materialize_with_metric(
        validated, "screened", count("reason")
    )
    if skipped_count:
        set_aside(validated.filter(isnotnull("reason")), target)
        log.warning("Set aside %d files; see %s/_set_aside", skipped_count, target)
    return validated.filter(isnull("reason")), skipped_count


def _ingest_lines(
    lines: DataFrame,
    feed: Feed,
    target: str,
    job_name: str | None,
    mode: str,
    layout: Transform,
) -> IngestReport:
    spark = lines.sparkSession
    dated_df = with_date(lines, feed)
    job_name = job_name or f"{feed.name}-ingest"

    def write() -> WriteStats:
        spark.sparkContext.setJobDescription(job_name)
        return write_by_date(dated_df, target, mode, layout)

    write_stats, sample = run_concurrently(
        spark, [write, lambda: dated_df.take(SAMPLE_ROWS)]
    )
    counts = write_stats.rows_in, write_stats.rows_valid
    report = IngestReport(
        job_name, feed, lines.schema, dated_df.schema, sample, *counts
    )
    log.info("%s", report)
    return report


def _resolve_column_types(files: DataFrame, feed: Feed) -> dict[str, str]:
    """Return the feed's declared column types, plus any extra header columns typed as strings."""
    names = (
        files.select(explode("folded").alias("name"))
        .filter(col("name") != "")
        .distinct()
    )
    header_columns = sorted(name for (name,) in names.take(MAX_COLUMNS + 1))
    if len(header_columns) > MAX_COLUMNS:
        raise ValueError(
            f"The headers name over {MAX_COLUMNS} columns; give the load a schema"
        )
    return feed.columns | {
        name: "string" for name in header_columns if name not in feed.columns
    }


def ingest_files(
    store: ObjectStore,
    manifest: DataFrame,
    feed: Feed,
    target: str,
    *,
    job_name: str | None = None,
    schema: StructType | str | None = None,
    mode: str = "append",
    layout: Transform = rebalanced,
) -> IngestReport:
    """Load the CSV files in a manifest, matching columns by name and skipping invalid files.

    Each row records its source file in ``source_key``, and values of the wrong type become null.
    Files that are unreadable or have no time column are recorded in ``set_aside_table``.
    """
    candidates = manifest.filter(is_csv_file(col("object_key")))
    files, skipped_count = filter_loadable_files(store, candidates, feed, target)
    if schema:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        columns = {field.name: field.dataType.simpleString() for field in fields}
    else:
        columns = _resolve_column_types(files, feed)
    lines = bind_by_name(read_csv_lines(store, files), columns, keep_nan=True)
    lines = lines.select(
        *(f"`{name}`" for name in columns), col("object_key").alias("source_key")
    )
    return replace(
        _ingest_lines(lines, feed, target, job_name, mode, layout),
        files_set_aside=skipped_count,
    )


def ingest_feeds(
    store: ObjectStore, manifest: DataFrame, tables_root: str, mode: str = "append"
) -> dict[Feed, IngestReport]:
    """Run ``ingest_files`` for each feed's declared columns, into ``<tables_root>/<feed>``."""

    def load_feed(feed: Feed) -> IngestReport:
        files = manifest.filter(col("object_key").startswith(feed.prefix))
        target = f"{tables_root}/{feed.name}"
        return ingest_files(store, files, feed, target, schema=feed.schema, mode=mode)

    reports = run_concurrently(
        manifest.sparkSession, [partial(load_feed, feed) for feed in FEEDS.values()]
    )
    return {report.feed: report for report in reports}


def ingest_csv(
    spark: SparkSession,
    feed: Feed,
    source: str,
    target: str,
    *,
    job_name: str | None = None,
    schema: StructType | str | None = None,
    mode: str = "append",
    check_headers: bool = True,
    by_name: bool = False,
    layout: Transform = rebalanced,
    **csv_options,
) -> IngestReport:
    """Load every CSV file under ``source``, dropping rows that have no date.

    Files must contain the feed's time column; all other columns pass through. They are read once
    with a ``schema`` and twice without one. A rerun appends duplicate rows unless ``mode`` is
    ``overwrite`` or ``replace_dates``; use ``plans.incremental`` to load each file only once.

    Spark's CSV reader is fastest, but matches columns by position. On a header mismatch it commits
    nothing and the load falls back to ``ingest_files``; ``by_name`` uses that path directly. The
    fallback doesn't support ``csv_options``, so if any are set, a header mismatch fails the load.
    """
    source, target = source.strip(), target.strip()
    if by_name and csv_options:
        raise ValueError("A load by name takes no CSV options")
    if not by_name:
        lines = scan_feed(spark, feed, source, schema, check_headers, **csv_options)
        try:
            if csv_options or feed.time in map(str.lower, lines.columns):
                return _ingest_lines(lines, feed, target, job_name, mode, layout)
        except (Py4JJavaError, PySparkException) as error:
            if csv_options or "CSV header" not in str(error):
                raise
        log.warning(
            "The headers below %s differ, so their columns are matched by name", source
        )
    store = FolderStore(source)
    ingest_options = {
        "job_name": job_name,
        "schema": schema,
        "mode": mode,
        "layout": layout,
    }
    return ingest_files(
        store,
        list_bucket_objects(spark, store, [TREE_BUCKET]),
        feed,
        target,
        **ingest_options,
    )


def scan_by_position(
    spark: SparkSession, store: ObjectStore, bucket: str, prefix: str, feed: Feed
) -> DataFrame:
    """Preview a load by reading all readable CSV files under a prefix as string columns.

    ``header_ok`` is false for rows from files whose header differs from the feed's expected one.
    """
    files = list_bucket_objects(spark, store, [bucket], prefix).filter(
        is_csv_file(col("object_key"))
    )
    lines = read_csv_lines(
        store, filter_succeeded(probe_csv(store, files.select(*SOURCE_COLUMNS)))
    )
    return bind_by_position(lines.drop("bucket_name"), feed.columns)


def read_feed_files(store: ObjectStore, files: DataFrame, feed: Feed) -> DataFrame:
    """Read files from ``probe_csv`` into typed rows with date and source file columns.

    Columns are matched by name, so headers may differ. Values of the wrong type become null.
    """
    lines = bind_by_name(
        read_csv_lines(store, files), feed.columns, keep_nan=True
    ).select(
        *feed.columns,
        col("bucket_name").alias("source_bucket"),
        col("object_key").alias("source_key"),
    )
    return with_date(lines, feed)


def align_by_header(files: DataFrame, feed: Feed, quarantine_path: str) -> DataFrame:
    """Parse files (``object_key``, ``content``) into typed rows, matching columns by name.

    Lines whose field count differs from the header's are malformed and are appended to the table
    at ``quarantine_path`` instead. The quarantine pass only counts fields and does no casting.
    """
    lines = bind_by_name(
        explode_data_lines(files.select("object_key", "content")), feed.columns
    )
    surplus = col("surplus_cells")
    reason = (
        when(surplus < 0, "too_few_cells").otherwise("too_many_cells").alias("reason")
    )
    malformed = lines.filter(surplus != 0).select("object_key", "line", reason)
    append_table(malformed, quarantine_path)
    return lines.filter(surplus == 0).select("object_key", *feed.columns)


def quarantine_undated(
    feeds: Mapping[Feed, DataFrame], quarantine_path: str
) -> DataFrame:
    """Append rows with no valid date, with all their values, to one quarantine table; return it."""

    def select_undated(feed: Feed, lines: DataFrame) -> DataFrame:
        undated = prepare_for_load(lines, feed, "source_key", "uploaded_at").filter(
            col("date").isNull()
        )
        return undated.drop("date", "timestamp").withColumnsRenamed(
            {feed.device: "device_id", feed.time: "raw_time"}
        )

    is_blank = col("raw_time").isNull() | matches(col("raw_time"), r"\s*")
    rejected = union_feeds(
        {feed: select_undated(feed, lines) for feed, lines in feeds.items()}
    )
    rejected = rejected.withColumn(
        "reason", when(is_blank, "missing").otherwise("unreadable")
    )
    append_table(rejected, quarantine_path)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(quarantine_path)
