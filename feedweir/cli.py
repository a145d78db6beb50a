"""Command-line interface with one subcommand per job. See ``python -m feedweir --help``."""

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from os.path import commonprefix
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedweir import queries
from feedweir.feeds import FEED_PREFIXES, FEEDS, LANDING_BUCKET
from feedweir.operators.manifests import DEFAULT_MAX_DAY, DEFAULT_MIN_DAY
from feedweir.operators.orders import BIG_ORDER_THRESHOLD
from feedweir.plans.archive import (
    archive_day_range,
    archive_prefix,
    resume_archive,
    run_archive,
)
from feedweir.plans.estimates import (
    estimates_table,
    fetch_estimates,
    refetch_gaps,
    upsert_estimates,
)
from feedweir.plans.incremental import ingest_pending_ledger_files, ingest_new_files
from feedweir.plans.ingest import ingest_csv, ingest_feeds, set_aside_table
from feedweir.plans.inventory import build_inventory
from feedweir.plans.ledger import dead_letter_table, ledger_table
from feedweir.plans.maintenance import compact, reload_csv
from feedweir.plans.orders import orders_table, process_orders
from feedweir.plans.relay import (
    OUTPUT_PREFIX,
    notified_events,
    relay_files,
    relay_notifications,
)
from feedweir.session import build_session
from feedweir.sources.dated_table import WRITE_MODES, rebalanced, unshuffled
from feedweir.sources.estimate_service import Fetch, http_fetch, live_source
from feedweir.sources.json_lines import (
    read_json_lines,
    rejected_lines_table,
    stream_json_lines,
)
from feedweir.sources.object_store import EncodedStore, ObjectStore
from feedweir.sources.objects import list_bucket_objects
from feedweir.sources.tables import SCHEMAS, append_table, stream_files
from feedweir.streaming.arrivals import stream_ledger
from feedweir.streaming.orders import response_log, stream_orders
from feedweir.streaming.readings import stream_ingest_files
from feedweir.streaming.relay import (
    failed_events_table,
    relayed_files_table,
    stream_relay,
)

KEYED_TABLES = {
    "ledger": ledger_table,
    "dead-letters": dead_letter_table,
    "orders": orders_table,
    "estimates": estimates_table,
    "relayed": relayed_files_table,
    "failed-events": failed_events_table,
    "set-aside": set_aside_table,
    "rejected-lines": rejected_lines_table,
}

# Shared argparse options, keyed by argument name. Each command lists the arguments it accepts.
ARGUMENTS = {
    "feed": {"choices": list(FEEDS)},
    "source": {"help": "root of the CSV files"},
    "target": {"help": "Parquet table with one folder per date"},
    "store": {"help": "path or URI whose subfolders are the buckets"},
    "source_bucket": {},
    "dest_bucket": {},
    "buckets": {"nargs": "+"},
    "prefix": {"help": "start of the keys to copy"},
    "dest_prefix": {"help": "what replaces that start"},
    "tasks": {"help": "Parquet table of archive tasks"},
    "messages": {"help": "folder in which Parquet files of queue messages arrive"},
    "events": {"help": "Parquet table of relay events"},
    "requests": {"help": "Parquet table of order requests"},
    "ledger": {"help": "folder of the arrival ledger"},
    "orders": {"help": "folder of the orders table"},
    "responses": {"help": "folder of the response log"},
    "relayed": {"help": "folder of the table of relayed files"},
    "failed": {"help": "folder of the table of failed events"},
    "kind": {"choices": list(KEYED_TABLES)},
    "table": {"help": "folder of the keyed table"},
    "tables_root": {"help": "folder that holds a dated table per feed"},
    "call_log": {"help": "Parquet folder of calls to the estimate services"},
    "url": {"help": "address of the estimate service"},
    "token_file": {"type": Path, "help": "local file that holds the bearer token"},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "name": {"help": "name of a function in feedweir.queries"},
    "data_dir": {"help": "folder of the raw tables"},
    "--schema": {
        "help": "column types as DDL, or 'usual' for the feed's; saves inferring them"
    },
    "--mode": {"choices": list(WRITE_MODES), "default": "append"},
    "--by-position": {"action": "store_true", "help": "ignore what the headers say"},
    "--by-name": {
        "action": "store_true",
        "help": "for headers known to differ; saves a first try",
    },
    "--encoded": {
        "action": "store_true",
        "help": "the store's names are encoded to hold any key",
    },
    "--raw": {
        "action": "store_true",
        "help": "the events are queue messages with a JSON body",
    },
    "--no-verify": {
        "action": "store_true",
        "help": "don't read the copies back for a checksum",
    },
    "--json-lines": {
        "metavar": "REJECTS",
        "help": "read JSON lines, with unusable ones kept here",
    },
    "--no-shuffle": {
        "action": "store_true",
        "help": "for large files that each hold few dates",
    },
    "--bucket": {"default": LANDING_BUCKET},
    "--run-no": {
        "type": int,
        "help": "a number that makes repeating this run harmless",
    },
    "--concurrency": {
        "type": int,
        "default": 1,
        "help": "storage calls in flight per task",
    },
    "--min-day": {"type": int, "default": DEFAULT_MIN_DAY},
    "--max-day": {"type": int, "default": DEFAULT_MAX_DAY},
    "--folders": {
        "help": "append all folders met here as Parquet, instead of showing the first"
    },
    "--resume": {
        "action": "store_true",
        "help": "copy only what is missing or different",
    },
    "--manifest": {
        "help": "Parquet table of the stored keys, which saves listing them"
    },
    "--snapshot": {
        "action": "store_true",
        "help": "first store them, to speed up later reads",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder that keeps the stream's progress",
    },
    "--every": {"help": "keep running, with a batch e.g. every '1 minute'"},
    "--dead-letters": {
        "help": "table for bad messages; without it they stop the stream"
    },
    "--allow": {
        "nargs": "+",
        "default": FEED_PREFIXES,
        "help": "prefixes of the keys to record",
    },
    "--output-prefix": {"default": OUTPUT_PREFIX},
    "--threshold": {
        "type": float,
        "default": BIG_ORDER_THRESHOLD,
        "help": "least big amount",
    },
    "--start": {"type": date.fromisoformat, "help": "by default the end"},
    "--end": {"type": date.fromisoformat, "help": "by default today"},
    "--errors": {"help": "table for failed calls; without it they stop the run"},
    "--parallel-calls": {"type": int},
    "--job-name": {"help": "name of the Spark application"},
    "--output": {
        "help": "append the whole result here as Parquet, instead of showing its start"
    },
}

Handler = Callable[[SparkSession, Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Handler, list[str]]] = {}


def command(usage: str) -> Callable[[Handler], Handler]:
    """Register a subcommand under the first word of ``usage``, with the rest as its arguments."""
    name, *arguments = usage.split()

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, arguments
        return handler

    return register


def _create_store(args: Namespace) -> ObjectStore:
    return (EncodedStore if args.encoded else ObjectStore)(args.store, args.concurrency)


def _create_fetcher(args: Namespace) -> Fetch:
    return http_fetch(args.url, args.token_file.read_text().strip())


def _schema(args: Namespace) -> str | None:
    return FEEDS[args.feed].schema if args.schema == "usual" else args.schema


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _read_input(
    spark: SparkSession, args: Namespace, path: str, table: str
) -> DataFrame:
    if args.json_lines:
        return read_json_lines(
            path, table, rejected_lines_table(spark, args.json_lines)
        )
    return _read_table(spark, path, table)


@contextmanager
def _input_stream(
    spark: SparkSession, args: Namespace, path: str, table: str
) -> Iterator[DataFrame]:
    if not args.json_lines:
        yield stream_files(spark, path, table)
        return
    rejects_table = rejected_lines_table(spark, args.json_lines)
    rejects_checkpoint = f"{args.checkpoint}/rejects"
    valid_df, rejects_query = stream_json_lines(
        path, table, rejects_table, rejects_checkpoint, args.every
    )
    try:
        yield valid_df
        rejects_query.awaitTermination()
    finally:
        rejects_query.stop()


@command(
    "ingest feed source target --schema --mode --by-position --by-name --no-shuffle"
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load all CSV files under a root directory into a date-partitioned table."""
    report = ingest_csv(
        spark,
        FEEDS[args.feed],
        args.source,
        args.target,
        job_name=args.job_name,
        schema=_schema(args),
        mode=args.mode,
        check_headers=not args.by_position,
        by_name=args.by_name,
        layout=unshuffled if args.no_shuffle else rebalanced,
    )
    print(report)


@command("ingest-feeds store tables_root --bucket --mode --concurrency")
def _ingest_feeds(spark: SparkSession, args: Namespace) -> None:
    """Load all three feeds from a bucket, matching columns by name and skipping bad files."""
    store = _create_store(args)
    files_df = list_bucket_objects(
        spark, store, [args.bucket], commonprefix(FEED_PREFIXES)
    )
    print(
        *ingest_feeds(store, files_df, args.tables_root, args.mode).values(), sep="\n\n"
    )


@command("ingest-new feed store target --bucket --run-no --concurrency --output")
def _ingest_new(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load a feed's new files and list any that are unreadable."""
    feed = FEEDS[args.feed]
    return ingest_new_files(
        spark, _create_store(args), feed, args.target, args.bucket, args.run_no
    )


@command("ingest-announced ledger store tables_root --bucket --concurrency --output")
def _ingest_announced(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the pending files in the arrival ledger and mark them as loaded."""
    ledger = ledger_table(spark, args.ledger)
    return ingest_pending_ledger_files(
        ledger, _create_store(args), args.tables_root, args.bucket
    )


@command("ingest-stream feed source target --checkpoint --every")
def _ingest_stream(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files as they arrive, deduplicating readings."""
    paths = args.source, args.target, args.checkpoint
    stream_ingest_files(spark, FEEDS[args.feed], *paths, args.every).awaitTermination()


@command(
    "reload feed source target first_day last_day --schema --by-position --by-name"
)
def _reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a range of date partitions from the current CSV files."""
    report = reload_csv(
        spark,
        FEEDS[args.feed],
        args.source,
        args.target,
        args.first_day,
        args.last_day,
        schema=_schema(args),
        check_headers=not args.by_position,
        by_name=args.by_name,
    )
    print(
        f"{report.rows_valid} rows reloaded, {report.files_set_aside} files set aside"
    )


@command("compact target --output")
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove exact duplicates from a date-partitioned table and compact its small files."""
    return compact(spark, args.target)


_LOCATION_ARGS = "store source_bucket dest_bucket prefix dest_prefix"


def _get_location_args(args: Namespace) -> tuple:
    return (
        _create_store(args),
        args.source_bucket,
        args.dest_bucket,
        args.prefix,
        args.dest_prefix,
    )


@command(f"archive {_LOCATION_ARGS} --concurrency --output")
def _archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the files under one prefix into an archive."""
    return archive_prefix(spark, *_get_location_args(args)).summary()


@command(
    f"archive-days {_LOCATION_ARGS} --min-day --max-day --folders --concurrency --output"
)
def _archive_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the folders within a day-of-month range into an archive."""
    archive_run = archive_day_range(
        spark, *_get_location_args(args), args.min_day, args.max_day
    )
    if args.folders:
        append_table(archive_run.folders(), args.folders)
    else:
        archive_run.folders().orderBy("position").show(100, truncate=False)
    return archive_run.summary()


@command("archive-tasks store tasks --resume --manifest --concurrency --output")
def _archive_tasks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all archive tasks in a table as a single job."""
    tasks_df = _read_table(spark, args.tasks, "archive_tasks")
    manifest_df = spark.read.parquet(args.manifest) if args.manifest else None
    if args.resume:
        return resume_archive(_create_store(args), tasks_df, manifest_df)
    return run_archive(
        _create_store(args), tasks_df, verify=False, manifest=manifest_df
    ).summary()


@command("inventory store buckets --concurrency --output")
def _inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every file in the given buckets with its size and checksum."""
    buckets_df = spark.createDataFrame(
        [(name,) for name in args.buckets], "bucket_name string"
    )
    return build_inventory(_create_store(args), buckets_df)


@command(
    "relay store events dest_bucket"
    " --raw --json-lines --no-verify --output-prefix --concurrency --output"
)
def _relay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the file referenced by each event into a single flat folder."""
    events_df = _read_input(spark, args, args.events, _get_event_table_name(args))
    relay_fn = relay_notifications if args.raw else relay_files
    return relay_fn(
        _create_store(args),
        events_df,
        args.dest_bucket,
        args.output_prefix,
        not args.no_verify,
    )


def _get_event_table_name(args: Namespace) -> str:
    return "arrival_messages" if args.raw else "relay_events"


@command(
    "relay-stream store events dest_bucket relayed failed"
    " --checkpoint --raw --json-lines --no-verify --output-prefix --concurrency --every"
)
def _relay_stream(spark: SparkSession, args: Namespace) -> None:
    """Relay files as their events arrive, keeping the latest file for each name."""
    with _input_stream(
        spark, args, args.events, _get_event_table_name(args)
    ) as events_df:
        stream_relay(
            notified_events(events_df) if args.raw else events_df,
            _create_store(args),
            args.dest_bucket,
            relayed_files_table(spark, args.relayed),
            failed_events_table(spark, args.failed),
            args.checkpoint,
            args.output_prefix,
            args.every,
            verify=not args.no_verify,
        ).awaitTermination()


@command(
    "ledger messages ledger --checkpoint --json-lines --dead-letters --allow --every"
)
def _ledger(spark: SparkSession, args: Namespace) -> None:
    """Record file-arrival notifications in the ledger."""
    dead_letters = (
        dead_letter_table(spark, args.dead_letters) if args.dead_letters else None
    )
    tables = ledger_table(spark, args.ledger), dead_letters
    with _input_stream(spark, args, args.messages, "arrival_messages") as messages_df:
        stream_ledger(
            messages_df, *tables, args.checkpoint, args.allow, args.every
        ).awaitTermination()


@command("orders requests orders --json-lines --threshold --output")
def _orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a batch of order requests, store the orders and return the responses."""
    requests_df = _read_input(spark, args, args.requests, "order_requests")
    return process_orders(requests_df, orders_table(spark, args.orders), args.threshold)


@command(
    "orders-stream requests orders responses --checkpoint --json-lines --threshold --every"
)
def _orders_stream(spark: SparkSession, args: Namespace) -> None:
    """Process order requests as they arrive and log one response per request."""
    tables = orders_table(spark, args.orders), response_log(spark, args.responses)
    with _input_stream(spark, args, args.requests, "order_requests") as requests_df:
        query = stream_orders(
            requests_df, *tables, args.checkpoint, args.threshold, args.every
        )
        query.awaitTermination()


@command("estimates url token_file --start --end --errors --parallel-calls --output")
def _estimates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch visitor estimates for a date range (default: today)."""
    source = live_source(_create_fetcher(args), args.parallel_calls)
    return fetch_estimates(spark, source, args.start, args.end, args.errors)


@command("refetch url token_file call_log --parallel-calls --output")
def _refetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refetch dates that have no valid response; the URL may contain {service_id}."""
    return refetch_gaps(
        spark, args.call_log, _create_fetcher(args), args.parallel_calls
    )


@command("merge-estimates call_log table")
def _merge_estimates(spark: SparkSession, args: Namespace) -> None:
    """Upsert estimates from the call log into the current estimates table."""
    calls_df = _read_table(spark, args.call_log, "estimate_responses")
    upsert_estimates(calls_df, estimates_table(spark, args.table))


@command("current kind table --snapshot --output")
def _current(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current rows of a keyed table."""
    table = KEYED_TABLES[args.kind](spark, args.table)
    if args.snapshot:
        table.snapshot()
    return table.read()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``feedweir.queries``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


@command("query name data_dir --output")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of raw tables."""
    available_queries = discover_queries()
    if args.name not in available_queries:
        raise SystemExit(
            f"No query {args.name!r}. Choose from: {', '.join(sorted(available_queries))}"
        )
    return available_queries[args.name](spark, args.data_dir)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="feedweir", description="Run a data-lake job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        store_options = ["--encoded"] if "store" in arguments else []
        for argument in (*arguments, *store_options, "--job-name"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and write or show the resulting DataFrame, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        args.job_name or args.command
    )
    result_df = args.handler(spark, args)
    if result_df is None:
        return
    if args.output:
        append_table(result_df, args.output)
    else:
        result_df.show(truncate=False)
