"""List, read, copy and write objects on the executors, driven by a manifest.

A manifest is a DataFrame with ``bucket_name`` and ``object_key``, plus ``dest_bucket`` and
``dest_key`` for transfers. Other columns pass through. Per-object failures are logged and recorded
in the ``error`` column. Writes are idempotent, so task retries are safe.

Except for listing, these operators are lazy: each action repeats their object store requests.
"""

import logging
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.operators.relational import union_all
from feedweir.scratch import materialize_with_metric
from feedweir.session import task_count
from feedweir.sources.object_store import OBJECT_ERRORS, ObjectStore

log = logging.getLogger(__name__)

SOURCE_COLUMNS = ["bucket_name", "object_key"]
DESTINATION_COLUMNS = ["dest_bucket", "dest_key"]

_BATCH_ROWS = 10_000
_MAX_QUEUED_FOLDERS = 100_000
_BATCH_BYTES = 32 << 20
_LISTING_SCHEMA = (
    "bucket_name string, prefix string, object_key string, size_bytes bigint,"
    " last_modified timestamp, unvisited boolean"
)


def _columns(rows: Sequence[tuple], schema: pa.Schema) -> list[pa.Array]:
    return [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]


@contextmanager
def _concurrent_map(store: ObjectStore) -> Iterator[Callable]:
    """Yield a ``map`` function that runs up to ``store.concurrency`` calls concurrently."""
    with ThreadPoolExecutor(store.concurrency) as pool:
        yield pool.map if store.concurrency > 1 else map


def _walk(store: ObjectStore, roots: list[tuple], deadline: float) -> Iterator[tuple]:
    """List all roots, then traverse their subdirectories breadth-first until the deadline.

    Unvisited directories are yielded along with the objects, for a later pass to list.
    """

    def list_folder(
        bucket: str, folder: str, prefix_map: dict[str, list[str]]
    ) -> Iterator[tuple]:
        entries = store.children(
            bucket, folder, tuple(path[len(folder) :] for path in prefix_map)
        )
        lengths = set(map(len, prefix_map))

        def match_prefixes(key: str) -> list[str]:
            return [
                prefix
                for path in {key[:n] for n in lengths}
                for prefix in prefix_map.get(path, ())
            ]

        return ((bucket, match_prefixes(entry.key), entry) for entry in entries)

    # Prefixes that end mid-name often share a parent directory; group them to list it only once.
    parents = defaultdict(lambda: defaultdict(list))
    for bucket, prefix, start_path in roots:
        parents[bucket, start_path[: start_path.rfind("/") + 1]][start_path].append(
            prefix
        )
    queue = deque((*parent, prefix_map) for parent, prefix_map in parents.items())
    pending_roots = len(queue)
    with _concurrent_map(store) as map_fn:
        while queue and (pending_roots > 0 or time.monotonic() < deadline):
            folder_batch = [
                queue.popleft() for _ in range(min(store.concurrency, len(queue)))
            ]
            pending_roots -= len(folder_batch)
            for listing in map_fn(list_folder, *zip(*folder_batch)):
                for bucket, prefixes, entry in listing:
                    if entry.is_folder and len(queue) < _MAX_QUEUED_FOLDERS:
                        queue.append((bucket, entry.key, {entry.key: prefixes}))
                    else:
                        yield from ((bucket, prefix, *entry) for prefix in prefixes)
    for bucket, folder, prefix_map in queue:
        yield from (
            (bucket, prefix, folder, None, None, True) for prefix in prefix_map[folder]
        )


def list_objects(
    store: ObjectStore, prefixes_df: DataFrame, seconds_per_pass: float = 2.0
) -> DataFrame:
    """Return one row per matching object for each distinct ``bucket_name`` and ``prefix``.

    Includes ``size_bytes`` and ``last_modified``. Missing buckets and directories are treated as
    empty. Each task traverses its partition for about ``seconds_per_pass``, then unvisited
    directories are repartitioned for the next pass. This quickly spreads a large subtree across
    the whole cluster.
    """
    spark_schema = StructType.fromDDL(_LISTING_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deadline = time.monotonic() + seconds_per_pass
        for batch in batches:
            roots = list(zip(*batch.to_pydict().values()))
            for entries in batched(_walk(store, roots, deadline), _BATCH_ROWS):
                yield pa.record_batch(
                    _columns(entries, arrow_schema), schema=arrow_schema
                )

    object_dfs = []
    pending_df = prefixes_df.select(
        "bucket_name", "prefix", col("prefix").alias("place")
    ).distinct()
    is_unvisited = col("unvisited")
    remaining = True
    while remaining:
        partitioned_df = pending_df.repartition(task_count(prefixes_df.sparkSession))
        entries_df, remaining = materialize_with_metric(
            partitioned_df.mapInArrow(list_folders, spark_schema),
            "listing",
            count_if(is_unvisited),
        )
        object_dfs.append(entries_df.where(~is_unvisited))
        pending_df = entries_df.where(is_unvisited).select(
            "bucket_name", "prefix", "object_key"
        )
    return union_all(object_dfs).drop("unvisited")


def list_bucket_objects(
    spark: SparkSession, store: ObjectStore, buckets: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Return a manifest of the objects under ``prefix`` in a small set of buckets."""
    bucket_col = explode(lit(list(buckets)).cast("array<string>")).alias("bucket_name")
    prefixes_df = spark.range(1).select(bucket_col, lit(prefix).alias("prefix"))
    return list_objects(store, prefixes_df).drop("prefix")


def _rebalance_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition the manifest evenly by row count and, if available, by ``size_bytes``."""
    num_tasks = task_count(manifest.sparkSession)
    if "size_bytes" not in manifest.columns:
        return manifest.repartition(num_tasks)
    # Sort on all columns so that the round-robin assignment is deterministic across task retries.
    sorted_df = manifest.sortWithinPartitions(desc("size_bytes"), *manifest.columns)
    row_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    assigned_df = sorted_df.withColumn(
        "_task", pmod(row_index, lit(num_tasks)).cast("int")
    )
    return assigned_df.repartitionById(num_tasks, "_task").drop("_task")


def map_objects(
    store: ObjectStore,
    manifest: DataFrame,
    func: Callable[..., tuple | None],
    input_cols: Sequence[str],
    result_fields: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols``, adding ``result_fields`` and ``error``.

    The manifest is rebalanced first, since a small manifest can represent a lot of I/O. The shuffle
    is skipped when ``content`` is an input column.
    """
    result_schema = StructType.fromDDL(", ".join([*result_fields, "error string"]))
    arrow_schema = to_arrow_schema(result_schema)
    manifest = manifest.drop(*result_schema.names)
    base_schema = manifest.drop("content").schema

    def try_apply(args: tuple) -> tuple:
        try:
            return (*(func(*args) or ()), None)
        except OBJECT_ERRORS as error:
            log.warning("Skipping %s/%s: %s", args[0], args[1], error)
            return (*(None for _ in result_fields), f"{type(error).__name__}: {error}")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _concurrent_map(store) as map_fn:
            for batch in batches:
                row_args = zip(*(batch[name].to_pylist() for name in input_cols))
                offset, results, buffered_bytes = 0, [], 0
                for chunk in batched(row_args, store.concurrency):
                    for result in map_fn(try_apply, chunk):
                        results.append(result)
                        buffered_bytes += (
                            len(result[0]) if isinstance(result[0], bytes) else 0
                        )
                    if buffered_bytes >= _BATCH_BYTES or offset + len(results) == len(
                        batch
                    ):
                        passthrough = batch.select(base_schema.names).slice(
                            offset, len(results)
                        )
                        columns = [
                            *passthrough.columns,
                            *_columns(results, arrow_schema),
                        ]
                        yield pa.record_batch(
                            columns, names=[*base_schema.names, *result_schema.names]
                        )
                        offset, results, buffered_bytes = offset + len(results), [], 0

    if "content" not in input_cols:
        manifest = _rebalance_manifest(manifest.drop("content"))
    return manifest.mapInArrow(
        process_partition, StructType([*base_schema, *result_schema])
    )


def probe_objects(store: ObjectStore, manifest: DataFrame) -> DataFrame:
    """Add ``size_bytes`` if the object can be opened, without reading it."""

    def probe(bucket: str, key: str) -> tuple:
        return (store.size(bucket, key),)

    return map_objects(store, manifest, probe, SOURCE_COLUMNS, ["size_bytes bigint"])


def checksum_objects(store: ObjectStore, manifest: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``sha256``. Objects are read in chunks, so any size is supported."""
    result_fields = ["size_bytes bigint", "sha256 string"]
    return map_objects(store, manifest, store.digest, SOURCE_COLUMNS, result_fields)


def read_objects(store: ObjectStore, manifest: DataFrame) -> DataFrame:
    """Add ``content``. Each object must fit in a single row. See also ``read_csv_lines``."""

    def read(bucket: str, key: str) -> tuple:
        with store.open(bucket, key) as source:
            return (source.read(),)

    return map_objects(store, manifest, read, SOURCE_COLUMNS, ["content binary"])


def write_objects(
    store: ObjectStore, files_df: DataFrame, content_type: str | None = None
) -> DataFrame:
    """Write each row's ``content`` to its destination and drop that column."""
    put = partial(store.put, content_type=content_type)
    return map_objects(store, files_df, put, [*DESTINATION_COLUMNS, "content"])


def copy_objects(
    store: ObjectStore,
    manifest: DataFrame,
    verify: bool = True,
    content_type: str | None = None,
) -> DataFrame:
    """Copy each object and add the destination's ``sha256``, or null if ``verify`` is false."""

    def copy(bucket: str, key: str, dest_bucket: str, dest_key: str) -> tuple:
        store.copy(bucket, key, dest_bucket, dest_key, content_type)
        return (store.digest(dest_bucket, dest_key)[1] if verify else None,)

    return map_objects(
        store,
        manifest,
        copy,
        [*SOURCE_COLUMNS, *DESTINATION_COLUMNS],
        ["sha256 string"],
    )


def compare_objects(store: ObjectStore, manifest: DataFrame) -> DataFrame:
    """Compare destination to source and add ``dest_state``: ``missing``, ``same`` or ``different``."""

    def compare(bucket: str, key: str, dest_bucket: str, dest_key: str) -> tuple:
        if not store.exists(dest_bucket, dest_key):
            return ("missing",)
        try:
            is_identical = all(
                measure(dest_bucket, dest_key) == measure(bucket, key)
                for measure in (store.size, store.digest)
            )
        except OBJECT_ERRORS:
            is_identical = False
        return ("same" if is_identical else "different",)

    return map_objects(
        store,
        manifest,
        compare,
        [*SOURCE_COLUMNS, *DESTINATION_COLUMNS],
        ["dest_state string"],
    )


def delete_staged_objects(store: ObjectStore, staged_df: DataFrame) -> DataFrame:
    """Delete the temporary copies staged by this run."""
    return map_objects(store, staged_df, store.release, SOURCE_COLUMNS)


def filter_succeeded(results_df: DataFrame) -> DataFrame:
    """Return the rows with no ``error``, as a manifest for the next operator."""
    return results_df.where(col("error").isNull()).drop("error")


def require_all_succeeded(results_df: DataFrame) -> DataFrame:
    """Materialize the results and raise ``OSError`` if any row has an ``error``."""
    materialized_df, error = materialize_with_metric(
        results_df, "outcomes", F.min("error")
    )
    if error:
        raise OSError(error)
    return materialized_df.drop("error")
