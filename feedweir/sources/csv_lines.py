"""Read the CSV files in a manifest as lines, each paired with its file's header.

Spark's file sources keep every path and its status on the driver. To limit driver memory, tasks
fetch small files directly, and only files large enough to split go through Spark's reader. In both
cases, Spark splits the content into lines.
"""

import codecs
import io
import re
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count_if,
    explode,
    format_string,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from feedweir.operators.csv_files import explode_data_lines, with_column_names
from feedweir.operators.relational import join_skewed, union_all
from feedweir.scratch import materialize, materialize_with_metric
from feedweir.session import task_count
from feedweir.sources.object_store import ObjectStore
from feedweir.sources.objects import SOURCE_COLUMNS, read_objects, map_objects

_MAX_HEADER_BYTES = 1 << 20


def probe_csv(store: ObjectStore, manifest: DataFrame) -> DataFrame:
    """Add each file's ``size_bytes``, ``uri`` and ``header`` line, or ``error`` on failure."""

    def read_metadata(bucket: str, key: str) -> tuple:
        with store.open(bucket, key) as source:
            size = source.size()
            reader = io.BufferedReader(source)
            header = reader.readline(_MAX_HEADER_BYTES).removeprefix(codecs.BOM_UTF8)
            while header in (b"\n", b"\r\n"):
                header = reader.readline(_MAX_HEADER_BYTES)
        return (
            size,
            store.uri(bucket, key),
            re.sub(r"\r?\n", "", header.decode(errors="replace")),
        )

    result_fields = ["size_bytes bigint", "uri string", "header string"]
    return map_objects(store, manifest, read_metadata, SOURCE_COLUMNS, result_fields)


def file_uri() -> Column:
    """Return the URI of a row's source file, in the same format as ``Folder.uri``."""
    # A plus sign in a URI is literal, so escape it to prevent decoding it as a space.
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias("uri")


def _escape_glob_paths(files: Sequence[Row]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.uri) for file in files]


def _join_file_metadata(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join on ``uri``. Fail rather than drop rows if a file system formats a URI differently."""
    uri_error = raise_error(concat(lit("Not in the manifest: "), "uri"))
    joined_df = join_skewed(lines, files, ["uri"], "left")
    return joined_df.filter(when(isnull("object_key"), uri_error).otherwise(True)).drop(
        "uri"
    )


def _read_whole_files(store: ObjectStore, files: DataFrame) -> DataFrame:
    objects = read_objects(store, files.select(*SOURCE_COLUMNS, "size_bytes"))
    error = raise_error(
        format_string("Could not read %s/%s: %s", *SOURCE_COLUMNS, "error")
    )
    content = when(isnull("error"), col("content")).otherwise(error)
    return explode_data_lines(objects.select(*SOURCE_COLUMNS, content.alias("content")))


def _read_split_files(files: DataFrame, paths: list[str]) -> DataFrame:
    is_first_split = (col("_metadata.file_block_start") == 0).alias("at_start")
    line = regexp_replace("value", r"\r\z", "").alias("line")
    df = files.sparkSession.read.text(paths, lineSep="\n").select(
        file_uri(), is_first_split, line
    )
    headers = with_column_names(
        files.select("uri", *SOURCE_COLUMNS, "header"), col("header")
    )
    df = _join_file_metadata(df.filter(col("line") != ""), headers)
    # Drop the header only once; any other identical lines are data.
    matches_header = col("at_start") & (col("line") == col("header"))
    counts = df.filter(matches_header).groupBy(*df.columns).count()
    duplicates = explode(array_repeat("line", col("count").cast("int") - 1))
    data_df = df.filter(~matches_header).union(
        counts.withColumn("line", duplicates).drop("count")
    )
    return data_df.drop("at_start", "header")


def read_csv_lines(
    store: ObjectStore,
    files: DataFrame,
    files_per_scan: int = 50_000,
    whole_file_bytes: int = 8 << 20,
) -> DataFrame:
    """Read data lines in the format of ``explode_data_lines``, with their bucket and key.

    ``files`` must contain distinct files that ``probe_csv`` read successfully. A file of up to
    ``whole_file_bytes`` is read by a single task, and its path is never collected to the driver.
    Larger files are split across tasks and scanned ``files_per_scan`` paths at a time to bound the
    size of Spark's file index. A read error fails the job, because continuing would leave a file
    partially loaded.
    """
    spark = files.sparkSession
    # Hadoop parses a colon in a name as a scheme delimiter, so read such files through the store.
    has_colon = col("uri").rlike("^[^/]*+(?://[^/]*+)?+/.*:")
    should_split = (col("size_bytes") > whole_file_bytes) & ~has_colon
    files, large_file_count = materialize_with_metric(
        files, "csv-files", count_if(should_split)
    )
    unsplit_df = _read_whole_files(store, files.filter(~should_split))
    if not large_file_count:
        return unsplit_df
    # By default, Spark launches one task per path just to get the file size.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", task_count(spark)
    )
    large_files = files.filter(should_split)
    uris_df = large_files.select("uri")

    def scan(batch: Sequence[Row]) -> DataFrame:
        uris = [file.uri for file in batch]
        batch_files = large_files.filter(col("uri").between(min(uris), max(uris)))
        return _read_split_files(batch_files, _escape_glob_paths(batch))

    if large_file_count <= files_per_scan:
        return union_all([unsplit_df, scan(uris_df.collect())])
    partitioned_df = uris_df.repartitionByRange(
        large_file_count // files_per_scan + 1, "uri"
    )
    batches = batched(
        partitioned_df.sortWithinPartitions("uri").toLocalIterator(), files_per_scan
    )
    return union_all(
        [unsplit_df, *(materialize(scan(batch), "csv-lines") for batch in batches)]
    )
